"""Default data mixing configuration for a corpus."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trustmart.llm.mixing import MixLevel, MixConfig

ARTICLE_BYTES = 1_000
LONG_FORM_BYTES = 10_000

# Target token proportions. English has three times the weight of any other language; sources are weighted equally.
DOMAIN_WEIGHTS = {"snippet": 0.05, "article": 0.60, "long_form": 0.35}
LANGUAGE_WEIGHTS = {"en": 3.0}
MAX_EPOCHS = 2


def domain_by_length(text_column: str = "text") -> Column:
    """Infer a document's domain from its length in bytes, for corpora without domain labels."""
    num_bytes = F.octet_length(text_column)
    return (
        F.when(num_bytes >= LONG_FORM_BYTES, "long_form")
        .when(num_bytes >= ARTICLE_BYTES, "article")
        .otherwise("snippet")
    )


def standard_recipe(domain: Column) -> MixConfig:
    """Build the default mix config: same size as the corpus, equal source weights, at most two epochs per document."""
    levels = [
        MixLevel(domain, DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS),
        MixLevel("source"),
    ]
    return MixConfig(levels, max_epochs=MAX_EPOCHS)
