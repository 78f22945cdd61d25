"""Corpus pipeline from raw documents to token ids: language filtering, exact and near deduplication, mixing, encoding.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.llm import bpe
from trustmart.llm.exact_dedup import drop_exact_duplicates
from trustmart.llm.language_id import identify_languages, train_profiles
from trustmart.llm.mixing import mix_corpus
from trustmart.llm.near_dedup import drop_near_duplicates
from trustmart.llm.recipes import domain_by_length, standard_recipe
from trustmart.llm.tasks import stored, unique_column_name
from trustmart.session import new_workspace_path

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents identified as one of the labelled languages, filling a null ``lang`` with the prediction.

    Texts that are null, empty or contain no letters are dropped. If no document is labelled, every text that
    contains a letter is kept.
    """
    profiles = train_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(
        docs.select(F.struct("*").alias("document"), "text"), profiles
    )
    labelled_doc = F.col("document").withField(
        "lang", F.coalesce("document.lang", "lang_pred")
    )
    return (
        predictions_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(labelled_doc.alias("named"))
        .select("named.*")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id even if rows repeat. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster. Null text is treated as empty."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mix, one row per document per epoch that samples it. Documents with no words are dropped."""
    epoch_column = unique_column_name(docs, "epoch")
    return mix_corpus(
        docs, standard_recipe(domain_by_length()), epoch_column=epoch_column
    ).drop(epoch_column)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding reproduces the text)."""
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return (
        bpe.encode(docs, round_trip=True)
        .withColumns(derived_columns)
        .drop("text", "decoded", "token_offsets")
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet under the stage name and reading it back."""
    base_dir = output_dir or new_workspace_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
