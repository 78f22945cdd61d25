"""LLM training data queries. Each applies one operator to an entire input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.llm import bpe
from trustmart.llm.embedding_dedup import find_embedding_duplicates
from trustmart.llm.exact_dedup import find_exact_duplicates
from trustmart.llm.html_extraction import extract_main_text, train_labeller
from trustmart.llm.language_id import identify_languages, train_profiles
from trustmart.llm.language_model import train_and_score
from trustmart.llm.mixing import mix_corpus, word_count
from trustmart.llm.near_dedup import find_near_duplicates
from trustmart.llm.paragraph_dedup import remove_duplicate_paragraphs
from trustmart.llm.pii import replace_with_surrogates
from trustmart.llm.recipes import domain_by_length, standard_recipe


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the target domain, language and source weights, preserving its size."""
    docs = _read_table(spark, data_dir, "documents").select(
        "doc_id",
        domain_by_length().alias("domain"),
        "lang",
        "source",
        word_count("text").alias("n_tokens"),
    )
    return mix_corpus(docs, standard_recipe(F.col("domain")), F.col("n_tokens"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on four of five folds and predict the language of every document."""
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    profiles = train_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    return find_exact_duplicates(_read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """BPE-encode and decode every document, returning SHA-256 digests of the token ids and decoded bytes."""
    return bpe.encode(
        _read_table(spark, data_dir, "documents"), ranks_file, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, keeping the smallest id in each cluster."""
    return find_near_duplicates(_read_table(spark, data_dir, "documents"))


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and long passages that already appear in an earlier document."""
    return remove_duplicate_paragraphs(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93, keeping one per connected component."""
    return find_embedding_duplicates(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model and a unigram baseline, trained on six of seven folds."""
    held_out = _in_fold(2, 7).alias("held_out")
    model, scores = train_and_score(
        _read_table(spark, data_dir, "documents"), ~_in_fold(2, 7)
    )
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing navigation, ads and other boilerplate."""
    pages = _read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pii_surrogates(
    spark: SparkSession, data_dir: str, key: str = "rehearsal"
) -> DataFrame:
    """Replace PII in every document with surrogates. Pass a secret ``key`` if the output will be shared."""
    return replace_with_surrogates(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
