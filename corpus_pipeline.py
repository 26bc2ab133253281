"""Corpus preprocessing: language filtering, near-deduplication, decontamination, PII masking and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, regardless of name. Nulls in columns other than ``text``
pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.llm import bpe, decontamination, language_id, pii, simhash
from backboard.llm.frames import sanitized_text
from backboard.llm.queries import RANK_FILE, read_table
from backboard.llm.vocabulary import Vocabulary
from backboard.session import stage

# Low enough to keep a text split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and drop texts that are null, have no letters, or match no known language.

    If there are no labels, only the first two filters apply. Duplicate rows are kept or dropped together.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Null and empty texts form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with ``benchmark``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. All rows are kept, and null texts stay null."""
    masked = pii.mask_personal_data(docs)
    return (
        masked.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text). Null texts yield no ids."""
    encoded = bpe.encode_and_decode(docs, Vocabulary.load(RANK_FILE))
    round_trip_ok = F.col("decoded") == sanitized_text().cast("binary")
    return encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "round_trip": round_trip_ok}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the shared directory as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
