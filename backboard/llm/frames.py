"""DataFrame helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 48 << 20
ROW_OVERHEAD_BYTES = 64


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle in place of the full text, or null for null input."""
    return F.unhex(F.sha2(text.cast("string"), 256))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, so that the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fits_broadcast(df: DataFrame, row_bytes: Column | int) -> bool:
    """Measure stored ``rows`` against ``MAX_BROADCAST_BYTES``."""
    [(total_bytes,)] = df.agg(F.sum(F.lit(row_bytes) + ROW_OVERHEAD_BYTES)).collect()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Broadcast a materialized ``df`` if it fits; otherwise hint a shuffle hash join to avoid sorting texts."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes) else df.hint("shuffle_hash")
