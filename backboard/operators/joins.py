"""Joins between a large DataFrame and a lookup table with one row, or a bounded number of rows, per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that tolerates key skew in ``rows``.

    Adaptive query execution broadcasts ``lookup`` if it is small enough. Otherwise it splits skewed
    partitions, but only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Null-safe join keys ensure both: they are partitioned differently from a
    ``groupBy`` on the same columns before or after the join.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, using a null-safe semi join on all columns of ``keys``."""
    return skew_safe_join(rows, keys, keys.columns, "left_semi")


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``; the anti join counterpart of :func:`matching`."""
    return skew_safe_join(rows, keys, keys.columns, "left_anti")
