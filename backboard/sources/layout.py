"""Partitioning and sort order for stored tables.

A run has just over a hundred shots, so partitioning by run would create billions of small files
at scale. Instead, each partition covers a range of ids and its files are sorted by the full key.
Reading a run prunes to one partition and skips pages using min/max statistics. A new run appends
a file, and replacing an existing run rewrites only its partition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_COLUMN = "id_range"

# Partition values wrap around at this limit, which bounds the size of any partition list.
MAX_PARTITIONS = 1 << 20

# Game ids per partition. With dense ids, this is a few hundred thousand rows or several megabytes.
GAMES_PER_SHOT_PARTITION = 2048
GAMES_PER_SUMMARY_PARTITION = 16_384

# Each key is only a few integers. Above this threshold, use a shuffle join instead of a broadcast.
MAX_BROADCAST_KEYS = 500_000


@dataclass(frozen=True)
class KeyScope:
    """A set of keys, the partitions they map to, and a range predicate for page skipping.

    If ``few`` is true, ``keys`` carries a broadcast hint.
    """

    keys: DataFrame
    few: bool
    folders: list[int]
    in_range: Column


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and sort order. Must not change once the table is created.

    ``key`` is an integer column or SQL expression, each partition covers ``span`` consecutive key
    values, and files are sorted by ``order``. ``per_shot`` marks an unaggregated table, in which
    a single run can be very large.
    """

    key: str
    order: tuple[str, ...]
    span: int = GAMES_PER_SUMMARY_PARTITION
    per_shot: bool = False

    def folder(self) -> Column:
        """Return the expression for a row's partition value."""
        return F.expr(self.folder_sql(self.key))

    def folder_sql(self, key: str) -> str:
        """Return SQL for the partition value of ``key``: a column, numeric literal or query parameter."""
        return (
            f"CAST(pmod(coalesce({key}, 0) div {self.span}, {MAX_PARTITIONS}) AS INT)"
        )

    def locate(self, keys: DataFrame | KeyScope) -> KeyScope:
        """Resolve ``keys`` to partitions. The result is reusable for any table with the same layout key and span."""
        if isinstance(keys, KeyScope):
            return keys
        key = F.expr(self.key)
        [(partitions, key_count, min_key, max_key)] = keys.agg(
            F.collect_set(self.folder()), F.count("*"), F.min(key), F.max(key)
        ).collect()
        can_broadcast = key_count <= MAX_BROADCAST_KEYS
        return KeyScope(
            F.broadcast(keys) if can_broadcast else keys,
            can_broadcast,
            partitions,
            key.isNull() | key.between(min_key, max_key),
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to balance the write tasks and limit the number of output files.

        Rebalancing coalesces small partitions and splits large ones by size. Shot-level data is range
        partitioned instead: sampling costs an extra pass, but a very large run gets non-overlapping files.
        """
        with_partition = df.withColumn(PARTITION_COLUMN, self.folder())
        if self.per_shot:
            return with_partition.repartitionByRange(
                PARTITION_COLUMN, *self.order, F.spark_partition_id()
            ).drop(PARTITION_COLUMN)
        return with_partition.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Add the partition column and sort each task's rows for writing."""
        return df.withColumn(PARTITION_COLUMN, self.folder()).sortWithinPartitions(
            PARTITION_COLUMN, *self.order
        )


def layout_by_run(*sort_columns: str, per_shot: bool = False) -> Layout:
    """Build the layout for a table that is read and replaced by game and run."""
    span = GAMES_PER_SHOT_PARTITION if per_shot else GAMES_PER_SUMMARY_PARTITION
    return Layout("game_id", ("game_id", "run_id", *sort_columns), span, per_shot)
