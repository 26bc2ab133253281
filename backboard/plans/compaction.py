"""Table maintenance: small-file compaction."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F

from backboard.session import materialize, run_concurrently
from backboard.sources.catalog import refresh_registered_tables
from backboard.sources.lake import Gold
from backboard.sources.layout import PARTITION_COLUMN
from backboard.sources.tables import Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

MOST_READ_TABLES = ("shot_chart_data", "player_stats", "game_stats")


@dataclass(frozen=True)
class CompactionResult:
    """A table's data file count before and after compaction."""

    files_before: int
    files_after: int


def compact_table(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact each partition with multiple files smaller than half of ``target_bytes``. Others are not read.

    An interruption loses no data: the old files are kept until a complete copy exists, and the
    next call completes an interrupted swap from that copy (see :meth:`Table.rewrite`).
    """
    if not table.exists():
        return CompactionResult(0, 0)
    table.recover()
    is_small_file = F.col("length") < target_bytes / 2
    merged_file_count = F.ceil(
        F.sum(F.when(is_small_file, F.col("length")).otherwise(0)) / target_bytes
    )
    partition_stats = materialize(
        table.data_files()
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.count("*").alias("files"),
            (F.count_if(~is_small_file) + merged_file_count).alias("wanted"),
        )
    )
    needs_compaction = F.col("wanted") < F.col("files")
    [(files_before, partition_ids, num_tasks)] = partition_stats.agg(
        F.zeroifnull(F.sum("files")),
        F.collect_list(F.when(needs_compaction, F.col(PARTITION_COLUMN))),
        F.sum(F.when(needs_compaction, F.col("wanted"))),
    ).collect()
    if not partition_ids:
        return CompactionResult(files_before, files_before)

    df = table.read_folders(partition_ids)
    # Safe to broadcast: one row per partition, and a table has at most MAX_PARTITIONS of them.
    target_file_counts = F.broadcast(
        partition_stats.filter(needs_compaction).select(
            PARTITION_COLUMN, F.col("wanted").alias("_wanted")
        )
    )
    repartitioned = (
        df.withColumn(PARTITION_COLUMN, table.layout.folder())
        .join(target_file_counts, PARTITION_COLUMN)
        .repartition(
            num_tasks, PARTITION_COLUMN, F.pmod(F.xxhash64(*df.columns), "_wanted")
        )
        .select(*df.columns)
    )
    table.rewrite(partition_ids, repartitioned)
    return CompactionResult(files_before, table.data_files().count())


def compact_gold_tables(
    gold: Gold, table_names: Sequence[str] = MOST_READ_TABLES
) -> dict[str, CompactionResult]:
    """Compact gold tables concurrently. Defaults to the three that the dashboard reads most."""

    def compact_and_refresh(name: str) -> CompactionResult:
        result = compact_table(gold.tables[name])
        refresh_registered_tables(gold, name, folders=())
        return result

    results = dict(
        zip(
            table_names,
            run_concurrently(
                gold.spark, [partial(compact_and_refresh, name) for name in table_names]
            ),
        )
    )
    log.info("Compacted gold: %s", results)
    return results
