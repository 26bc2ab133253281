"""Operational drills: test recovery and maintenance on your own data, in a scratch lake.

Each drill simulates a failure or degraded state, reruns the regular job, and
returns the final stored state.
"""

import uuid
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.operators import messages, quality
from backboard.operators.bronze import get_latest_run
from backboard.operators.gold import GOLD_TABLES
from backboard.operators.joins import matching, not_matching
from backboard.operators.ordering import with_row_number
from backboard.plans import compaction, flow, sender
from backboard.plans.gold import silver_to_gold
from backboard.plans.serving import Dashboard
from backboard.plans.silver import replace_runs
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.schemas import RUN_KEY
from backboard.session import (
    materialize,
    run_concurrently,
    get_shuffle_partitions,
    stage,
)
from backboard.sources import catalog
from backboard.sources.bronze import BronzeArchive, with_run_folder
from backboard.sources.database import Source, read_export
from backboard.sources.lake import Lake
from backboard.sources.layout import PARTITION_COLUMN
from backboard.sources.topic import FolderTopic
from backboard.streaming.landing import LandingState, land_bronze

SMALL_FILES_PER_FOLDER = 4

# SQL expressions for each page's position, player_id, event_id and points columns.
_PAGE_COLUMNS = {
    "game": ("game_rank", "NULL", "NULL", "total_points"),
    "player": ("scorer_rank", "player_id", "NULL", "points"),
    "chart": (
        "row_number() OVER (PARTITION BY player_id ORDER BY event_id)",
        "player_id",
        "event_id",
        "points_scored",
    ),
}


class _FailBeforeMarkersTopic(FolderTopic):
    """A topic that sends a run's shots, then fails before the end marker is sent."""

    def send(self, shots: DataFrame) -> None:
        super().send(shots)
        raise ConnectionError("drill: the topic went away before the end marker")


def publish_retry_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sender three times: a failure on one game, a retry of all pending games, and a no-op."""
    lake = inputs.create_lake_with_ledger(spark, data_dir)
    source = Source.from_exports(spark, data_dir)
    last_run_ids = [lake.ledger.last_run_id()]
    cursors = []

    def record_ledger_state() -> None:
        last_run_id, cursor = run_concurrently(
            spark, [lake.ledger.last_run_id, lake.ledger.cursor]
        )
        last_run_ids.append(last_run_id)
        cursors.append(cursor)

    with suppress(sender.SendError):
        sender.publish_pending_games(
            source,
            lake.ledger,
            _FailBeforeMarkersTopic(spark, lake.topic.path),
            AS_OF,
            1,
        )
    record_ledger_state()
    for _ in range(2):
        reopened_lake = Lake(spark, lake.root)
        sender.publish_pending_games(
            source, reopened_lake.ledger, reopened_lake.topic, AS_OF
        )
        record_ledger_state()

    call_no = sum(
        (F.col("run_id") > last_run_id).cast("int") for last_run_id in last_run_ids
    )
    message_counts = messages.count_run_messages(
        messages.decode_events(lake.topic.read())
    )
    new_runs = lake.ledger.read().filter(F.col("run_id") > last_run_ids[0])
    return new_runs.join(message_counts, RUN_KEY, "left").select(
        "run_id",
        call_no.alias("call_no"),
        "game_id",
        "status",
        F.zeroifnull("markers").alias("markers"),
        F.element_at(F.lit(cursors).cast("array<bigint>"), call_no).alias(
            "cursor_after"
        ),
    )


def land_bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze writer three times: on the first half of the topic, on the rest, and with no new messages."""
    lake = inputs.create_empty_lake(spark)
    topic_messages = read_export(spark, data_dir, "shot_messages")
    ranked_offsets = with_row_number(
        topic_messages.select("msg_offset"), [], ["msg_offset"], "place"
    )
    midpoint_rows = ranked_offsets.filter(
        F.col("place") == topic_messages.count() // 2
    ).collect()
    is_first_half = (
        F.col("msg_offset") <= midpoint_rows[0].msg_offset
        if midpoint_rows
        else F.lit(False)
    )

    def run_bronze_writer() -> LandingState:
        reopened_lake = Lake(spark, lake.root)
        return land_bronze(
            reopened_lake.topic,
            reopened_lake.bronze,
            reopened_lake.landing_state,
            AS_OF.date(),
        )

    def get_run_status(landing_state: LandingState, suffix: str) -> DataFrame:
        runs = landing_state.manifest().select(
            *RUN_KEY, (F.col("markers") > 0).alias(f"closed_{suffix}")
        )
        return quality.with_run_row_counts(
            runs, lake.bronze.landed(), f"lines_{suffix}"
        )

    topic_messages.filter(is_first_half).write.mode("append").parquet(lake.topic.path)
    status_after_stop = materialize(get_run_status(run_bronze_writer(), "after_stop"))
    topic_messages.filter(~is_first_half).write.mode("append").parquet(lake.topic.path)
    run_bronze_writer()
    final_status = get_run_status(run_bronze_writer(), "final")
    return status_after_stop.join(final_status, RUN_KEY, "right").fillna(
        {"closed_after_stop": False, "lines_after_stop": 0}
    )


def gold_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update silver, simulate a gold job interrupted after three tables, and restart it."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    replace_runs(inputs.read_bronze_archive(spark, data_dir), lake.silver, AS_OF)
    silver_to_gold(lake.silver, lake.gold, tables=list(GOLD_TABLES)[:3])
    reopened_lake = Lake(spark, lake.root)
    silver_to_gold(reopened_lake.silver, reopened_lake.gold)
    return quality.compute_gold_run_totals(reopened_lake.gold.read_all())


def compact_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three gold tables as many small files, then compact them."""
    gold = inputs.create_empty_lake(spark).gold
    silver = materialize(inputs.silver(spark, data_dir))

    def write_small_files(name: str) -> None:
        table = gold.tables[name]
        rows = GOLD_TABLES[name](silver).withColumn(
            PARTITION_COLUMN, table.layout.folder()
        )
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(SMALL_FILES_PER_FOLDER))
        rows.repartition(
            get_shuffle_partitions(spark), PARTITION_COLUMN, salt
        ).write.partitionBy(PARTITION_COLUMN).parquet(table.path)

    run_concurrently(
        spark,
        [partial(write_small_files, name) for name in compaction.MOST_READ_TABLES],
    )
    reports = (
        quality.compute_gold_run_totals({name: gold.read(name)})
        .drop("shots")
        .withColumns(
            {
                column: F.lit(count).cast("long")
                for column, count in vars(result).items()
            }
        )
        for name, result in compaction.compact_gold_tables(gold).items()
    )
    return reduce(DataFrame.union, reports)


def load_changed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load externally written bronze three times: with each older run's first file, all files, and no changes."""
    root = inputs.create_empty_lake(spark).root
    full_archive = inputs.read_bronze_archive(spark, data_dir)
    first_files = stage(
        with_run_folder(full_archive.listing())
        .groupBy(*RUN_KEY)
        .agg(F.min("object_path").alias("object_path"))
    )
    partial_archive = BronzeArchive(
        matching(
            full_archive.lines(),
            not_matching(first_files, get_latest_run(first_files)).select(
                "object_path"
            ),
        )
    )

    def run_incremental_load(call_no: int, bronze: BronzeArchive) -> DataFrame:
        lake = Lake(spark, root)
        runs = flow.load_changed_bronze(bronze, lake.silver, lake.gold, AS_OF)
        run_counts = quality.with_run_row_counts(
            runs, lake.silver.read(), "silver_rows"
        )
        run_stats = run_counts.join(lake.gold.read("game_stats"), RUN_KEY, "left")
        points = F.zeroifnull("total_points").alias("points")
        return materialize(
            run_stats.select(
                F.lit(call_no).alias("call_no"), *run_counts.columns, points
            )
        )

    return (
        run_incremental_load(1, partial_archive)
        .union(run_incremental_load(2, full_archive))
        .union(run_incremental_load(3, full_archive))
    )


def serve_stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the dashboard pages from registered gold tables, before and after loading new runs and compacting."""
    lake = inputs.create_lake_with_gold(spark, data_dir)
    namespace = f"drill_{uuid.uuid4().hex}"
    catalog.register_gold(lake.gold, namespace, f"{lake.root}/catalog")

    def snapshot_page(visit: int, page_name: str) -> DataFrame:
        page = Dashboard(spark, namespace).serve(page_name)
        position_expr, *value_exprs = _PAGE_COLUMNS[page_name]
        bigint_exprs = (
            f"bigint({value})" for value in (*value_exprs, page.choices.count())
        )
        rows = page.rows.selectExpr(
            str(visit), f"'{page_name}'", position_expr, *RUN_KEY, *bigint_exprs
        )
        column_names = [
            "visit",
            "page",
            "position",
            *RUN_KEY,
            "player_id",
            "event_id",
            "points",
            "run_choices",
        ]
        return materialize(rows.toDF(*column_names))

    def snapshot_all_pages(visit: int) -> list[DataFrame]:
        return run_concurrently(
            spark,
            [partial(snapshot_page, visit, page_name) for page_name in Dashboard.PAGES],
        )

    initial_snapshots = snapshot_all_pages(1)
    replace_runs(inputs.read_bronze_archive(spark, data_dir), lake.silver, AS_OF)
    silver_to_gold(lake.silver, lake.gold)
    compaction.compact_gold_tables(lake.gold)
    return reduce(DataFrame.union, initial_snapshots + snapshot_all_pages(2))
