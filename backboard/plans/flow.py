"""Pipeline jobs that span multiple lake layers."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from backboard import files
from backboard.clock import resolve_utc_now
from backboard.operators.bronze import get_latest_run
from backboard.operators.joins import not_matching
from backboard.operators.messages import decode_events, count_run_messages
from backboard.plans.compaction import compact_gold_tables
from backboard.plans.gold import silver_to_gold
from backboard.plans.sender import SendReport, publish_pending_games
from backboard.plans.silver import (
    SilverReport,
    bronze_to_silver,
    load_changed_files,
    load_landed_runs,
)
from backboard.schemas import RUN_KEY
from backboard.session import run_concurrently, stage
from backboard.sources.bronze import Bronze
from backboard.sources.database import Source
from backboard.sources.lake import Gold, Lake, Silver
from backboard.sources.topic import Topic
from backboard.streaming.landing import LandingState, land_bronze
from backboard.streaming.runner import should_compact, start_stream

log = logging.getLogger(__name__)


class NoRunError(LookupError):
    """Raised when bronze has no run partition."""


@dataclass(frozen=True)
class FlowReport:
    """Results of each pipeline stage. ``silver`` is None if it had no pending runs."""

    sent: SendReport
    silver: SilverReport | None
    gold_rows: dict[str, int]


def source_to_gold(
    source: Source,
    lake: Lake,
    now: datetime | None = None,
    max_games: int | None = None,
    topic: Topic | None = None,
) -> FlowReport:
    """Publish pending games to the topic and load them through bronze and silver into gold.

    Each stage starts only after the previous one succeeds and reads that stage's persisted output,
    so a rerun after an interruption also completes runs that were published but did not reach gold.
    ``topic`` defaults to the lake's file-based topic.
    """
    topic = topic or lake.topic
    send_report = publish_pending_games(source, lake.ledger, topic, now, max_games)
    land_bronze(
        topic, lake.bronze, lake.landing_state, now and resolve_utc_now(now).date()
    )
    return FlowReport(send_report, *_load_silver_and_gold(lake, now))


def _load_silver_and_gold(
    lake: Lake, now: datetime | None
) -> tuple[SilverReport | None, dict[str, int]]:
    silver_report = (
        load_landed_runs(lake.bronze, lake.silver, now)
        if lake.bronze.is_logged()
        else None
    )
    return silver_report, (
        silver_to_gold(lake.silver, lake.gold) if lake.silver.table.exists() else {}
    )


def start_continuous_flow(
    lake: Lake, every: str, now: datetime | None = None, topic: Topic | None = None
) -> StreamingQuery:
    """Stream the topic into bronze, silver and gold at trigger interval ``every`` until the query is stopped.

    A micro-batch is committed only once its runs are in gold. Each batch uses the current time for
    its landing date and processing timestamp, unless ``now`` overrides it.
    """
    landing = LandingState(
        lake.bronze, lake.landing_state, now and resolve_utc_now(now).date()
    )
    landing.prepare()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        landing.handle_batch(batch, batch_id)
        _load_silver_and_gold(lake, now)
        if should_compact(batch_id):
            compact_gold_tables(lake.gold, list(lake.gold.tables))

    stream = (topic or lake.topic).subscribe()
    return start_stream(
        stream,
        handle_batch,
        landing.checkpoint,
        [*landing.tables, lake.silver.table],
        every,
    )


def take_over(
    source: Source,
    lake: Lake,
    ledger_rows: DataFrame,
    cursor: int,
    silver_rows: DataFrame | None = None,
    now: datetime | None = None,
    topic: Topic | None = None,
) -> FlowReport:
    """Migrate the ledger, cursor, silver, bronze and topic backlog from other tools, then run the pipeline.

    Bronze stays in place at the location configured in ``lake``. New run ids are higher than any
    in the migrated data. Each step is safe to retry after an interruption. Once the migration
    completes it is skipped, so later calls are equivalent to :func:`source_to_gold`.
    """
    spark, topic, marker_path = (
        lake.spark,
        topic or lake.topic,
        f"{lake.root}/_taken_over",
    )
    if not files.exists(spark, marker_path):
        steps = [
            lambda: lake.ledger.record(ledger_rows),
            lambda: lake.ledger.move_cursor(cursor),
            lake.bronze.adopt,
        ]
        *_, backlog = run_concurrently(
            spark,
            [*steps, lambda: stage(count_run_messages(decode_events(topic.read())))],
        )
        lake.silver.table.recover()
        existing_runs = [lake.silver.read(), backlog, lake.bronze.index.read()]
        if silver_rows is not None:
            retained_rows = not_matching(silver_rows, _get_runs_to_clean(lake, backlog))
            existing_runs.append(
                lake.silver.replace_runs(
                    silver_rows.select(*RUN_KEY).distinct(), retained_rows
                )
            )
        for runs in existing_runs:
            lake.ledger.avoid_run_ids(runs)
        files.touch(spark, marker_path)
    return source_to_gold(source, lake, now, topic=topic)


def _get_runs_to_clean(lake: Lake, backlog: DataFrame) -> DataFrame:
    """Return the runs about to be loaded into silver: those in bronze, plus completed runs in the ``backlog``.

    Importing their old silver rows first would only force a rewrite of every partition containing them.
    """
    runs = lake.bronze.adopted_runs()
    # If landing state exists, an earlier writer may already have consumed part of the backlog.
    if not files.exists(lake.spark, lake.landing_state):
        runs = runs.union(
            backlog.filter("markers > 0 AND shots_written > 0").select(*RUN_KEY)
        )
    return lake.silver.table.layout.locate(stage(runs)).keys


def load_changed_bronze(
    bronze: Bronze, silver: Silver, gold: Gold, as_of: datetime | None = None
) -> DataFrame:
    """Load runs with new files in externally written bronze into silver and gold. Returns each run and its load reason."""
    runs, _ = load_changed_files(bronze, silver, as_of)
    if silver.table.exists():
        silver_to_gold(silver, gold)
    return runs


def latest_run_refresh(
    bronze: Bronze, silver: Silver, gold: Gold, as_of: datetime | None = None
) -> tuple[int, int]:
    """Load only the latest bronze run into silver and gold. Returns its ``(game_id, run_id)``."""
    latest_run_df = stage(get_latest_run(bronze.runs()))
    run = latest_run_df.first()
    if run is None:
        raise NoRunError("Bronze has no folder named game_id=<digits>/run_id=<digits>.")
    log.info("Refreshing game %d, run %d.", run.game_id, run.run_id)
    bronze_to_silver(bronze, silver, as_of, latest_run_df)
    silver_to_gold(silver, gold)
    return run.game_id, run.run_id
