"""Streaming updates for the silver and gold layers."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard import schemas
from backboard.clock import resolve_utc_now
from backboard.operators.gold import game_stats
from backboard.operators.joins import matching, not_matching
from backboard.operators.messages import (
    ROUTE_MARKER,
    get_closed_run_shots,
    decode_events,
    filter_run_messages,
)
from backboard.operators.silver import (
    drop_derived_columns,
    dedup_events,
    enrich,
    silver_shots,
    filter_valid_events,
)
from backboard.schemas import EVENT_KEY, RUN_KEY
from backboard.session import materialize
from backboard.sources.lake import Silver
from backboard.sources.layout import layout_by_run
from backboard.sources.tables import Table
from backboard.sources.topic import Topic, stream_parquet
from backboard.streaming.runner import maintain_aggregate_table, run_stream

MIN_FILES_PER_BATCH = 4


def replay_events(events: DataFrame, path: str, num_batches: int) -> DataFrame:
    """Write events to the new directory ``path`` and stream them back in roughly ``num_batches`` micro-batches."""
    spark = events.sparkSession
    events.write.option(
        "maxRecordsPerFile",
        math.ceil(events.count() / (num_batches * MIN_FILES_PER_BATCH)),
    ).parquet(path)
    files_per_batch = math.ceil(
        spark.read.format("binaryFile").load(path).count() / num_batches
    )
    return stream_parquet(
        spark, path, events.schema, {"maxFilesPerTrigger": files_per_batch}
    )


def stream_silver_shots(
    events: DataFrame,
    silver: Silver,
    checkpoint: str,
    as_of: datetime | None = None,
    every: str | None = None,
) -> None:
    """Upsert a stream of bronze events into silver.

    The silver table itself serves as the deduplication state. New events are appended. A duplicate,
    however late, is ranked against the existing row by the standard deduplication rule, and the
    partition is rewritten only if that row is superseded. Batch retries are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        inserts = incoming = materialize(dedup_events(batch_df))
        is_initial_load = not silver.table.exists()
        now = resolve_utc_now(as_of)
        with silver.changes.writing(incoming.select(*RUN_KEY).distinct()) as runs:
            if not is_initial_load:
                existing = materialize(
                    matching(
                        drop_derived_columns(silver.read_runs(runs)),
                        incoming.select(*EVENT_KEY),
                    )
                )
                _replace_superseded_rows(silver.table, existing, incoming, now)
                inserts = not_matching(incoming, existing.select(*EVENT_KEY))
            silver.table.append(enrich(inserts, now))

    run_stream(
        filter_valid_events(events), upsert_batch, checkpoint, [silver.table], every
    )


def _replace_superseded_rows(
    table: Table, existing: DataFrame, incoming: DataFrame, as_of: datetime
) -> None:
    """Replace ``existing`` rows that are superseded by an ``incoming`` row with the same event key."""
    candidates = matching(incoming, existing.select(*EVENT_KEY)).withColumn(
        "is_new", F.lit(True)
    )
    versions = existing.withColumn("is_new", F.lit(False)).unionByName(
        candidates, allowMissingColumns=True
    )
    # is_new is the final tiebreaker, so the existing row is kept when the two are identical.
    deduplicated = dedup_events(
        versions.select(*versions.drop("is_new").columns, "is_new")
    )
    updates = materialize(enrich(deduplicated.filter("is_new").drop("is_new"), as_of))
    if not updates.isEmpty():
        table.replace(updates.select(*EVENT_KEY), updates)


def stream_gold_upsert(
    topic: Topic, path: str, as_of: datetime | None = None, every: str | None = None
) -> Table:
    """Upsert game statistics directly from the topic.

    A run's row is written when its marker arrives and recomputed for late shots, so the job keeps shots
    as state. With a lake available, ``plans.flow.start_continuous_flow`` avoids this extra copy.
    """

    def extract_run_messages(batch_df: DataFrame) -> DataFrame:
        return filter_run_messages(decode_events(batch_df)).select(
            "msg_offset", "route", *schemas.EVENT.names
        )

    def compute_game_stats(run_messages: DataFrame) -> DataFrame:
        now = resolve_utc_now(as_of)
        events = (
            get_closed_run_shots(run_messages)
            .drop("msg_offset", "route")
            .withColumn("date", F.lit(now.date()))
        )
        return game_stats(silver_shots(events, now))

    is_marker = F.col("route") == ROUTE_MARKER
    return maintain_aggregate_table(
        topic.subscribe(),
        path,
        RUN_KEY,
        layout_by_run(),
        extract_run_messages,
        compute_game_stats,
        every,
        waits_for=is_marker,
    )
