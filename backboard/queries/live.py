"""Queries that run a streaming job until all available input is processed, and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.operators.messages import ROUTE_MARKER, decode_events
from backboard.plans.flow import start_continuous_flow
from backboard.plans.sender import publish_pending_games
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.schemas import RUN_KEY
from backboard.session import new_scratch_path
from backboard.sources.database import Source, read_export
from backboard.streaming import layers, monitors

REPLAY_BATCHES = 3


def stream_silver_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the events in several micro-batches, upsert them into silver and return the table."""
    lake = inputs.create_empty_lake(spark)
    events = layers.replay_events(
        read_export(spark, data_dir, "shot_events"),
        f"{lake.root}/replay",
        REPLAY_BATCHES,
    )
    layers.stream_silver_shots(events, lake.silver, f"{lake.root}/checkpoint", AS_OF)
    return lake.silver.read()


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game statistics for every completed run, computed directly from the topic."""
    return layers.stream_gold_upsert(
        inputs.topic(spark, data_dir), new_scratch_path(spark, "live-gold"), AS_OF
    ).read()


def stream_run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the received and expected shot counts for each run."""
    return monitors.stream_run_manifest(
        inputs.topic(spark, data_dir), new_scratch_path(spark, "manifest")
    ).read()


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score for each game."""
    return monitors.stream_live_scoreboard(
        inputs.topic(spark, data_dir), new_scratch_path(spark, "scoreboard")
    ).read()


def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's traffic aggregated into hourly windows."""
    return monitors.stream_ingest_windows(
        inputs.topic(spark, data_dir), new_scratch_path(spark, "traffic")
    ).read()


def stream_late_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shots that arrived after their run's end marker."""
    return monitors.stream_late_shots(
        inputs.topic(spark, data_dir), new_scratch_path(spark, "late-shots")
    ).read()


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's activity sessions, flagging those that timed out before an end marker."""
    return monitors.stream_stalled_runs(
        inputs.topic(spark, data_dir), new_scratch_path(spark, "sessions")
    ).read()


def continuous_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pending games in two rounds while one stream loads them into gold. Return wall-clock times per run."""
    lake = inputs.create_lake_with_ledger(spark, data_dir)
    source = Source.from_exports(spark, data_dir)
    baseline_run_id = lake.ledger.last_run_id()
    pending_count = source.games.filter(F.col("id") > lake.ledger.cursor()).count()
    first_round_size = (pending_count + 1) // 2
    query = start_continuous_flow(lake, every="1 second")
    try:
        for round_size in filter(
            None, (first_round_size, pending_count - first_round_size)
        ):
            publish_pending_games(source, lake.ledger, lake.topic, max_games=round_size)
            query.processAllAvailable()
    finally:
        query.stop()

    emitted_at = F.col("emitted_at").cast("timestamp")
    messages_by_run = decode_events(lake.topic.read()).groupBy(*RUN_KEY)
    emit_times = messages_by_run.agg(
        F.min_by(emitted_at, "msg_offset").alias("first_emitted_at"),
        F.max(F.when(F.col("route") == ROUTE_MARKER, emitted_at)).alias(
            "marker_emitted_at"
        ),
    )
    new_runs = lake.ledger.read().filter(F.col("run_id") > baseline_run_id)
    run_metrics = new_runs.join(emit_times, RUN_KEY, "left").join(
        lake.gold.read("game_stats"), RUN_KEY, "left"
    )
    round_no = (
        F.when(F.col("run_id") <= baseline_run_id + first_round_size, 1)
        .otherwise(2)
        .alias("round_no")
    )
    timestamp_columns = (
        "first_emitted_at",
        "marker_emitted_at",
        "finished_at",
        "last_updated",
    )
    return run_metrics.select(
        "run_id", "game_id", round_no, "total_shots", "total_points", *timestamp_columns
    )
