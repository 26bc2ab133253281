"""Queries on the source, the ledger and the sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.operators import audits, ledger, messages, plays
from backboard.operators.joins import skew_safe_join
from backboard.plans import sender
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.sources import database
from backboard.sources.database import Source, read_export


def pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of games past the cursor in publish order, with shot counts and previous attempts."""
    source = Source.from_exports(spark, data_dir)
    runs = read_export(spark, data_dir, "load_runs")
    return ledger.get_backlog(
        source.games, source.shots, runs, inputs.cursor(spark, data_dir)
    )


def advance_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor derived from the ledger alongside the stored cursor."""
    return ledger.advance_cursor(
        read_export(spark, data_dir, "load_runs"), inputs.cursor(spark, data_dir)
    )


def load_attempt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's load attempts, failures, first success and last error."""
    return ledger.build_load_attempt_report(read_export(spark, data_dir, "load_runs"))


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source shots of all pending games, which would be published next."""
    source = Source.from_exports(spark, data_dir)
    return database.scan_source_shots(
        source, ledger.get_pending_games(source.games, inputs.cursor(spark, data_dir))
    )


def play_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's shots numbered in play order, which is also the publish order."""
    return plays.with_play_order(
        read_export(spark, data_dir, "shots").select("id", "game_id", "period", "time")
    )


def _read_successful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_export(spark, data_dir, "load_runs")
    return runs.filter(
        (F.col("status") == ledger.SUCCESS) & F.col("game_id").isNotNull()
    )


def run_end_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end marker of every successful run, with its game's current shot count."""
    return messages.build_run_end_markers(
        _read_successful_runs(spark, data_dir), read_export(spark, data_dir, "shots")
    )


def event_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the messages of every successful run from the current source data."""
    events = messages.run_events(
        _read_successful_runs(spark, data_dir), read_export(spark, data_dir, "shots")
    )
    return messages.encode_events(events, AS_OF).select(
        "run_id", "event_id", "game_id", "type", "msg_key", "msg_value"
    )


def publish_pending_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pending games and read the messages back, with a per-run sequence number ``seq``."""
    lake = inputs.create_lake_with_ledger(spark, data_dir)
    sender.publish_pending_games(
        Source.from_exports(spark, data_dir), lake.ledger, lake.topic, AS_OF
    )
    published = lake.topic.read()
    first_offsets = published.groupBy("msg_key").agg(
        F.min("msg_offset").alias("first_offset")
    )
    decoded = messages.decode_events(published, keep=["msg_key", "msg_value"])
    return skew_safe_join(decoded, first_offsets, ["msg_key"]).selectExpr(
        "run_id",
        "msg_offset - first_offset + 1 AS seq",
        "msg_key",
        "type",
        "game_id",
        "event_id",
        "shots_sent",
        "msg_value",
    )


def run_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all pending games with strict validation and return the full updated ledger."""
    lake = inputs.create_lake_with_ledger(spark, data_dir)
    sender.publish_pending_games(
        Source.from_exports(spark, data_dir),
        lake.ledger,
        lake.topic,
        AS_OF,
        strict=True,
    )
    return lake.ledger.read()


def recover_started_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover runs stuck in the started state. Return the full ledger with those runs flagged ``recovered``."""
    run_ledger = inputs.create_empty_lake(spark).ledger
    run_ledger.record(read_export(spark, data_dir, "load_runs"))
    recovered_runs = sender.recover_started_runs(
        run_ledger, inputs.topic(spark, data_dir), AS_OF
    )
    recovered_flags = recovered_runs.select("run_id", F.lit(True).alias("recovered"))
    return (
        run_ledger.read()
        .join(recovered_flags, "run_id", "left")
        .fillna(False, ["recovered"])
    )


def resend_stale_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish games whose current silver rows differ from the source. Return the manifest of the new runs."""
    lake = inputs.create_lake_with_ledger(spark, data_dir)
    source = Source.from_exports(spark, data_dir)
    reconciled = audits.source_silver_reconciliation(
        source.shots, inputs.read_current_shots(spark, data_dir)
    )
    sender.resend_games(
        reconciled.filter(F.col("verdict") != audits.IN_SYNC),
        source,
        lake.ledger,
        lake.topic,
        AS_OF,
    )
    return messages.build_run_manifest(
        messages.count_run_messages(messages.decode_events(lake.topic.read()))
    )
