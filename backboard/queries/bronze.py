"""Queries over topic messages and bronze files."""

from pyspark.sql import DataFrame, SparkSession

from backboard.operators import bronze, messages, quality
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.session import materialize
from backboard.sources.database import read_export
from backboard.streaming import landing


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message and classify it as a shot, a marker, ignored or bad."""
    return messages.decode_events(read_export(spark, data_dir, "shot_messages"))


def run_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interleaved messages that would stop a consumer expecting one run at a time."""
    return messages.find_interleaved_messages(event_decode(spark, data_dir))


def closed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic in one batch and return the typed shots of closed runs."""
    return messages.get_closed_run_shots(
        materialize(event_decode(spark, data_dir))
    ).drop("route", "shots_sent")


def land_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into bronze. Returns every stored line with its game, run and date partition values."""
    lake = inputs.create_empty_lake(spark)
    landing.land_bronze(
        inputs.topic(spark, data_dir), lake.bronze, lake.landing_state, AS_OF.date()
    )
    return lake.bronze.landed()


def settle_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and resolve open runs from the ledger. Returns their landed, quarantined and pending counts."""
    lake = inputs.create_empty_lake(spark)
    ledger = read_export(spark, data_dir, "load_runs")
    topic = inputs.topic(spark, data_dir)
    runs = landing.settle_open_runs(
        topic, lake.bronze, lake.landing_state, ledger, AS_OF.date()
    )
    state = landing.LandingState(lake.bronze, lake.landing_state)
    runs = quality.with_run_row_counts(runs, lake.bronze.landed(), "lines_in_bronze")
    runs = quality.with_run_row_counts(
        runs, messages.decode_events(state.quarantined()), "quarantined"
    )
    return quality.with_run_row_counts(runs, state.waiting(), "still_waiting")


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the events in all bronze files with the fixed schema; malformed lines yield nulls."""
    return bronze.scan_bronze_lines(inputs.create_bronze_files(spark, data_dir).lines())


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze run, based on folder names."""
    return bronze.get_latest_run(inputs.read_bronze_archive(spark, data_dir).runs())


def bronze_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct runs in the typed shot events."""
    return bronze.bronze_runs(read_export(spark, data_dir, "shot_events"))


def bronze_run_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze runs, flagging the latest and counting lines that belong to a different run."""
    return bronze.bronze_run_listing(
        inputs.read_bronze_archive(spark, data_dir).lines()
    )


def bronze_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types in bronze to detect schema drift."""
    return bronze.bronze_field_profile(
        inputs.read_bronze_archive(spark, data_dir).lines()
    )
