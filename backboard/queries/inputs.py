"""Input readers and lake setup helpers shared by the queries."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from backboard.operators.ledger import stored_cursor
from backboard.operators.silver import build_current_silver, silver_shots
from backboard.plans.gold import silver_to_gold
from backboard.plans.silver import write_events_to_silver
from backboard.session import run_concurrently, new_scratch_path
from backboard.sources.bronze import BronzeArchive
from backboard.sources.database import export_path, read_export
from backboard.sources.lake import Lake
from backboard.sources.topic import FolderTopic

# Fixed processing timestamp, so that query results are reproducible.
AS_OF = datetime(2024, 2, 1, tzinfo=timezone.utc)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned shots of all runs."""
    return silver_shots(read_export(spark, data_dir, "shot_events"), AS_OF)


def read_current_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned shots of each game's latest successful run."""
    return build_current_silver(
        read_export(spark, data_dir, "shot_events"),
        read_export(spark, data_dir, "load_runs"),
        AS_OF,
    )


def cursor(spark: SparkSession, data_dir: str) -> int:
    """Return the id of the last published game."""
    return stored_cursor(read_export(spark, data_dir, "load_state"))


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return a topic for reading the exported messages."""
    return FolderTopic(spark, export_path(data_dir, "shot_messages"))


def read_bronze_archive(spark: SparkSession, data_dir: str) -> BronzeArchive:
    """Read the exported bronze lines as an archive."""
    return BronzeArchive(read_export(spark, data_dir, "bronze_lines"))


def create_bronze_files(spark: SparkSession, data_dir: str) -> BronzeArchive:
    """Write the exported bronze lines as JSON Lines files and return an archive over them."""
    return read_bronze_archive(spark, data_dir).as_json_lines(
        new_scratch_path(spark, "bronze")
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a new scratch folder."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_lake_with_ledger(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake seeded with the exported ledger and cursor."""
    lake = create_empty_lake(spark)
    run_concurrently(
        spark,
        [
            lambda: lake.ledger.record(read_export(spark, data_dir, "load_runs")),
            lambda: lake.ledger.move_cursor(cursor(spark, data_dir)),
        ],
    )
    return lake


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with silver populated from the exported events."""
    lake = create_empty_lake(spark)
    write_events_to_silver(
        read_export(spark, data_dir, "shot_events"), lake.silver, AS_OF
    )
    return lake


def create_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with silver and gold populated from the exported events."""
    lake = create_lake_with_silver(spark, data_dir)
    silver_to_gold(lake.silver, lake.gold)
    return lake
