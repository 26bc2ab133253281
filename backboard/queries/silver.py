"""Queries that clean events, report on data quality, and maintain the silver table."""

from pyspark.sql import DataFrame, SparkSession

from backboard.operators import quality
from backboard.plans import silver as jobs
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.schemas import EVENT_KEY, LONG, schema
from backboard.session import new_scratch_path
from backboard.sources.database import read_export


def silver_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, enriched row per shot and run, with quality flags."""
    return inputs.silver(spark, data_dir)


def current_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's shots from its latest successful run only."""
    return inputs.read_current_shots(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run counts of shots retained by cleaning and shots dropped as incomplete or duplicate."""
    return quality.cleaning_report(read_export(spark, data_dir, "shot_events"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-run counts of cleaned shots that failed a quality check."""
    return quality.build_quality_report(inputs.silver(spark, data_dir))


def shot_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cleaned shots by type and result, including nonstandard spellings."""
    return quality.compute_shot_type_distribution(inputs.silver(spark, data_dir))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the events excluded from silver and read them back with their rejection reason."""
    events = read_export(spark, data_dir, "shot_events")
    return jobs.quarantine_rejected_events(
        events, new_scratch_path(spark, "quarantine")
    ).read()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bronze files into an empty silver table and return the table."""
    silver = inputs.create_empty_lake(spark).silver
    jobs.bronze_to_silver(inputs.create_bronze_files(spark, data_dir), silver, AS_OF)
    return silver.read()


def replace_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver rows of every run present in bronze and return the table."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    jobs.replace_runs(inputs.read_bronze_archive(spark, data_dir), silver, AS_OF)
    return silver.read()


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newer runs with ``shot_clock`` into a silver table that lacks the column; it is null for older rows."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    jobs.replace_runs(
        inputs.read_bronze_archive(spark, data_dir),
        silver,
        AS_OF,
        added_fields=schema(shot_clock=LONG).fields,
    )
    return silver.read().select(
        *EVENT_KEY, "player_id", "points_scored", "date", "shot_clock"
    )


def backfill_missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bronze runs missing from silver and return the verified outcome for each."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    return jobs.backfill_missing_runs(
        inputs.read_bronze_archive(spark, data_dir), silver, AS_OF
    )


def purge_superseded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete superseded runs from silver and return every run's row counts before and after."""
    silver = inputs.create_lake_with_silver(spark, data_dir).silver
    return jobs.purge_superseded_runs(silver, read_export(spark, data_dir, "load_runs"))
