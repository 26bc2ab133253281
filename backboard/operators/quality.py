"""Data quality reports for rows removed or flagged during cleaning, and post-write verification."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.functions.scoring import percent
from backboard.operators.joins import skew_safe_join
from backboard.operators.ordering import with_row_number
from backboard.operators.silver import is_complete, is_shot
from backboard.schemas import RUN_KEY
from backboard.session import materialize

# SQL expressions for the (shots, points) represented by one row of each gold table.
_GOLD_MEASURES = {
    "player_stats": ("total_shots", "total_points"),
    "game_stats": ("total_shots", "total_points"),
    "shot_chart_data": ("1", "points_scored"),
    "temporal_trends": ("shots_count", "total_points"),
    "shot_zone_analysis": ("attempts", "points"),
    "player_performance_summary": ("career_shots", "career_points"),
}


def cleaning_report(events: DataFrame) -> DataFrame:
    """Count the shots per run that cleaning retains or drops as incomplete or duplicate."""
    counts = events.groupBy(*RUN_KEY).agg(
        F.count_if(is_shot()).alias("bronze_count"),
        F.count_if(is_shot() & ~is_complete()).alias("incomplete_count"),
        F.count_distinct(F.when(is_shot() & is_complete(), F.col("event_id"))).alias(
            "silver_count"
        ),
    )
    removed_count = F.col("bronze_count") - F.col("silver_count")
    return counts.select(
        *RUN_KEY,
        "bronze_count",
        "incomplete_count",
        (removed_count - F.col("incomplete_count")).alias("duplicate_count"),
        "silver_count",
        removed_count.alias("records_removed"),
        percent(removed_count, "bronze_count").alias("removed_percentage"),
    )


def build_quality_report(silver: DataFrame) -> DataFrame:
    """Count the silver rows per run that failed each quality check. Null shot types are counted separately."""
    return silver.groupBy(*RUN_KEY).agg(
        F.count("*").alias("silver_count"),
        F.count_if(~F.col("is_valid_coordinates")).alias("invalid_coordinates"),
        F.count_if(~F.col("is_valid_shot_type")).alias("invalid_shot_types"),
        F.count_if(F.col("is_valid_shot_type").isNull()).alias("null_shot_types"),
    )


def count_shots_by_type(silver: DataFrame) -> DataFrame:
    """Count shots by type and result, without normalizing the spelling of the type."""
    return silver.groupBy("shot_type", "shot_made").agg(
        F.count("*").alias("shot_count")
    )


def compute_shot_type_distribution(silver: DataFrame) -> DataFrame:
    """Return :func:`count_shots_by_type` with a ``sort_position``. Types are free text, so cardinality may be high."""
    return with_row_number(
        materialize(count_shots_by_type(silver)),
        [],
        ["shot_type", "shot_made"],
        "sort_position",
    )


def with_run_row_counts(runs: DataFrame, df: DataFrame, count_column: str) -> DataFrame:
    """Add ``count_column`` to ``runs`` with each run's row count in ``df``, which may be 0."""
    counts = df.groupBy(*RUN_KEY).agg(F.count("*").alias(count_column))
    return skew_safe_join(runs, counts, RUN_KEY, "left").fillna(0, [count_column])


def verify_write(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each run's ``expected_rows`` with the rows read back, adding ``stored_rows`` and ``verified``."""
    return with_run_row_counts(expected, stored, "stored_rows").withColumn(
        "verified", F.expr("stored_rows = expected_rows")
    )


def compute_gold_run_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, shot and point totals per run and gold table. A run's shots and points must match across tables."""

    def select_measures(table_name: str) -> DataFrame:
        shots, points = (
            F.expr(measure).cast("long") for measure in _GOLD_MEASURES[table_name]
        )
        return (
            tables[table_name]
            .select(F.lit(table_name), *RUN_KEY, shots, points)
            .toDF("table_name", *RUN_KEY, "shots", "points")
        )

    return (
        reduce(DataFrame.union, map(select_measures, tables))
        .groupBy("table_name", *RUN_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum("shots").alias("shots"),
            F.sum("points").alias("points"),
        )
    )


def count_gold_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, run count and latest run id for each table, including empty tables."""

    def summarize_table(table_name: str) -> DataFrame:
        return tables[table_name].agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct(*RUN_KEY)).alias("run_count"),
            F.max("run_id").alias("latest_run_id"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables))
