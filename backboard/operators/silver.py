"""Silver transformations: validate, deduplicate and enrich landed events into one row per shot and run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backboard import schemas
from backboard.functions import scoring
from backboard.operators.joins import matching
from backboard.operators.ledger import SUCCESS
from backboard.operators.messages import SHOT
from backboard.operators.ordering import top_n_per_group
from backboard.schemas import RUN_KEY

# Shots with a null in any of these fields are rejected.
REQUIRED_FIELDS = ("result", "x", "y", "event_id", "game_id")

# Columns that identify duplicate events. The most selective comes first to make sorting cheaper.
_DEDUP_KEY = ["event_id", *RUN_KEY]


def is_shot() -> Column:
    """Return whether an event's type is exactly ``SHOT``."""
    return F.col("type").eqNullSafe(SHOT)


def is_complete() -> Column:
    """Return whether all required fields are non-null. NaN is not treated as null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def filter_shot_events(events: DataFrame) -> DataFrame:
    """Keep only shot events, dropping markers and events with an unknown or null type."""
    return events.filter(is_shot())


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Drop events that lack a required field."""
    return events.filter(is_complete())


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return shot events that have all required fields, including duplicates."""
    return drop_incomplete(filter_shot_events(events))


def _dedup_order(events: DataFrame) -> list[Column]:
    tiebreakers = [
        name for name in events.columns if name not in (*_DEDUP_KEY, "emitted_at")
    ]
    return [F.asc_nulls_last(name) for name in ("emitted_at", *tiebreakers)]


def dedup_events(events: DataFrame) -> DataFrame:
    """Deduplicate events per run, keeping the earliest emitted and breaking ties on the remaining columns."""
    return top_n_per_group(events, _DEDUP_KEY, _dedup_order(events), 1)


def audit_columns(as_of: datetime | Column) -> dict[str, Column]:
    """Return the processing timestamp and ``quarter``, the reporting alias of ``period``."""
    return {"processing_timestamp": F.lit(as_of), "quarter": F.col("period")}


def enrich(shots: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Add the derived silver columns. Rows that fail a quality check are kept; extra columns come last."""
    x = F.col("x")
    y = F.col("y")
    shot_type = F.col("shot_type")
    distance = scoring.shot_distance(x, y)
    derived_columns = {
        "shot_distance": distance,
        "shot_angle_degrees": scoring.shot_angle_degrees(x, y),
        "shot_zone": scoring.shot_zone(distance),
        "is_valid_coordinates": scoring.has_valid_coordinates(x, y),
        "is_valid_shot_type": scoring.is_valid_shot_type(shot_type),
        **scoring.shot_scoring(F.col("result"), shot_type),
        **audit_columns(as_of),
    }
    extra_columns = [name for name in shots.columns if name not in schemas.SILVER.names]
    return shots.withColumns(derived_columns).select(
        *schemas.SILVER.names, *extra_columns
    )


def drop_derived_columns(shots: DataFrame) -> DataFrame:
    """Drop the columns added by :func:`enrich` so silver rows can be deduplicated against incoming events."""
    return shots.drop(
        *(
            name
            for name in schemas.SILVER.names
            if name not in schemas.LANDED_EVENTS.names
        )
    )


def silver_shots(events: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Validate, deduplicate and enrich the events of any number of runs with a single shuffle."""
    return enrich(dedup_events(filter_valid_events(events)), as_of)


def get_rejected_events(events: DataFrame) -> DataFrame:
    """Return the events that :func:`silver_shots` drops, each with the first applicable ``reason``."""
    reason = F.when(~is_shot(), "not_a_shot")
    for name in REQUIRED_FIELDS:
        reason = reason.when(F.col(name).isNull(), f"missing_{name}")
    invalid_events = events.filter(~(is_shot() & is_complete())).withColumn(
        "reason", reason
    )
    return invalid_events.unionByName(
        _get_dropped_duplicates(filter_valid_events(events)).withColumn(
            "reason", F.lit("duplicate")
        )
    )


def _get_dropped_duplicates(events: DataFrame) -> DataFrame:
    """Return the duplicate rows that :func:`dedup_events` drops.

    Duplicates are ranked within each input partition first, and only the top row from each is
    ranked globally. This spreads a heavily duplicated event across many tasks to avoid skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*_DEDUP_KEY, "_heat").orderBy(*_dedup_order(events))
    )
    return (
        events.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(row_number > 1, F.col("_heat")))
        .withColumn("_lost", F.col("_heat").isNotNull() | (row_number > 1))
        .filter("_lost")
        .select(*events.columns)
    )


def get_current_runs(shots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each game's latest run that has rows in ``shots`` and is marked successful in the ledger."""
    # With the ledger on the left, the planner knows that the result is no larger than the ledger.
    successful_runs = ledger.filter(F.col("status") == SUCCESS).join(
        shots.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"
    )
    return successful_runs.groupBy("game_id").agg(F.max("run_id").alias("run_id"))


def filter_current_shots(shots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep only rows from current runs, so cross-game aggregates exclude superseded and failed runs."""
    return matching(shots, get_current_runs(shots, ledger))


def build_current_silver(
    events: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Build :func:`silver_shots` for current runs, applying :func:`filter_current_shots` before deduplication."""
    return silver_shots(
        filter_current_shots(filter_valid_events(events), ledger), as_of
    )
