"""Cross-layer audits: source-to-silver reconciliation, run-to-run diffs and delivery checks against the ledger."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backboard.functions import court, paths, scoring
from backboard.operators.joins import skew_safe_join
from backboard.operators.ledger import SUCCESS
from backboard.operators.messages import ROUTE_MARKER, ROUTE_SHOT, filter_run_messages
from backboard.operators.ordering import last_before, with_running_aggregates
from backboard.schemas import EVENT_KEY, RUN_KEY
from backboard.session import materialize

# Fields that must match for two versions of a shot to be considered equal.
COMPARED_FIELDS = ("player_id", "result", "x", "y", "shot_type", "period")

IN_SYNC = "in_step"

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d:\d\d\z"


def source_silver_reconciliation(
    shots: DataFrame, current_shots: DataFrame
) -> DataFrame:
    """Reconcile complete source shots with current silver to find the games that need to be resent."""
    compared_fields = F.struct(*COMPARED_FIELDS)
    complete_shots = shots.filter(
        "game_id IS NOT NULL AND result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"
    )
    joined = complete_shots.select(
        "game_id", F.col("id").alias("event_id"), compared_fields.alias("source")
    ).join(
        current_shots.select("game_id", "event_id", compared_fields.alias("silver")),
        ["event_id", "game_id"],
        "full",
    )
    source, silver = F.col("source"), F.col("silver")
    all_equal = F.every(source.eqNullSafe(silver))
    sync_status = (
        F.when(F.count(silver) == 0, "not_loaded")
        .when(all_equal, IN_SYNC)
        .otherwise("differs")
    )
    return joined.groupBy("game_id").agg(
        F.count_if(source == silver).alias("matching"),
        F.count_if(source != silver).alias("changed"),
        F.count_if(silver.isNull()).alias("only_in_source"),
        F.count_if(source.isNull()).alias("only_in_silver"),
        sync_status.alias("verdict"),
    )


def run_delivery_audit(
    ledger: DataFrame, decoded: DataFrame, lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare each run's ledger status with its record counts in the topic, bronze files and typed bronze events."""
    stage_records = [
        filter_run_messages(decoded).select(*RUN_KEY, F.col("route").alias("place")),
        lines.select(*paths.extract_partition_ids(F.col("object_path")), F.lit("file")),
        events.select(*RUN_KEY, F.lit("typed")),
    ]
    stages = {
        "topic_shots": ROUTE_SHOT,
        "topic_markers": ROUTE_MARKER,
        "file_lines": "file",
        "typed_events": "typed",
    }
    counts = (
        reduce(DataFrame.union, stage_records)
        .groupBy(*RUN_KEY)
        .agg(
            *(
                F.count_if(F.col("place") == stage).alias(name)
                for name, stage in stages.items()
            )
        )
    )
    audit = (
        ledger.select(*RUN_KEY, "status")
        .dropna(subset=RUN_KEY)
        .join(counts.dropna(subset=RUN_KEY), RUN_KEY, "full")
        .fillna(0, list(stages))
    )
    status = F.col("status")
    has_data = F.greatest(*stages) > 0
    return audit.withColumn(
        "finding",
        F.when(status.isNull(), "not_in_ledger")
        .when(status == SUCCESS, F.when(has_data, "delivered").otherwise("no_data"))
        .otherwise(F.when(has_data, "leftovers").otherwise("nothing_sent")),
    )


def replay_diff(silver: DataFrame) -> DataFrame:
    """Build a change feed of the shots added, removed or changed between consecutive runs of a game."""
    shots = materialize(
        silver.filter(F.col("run_id").isNotNull()).select(
            *EVENT_KEY, F.struct(*COMPARED_FIELDS, "points_scored").alias("shot")
        )
    )
    runs = materialize(shots.select(*RUN_KEY).distinct())
    replays = materialize(
        with_running_aggregates(
            runs, ["game_id"], ["run_id"], previous_run_id=last_before(F.col("run_id"))
        ).dropna()
    )
    newer_shots = skew_safe_join(
        shots.withColumnRenamed("shot", "newer"), replays, RUN_KEY
    )
    older_shots = skew_safe_join(
        shots.withColumnsRenamed({"shot": "older", "run_id": "previous_run_id"}),
        replays,
        ["game_id", "previous_run_id"],
    )
    joined = newer_shots.join(
        older_shots, ["event_id", *RUN_KEY, "previous_run_id"], "full"
    )

    newer, older = F.col("newer"), F.col("older")
    changed_fields = F.concat_ws(
        ",",
        *(
            F.when(~newer[name].eqNullSafe(older[name]), name)
            for name in COMPARED_FIELDS
        ),
    )
    change_kind = (
        F.when(older.isNull(), "added")
        .when(newer.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )

    def get_points(shot: Column) -> Column:
        return F.when(shot.isNull(), 0).otherwise(shot["points_scored"]).cast("long")

    return joined.filter(change_kind.isNotNull()).select(
        *EVENT_KEY,
        "previous_run_id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", changed_fields).alias("changed_fields"),
        (get_points(newer) - get_points(older)).alias("points_change"),
    )


def shot_label_disagreement(silver: DataFrame) -> DataFrame:
    """Measure how often the recorded shot type agrees with the distance zone and with the three-point line."""
    x = F.col("x")
    y = F.col("y")
    shot_type = F.col("shot_type")
    label_totals = (
        silver.filter(F.col("is_valid_shot_type") & court.in_bounds(x, y))
        .groupBy(shot_type, "shot_zone", court.beyond_arc(x, y).alias("beyond_arc"))
        .agg(F.count("*").alias("shots"), F.sum("points_scored").alias("points"))
    )
    scored_as_three = shot_type == scoring.THREE_POINTER
    return label_totals.withColumns(
        {
            "share_of_type": F.col("shots")
            / F.sum("shots").over(Window.partitionBy(shot_type)),
            "zone_agrees": scored_as_three
            == (F.col("shot_zone") == scoring.THREE_POINT),
            "arc_agrees": scored_as_three == F.col("beyond_arc"),
        }
    )


def find_duplicate_shots(shots: DataFrame) -> DataFrame:
    """Return source shots that match a lower-id shot on all other columns, with the lowest id as ``original_id``.

    Cleaning deduplicates by id, so these shots are double-counted in every metric. Shots without
    coordinates or a clock time are excluded because they cannot be reliably identified as duplicates.
    """
    match_columns = [name for name in shots.columns if name != "id"]
    candidates = shots.filter(
        "game_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND time IS NOT NULL"
    )
    duplicate_groups = (
        candidates.groupBy(*match_columns)
        .agg(F.min("id").alias("original_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    duplicates = skew_safe_join(candidates, duplicate_groups, match_columns).filter(
        "id != original_id"
    )
    return duplicates.select(
        "id", "original_id", "entries", "game_id", "player_id", "period", "time"
    )


def delivery_lag(decoded: DataFrame, slow_threshold_seconds: int = 60) -> DataFrame:
    """Compute each run's message latency from ``emitted_at`` to ``received_at`` and count its slow messages.

    Messages whose ``emitted_at`` is not a full ISO 8601 timestamp with a UTC offset count as ``untimed``.
    """
    raw_emitted_at = F.col("emitted_at")
    emitted_at = F.when(
        raw_emitted_at.rlike(_ISO_TIMESTAMP_PATTERN),
        raw_emitted_at.try_cast("timestamp"),
    )
    lag = F.col("lag")
    return (
        filter_run_messages(decoded)
        .withColumn(
            "lag", (F.unix_micros("received_at") - F.unix_micros(emitted_at)) / 1e6
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(lag.isNull()).alias("untimed"),
            F.count_if(lag > slow_threshold_seconds).alias("slow"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )
