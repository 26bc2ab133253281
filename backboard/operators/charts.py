"""Shot chart page queries, evaluated in batch for a table of requests.

Each request specifies a player in a game run, an optional filter for made or missed shots, and the
peak height of the trajectories.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backboard.functions.labels import is_made_outcome
from backboard.functions.scoring import percent
from backboard.operators.joins import skew_safe_join, matching
from backboard.operators.ordering import top_n_per_group
from backboard.operators.trajectories import PEAK_HEIGHT, shot_paths
from backboard.schemas import RUN_KEY

SELECTION_KEY = [*RUN_KEY, "player_id"]

# Page limits: shots per chart, rows in the preview, and the allowed peak heights in feet.
MAX_SHOTS_PER_CHART = 5000
PREVIEW_ROWS = 50
PEAK_HEIGHT_RANGE = (10, 20)

_SHOT_COLUMNS = [
    "event_id",
    "x",
    "y",
    "shot_outcome",
    "shot_type",
    "shot_distance",
    "points_scored",
]


def player_shots(
    chart: DataFrame, requests: DataFrame, limit: int = MAX_SHOTS_PER_CHART
) -> DataFrame:
    """Return the first ``limit`` shots for each distinct player and run in ``requests``."""
    requested = matching(
        chart.select(*SELECTION_KEY, *_SHOT_COLUMNS),
        requests.select(*SELECTION_KEY).dropna().distinct(),
    )
    return top_n_per_group(requested, SELECTION_KEY, ["event_id"], limit).withColumn(
        "shot_made", is_made_outcome(F.col("shot_outcome"))
    )


def filter_by_outcome(shots: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its shots and apply its outcome filter. ``made_only`` overrides ``missed_only``."""
    is_made = F.col("shot_made")
    return skew_safe_join(
        requests.dropna(subset=SELECTION_KEY), shots, SELECTION_KEY
    ).filter(
        F.when(F.col("made_only"), is_made)
        .when(F.col("missed_only"), ~is_made)
        .otherwise(True)
    )


def with_preview_flag(
    selected_shots: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Add ``in_preview``, true for each request's first ``limit`` shots."""
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy("event_id")
    )
    return selected_shots.withColumn("in_preview", row_number <= limit)


def chart_shot_selection(chart: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the shots to display for each request. The per-chart limit applies before the outcome filter."""
    selected_shots = filter_by_outcome(player_shots(chart, requests), requests)
    return with_preview_flag(
        selected_shots.select("request_id", *_SHOT_COLUMNS, "shot_made")
    )


def selection_metrics(chart: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the four summary metrics for each request's chart, defaulting to 0 if it has no shots.

    Shots are pre-aggregated by outcome, so each request joins to two rows instead of all its shots.
    """
    by_outcome = (
        player_shots(chart, requests)
        .groupBy(*SELECTION_KEY, "shot_made")
        .agg(F.count("*").alias("shots"), F.sum("points_scored").alias("points"))
    )
    total_shots = F.sum("shots")
    made_shots = F.sum(F.when(F.col("shot_made"), F.col("shots")))
    metrics = (
        filter_by_outcome(by_outcome, requests)
        .groupBy("request_id")
        .agg(
            total_shots.alias("total_shots"),
            made_shots.alias("made_shots"),
            percent(made_shots, total_shots).alias("fg_pct"),
            F.sum("points").alias("points"),
        )
    )
    return requests.select("request_id").join(metrics, "request_id", "left").fillna(0)


def _requested_peak_height() -> Column:
    return F.coalesce("peak_height", F.lit(PEAK_HEIGHT))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose peak height is outside ``PEAK_HEIGHT_RANGE``."""
    return requests.filter(~_requested_peak_height().between(*PEAK_HEIGHT_RANGE))


def shot_chart_page(chart: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute shot trajectories for each valid request at its requested peak height."""
    valid_requests = requests.filter(
        _requested_peak_height().between(*PEAK_HEIGHT_RANGE)
    )
    selected_shots = filter_by_outcome(
        player_shots(chart, valid_requests), valid_requests
    )
    return shot_paths(
        selected_shots, _requested_peak_height(), keys=["request_id", "event_id"]
    )
