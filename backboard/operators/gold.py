"""The six gold analytics tables, each computed from silver per game run.

The tables share a small set of measures under table-specific aliases. Note that the scales differ:
a made-shot *rate* ranges from 0 to 1 even when its column is named as a percentage, while columns
built with ``percent`` use a 0-100 scale.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard import schemas
from backboard.functions.labels import outcome_label
from backboard.functions.scoring import (
    MID_RANGE,
    PAINT,
    THREE_POINT,
    THREE_POINTER,
    TWO_POINTER,
    percent,
)
from backboard.schemas import RUN_KEY

PLAYER_RUN_KEY = ["player_id", *RUN_KEY]

# The silver columns required to build the gold tables.
SILVER_INPUT_COLUMNS = [
    name
    for name in schemas.GOLD["shot_chart_data"].names
    if name in schemas.SILVER.names
]
SILVER_INPUT_COLUMNS += ["processing_timestamp"]

MEASURES = {
    "shots": "count(*)",
    "made": "sum(shot_made)",
    "missed": "count(*) - sum(shot_made)",
    "made_rate": "avg(shot_made)",
    "baskets": "count_if(shot_made = 1)",
    "points": "sum(points_scored)",
    "best_shot": "max(points_scored)",
    "mean_distance": "avg(shot_distance)",
    "least_distance": "min(shot_distance)",
    "greatest_distance": "max(shot_distance)",
    "twos": f"count_if(shot_type = '{TWO_POINTER}')",
    "twos_made": f"count_if(shot_type = '{TWO_POINTER}' AND shot_made = 1)",
    "threes": f"count_if(shot_type = '{THREE_POINTER}')",
    "threes_made": f"count_if(shot_type = '{THREE_POINTER}' AND shot_made = 1)",
    **{
        zone: f"count_if(shot_zone = '{zone}')"
        for zone in (PAINT, MID_RANGE, THREE_POINT)
    },
    "players": "count(DISTINCT player_id)",
    "last_period": "max(period)",
    "last_processed": "max(processing_timestamp)",
}


def summarize(
    silver: DataFrame, keys: Sequence[Column | str], **measures: str
) -> DataFrame:
    """Aggregate silver rows by ``keys``. Each keyword argument maps an output column to a key in ``MEASURES``."""
    return silver.groupBy(*keys).agg(
        *(
            F.expr(f"{MEASURES[measure]} AS {name}")
            for name, measure in measures.items()
        )
    )


def effective_fg_percentage(
    made_col: str, threes_made_col: str, attempts_col: str
) -> Column:
    """Compute the effective field-goal percentage, which weights made three-pointers by 1.5."""
    return percent(F.col(made_col) + F.col(threes_made_col) / 2, attempts_col)


def player_stats(silver: DataFrame) -> DataFrame:
    """Compute shooting stats per player and run. Shots of unknown type count as neither twos nor threes."""
    stats = summarize(
        silver,
        PLAYER_RUN_KEY,
        total_shots="shots",
        made_shots="made",
        field_goal_percentage="made_rate",
        total_points="points",
        avg_shot_distance="mean_distance",
        min_shot_distance="least_distance",
        max_shot_distance="greatest_distance",
        three_point_attempts="threes",
        three_point_made="threes_made",
        two_point_attempts="twos",
        two_point_made="twos_made",
        shots_in_paint=PAINT,
        shots_mid_range=MID_RANGE,
        shots_beyond_arc=THREE_POINT,
        last_updated="last_processed",
        missed_shots="missed",
    )
    return stats.withColumns(
        {
            "three_point_percentage": percent(
                "three_point_made", "three_point_attempts"
            ),
            "two_point_percentage": percent("two_point_made", "two_point_attempts"),
            "effective_fg_percentage": effective_fg_percentage(
                "made_shots", "three_point_made", "total_shots"
            ),
        }
    )


def game_stats(silver: DataFrame) -> DataFrame:
    """Compute totals per run. ``pace`` is the shot count and ``periods_played`` is the highest period."""
    totals = summarize(
        silver,
        RUN_KEY,
        total_shots="shots",
        total_made="made",
        total_points="points",
        overall_shooting_percentage="made_rate",
        avg_shot_distance="mean_distance",
        unique_players="players",
        periods_played="last_period",
        three_point_attempts="threes",
        two_point_attempts="twos",
        pace="shots",
        last_updated="last_processed",
    )
    return totals.withColumns(
        {
            "shots_per_player": F.try_divide("total_shots", "unique_players"),
            "three_point_rate": percent("three_point_attempts", "total_shots"),
        }
    )


def shot_chart_data(silver: DataFrame) -> DataFrame:
    """Select the chart columns for every shot. Only a result of exactly 1 is labelled as made."""
    labelled = silver.withColumn("shot_outcome", outcome_label(F.col("shot_made") == 1))
    return labelled.select(*schemas.GOLD["shot_chart_data"].names)


def temporal_trends(silver: DataFrame) -> DataFrame:
    """Compute shot volume, accuracy and scoring per run and period."""
    return summarize(
        silver,
        [*RUN_KEY, "period"],
        shots_count="shots",
        shooting_percentage="made_rate",
        avg_distance="mean_distance",
        total_points="points",
        three_point_attempts="threes",
    )


def shot_zone_analysis(silver: DataFrame) -> DataFrame:
    """Compute shooting stats per player, run and distance zone."""
    return summarize(
        silver,
        [*PLAYER_RUN_KEY, "shot_zone"],
        attempts="shots",
        made="made",
        percentage="made_rate",
        points="points",
        avg_distance="mean_distance",
        missed="missed",
    )


def player_performance_summary(silver: DataFrame) -> DataFrame:
    """Build the player summary table. Despite their names, the career columns cover a single run.

    See :func:`backboard.operators.careers.player_career_totals` for totals across all games.
    """
    summary = summarize(
        silver,
        PLAYER_RUN_KEY,
        career_shots="shots",
        career_made="made",
        career_fg_pct="made_rate",
        career_points="points",
        avg_career_distance="mean_distance",
        best_single_shot_value="best_shot",
        last_updated="last_processed",
    )
    per_game_columns = {
        "games_played": F.lit(1),
        "shots_per_game": F.col("career_shots").cast("double"),
        "points_per_game": F.col("career_points").cast("double"),
    }
    return summary.withColumns(per_game_columns).select(
        *schemas.GOLD["player_performance_summary"].names
    )


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "player_stats": player_stats,
    "game_stats": game_stats,
    "shot_chart_data": shot_chart_data,
    "temporal_trends": temporal_trends,
    "shot_zone_analysis": shot_zone_analysis,
    "player_performance_summary": player_performance_summary,
}
