"""Approximate aggregates and samples whose size does not grow with the number of shots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backboard.functions import court
from backboard.operators.ordering import top_n_per_group
from backboard.operators.shooting import filter_on_court
from backboard.operators.silver import filter_shot_events
from backboard.schemas import BINARY, DATE, LONG, schema

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 400

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_PLAYERS_SCHEMA = schema(date=DATE, events=LONG, players=BINARY)


def approx_distance_quantiles(shots: DataFrame) -> DataFrame:
    """Estimate quantiles of the distance to the hoop per player, plus an overall row with a null ``player_id``."""
    distance = court.hoop_distance(F.col("x"), F.col("y"))
    aggregated = (
        filter_on_court(shots)
        .rollup("player_id")
        .agg(
            F.grouping("player_id").alias("overall"),
            F.count("*").alias("attempts"),
            F.percentile_approx(
                distance, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return aggregated.filter("overall = 1 OR player_id IS NOT NULL").select(
        "player_id",
        "attempts",
        *(F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def build_daily_player_sketches(events: DataFrame) -> DataFrame:
    """Count shot events that have a player and build a HyperLogLog sketch of those players, per landing date."""
    return (
        filter_shot_events(events)
        .filter(F.col("player_id").isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        )
    )


def approx_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct players from the daily sketches.

    There is only one sketch per calendar day regardless of shot volume, so an unpartitioned window is safe.
    """
    date_window = Window.orderBy(F.unix_date("date"))
    merged_sketch = F.hll_union_agg("players")
    return sketches.select(
        "date",
        "events",
        F.hll_sketch_estimate("players").alias("players_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("players_week"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("players_to_date"),
    )


def career_chart_sample(
    shots: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` shots per player, with a ``weight`` that scales to the full count.

    The shots with the lowest id hashes are selected, so the sample is independent of row order and partitioning.
    """
    valid_shots = shots.filter(
        "player_id IS NOT NULL AND result IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL"
    ).select("id", "player_id", "game_id", "result", "x", "y")
    weights = valid_shots.groupBy("player_id").agg(
        F.greatest(F.count("*") / sample_size, F.lit(1.0)).alias("weight")
    )
    sample = top_n_per_group(
        valid_shots, ["player_id"], [F.xxhash64(F.lit(seed), "id"), "id"], sample_size
    )
    return sample.join(weights, "player_id").select(*valid_shots.columns, "weight")
