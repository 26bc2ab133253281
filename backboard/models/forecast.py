"""Forecast a player's points in a game using only their earlier games."""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.functions.scoring import shot_value
from backboard.models.holdout import holdout_condition
from backboard.operators.ordering import (
    count_before,
    last_before,
    sum_before,
    with_running_aggregates,
)
from backboard.operators.shooting import usable_shots
from backboard.session import materialize

log = logging.getLogger(__name__)

MIN_HISTORY_GAMES = 3

# The ridge penalty has the weight of this many games, so its effect shrinks as the training set grows.
PENALTY_GAMES = 3


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors on the held-out games; None if there are none."""

    model: float | None
    baseline: float | None


def next_game_points_forecast(shots: DataFrame) -> tuple[DataFrame, ForecastErrors]:
    """Forecast the latest 20% of games from a model trained on the rest, with the player's mean as a baseline.

    The regression uses square roots of points to limit the effect of an outlier game on a player's
    history and on the fit. This biases predictions low, so they are averaged with the player's mean.
    """
    games = materialize(
        usable_shots(shots)
        .filter(F.col("game_id").isNotNull())
        .groupBy("player_id", "game_id")
        .agg(
            F.sum(F.col("result") * shot_value(F.col("shot_type"))).alias("points"),
            F.count("*").alias("attempts"),
        )
    )
    is_held_out = holdout_condition(games)
    history = materialize(_with_history(games.filter(F.col("player_id").isNotNull())))
    forecasts = (
        history.filter(is_held_out)
        .withColumn("forecast_points", _fit(history.filter(~is_held_out)))
        .drop("inputs")
    )
    errors = forecasts.selectExpr(
        "avg(abs(forecast_points - points))", "avg(abs(baseline_points - points))"
    )
    metrics = ForecastErrors(*errors.first())
    log.info("Held-out error of the points forecast: %s", metrics)
    return forecasts, metrics


def _with_history(games: DataFrame) -> DataFrame:
    points = F.col("points")
    history = with_running_aggregates(
        games,
        ["player_id"],
        ["game_id"],
        earlier_games=count_before(F.lit(True)),
        all_points=sum_before(points),
        root_points=sum_before(F.sqrt(points)),
        root_attempts=sum_before(F.sqrt("attempts")),
        last_points=last_before(points),
    )
    return history.filter(F.col("earlier_games") >= MIN_HISTORY_GAMES).selectExpr(
        "player_id",
        "game_id",
        "earlier_games",
        "points",
        "all_points / earlier_games AS baseline_points",
        "array(root_points / earlier_games, root_attempts / earlier_games, sqrt(last_points)) AS inputs",
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return its forecast expression over history rows, or the player's mean if there is no data."""
    num_games = train_df.count()
    if not num_games:
        return F.col("baseline_points")
    examples = train_df.select(
        array_to_vector(F.col("inputs")).alias("features"),
        F.sqrt("points").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=PENALTY_GAMES / num_games).fit(
        examples
    )
    weighted_sum = sum(
        F.col("inputs")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return (
        F.pow(F.greatest(weighted_sum + model.intercept, F.lit(0.0)), 2)
        + F.col("baseline_points")
    ) / 2
