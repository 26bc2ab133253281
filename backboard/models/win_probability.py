"""Predict the home team's win probability from the score margin and the game clock.

The score behaves like a random walk, so the feature is the margin divided by the square root of the
time remaining. An isotonic regression maps that lead to a probability, which therefore never decreases
as the margin rises. It is fitted on a few hundred lead bins, regardless of the number of shots.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.models.holdout import holdout_condition
from backboard.operators.joins import skew_safe_join
from backboard.operators.plays import PLAY_ORDER
from backboard.session import materialize

log = logging.getLogger(__name__)

# Four ten-minute periods, followed by five-minute overtimes.
PERIODS = 4
PERIOD_MINUTES = 10
OVERTIME_MINUTES = 5

LEAD_BIN_WIDTH = 0.25
MAX_LEAD = 25.0

# Each lead bin is smoothed with this many games at a 50% win rate, so that no probability is 0 or 1.
PRIOR_GAMES = 0.02


@dataclass(frozen=True)
class WinProbabilityErrors:
    """Mean squared errors over the shots of the held-out games; None if there are none."""

    model: float | None
    baseline: float | None


def win_probabilities(shots: DataFrame) -> tuple[DataFrame, WinProbabilityErrors]:
    """Predict the win probability at every shot of each decided game, training on all but the latest 20% of them.

    Games are weighted equally in training. The baseline is the home win rate among shots
    with the same period and leading team.
    """
    margin = F.col("margin")
    plays = shots.withColumnRenamed("score_differential_after_shot", "margin").dropna(
        subset=["game_id", "margin"]
    )
    final_margin = F.max_by(margin, F.struct(*PLAY_ORDER))
    game_results = plays.groupBy("game_id").agg(
        final_margin.alias("final"), F.count("*").alias("n")
    )
    games = materialize(
        game_results.filter("final != 0").selectExpr(
            "game_id", "final > 0 AS home_won", "1D / n AS weight"
        )
    )
    examples = skew_safe_join(plays, games, ["game_id"]).withColumns(
        {
            "held_out": holdout_condition(games),
            "lead": _time_adjusted_lead(),
            "leader": F.signum(margin),
            "won": F.expr("int(home_won)"),
        }
    )
    train_df = examples.filter("NOT held_out")
    scored = _fit(train_df).transform(examples)

    baseline_rates = train_df.groupBy("period", "leader").agg(
        F.expr("(sum(won) + 1) / (count(*) + 2) AS rate")
    )
    holdout_df = skew_safe_join(
        scored.filter("held_out"), baseline_rates, ["period", "leader"], "left"
    ).fillna(0.5, ["rate"])
    mse_exprs = (
        f"avg(pow({prediction_col} - won, 2))"
        for prediction_col in ("home_win_probability", "rate")
    )
    errors = WinProbabilityErrors(*holdout_df.selectExpr(*mse_exprs).first())
    log.info("Held-out error of the win model: %s", errors)
    return (
        scored.select(
            "id", "game_id", "margin", "home_won", "held_out", "home_win_probability"
        ),
        errors,
    )


def _time_adjusted_lead() -> Column:
    """Scale the margin by time remaining. An unparseable clock counts as mid-period, an invalid period as half-time."""
    period = F.col("period")
    minutes, seconds = (
        F.regexp_extract("time", r"\A0:(\d\d):(\d\d)\z", group).try_cast("int")
        for group in (1, 2)
    )
    period_length = F.when(period > PERIODS, OVERTIME_MINUTES).otherwise(PERIOD_MINUTES)
    period_minutes_left = period_length - F.least(
        F.coalesce(minutes + seconds / 60, period_length / 2), period_length
    )
    minutes_left = F.when(
        period >= 1,
        period_minutes_left + F.greatest(PERIODS - period, F.lit(0)) * PERIOD_MINUTES,
    )
    lead = F.col("margin") / F.sqrt(
        minutes_left.otherwise(PERIODS * PERIOD_MINUTES / 2) + 1
    )
    return F.greatest(F.least(lead, F.lit(MAX_LEAD)), F.lit(-MAX_LEAD))


def _fit(train_df: DataFrame) -> IsotonicRegressionModel:
    binned = train_df.select(
        (F.round(F.col("lead") / LEAD_BIN_WIDTH) * LEAD_BIN_WIDTH).alias("lead"),
        "won",
        "weight",
    )
    zero_lead = train_df.sparkSession.sql("SELECT 0D AS lead, 0 AS won, 0D AS weight")
    weight = F.sum("weight") + PRIOR_GAMES
    win_rate = (F.sum(F.col("won") * F.col("weight")) + PRIOR_GAMES / 2) / weight
    lead_bins = materialize(
        binned.union(zero_lead)
        .groupBy("lead")
        .agg(win_rate.alias("label"), weight.alias("weight"))
    )
    return IsotonicRegression(
        featuresCol="lead", weightCol="weight", predictionCol="home_win_probability"
    ).fit(lead_bins)
