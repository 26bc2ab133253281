"""Shooter ratings adjusted for game difficulty.

A shot's result is modelled as the overall rate plus a player effect and a game effect, fitted by
least squares with a ridge penalty on each effect. The game effects can be written in terms of the
player effects, which leaves one sparse linear system with a row per player. It is solved by the
conjugate gradient method, with every vector stored as a column of a per-player DataFrame.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backboard.operators.joins import skew_safe_join
from backboard.session import stage

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when a fit does not reach the tolerance within the maximum number of iterations."""


def adjusted_shooter_ratings(
    shots: DataFrame,
    player_penalty: float = 50.0,
    game_penalty: float = 200.0,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Return each player's raw rate and their ``adjusted_rate`` in an average game, shrunk toward the overall rate.

    The system is diagonally dominant by at least ``player_penalty``, so the largest residual
    divided by it bounds the error of every rating. Iteration stops when that is below ``tolerance``.
    """
    player_games = stage(
        shots.filter(
            "player_id IS NOT NULL AND game_id IS NOT NULL AND result IN (0, 1)"
        )
        .groupBy("player_id", "game_id")
        .agg(F.count("*").alias("shots"), F.sum("result").alias("made"))
    )
    [(overall_rate,)] = player_games.agg(
        F.zeroifnull(F.sum("made") / F.sum("shots"))
    ).collect()
    system = _PlayerEffectSystem(
        player_games, overall_rate, player_penalty, game_penalty
    )

    # The Chronopoulos-Gear variant needs only one pass and one aggregation per iteration.
    state = system.with_product(system.start())
    prev_norm = math.inf
    step_size = 1.0
    for iteration in range(max_iterations):
        [(norm, curvature, max_residual)] = state.agg(
            F.expr("sum(residual * scaled)"),
            F.expr("sum(product * scaled)"),
            F.expr("max(abs(residual))"),
        ).collect()
        if (max_residual or 0.0) <= tolerance * player_penalty:
            log.info("Ratings converged after %d iterations.", iteration)
            return state.select(
                "player_id",
                "attempts",
                "raw_rate",
                (F.col("effect") + overall_rate).alias("adjusted_rate"),
            )
        beta = norm / prev_norm
        step_size = norm / (curvature - beta * norm / step_size)
        state = system.with_product(_conjugate_gradient_step(state, beta, step_size))
        prev_norm = norm
    raise ConvergenceError(
        f"The ratings are not within {tolerance} after {max_iterations} iterations."
    )


def _conjugate_gradient_step(
    state: DataFrame, beta: float, step_size: float
) -> DataFrame:
    """Update the search direction, weighting the previous one by ``beta``, then update the effects and residuals."""
    with_direction = state.withColumns(
        {
            "direction": F.col("scaled") + F.col("direction") * beta,
            "direction_product": F.col("product") + F.col("direction_product") * beta,
        }
    )
    return with_direction.withColumns(
        {
            "effect": F.col("effect") + F.col("direction") * step_size,
            "residual": F.col("residual") - F.col("direction_product") * step_size,
        }
    )


class _PlayerEffectSystem:
    """The linear system for the player effects, given the shots and makes of each player in each game."""

    def __init__(
        self,
        player_games: DataFrame,
        overall_rate: float,
        player_penalty: float,
        game_penalty: float,
    ):
        self._cells = player_games
        self._overall = overall_rate
        self._game_penalty = game_penalty
        self._diagonal = F.col("attempts") + player_penalty

    def start(self) -> DataFrame:
        """Return the initial state, with all effects at zero so that the residual equals the right-hand side."""
        residuals = self._cells.withColumn(
            "amount", F.col("made") - F.col("shots") * self._overall
        )
        players = self._with_game_effects(residuals).groupBy("player_id")
        return players.agg(
            F.sum("shots").alias("attempts"),
            (F.sum("made") / F.sum("shots")).alias("raw_rate"),
            F.sum(
                F.col("made") - F.col("shots") * (F.col("game_effect") + self._overall)
            ).alias("residual"),
            *(
                F.lit(0.0).alias(name)
                for name in ("effect", "direction", "direction_product")
            ),
        )

    def with_product(self, state: DataFrame) -> DataFrame:
        """Set ``scaled`` to the preconditioned residual, and ``product`` to the system matrix times ``scaled``."""
        state = state.withColumn("scaled", F.col("residual") / self._diagonal)
        player_games = skew_safe_join(
            self._cells, state.select("player_id", "scaled"), ["player_id"]
        )
        game_effect_totals = (
            self._with_game_effects(
                player_games.withColumn("amount", F.expr("shots * scaled"))
            )
            .groupBy("player_id")
            .agg(F.expr("sum(shots * game_effect) AS absorbed"))
        )
        updated_state = state.join(game_effect_totals, "player_id").withColumn(
            "product", F.expr("residual - absorbed")
        )
        return stage(updated_state.drop("absorbed"))

    def _with_game_effects(self, amounts: DataFrame) -> DataFrame:
        """Return the player-game rows with ``game_effect``, the ridge estimate from each game's total ``amount``."""
        effect = F.sum("amount") / (F.sum("shots") + self._game_penalty)
        return skew_safe_join(
            self._cells,
            amounts.groupBy("game_id").agg(effect.alias("game_effect")),
            ["game_id"],
        )
