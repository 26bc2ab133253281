"""Detect games with anomalous shot logs, which indicate a faulty scorer's feed.

Each game is aggregated into about a dozen signals. Each signal's baseline is estimated from all
games as a median and a robust spread, which are barely affected by the faulty games. There are no
fixed thresholds: if a feed always logs free throws, for example, they are treated as normal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.functions import court, scoring
from backboard.operators.ordering import with_row_number
from backboard.operators.plays import score_integrity_audit
from backboard.session import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Minimum spread for log-scaled signals, so that a 10% difference is never anomalous.
_MIN_LOG_SPREAD = 0.1

_LOG_SIGNALS = ("shot_count", "player_count")


def _ratio_signals() -> dict[str, Column]:
    """Return the predicate for each signal that is measured as a fraction of a game's shots."""
    x = F.col("x")
    y = F.col("y")
    shot_type = F.col("shot_type")
    return {
        "made_shots": F.col("result") == 1,
        "three_pointers": shot_type == scoring.THREE_POINTER,
        "rim_shots": court.hoop_distance(x, y) < 4,
        "first_half_shots": F.col("period") <= 2,
        "odd_results": ~F.col("result").isin(0, 1).eqNullSafe(True),
        "odd_types": ~scoring.is_valid_shot_type(shot_type).eqNullSafe(True),
        "odd_positions": ~court.in_bounds(x, y).eqNullSafe(True),
        "missing_players": F.col("player_id").isNull(),
        "type_against_line": (shot_type == scoring.THREE_POINTER)
        != court.beyond_arc(x, y),
    }


def game_signals(shots: DataFrame) -> DataFrame:
    """Return one row per game and ``signal``, with the game's number of ``shots`` and the signal's ``value``."""
    game_shots = shots.filter(F.col("game_id").isNotNull())
    ratio_signals = _ratio_signals()
    totals = game_shots.groupBy("game_id").agg(
        F.count("*").alias("shots"),
        F.count_distinct("player_id").alias("players"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in ratio_signals.items()
        ),
    )
    clock_counts = game_shots.groupBy("game_id").agg(
        F.count_distinct(F.struct("period", "time")).alias("moments")
    )
    fault_counts = (
        score_integrity_audit(game_shots)
        .groupBy("game_id")
        .agg(F.count_distinct("id").alias("faults"))
    )
    shot_count = F.col("shots")
    values = {
        **{name: F.col(name) / shot_count for name in ratio_signals},
        "repeated_clocks": 1 - F.col("moments") / shot_count,
        "score_faults": F.zeroifnull("faults") / shot_count,
        "shot_count": shot_count.cast("double"),
        "player_count": F.col("players").cast("double"),
    }
    games = (
        totals.join(clock_counts, "game_id")
        .join(fault_counts, "game_id", "left")
        .withColumns(values)
    )
    return games.unpivot(["game_id", "shots"], list(values), "signal", "value")


def rank_anomalous_games(shots: DataFrame) -> DataFrame:
    """Rank all games by descending anomaly score, with each game's most anomalous signal and that signal's median.

    ``anomaly_score`` is the root mean square of the game's robust z-scores.
    A typical game scores about 1 or less.
    """
    is_log_signal = F.col("signal").isin(*_LOG_SIGNALS)

    def stabilize_variance(value: Column) -> Column:
        """Apply log1p to counts and arcsine-sqrt to ratios, so any ratio of n shots has std error 1 / (2 sqrt(n))."""
        return F.when(is_log_signal, F.log1p(value)).otherwise(F.asin(F.sqrt(value)))

    signals = materialize(game_signals(shots))
    quartiles = F.col("quartiles")
    # Small enough to broadcast: one row per signal.
    baselines = F.broadcast(
        signals.groupBy("signal").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], 1000).alias("quartiles")
        )
    )
    min_spread = F.when(is_log_signal, _MIN_LOG_SPREAD).otherwise(0.5 / F.sqrt("shots"))
    spread = F.greatest(
        (stabilize_variance(quartiles[2]) - stabilize_variance(quartiles[0]))
        / _NORMAL_IQR,
        min_spread,
    )
    deviation = (
        F.abs(stabilize_variance(F.col("value")) - stabilize_variance(quartiles[1]))
        / spread
    )
    signal_details = F.struct(
        "deviation", "signal", "value", quartiles[1].alias("usual")
    )
    games = materialize(
        signals.join(baselines, "signal")
        .withColumn("deviation", deviation)
        .groupBy("game_id", "shots")
        .agg(
            F.round(F.sqrt(F.avg(F.pow("deviation", 2))), 6).alias("anomaly_score"),
            F.max(signal_details).alias("top"),
        )
    )
    return with_row_number(
        games, [], [-F.col("anomaly_score"), "game_id"], "anomaly_rank"
    ).select(
        "game_id",
        "shots",
        "anomaly_score",
        "anomaly_rank",
        F.col("top.signal").alias("top_signal"),
        F.col("top.value").alias("top_signal_value"),
        F.col("top.usual").alias("top_signal_usual"),
    )
