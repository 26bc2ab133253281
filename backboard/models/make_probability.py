"""Predict the probability that a shot is made from its distance, type, period and shooter.

A logistic regression models the situation (distance, type and period). All features are categorical,
so it is trained on counts for a few hundred situations, regardless of the number of shots. Each player
then gets a log-odds offset for shooting better or worse than their situations predict, shrunk toward zero.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.functions.scoring import THREE_POINTER, TWO_POINTER
from backboard.models.holdout import holdout_condition
from backboard.operators.joins import skew_safe_join
from backboard.operators.shooting import usable_shots
from backboard.schemas import DOUBLE, INT, LONG, schema
from backboard.session import materialize

log = logging.getLogger(__name__)

# Categorical features: two-foot distance bins (the last is open-ended), the known shot types plus
# "other", and the four regulation periods plus "other".
DISTANCE_BIN_FEET = 2
KNOWN_SHOT_TYPES = (TWO_POINTER, THREE_POINTER, "ft")
FEATURE_CARDINALITIES = {"band": 21, "kind": len(KNOWN_SHOT_TYPES) + 1, "phase": 5}

# Prior precision (inverse variance) of the situation and player effects, in log odds.
SITUATION_PRECISION = 4.0
PLAYER_PRECISION = 16.0

_SITUATION_SCHEMA = schema(band=INT, kind=INT, phase=INT, log_odds=DOUBLE)
_PLAYER_SCHEMA = schema(player_id=LONG, skill=DOUBLE)


def _with_situation(shots: DataFrame) -> DataFrame:
    period = F.col("period")
    categories = {
        "band": F.least(
            F.floor(F.col("hoop_distance") / DISTANCE_BIN_FEET),
            F.lit(FEATURE_CARDINALITIES["band"] - 1),
        ),
        "kind": F.array_position(F.lit(list(KNOWN_SHOT_TYPES)), F.col("shot_type")),
        "phase": F.when(period.between(1, FEATURE_CARDINALITIES["phase"] - 1), period),
    }
    return shots.withColumns(
        {name: F.zeroifnull(level).cast("int") for name, level in categories.items()}
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))


@dataclass(frozen=True)
class MakeModel:
    """A fixed-size lookup table of ``log_odds`` for every possible situation, and each known player's ``skill``."""

    situations: DataFrame
    players: DataFrame

    @classmethod
    def fit(cls, shots: DataFrame) -> "MakeModel":
        """Fit the model on usable shots."""
        counts = materialize(
            _with_situation(shots)
            .groupBy("player_id", *FEATURE_CARDINALITIES)
            .agg(F.count("*").alias("shots"), F.sum("result").alias("made"))
        )
        situations = materialize(_fit_situations(counts))
        probability = _sigmoid(F.col("log_odds"))
        residual = F.sum(F.col("made") - F.col("shots") * probability)
        fisher_information = F.sum(F.col("shots") * probability * (1 - probability))
        players = (
            counts.filter(F.col("player_id").isNotNull())
            .join(F.broadcast(situations), list(FEATURE_CARDINALITIES))
            .groupBy("player_id")
            .agg((residual / (fisher_information + PLAYER_PRECISION)).alias("skill"))
        )
        return cls(situations, players)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MakeModel":
        """Load a model written by :meth:`save`."""
        return cls(
            situations=spark.read.schema(_SITUATION_SCHEMA).parquet(
                f"{path}/situations"
            ),
            players=spark.read.schema(_PLAYER_SCHEMA).parquet(f"{path}/players"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.situations.write.parquet(f"{path}/situations")
        self.players.write.parquet(f"{path}/players")

    def score(self, shots: DataFrame) -> DataFrame:
        """Add ``make_probability`` to usable shots. Unknown players are treated as average."""
        with_log_odds = _with_situation(shots).join(
            F.broadcast(self.situations), list(FEATURE_CARDINALITIES)
        )
        probability = _sigmoid(F.col("log_odds") + F.zeroifnull("skill"))
        with_skill = skew_safe_join(with_log_odds, self.players, ["player_id"], "left")
        return with_skill.select(*shots.columns, probability.alias("make_probability"))


def _fit_situations(counts: DataFrame) -> DataFrame:
    grid = counts.sparkSession.range(1, numPartitions=1).drop("id")
    for name, cardinality in FEATURE_CARDINALITIES.items():
        grid = grid.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(cardinality - 1)))
        )
    # Pseudo-counts of one make and one miss guarantee a finite solution, even on empty input.
    pseudo_counts = grid.filter(" + ".join(FEATURE_CARDINALITIES) + " = 0").selectExpr(
        "*", "2L AS shots", "1L AS made"
    )
    situations = (
        counts.drop("player_id")
        .unionByName(pseudo_counts)
        .groupBy(*FEATURE_CARDINALITIES)
    )
    situation_counts = materialize(
        situations.agg(F.sum("shots").alias("shots"), F.sum("made").alias("made"))
    )
    [(made, total)] = situation_counts.agg(F.sum("made"), F.sum("shots")).collect()

    # Distance bins use cumulative (thermometer) encoding, so regularization smooths adjacent bins.
    indicators = [
        f"double({name} {'>=' if name == 'band' else '='} {level})"
        for name, cardinality in FEATURE_CARDINALITIES.items()
        for level in range(1, cardinality)
    ]
    features = array_to_vector(F.expr(f"array({', '.join(indicators)})"))
    examples = situation_counts.select(
        features.alias("features"), F.expr("made / shots AS label"), "shots"
    )
    # Spark scales the penalty by the total Fisher information of all shots, so divide that out.
    penalty = SITUATION_PRECISION * total / (made * (total - made))
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="shots", regParam=penalty, tol=1e-4
    ).fit(examples)
    terms = (
        f"{indicator} * {float(weight)!r}D"
        for indicator, weight in zip(indicators, model.coefficients)
    )
    return grid.withColumn("log_odds", F.expr(" + ".join(terms)) + model.intercept)


def log_loss(scored: DataFrame) -> float | None:
    """Return the mean log loss of scored shots, or None if there are none."""
    probability = F.col("make_probability")
    [(loss,)] = scored.agg(
        F.avg(
            -F.log(F.when(F.col("result") == 1, probability).otherwise(1 - probability))
        )
    ).collect()
    return loss


def train_and_score(
    shots: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on all but the latest 20% of games, save the model, and score every shot with the saved copy.

    Returns the scored shots with a ``held_out`` flag, and the log loss on the held-out shots.
    """
    valid_shots = usable_shots(shots).filter(F.col("game_id").isNotNull())
    flagged_shots = valid_shots.withColumn("held_out", holdout_condition(valid_shots))
    MakeModel.fit(flagged_shots.filter(~F.col("held_out"))).save(model_path)
    scored = MakeModel.load(shots.sparkSession, model_path).score(flagged_shots)
    loss = log_loss(scored.filter("held_out"))
    log.info("Held-out log loss of the make model: %s", loss)
    return (
        scored.select("id", "game_id", "result", "held_out", "make_probability"),
        loss,
    )
