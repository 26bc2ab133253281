"""Play-by-play analyses that depend on the chronological order of the source shots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.functions import scoring
from backboard.operators.ordering import (
    count_before,
    last_before,
    with_row_number,
    with_running_aggregates,
)

# Nulls sort first. The game clock is compared as a string because the source does not guarantee its format.
PLAY_ORDER = ["period", "time", "id"]

SCORE_PATTERN = r"\A[0-9]{1,9}:[0-9]{1,9}\z"


def _filter_with_game_id(shots: DataFrame) -> DataFrame:
    return shots.filter(F.col("game_id").isNotNull())


def _widen_long(column: str) -> Column:
    """Cast a long column to decimal to prevent arithmetic overflow."""
    return F.col(column).cast("decimal(20, 0)")


def _home_margin_change() -> Column:
    """Return a shot's change in score margin, where positive favours the home team."""
    return _widen_long("score_differential_after_shot") - _widen_long(
        "score_differential_before_shot"
    )


def with_play_order(shots: DataFrame) -> DataFrame:
    """Add ``seq``, which numbers each game's shots from 1 in play order."""
    return with_row_number(_filter_with_game_id(shots), ["game_id"], PLAY_ORDER, "seq")


def game_flow(shots: DataFrame) -> DataFrame:
    """Compute each game's lead changes, ties, largest leads and final margin (home minus away)."""
    margin = F.col("score_differential_after_shot")
    home_leads = F.when(margin != 0, margin > 0)
    plays = with_running_aggregates(
        _filter_with_game_id(shots).filter(margin.isNotNull()),
        ["game_id"],
        PLAY_ORDER,
        previous_margin=last_before(margin),
        home_led=last_before(home_leads),
    )
    return plays.groupBy("game_id").agg(
        F.count("*").alias("shots_used"),
        F.count_if(home_leads != F.col("home_led")).alias("lead_changes"),
        F.count_if((margin == 0) & (F.col("previous_margin") != 0)).alias("times_tied"),
        F.greatest(F.max(margin), F.lit(0)).alias("largest_home_lead"),
        F.try_subtract(F.lit(0), F.least(F.min(margin), F.lit(0))).alias(
            "largest_away_lead"
        ),
        F.max_by(margin, F.struct(*PLAY_ORDER)).alias("final_margin"),
    )


def scoring_bursts(shots: DataFrame, min_points: int = 8) -> DataFrame:
    """Find bursts in which one team scored at least ``min_points`` unanswered points."""
    baskets = (
        _filter_with_game_id(shots)
        .filter(
            (F.col("result") == 1)
            & F.expr("score_differential_after_shot != score_differential_before_shot")
        )
        .withColumn(
            "by_home",
            F.expr("score_differential_after_shot > score_differential_before_shot"),
        )
    )
    by_home = F.col("by_home")
    home_before = F.col("home_before")
    away_before = F.col("away_before")
    running_counts = with_running_aggregates(
        baskets,
        ["game_id"],
        PLAY_ORDER,
        home_before=count_before(by_home),
        away_before=count_before(~by_home),
    )
    # Gaps and islands: the opponent's running basket count is constant within a burst, so it identifies the burst.
    bursts = running_counts.groupBy(
        "game_id", by_home, F.when(by_home, away_before).otherwise(home_before)
    ).agg(
        F.min_by("id", home_before + away_before).alias("first_shot_id"),
        F.max_by("id", home_before + away_before).alias("last_shot_id"),
        F.count("*").alias("baskets"),
        F.sum(F.abs(_home_margin_change())).alias("points"),
    )
    return bursts.filter(F.col("points") >= min_points).select(
        "game_id",
        "first_shot_id",
        "last_shot_id",
        F.when(by_home, "home").otherwise("away").alias("side"),
        "baskets",
        F.col("points").try_cast("long"),
    )


def shooting_streaks(shots: DataFrame) -> DataFrame:
    """Compute each player's longest career streaks and field goal rate after a make and after a miss."""
    is_made = F.col("result") == 1
    previous_result = F.col("previous_result")
    plays = with_running_aggregates(
        _filter_with_game_id(shots).filter(
            F.col("player_id").isNotNull() & F.col("result").isin(0, 1)
        ),
        ["player_id"],
        ["game_id", *PLAY_ORDER],
        makes_before=count_before(is_made),
        misses_before=count_before(~is_made),
        previous_result=last_before(F.col("result")),
    )
    # Gaps and islands: the running count of opposite results is constant within a streak, so it identifies the streak.
    streak_id = F.when(is_made, F.col("misses_before")).otherwise(F.col("makes_before"))
    streaks = plays.groupBy("player_id", "result", streak_id).agg(
        F.count("*").alias("length"),
        F.count_if(previous_result == 1).alias("after_make"),
        F.count_if(previous_result == 0).alias("after_miss"),
    )
    return streaks.groupBy("player_id").agg(
        F.sum("length").alias("attempts"),
        F.max(F.expr("length * result")).alias("longest_made_streak"),
        F.max(F.expr("length * (1 - result)")).alias("longest_missed_streak"),
        F.try_divide(F.sum(F.expr("after_make * result")), F.sum("after_make")).alias(
            "fg_rate_after_make"
        ),
        F.try_divide(F.sum(F.expr("after_miss * result")), F.sum("after_miss")).alias(
            "fg_rate_after_miss"
        ),
    )


def score_integrity_audit(shots: DataFrame) -> DataFrame:
    """Check scores, differentials and results for consistency, returning one row per shot and ``problem``.

    Comparisons involving a null are not reported as failures.
    """
    score_text = F.col("score_after_shot")
    score = F.col("score")
    previous_score = F.col("earlier_score")
    home, away = (
        F.substring_index(score_text, ":", side).try_cast("long") for side in (1, -1)
    )
    parsed_score = F.when(
        score_text.rlike(SCORE_PATTERN),
        F.struct(home.alias("home"), away.alias("away")),
    )
    plays = with_running_aggregates(
        _filter_with_game_id(shots).withColumn("score", parsed_score),
        ["game_id"],
        PLAY_ORDER,
        earlier_score=last_before(score),
    )
    shot_type = F.col("shot_type")
    checks = {
        "unreadable_score": score.isNull(),
        "differential_mismatch": score["home"] - score["away"]
        != F.col("score_differential_after_shot"),
        "points_mismatch": scoring.is_valid_shot_type(shot_type)
        & (
            F.abs(_home_margin_change())
            != _widen_long("result") * scoring.shot_value(shot_type)
        ),
        "score_went_down": (score["home"] < previous_score["home"])
        | (score["away"] < previous_score["away"]),
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in checks.items())
    )
    return plays.select("id", F.explode(problems).alias("problem"), "game_id").filter(
        F.col("problem").isNotNull()
    )
