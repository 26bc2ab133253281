"""Career-level player metrics, computed from current shots (one run per game)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backboard.operators.gold import effective_fg_percentage, summarize
from backboard.operators.joins import skew_safe_join
from backboard.operators.ordering import (
    add_known,
    count_before,
    descending_sort_key,
    max_before,
    sum_before,
    with_running_aggregates,
)
from backboard.session import materialize

# Clutch time: a margin of at most five points, in overtime or from minute five of the last period.
CLUTCH_MARGIN = 5
LAST_PERIOD = 4
LATE_CLOCK_PATTERN = r"\A0:(0[5-9]|[1-9][0-9]):[0-9]{2}\z"

_GAMES_PER_BLOCK = 1024


def _drop_null_players(df: DataFrame) -> DataFrame:
    return df.filter(F.col("player_id").isNotNull())


def player_career_totals(current_shots: DataFrame) -> DataFrame:
    """Compute each player's career totals and highest-scoring game, breaking ties by the earliest game."""
    player_games = summarize(
        _drop_null_players(current_shots),
        ["player_id", "game_id"],
        shots="shots",
        made="made",
        points="points",
        threes="threes_made",
        distance="mean_distance",
    )
    totals = player_games.groupBy("player_id").agg(
        F.count("*").alias("games_played"),
        F.sum("shots").alias("career_shots"),
        F.sum("made").alias("career_made"),
        F.sum("points").alias("career_points"),
        F.sum("threes").alias("threes"),
        F.sum(F.col("distance") * F.col("shots")).alias("distance"),
        F.max("points").alias("best_game_points"),
        F.max_by("game_id", F.struct("points", descending_sort_key("game_id"))).alias(
            "best_game_id"
        ),
    )
    return totals.select(
        "player_id",
        "games_played",
        "career_shots",
        "career_made",
        "career_points",
        F.expr("career_made / career_shots AS career_fg_pct"),
        F.expr("distance / career_shots AS avg_career_distance"),
        effective_fg_percentage("career_made", "threes", "career_shots").alias(
            "effective_fg_percentage"
        ),
        F.expr("career_shots / games_played AS shots_per_game"),
        F.expr("career_points / games_played AS points_per_game"),
        "best_game_points",
        "best_game_id",
    )


def player_rolling_form(current_shots: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute each player's rolling averages over the last ``window_size`` games, running totals and career highs."""
    points = F.col("points")
    games = summarize(
        _drop_null_players(current_shots),
        ["player_id", "game_id"],
        shots="shots",
        made="made",
        points="points",
    )
    history = with_running_aggregates(
        materialize(games),
        ["player_id"],
        ["game_id"],
        games_before=count_before(F.lit(True)),
        points_before=sum_before(points),
        best_before=max_before(points),
    )
    # Partition each career into blocks. Copy a block's last games into the next so windows can span the boundary.
    block_size = max(_GAMES_PER_BLOCK, window_size)
    first_block = F.expr(f"games_before div {block_size}")
    last_block = F.expr(f"(games_before + {window_size - 1}) div {block_size}")
    rolling_window = (
        Window.partitionBy("player_id", "block")
        .orderBy("games_before")
        .rowsBetween(1 - window_size, 0)
    )
    rolling_stats = history.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).withColumns(
        {
            "form_points": F.avg(points).over(rolling_window),
            "form_fg_rate": F.sum("made").over(rolling_window)
            / F.sum("shots").over(rolling_window),
        }
    )
    return rolling_stats.filter(F.col("block") == first_block).select(
        "player_id",
        "game_id",
        (F.col("games_before") + 1).alias("game_no"),
        points,
        "form_points",
        "form_fg_rate",
        add_known(F.col("points_before"), points).alias("career_points"),
        F.expr(
            "coalesce(points > best_before, games_before = 0 OR points IS NOT NULL) AS is_career_high"
        ),
    )


def clutch_shooting(current_shots: DataFrame) -> DataFrame:
    """Compare each player's shooting late in close games with all their other shots."""
    period = F.col("period")
    is_late = (period > LAST_PERIOD) | (
        (period == LAST_PERIOD) & F.col("time").rlike(LATE_CLOCK_PATTERN)
    )
    is_close = F.col("score_diff_before").between(-CLUTCH_MARGIN, CLUTCH_MARGIN)
    is_clutch = F.col("clutch")
    is_made = F.col("shot_made") == 1
    return (
        _drop_null_players(current_shots)
        .withColumn("clutch", (is_close & is_late).eqNullSafe(True))
        .groupBy("player_id")
        .agg(
            F.count_if(is_clutch).alias("clutch_attempts"),
            F.count_if(is_clutch & is_made).alias("clutch_made"),
            F.count_distinct(F.when(is_clutch, F.col("game_id"))).alias("clutch_games"),
            F.sum(F.when(is_clutch, F.col("points_scored"))).alias("clutch_points"),
            F.try_divide(F.count_if(is_clutch & is_made), F.count_if(is_clutch)).alias(
                "clutch_fg_rate"
            ),
            F.count_if(~is_clutch).alias("other_attempts"),
            F.try_divide(
                F.count_if(~is_clutch & is_made), F.count_if(~is_clutch)
            ).alias("other_fg_rate"),
        )
        .filter(F.col("clutch_attempts") > 0)
    )


def player_zone_vs_league(
    current_shots: DataFrame, min_attempts: int = 10
) -> DataFrame:
    """Compare player and league field-goal rates by zone, ranking players with at least ``min_attempts`` there."""
    zone_stats = materialize(
        summarize(
            current_shots, ["player_id", "shot_zone"], attempts="shots", made="baskets"
        )
    )
    league = zone_stats.groupBy("shot_zone").agg(
        (F.sum("made") / F.sum("attempts")).alias("league_fg_rate")
    )
    players = _drop_null_players(zone_stats).withColumn(
        "fg_rate", F.expr("made / attempts")
    )

    qualifies = F.col("attempts") >= min_attempts
    rate_counts = materialize(
        players.filter(qualifies)
        .groupBy("shot_zone", "fg_rate")
        .agg(F.count("*").alias("level"))
    )
    ranks = with_running_aggregates(
        rate_counts,
        ["shot_zone"],
        [-F.col("fg_rate")],
        better=sum_before(F.col("level")),
    )

    total_attempts = F.sum("attempts").over(Window.partitionBy("player_id"))
    shares = players.withColumn("zone_share", F.col("attempts") / total_attempts)
    # Broadcast the league rates, which have only three rows (one per zone).
    joined = skew_safe_join(shares, ranks, ["shot_zone", "fg_rate"], "left").join(
        F.broadcast(league), "shot_zone"
    )
    return joined.select(
        *shares.columns,
        "league_fg_rate",
        F.when(qualifies, F.zeroifnull("better") + 1).alias("zone_rank"),
    )
