"""The dashboard's overview pages, computed from gold for all runs at once.

To query a single run, filter the gold table first; the predicate is pushed down to the Parquet scan.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backboard.functions.labels import run_label
from backboard.operators.joins import skew_safe_join
from backboard.operators.ordering import (
    top_n_per_group,
    descending_sort_key,
    with_row_number,
)
from backboard.schemas import RUN_KEY
from backboard.session import materialize

# Row limits for the dashboard lists.
TOP_GAMES = 100
TOP_SCORERS = 15
TOP_SUMMARIES = 50


def _drop_null_runs(gold: DataFrame) -> DataFrame:
    """Drop rows with a null ``run_id``, which cannot be selected on any page."""
    return gold.filter(F.col("run_id").isNotNull())


def _with_run_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", run_label(F.col("game_id"), F.col("run_id")))


def gold_freshness(game_stats: DataFrame) -> DataFrame:
    """Return one row with gold's latest update time, total run count and number of runs updated at that time."""
    return (
        game_stats.groupBy("last_updated")
        .count()
        .agg(
            F.max("last_updated").alias("latest_ts"),
            F.zeroifnull(F.sum("count")).alias("runs_total"),
            F.zeroifnull(F.max_by("count", "last_updated")).alias("runs_at_latest"),
        )
    )


def list_runs(gold: DataFrame) -> DataFrame:
    """Return the distinct run ids with their ``run_position``, newest first."""
    runs = materialize(_drop_null_runs(gold).select("run_id").distinct())
    return with_row_number(runs, [], [descending_sort_key("run_id")], "run_position")


def list_game_runs(gold: DataFrame) -> DataFrame:
    """Return the distinct game runs with their ``label`` and ``run_position``, newest game first."""
    runs = materialize(_drop_null_runs(gold).select(*RUN_KEY).distinct())
    return _with_run_label(
        with_row_number(
            runs,
            [],
            [descending_sort_key("game_id"), descending_sort_key("run_id")],
            "run_position",
        )
    )


def list_players(gold: DataFrame) -> DataFrame:
    """Return the distinct players in each game run with their ``player_position``; a null id sorts first."""
    players = materialize(
        _drop_null_runs(gold).select(*RUN_KEY, "player_id").distinct()
    )
    return with_row_number(players, RUN_KEY, ["player_id"], "player_position")


def run_and_player_picker(gold: DataFrame) -> DataFrame:
    """Return the options for the shot chart page's game run and player selectors."""
    players = list_players(gold)
    return skew_safe_join(players, list_game_runs(players), RUN_KEY).select(
        *RUN_KEY, "player_id", "label", "run_position", "player_position"
    )


def run_kpis(game_stats: DataFrame) -> DataFrame:
    """Compute the KPIs for each run. ``fg_pct`` is an unweighted average over the run's games."""
    return (
        _drop_null_runs(game_stats)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("games"),
            F.zeroifnull(F.sum("total_points")).alias("points"),
            F.zeroifnull(F.sum("total_shots")).alias("shots"),
            F.zeroifnull(F.avg("overall_shooting_percentage") * 100).alias("fg_pct"),
        )
    )


def top_games(game_stats: DataFrame, limit: int = TOP_GAMES) -> DataFrame:
    """Return the highest-scoring games in each run."""
    order_by = [F.desc_nulls_last("total_points"), "game_id"]
    return top_n_per_group(
        _drop_null_runs(game_stats), ["run_id"], order_by, limit, rank="game_rank"
    ).select(
        "run_id",
        "game_id",
        "game_rank",
        "total_points",
        "total_shots",
        "overall_shooting_percentage",
        "avg_shot_distance",
        "unique_players",
        "last_updated",
    )


def game_overview_page(game_stats: DataFrame) -> DataFrame:
    """Return each run's top games, joined with its ``run_position`` and KPIs."""
    stats = materialize(_drop_null_runs(game_stats))
    games = top_games(stats)
    page = games.join(run_kpis(stats), "run_id").join(list_runs(stats), "run_id")
    leading_columns = [
        "run_id",
        "game_id",
        "run_position",
        "game_rank",
        "games",
        "points",
        "shots",
        "fg_pct",
    ]
    return page.select(
        *leading_columns,
        *(name for name in games.columns if name not in leading_columns)
    )


def top_scorers(player_stats: DataFrame, limit: int = TOP_SCORERS) -> DataFrame:
    """Return the highest-scoring players in each game run. A null ``player_id`` is ranked as a single player."""
    scorers = _drop_null_runs(player_stats).select(
        *RUN_KEY, "player_id", F.col("total_points").alias("points")
    )
    order_by = [F.desc_nulls_last("points"), F.asc_nulls_last("player_id")]
    return top_n_per_group(scorers, RUN_KEY, order_by, limit, rank="scorer_rank")


def player_overview_page(player_stats: DataFrame) -> DataFrame:
    """Return each game run's top scorers with the run label."""
    return _with_run_label(top_scorers(player_stats))


def career_leaderboard(summary: DataFrame, limit: int = TOP_SUMMARIES) -> DataFrame:
    """Rank the highest-scoring player summaries across runs. The limit keeps the single-partition window small."""
    order_by = [
        F.desc_nulls_last("career_points"),
        *(F.asc_nulls_last(name) for name in ("player_id", *RUN_KEY)),
    ]
    return (
        summary.orderBy(*order_by)
        .limit(limit)
        .withColumn("board_rank", F.row_number().over(Window.orderBy(*order_by)))
    )
