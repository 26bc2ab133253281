"""Career, game and shot location queries for analysts and scouts."""

from pyspark.sql import DataFrame, SparkSession

from backboard.operators import (
    careers,
    neighbours,
    plays,
    pools,
    shooting,
    sides,
    sketches,
)
from backboard.plans.activity import write_daily_player_sketches
from backboard.queries import inputs
from backboard.session import new_scratch_path
from backboard.sources.database import read_export


def player_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's career totals, counting every game once."""
    return careers.player_career_totals(inputs.read_current_shots(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-game rolling averages, cumulative points and career highs per player and game."""
    return careers.player_rolling_form(inputs.read_current_shots(spark, data_dir))


def player_zone_vs_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's accuracy by zone against the rest of the league."""
    return careers.player_zone_vs_league(inputs.read_current_shots(spark, data_dir))


def clutch_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's shooting late in close games with their other shots."""
    return careers.clutch_shooting(inputs.read_current_shots(spark, data_dir))


def shooting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest streaks and their accuracy after a make and after a miss."""
    return plays.shooting_streaks(read_export(spark, data_dir, "shots"))


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's lead changes, ties, largest leads and final margin."""
    return plays.game_flow(read_export(spark, data_dir, "shots"))


def scoring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stretches of at least eight unanswered points."""
    return plays.scoring_bursts(read_export(spark, data_dir, "shots"))


def court_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league-wide shot volume, accuracy and scoring efficiency per two-foot grid cell."""
    return shooting.build_court_heatmap(inputs.read_current_shots(spark, data_dir))


def shooting_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shooting by period, zone and shot value, with all subtotals."""
    return shooting.compute_shooting_subtotals(
        inputs.read_current_shots(spark, data_dir)
    )


def points_above_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's points with what other players score from the same distances."""
    return shooting.compute_points_above_expected(read_export(spark, data_dir, "shots"))


def shot_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the court areas each player shoots from most often."""
    return shooting.shot_hotspots(read_export(spark, data_dir, "shots"))


def similar_shooters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's five nearest neighbours by shot profile."""
    return neighbours.find_similar_shooters(
        shooting.shot_profiles(read_export(spark, data_dir, "shots"))
    )


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players linked by shared games."""
    return pools.find_player_pools(read_export(spark, data_dir, "shots"))


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate shot distance quantiles, per player and overall."""
    return sketches.approx_distance_quantiles(read_export(spark, data_dir, "shots"))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily player sketches and use them to estimate daily, weekly and cumulative distinct shooters."""
    daily_sketches = write_daily_player_sketches(
        read_export(spark, data_dir, "shot_events"),
        new_scratch_path(spark, "daily-players"),
    )
    return sketches.approx_active_players(daily_sketches.read())


def career_chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an unbiased, deterministic sample of fifty shots per player, with sampling weights."""
    return sketches.career_chart_sample(read_export(spark, data_dir, "shots"))


def player_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each player's side (home or away) in each game, with the basis for the inference."""
    return sides.player_sides(read_export(spark, data_dir, "shots"))
