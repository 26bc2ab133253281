"""Queries that train a model on the source shots and apply it."""

from pyspark.sql import DataFrame, SparkSession

from backboard.models import (
    anomalies,
    clusters,
    forecast,
    make_probability,
    ratings,
    win_probability,
)
from backboard.operators.shooting import shot_profiles
from backboard.session import new_scratch_path
from backboard.sources.database import read_export


def adjusted_shooter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each shooter's make rate, adjusted for game difficulty and small sample sizes."""
    return ratings.adjusted_shooter_ratings(read_export(spark, data_dir, "shots"))


def make_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid shot's make probability with a saved model. The latest games are held out of training."""
    shots = read_export(spark, data_dir, "shots")
    predictions, _ = make_probability.train_and_score(
        shots, new_scratch_path(spark, "make-model")
    )
    return predictions


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's win probability after each shot. The latest games are held out of training."""
    predictions, _ = win_probability.win_probabilities(
        read_export(spark, data_dir, "shots")
    )
    return predictions


def learned_shot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster valid shots into twelve zones by location."""
    return clusters.learned_shot_zones(
        read_export(spark, data_dir, "shots"), new_scratch_path(spark, "zone-centres")
    )


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into five archetypes by shot location profile."""
    return clusters.player_archetypes(
        shot_profiles(read_export(spark, data_dir, "shots"))
    )


def next_game_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's forecast and actual points for the latest games."""
    forecasts, _ = forecast.next_game_points_forecast(
        read_export(spark, data_dir, "shots")
    )
    return forecasts


def unusual_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games by how anomalous their shot logs are."""
    return anomalies.rank_anomalous_games(read_export(spark, data_dir, "shots"))
