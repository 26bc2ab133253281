"""Queries for the dashboard pages and shot chart."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backboard.operators import charts, dashboard, gold, trajectories
from backboard.operators.bronze import get_latest_run
from backboard.operators.joins import matching
from backboard.operators.silver import silver_shots, filter_valid_events
from backboard.queries import inputs
from backboard.queries.inputs import AS_OF
from backboard.schemas import EVENT_KEY, RUN_KEY
from backboard.sources.database import read_export

log = logging.getLogger(__name__)


def gold_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's last update time, assuming each event was processed at 00:00 UTC on its landing date."""
    landing_day_start = F.timestamp_seconds(
        F.unix_date("date").cast("long") * 24 * 3600
    )
    silver = silver_shots(
        read_export(spark, data_dir, "shot_events"), landing_day_start
    )
    return dashboard.gold_freshness(gold.game_stats(silver))


def _read_shots_for_run_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid events. Listing runs needs no deduplication: a run is in gold if and only if it has a valid event."""
    return filter_valid_events(read_export(spark, data_dir, "shot_events"))


def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable run ids, newest first."""
    return dashboard.list_runs(_read_shots_for_run_lists(spark, data_dir))


def list_game_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable game runs with their labels, newest game first."""
    return dashboard.list_game_runs(_read_shots_for_run_lists(spark, data_dir))


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPIs for each run."""
    return dashboard.run_kpis(gold.game_stats(inputs.silver(spark, data_dir)))


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring games of each run."""
    return dashboard.top_games(gold.game_stats(inputs.silver(spark, data_dir)))


def game_overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's position in the run list, KPIs and top games."""
    return dashboard.game_overview_page(gold.game_stats(inputs.silver(spark, data_dir)))


def player_overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game run's label and top 15 scorers."""
    return dashboard.player_overview_page(
        gold.player_stats(inputs.silver(spark, data_dir))
    )


def latest_run_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top scorers of the latest run. Only that run is cleaned."""
    events = filter_valid_events(read_export(spark, data_dir, "shot_events"))
    silver = silver_shots(matching(events, get_latest_run(events)), AS_OF)
    return dashboard.player_overview_page(gold.player_stats(silver))


def career_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring player summaries."""
    return dashboard.career_leaderboard(
        gold.player_performance_summary(inputs.silver(spark, data_dir))
    )


def run_and_player_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the picker options: every game run, newest game first, and the players in each."""
    return dashboard.run_and_player_picker(
        gold.shot_chart_data(inputs.silver(spark, data_dir))
    )


def _read_chart_data_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the chart data for the requested runs, and the requests. Only requested runs need cleaning."""
    requests = read_export(spark, data_dir, "chart_requests")
    events = matching(
        read_export(spark, data_dir, "shot_events"),
        requests.select(*RUN_KEY).distinct(),
    )
    return gold.shot_chart_data(silver_shots(events, AS_OF)), requests


def chart_shot_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shots for each chart request and flag its preview rows."""
    return charts.chart_shot_selection(*_read_chart_data_and_requests(spark, data_dir))


def selection_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shots, makes, shooting percentage and points for each chart request."""
    return charts.selection_metrics(*_read_chart_data_and_requests(spark, data_dir))


def shot_chart_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shot trajectories for each chart request and log the number of rejected requests."""
    chart_data, requests = _read_chart_data_and_requests(spark, data_dir)
    if rejected_count := charts.rejected_requests(requests).count():
        log.warning(
            "Rejected %d chart requests with a peak height outside %d..%d.",
            rejected_count,
            *charts.PEAK_HEIGHT_RANGE,
        )
    return charts.shot_chart_page(chart_data, requests)


def arc_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the parameters of each shot's parabolic trajectory."""
    return trajectories.arc_parameters(
        inputs.silver(spark, data_dir).select(*EVENT_KEY, "x")
    )


def shot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the 102 labelled points of each shot's trajectory."""
    return trajectories.shot_paths(inputs.silver(spark, data_dir))


def shot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot's distance from the hoop, outcome and hover text."""
    return trajectories.shot_statistics(inputs.silver(spark, data_dir))


def court_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shot by its position relative to the court lines."""
    return trajectories.court_regions(
        inputs.silver(spark, data_dir).select(*EVENT_KEY, "x", "y")
    )
