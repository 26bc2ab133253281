"""Tests against hand-computed results for one small game, to catch bugs shared by a query and its reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from backboard import schemas
from backboard.functions import labels
from backboard.operators import charts, dashboard, gold, quality
from backboard.operators.silver import get_rejected_events, silver_shots
from tests.helpers import NOW, event, make_df, collect_sorted

GAME_EVENTS = [
    event(1, x=3.0, y=4.0),
    event(2, x=6.0, y=8.0, result=0),
    event(3, x=0.0, y=23.75, period=2, shot_type="3pt"),
    event(3, x=0.0, y=23.75, period=2, shot_type="3pt"),
    event(4, x=25.0, y=0.0, period=2, player_id=8),
    event(5, x=-3.0, y=4.0, period=3, player_id=8, shot_type="ft"),
    event(6, x=100.0, y=0.0, period=5, player_id=8, shot_type=None, result=0),
    event(7, result=None),
    event(8, x=None),
    event(9, type=None),
]


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, schemas.LANDED_EVENTS, GAME_EVENTS)


@pytest.fixture(scope="module")
def silver(events):
    return silver_shots(events, NOW)


def clean(spark, rows):
    return silver_shots(make_df(spark, schemas.LANDED_EVENTS, rows), NOW)


def test_derives_zone_from_distance_and_points_from_shot_type(silver):
    columns = (
        "event_id",
        "shot_distance",
        "shot_zone",
        "points_scored",
        "is_valid_coordinates",
        "is_valid_shot_type",
    )
    assert collect_sorted(silver, *columns) == [
        (1, 5.0, "paint", 2, True, True),
        (2, 10.0, "mid_range", 0, True, True),
        (3, 23.75, "three_point", 3, True, True),
        (4, 25.0, "three_point", 2, True, True),
        (5, 5.0, "paint", 2, False, False),
        (6, 100.0, "three_point", 0, True, None),
    ]


def test_silver_and_gold_match_declared_schemas(silver):
    assert silver.schema.simpleString() == schemas.SILVER.simpleString()
    for name, build_table in gold.GOLD_TABLES.items():
        assert (
            build_table(silver).schema.simpleString()
            == schemas.GOLD[name].simpleString()
        )


def test_reports_account_for_every_event(events, silver):
    assert collect_sorted(quality.cleaning_report(events)) == [
        (1, 17, 9, 2, 1, 6, 3, pytest.approx(100 / 3))
    ]
    assert collect_sorted(quality.build_quality_report(silver)) == [(1, 17, 6, 1, 1, 1)]
    expected_reasons = [
        (3, "duplicate"),
        (7, "missing_result"),
        (8, "missing_x"),
        (9, "not_a_shot"),
    ]
    assert (
        collect_sorted(get_rejected_events(events), "event_id", "reason")
        == expected_reasons
    )


def test_player_stats(silver):
    columns = (
        "player_id",
        "total_points",
        "three_point_percentage",
        "two_point_percentage",
        "effective_fg_percentage",
    )
    assert collect_sorted(gold.player_stats(silver), *columns) == [
        (7, 5, 100.0, 50.0, pytest.approx(250 / 3)),
        (8, 4, None, 100.0, pytest.approx(200 / 3)),
    ]


def test_game_stats(silver):
    [row] = collect_sorted(gold.game_stats(silver).drop("last_updated"))
    assert row == pytest.approx(
        (1, 17, 6, 4, 9, 2 / 3, 28.125, 2, 5, 1, 3, 6, 3.0, 100 / 6)
    )


def test_deduplication_keeps_earliest_emitted_event_per_run(spark):
    duplicates = [
        event(1, emitted_at=None, x=1.0),
        event(1, emitted_at="b", x=2.0),
        event(1, emitted_at="a", x=4.0),
        event(1, emitted_at="a", x=3.0),
        event(1, emitted_at="", x=None),
        event(1, run_id=18, x=5.0),
        event(1, run_id=None, x=6.0),
    ]
    assert collect_sorted(clean(spark, duplicates), "run_id", "x") == [
        (None, 6.0),
        (17, 3.0),
        (18, 5.0),
    ]


def test_result_of_two_doubles_points_but_is_labeled_missed(spark):
    chart_df = gold.shot_chart_data(clean(spark, [event(1, result=2)]))
    assert collect_sorted(chart_df, "points_scored", "shot_outcome") == [(4, "missed")]


def test_distance_formatting_matches_python(spark):
    distances = [step / 20 for step in range(2000)] + [1234567.85, math.nan, math.inf]
    descriptions_df = make_df(spark, "d double", [(d,) for d in distances]).select(
        labels.shot_description(F.lit(None), F.col("d")).alias("text")
    )
    assert sorted(row.text for row in descriptions_df.collect()) == sorted(
        f"None - {d:.1f}ft" for d in distances
    )


def test_run_label_round_trips(spark):
    runs = make_df(spark, schemas.RUNS, [(1, 17), (-2, 2**40)])
    parsed_ids = labels.parse_run_label(
        labels.run_label(F.col("game_id"), F.col("run_id"))
    )
    assert collect_sorted(
        runs.select(parsed_ids.alias("ids")).select("ids.*")
    ) == collect_sorted(runs)
    assert tuple(runs.select(labels.parse_run_label(F.lit("Game 1"))).first()[0]) == (
        None,
        None,
    )


def test_chart_limit_applies_before_outcome_filter(spark):
    shots = clean(
        spark, [event(event_id, result=event_id % 2) for event_id in range(5200)]
    )
    chart_df = gold.shot_chart_data(shots).repartition(5)
    requests = make_df(
        spark,
        schemas.CHART_REQUESTS,
        [(1, 1, 17, 7, True, True, 17), (2, 1, 17, None, None, None, 21)],
    )
    selected_shots = collect_sorted(
        charts.chart_shot_selection(chart_df, requests), "event_id", "in_preview"
    )
    assert selected_shots == [
        (event_id, event_id < 100) for event_id in range(1, 5000, 2)
    ]
    assert collect_sorted(charts.selection_metrics(chart_df, requests)) == [
        (1, 2500, 2500, 100.0, 5000),
        (2, 0, 0, 0.0, 0),
    ]
    assert collect_sorted(charts.rejected_requests(requests), "request_id") == [(2,)]


def test_summary_metrics_include_games_outside_top_100(spark):
    stats = gold.game_stats(
        clean(spark, [event(1, game_id=game_id) for game_id in range(1, 121)])
    )
    page = collect_sorted(
        dashboard.game_overview_page(stats), "game_id", "game_rank", "games", "points"
    )
    assert page == [(game_id, game_id, 120, 240) for game_id in range(1, 101)]
