"""Tests for serving filtered dashboard pages from gold tables registered in the catalog."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from backboard import schemas
from backboard.plans.compaction import compact_gold_tables
from backboard.plans.gold import silver_to_gold
from backboard.plans.serving import Dashboard, UnknownSelectionError
from backboard.plans.silver import write_events_to_silver
from backboard.sources import catalog
from backboard.sources.lake import Lake
from tests.helpers import (
    NOW,
    event,
    get_executed_plan,
    make_df,
    settings,
    collect_sorted,
)

EVENTS = [
    event(1, 1, 30),
    event(2, 50_000, 20, player_id=None, shot_type="3pt"),
    event(3, 50_000, 20, player_id=8),
    event(5, 50_000, 20, result=0),
    event(4, 50_000, 20),
]


def load(lake, events):
    write_events_to_silver(
        make_df(lake.spark, schemas.LANDED_EVENTS, events), lake.silver, NOW
    )
    silver_to_gold(lake.silver, lake.gold)


def make_registered_lake(spark, root_dir):
    lake = Lake(spark, str(root_dir))
    namespace = f"pages_{uuid.uuid4().hex}"
    load(lake, EVENTS)
    catalog.register_gold(lake.gold, namespace)
    return lake, namespace


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    lake, namespace = make_registered_lake(spark, tmp_path_factory.mktemp("served"))
    return lake, namespace, Dashboard(spark, namespace)


def test_pages_default_to_latest_options_and_apply_selection(served):
    *_, dashboard = served
    assert collect_sorted(
        dashboard.serve("game").rows, "run_id", "game_id", "total_points"
    ) == [(30, 1, 2)]
    assert collect_sorted(dashboard.serve("game", run_id=20).headline) == [
        (20, 1, 7, 4, 75.0)
    ]
    assert collect_sorted(
        dashboard.serve("player").rows, "scorer_rank", "player_id"
    ) == [(1, None), (2, 7), (3, 8)]
    assert collect_sorted(
        dashboard.serve("player", label="Game 1 / Run 30").rows, "player_id", "points"
    ) == [(7, 2)]
    chart = dashboard.serve("chart")
    assert collect_sorted(chart.rows, "player_id", "event_id") == [(7, 4), (7, 5)]
    assert collect_sorted(chart.headline) == [(2, 1, 50.0, 2)]
    assert collect_sorted(chart.choices, "label") == [
        ("Game 1 / Run 30",),
        ("Game 50000 / Run 20",),
    ]
    assert collect_sorted(
        dashboard.serve("chart", player_id=8, missed_only=True).headline
    ) == [(0, 0, 0.0, 0)]


def test_selection_prunes_to_single_partition(spark, served):
    lake, namespace, dashboard = served
    query = f"SELECT * FROM {namespace}.shot_chart_data WHERE {catalog.build_game_filter('shot_chart_data', ':game')}"
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        for df in (
            dashboard.serve("player").rows,
            dashboard.serve("chart").rows,
            spark.sql(query, {"game": 50_000}),
        ):
            plan = get_executed_plan(df)
            assert (
                "InMemoryFileIndex(1 paths)" in plan
                and "/id_range=" in plan
                and "/id_range=0" not in plan
            )
    assert {
        len(df.inputFiles()) for df in lake.gold.read_all(game_id=1, run_id=30).values()
    } == {1}


def test_unknown_selection_or_namespace_raises(spark, served):
    *_, dashboard = served
    unknown_selections = [
        ("game", "run_id", 1),
        ("player", "label", "Game 1 / Run 20"),
        ("chart", "label", "latest"),
    ]
    for page, param, value in [
        *unknown_selections,
        ("chart", "player_id", 1),
        ("team", "label", None),
    ]:
        with pytest.raises(UnknownSelectionError):
            dashboard.serve(page, **{param: value})
    with pytest.raises(AnalysisException):
        Dashboard(spark, "nowhere").serve("game")


def test_catalog_tables_stay_complete_after_loads_and_compaction(spark, tmp_path):
    lake, namespace = make_registered_lake(spark, tmp_path)

    def read_event_ids():
        return [
            event_id
            for (event_id,) in collect_sorted(
                spark.table(f"{namespace}.shot_chart_data"), "event_id"
            )
        ]

    assert read_event_ids() == [1, 2, 3, 4, 5]
    load(lake, [event(6, 900_000, 31), event(7, 1, 30), event(8, 50_000, 32)])
    assert read_event_ids() == [2, 3, 4, 5, 6, 7, 8]
    compaction = compact_gold_tables(lake.gold)["shot_chart_data"]
    assert compaction.files_after < compaction.files_before
    assert read_event_ids() == [2, 3, 4, 5, 6, 7, 8]
