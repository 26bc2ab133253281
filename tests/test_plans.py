"""Test the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F

from backboard.operators import bronze, dashboard
from backboard.operators.joins import skew_safe_join, matching, not_matching
from backboard.operators.silver import silver_shots
from backboard.queries import all_queries, inputs
from tests.helpers import NOW, get_executed_plan, settings


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def planned(spark, sample_dir):
    return lambda name: get_physical_plan(all_queries()[name](spark, sample_dir))


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    planned,
):
    after_shuffle, before_shuffle = planned("silver_shots").split("Exchange")
    assert (
        re.search("WindowGroupLimit.*Partial", before_shuffle)
        and "Window " in after_shuffle
    )
    assert re.search(
        r"PushedFilters: \[.*\(type,SHOT\).*IsNotNull\(result\)", before_shuffle
    )


def test_labels_are_computed_before_exploding_points(planned):
    after_explode, before_explode = planned("shot_paths").split("Generate")
    assert "format_number" in before_explode and "format_number" not in after_explode


@pytest.mark.parametrize("name", ["shot_paths", "shot_chart_page"])
def test_labels_are_computed_before_repartitioning_for_explode(planned, name):
    last_stage, upstream_plan = planned(name).split("Exchange", 1)
    assert "Generate" in last_stage and "format_number" not in last_stage
    assert "REPARTITION_BY_NUM" in upstream_plan.splitlines()[0]


def test_reports_prune_unused_columns(planned):
    assert "score_after_shot" not in planned("cleaning_report") + planned(
        "game_flow"
    ) + planned("shot_hotspots")


def test_top_n_queries_avoid_global_sort(planned):
    assert "TakeOrderedAndProject" in planned("career_leaderboard")
    for name, limit in (("player_overview_page", 15), ("career_chart_sample", 50)):
        assert f"row_number(), {limit}, Partial" in planned(name)


def test_filters_on_parsed_fields_do_not_reparse_json(spark, sample_dir):
    events_df = bronze.scan_bronze_lines(
        inputs.read_bronze_archive(spark, sample_dir).lines()
    )
    assert get_physical_plan(silver_shots(events_df, NOW)).count(
        "from_json"
    ) == get_physical_plan(events_df).count("from_json")


def test_dashboard_page_pushes_down_run_filter(spark, sample_dir, tmp_path):
    all_queries()["player_stats"](spark, sample_dir).write.parquet(
        str(tmp_path / "stats")
    )
    page_df = dashboard.player_overview_page(
        spark.read.parquet(str(tmp_path / "stats"))
    )
    assert "EqualTo(game_id,202), EqualTo(run_id,707)" in get_physical_plan(
        page_df.filter("game_id = 202 AND run_id = 707")
    )


@pytest.mark.parametrize(
    "join",
    [
        matching,
        not_matching,
        lambda df, keys_df: skew_safe_join(df, keys_df, ["key"], "left"),
    ],
)
def test_skew_join_optimization_applies_between_aggregations_on_join_key(spark, join):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    keys_df = df.groupBy("key").count().filter("count = 1").select("key")
    small_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, small_scale_conf):
        agg_df = (
            join(df, keys_df)
            .groupBy("key")
            .agg(F.sum(F.length("text")).alias("size"))
            .agg(F.max("size"))
        )
        assert "skew=true" in get_executed_plan(agg_df)
