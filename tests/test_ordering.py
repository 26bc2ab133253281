"""Test sliced running aggregates and top-N per group against pure Python reference results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from backboard.operators import ordering
from backboard.session import materialize
from tests.helpers import get_executed_plan, make_df, settings, collect_sorted

SCHEMA = "id long, key long, word string, value long"


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    words = [None, "", "a", "A", "é", "￿", "🏀", 'q"\\', "line\nbreak"]
    return [
        (
            row_id,
            rng.choice([1, 1, None, rng.randrange(40)]),
            rng.choice(words),
            rng.choice([None] * 30 + [-5, 0, 9]),
        )
        for row_id in range(1500)
    ]


@pytest.mark.parametrize("sliced", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan(
    request, spark, records, keys, sliced
):
    if sliced:
        request.getfixturevalue("as_if_large")
    value_col = F.col("value")
    result_df = ordering.with_running_aggregates(
        make_df(spark, SCHEMA, records),
        keys,
        ["word", "id"],
        positives=ordering.count_before(value_col > 0),
        total=ordering.sum_before(value_col),
        best=ordering.max_before(value_col),
        latest=ordering.last_before(value_col),
    )

    def group_key(record):
        return nulls_first_key(record[1] if keys else None)

    expected = []
    for _, group in groupby(
        sorted(records, key=lambda r: group_key(r) + nulls_first_key(r[2], r[0])),
        group_key,
    ):
        preceding = []
        for row_id, _, _, current in group:
            aggregates = (
                (sum(preceding), max(preceding), preceding[-1])
                if preceding
                else (None, None, None)
            )
            expected.append(
                (row_id, sum(value > 0 for value in preceding), *aggregates)
            )
            preceding += [] if current is None else [current]
    assert collect_sorted(
        result_df, "id", "positives", "total", "best", "latest"
    ) == sorted(expected)
    assert ("_slice" in get_executed_plan(result_df)) == sliced


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(400_000).selectExpr("id", "if(id % 10 < 8, -1, id % 1000) AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = ordering.with_row_number(df, ["key"], ["id"], "place")
        stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.max("place").alias("last")
        )
        partition_sizes, max_row_numbers = zip(
            *collect_sorted(stats_df, "size", "last")
        )
    assert max(max_row_numbers) == 320_000
    assert max(partition_sizes) < 320_000 / 3


def test_row_number_scales_to_max_slice_count(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(ordering, "SLICES_PER_TASK", ordering.MAX_SLICES)
    numbered_df = ordering.with_row_number(spark.range(300_000), [], ["id"], "place")
    assert numbered_df.filter("place = id + 1").count() == 300_000


@pytest.mark.parametrize("limit", [3, 1100])
def test_top_n_below_and_above_window_group_limit_threshold(spark, limit):
    df = spark.range(9000, numPartitions=3).selectExpr("id", "nullif(id % 2, 0) AS key")
    top_df = ordering.top_n_per_group(df, ["key"], [F.desc("id")], limit, rank="place")
    expected = [
        (row_id, (8999 - row_id) // 2 + 1) for row_id in range(9000 - 2 * limit, 9000)
    ]
    assert collect_sorted(top_df, "id", "place") == expected


def test_struct_fields_can_be_selected_after_sliced_row_number(spark, as_if_large):
    df = spark.range(200).selectExpr(
        "id", "named_struct('a', id + 1, 'b', id + 2, 'c', id + 3, 'd', id + 4) AS top"
    )
    numbered_df = ordering.with_row_number(materialize(df), [], ["id"], "place").select(
        "place", "top.b", "top.c", "top.d"
    )
    assert collect_sorted(numbered_df) == [
        (row_num, row_num + 1, row_num + 2, row_num + 3) for row_num in range(1, 201)
    ]
