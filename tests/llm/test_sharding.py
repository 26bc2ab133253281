"""Tests that shards are balanced and complete, slots are contiguous, and label propagation reduces cut edges."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backboard.llm import queries, sharding
from backboard.session import stage
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import read_texts

EDGE_SCHEMA = "doc_id long, other_id long"


def test_assigns_each_document_one_slot_in_size_balanced_shards(
    spark, corpus, sample_dir
):
    assignments = queries.balanced_shards(spark, corpus).collect()
    texts = read_texts(corpus)
    encoded_texts = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    assert Counter(row[:3] for row in assignments) == Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_texts
    )
    assert {(row.law, row.grown_shard, 0 <= row.shard < 40) for row in assignments} <= {
        ("bytes", None, True)
    }
    sizes = [row.size for row in assignments]
    for shard in range(40):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 40) <= max(
            sizes, default=0
        )

    if corpus == sample_dir:
        shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
        shards_by_text = defaultdict(set)
        for doc_id, text in texts:
            shards_by_text[text].add(shard_by_doc_id[doc_id])
        assert len(shards_by_text) < len(texts) and set(
            map(len, shards_by_text.values())
        ) == {1}


def test_colocates_communities_when_all_documents_are_linked_and_shards_are_full(spark):
    rng = random.Random(0)
    items_df = make_df(
        spark, "doc_id long, size long", [(doc_id, 1) for doc_id in range(402)]
    )
    edges = {
        (doc_id, doc_id // 10 * 10 + rng.randrange(10))
        for doc_id in range(402)
        for _ in range(3)
    }
    edges_df = make_df(spark, EDGE_SCHEMA, edges)
    initial_df, refined_df = (
        stage(sharding.assign_balanced_shards(items_df, edges_df, 4, rounds))
        for rounds in (0, 5)
    )
    assert sorted(
        count for _, count in collect_sorted(refined_df.groupBy("shard").count())
    ) == [100, 100, 101, 101]
    assert (
        sharding.find_cut_edges(refined_df, edges_df).count()
        < 0.4 * sharding.find_cut_edges(initial_df, edges_df).count()
    )


def test_small_rows_offset_skew_from_large_rows(spark):
    rng = random.Random(0)
    sizes = [
        *(rng.randint(10_000, 30_000) for _ in range(9)),
        *(rng.randint(16, 400) for _ in range(2_000)),
    ]
    items_df = make_df(spark, "doc_id long, size long", enumerate(sizes))
    assignments_df = sharding.assign_balanced_shards(
        items_df, make_df(spark, EDGE_SCHEMA, []), 8, rounds=0
    )
    shard_sizes = [
        size for _, size in collect_sorted(assignments_df.groupBy("shard").sum("size"))
    ]
    assert sum(shard_sizes) == sum(sizes) and shard_sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=400
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    capacities=st.lists(st.integers(-5, 30), min_size=1, max_size=6).filter(
        lambda values: sum(values) >= 0
    ),
    data=st.data(),
)
def test_water_filling_matches_greedy_unit_allocation(capacities, data):
    amount = data.draw(st.integers(0, sum(capacities)))
    remaining = list(capacities)
    for _ in range(amount):
        remaining[remaining.index(max(remaining))] -= 1
    assert sharding.allocate_by_water_filling(capacities, amount) == [
        before - after for before, after in zip(capacities, remaining)
    ]


def test_oversized_group_or_skewed_id_is_split_across_shards(spark, monkeypatch):
    monkeypatch.setattr("backboard.operators.ordering.MIN_SLICE_ROWS", 10)
    rows = [
        *((doc_id, 1, "x") for doc_id in range(200)),
        *[(500, 1, "x")] * 100,
        (None, None, "x"),
        (600, -5, "x"),
    ]
    edges = [
        *((doc_id, 0) for doc_id in range(100)),
        (500, 150),
        (500, 150),
        (None, 1),
        (7, 999),
    ]
    items_df = make_df(spark, "doc_id long, size long, shard string", rows)
    assignments_df = stage(
        sharding.assign_balanced_shards(
            items_df, make_df(spark, EDGE_SCHEMA, edges), 6, rounds=3
        )
    )
    assert assignments_df.columns == [
        "doc_id",
        "size",
        "shard",
        "slot",
    ] and assignments_df.count() == len(rows)
    assert collect_sorted(
        assignments_df.filter("size = 1").groupBy("shard").count()
    ) == [(shard, 50) for shard in range(6)]
    with pytest.raises(ValueError, match="one shard"):
        sharding.assign_balanced_shards(items_df, make_df(spark, EDGE_SCHEMA, []), 0)
