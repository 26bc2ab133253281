"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from backboard.llm import decontamination, frames, queries
from tests.helpers import get_executed_plan, make_df, collect_sorted
from tests.llm.corpus import (
    PASSAGE,
    collect_multiset,
    make_documents,
    read_rows,
    sha256,
    read_texts,
)


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def make_benchmark(spark, *texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def test_report_matches_brute_force_ngram_search(spark, corpus):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_rows(corpus, "benchmark", "item_id", "text"):
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item_id)
    expected = Counter()
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in read_texts(corpus):
        words = tokenize_words(text)
        matched_positions = set()
        matched_items = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_items.update(
                        str(item) for item in item_ids if item is not None
                    )
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_items),
            sha256(",".join(sorted(matched_items))),
            bool(matched_positions),
        ] += 1
    assert collect_multiset(queries.benchmark_contamination(spark, corpus)) == expected


def test_detects_passage_at_every_offset_around_chunk_boundary(spark):
    starts = range(240, 260)
    documents = make_documents(spark, ["x " * start + PASSAGE for start in starts])
    report = decontamination.contamination_report(
        documents, make_benchmark(spark, PASSAGE)
    )
    assert [row.hit_words for row in report.orderBy("doc_id").collect()] == [
        [*range(n, n + 14)] for n in starts
    ]
    plan = get_executed_plan(report)
    assert "BroadcastHashJoin [hash" in plan and "Python" not in plan


def test_hash_collisions_do_not_count_as_matches(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.size)
    documents = make_documents(spark, ["short item", "other words", None])
    assert collect_sorted(
        decontamination.drop_contaminated(
            documents, make_benchmark(spark, "short item")
        ),
        "doc_id",
    ) == [
        (1,),
        (2,),
    ]


# Each case gives the Bloom filter's block count and the maximum number of false positives.
@pytest.mark.parametrize("blocks, most_strangers", [(101, 100), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, blocks, most_strangers
):
    monkeypatch.setattr(decontamination, "FILTER_BLOCKS", blocks)
    df = spark.range(-20_000, 3_000).withColumn("hash", F.xxhash64("id"))
    candidate_ids = [
        row_id
        for (row_id,) in collect_sorted(
            decontamination.apply_bloom_filter(df, df.filter("id >= 0")), "id"
        )
    ]
    assert candidate_ids[-3_000:] == list(range(3_000))
    assert len(candidate_ids) - 3_000 <= most_strangers


def test_bloom_filter_fits_within_broadcast_limit():
    assert (
        decontamination.FILTER_BLOCKS * (9 * 8 + frames.ROW_OVERHEAD_BYTES)
        <= frames.MAX_BROADCAST_BYTES
    )


def test_filters_ngrams_before_shuffle_join_with_large_benchmark(
    spark, without_broadcasts
):
    documents = make_documents(spark, [f"so {PASSAGE}", "clean " * 500])
    matches = decontamination._find_ngram_matches(
        documents, make_benchmark(spark, PASSAGE), decontamination.NGRAM_SIZE
    )
    assert collect_sorted(matches, "start") == [(1,), (2,), (3,), (4,), (5,)]
    plan = get_executed_plan(matches)
    expected_nodes = [
        "ShuffledHashJoin [hash",
        "Exchange hashpartitioning(hash",
        "BroadcastHashJoin [block",
        "Generate",
    ]
    assert sorted(expected_nodes, key=plan.index) == expected_nodes


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    cases = {
        f"  Intro: {PASSAGE.upper()}! Énd, {PASSAGE}.": "  Intro: Énd, ",
        "A SHORT-item\nremains": "A remains",
        PASSAGE: "",
        "Clean,  text": "Clean,  text",
        "": "",
        None: None,
    }
    documents = make_documents(spark, cases).withColumns(
        {"digest": F.lit(1), "hit_words": F.lit(2)}
    )
    cleaned = decontamination.remove_contaminated_spans(
        documents, make_benchmark(spark, PASSAGE, "short item")
    )
    assert cleaned.columns == documents.columns
    assert collect_sorted(cleaned) == [
        (doc_id, text, 1, 2) for doc_id, text in enumerate(cases.values())
    ]
