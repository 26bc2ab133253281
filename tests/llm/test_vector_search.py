"""Tests for branch-and-bound vector search against brute-force scoring."""

import math
import random

import numpy as np
import pytest

from backboard.llm import queries, vector_search
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import read_rows


def brute_force_top_k(query_ids, vectors, k, exclude_self=True):
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            set(scores) - {query_id} if exclude_self else scores,
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return results


def test_top_five_neighbors_match_brute_force(spark, corpus):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding]
        for vec_id, embedding in read_rows(corpus, "embeddings", "vec_id", "embedding")
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert collect_sorted(queries.nearest_vectors(spark, corpus)) == brute_force_top_k(
        query_ids, vectors, 5
    )


@pytest.mark.parametrize(
    "count, k, offset, skip_own",
    [(150, 3, 0, True), (60, 4, 2**27, True), (3, 9, 0, False)],
)
def test_top_k_handles_multiple_blocks_ties_large_scores_and_few_candidates(
    spark, monkeypatch, count, k, offset, skip_own
):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 1500)
    rng = random.Random(count)
    vectors = {
        vec_id: [rng.randint(-1, 1) + offset * (-1) ** vec_id for _ in range(35)]
        for vec_id in range(count)
    }
    vectors.update(dict.fromkeys(range(0, count, 3), vectors[0]))
    vectors_df = make_df(spark, "vec_id long, vector array<long>", vectors.items())
    top_k_df = vector_search.top_inner_products(vectors_df, vectors_df, k, skip_own)
    assert collect_sorted(top_k_df) == brute_force_top_k(vectors, vectors, k, skip_own)


def test_prunes_candidates_before_reading_trailing_dimensions():
    vectors = (
        np.random.default_rng(0).normal(size=(2, 16, 500))
        * np.array([100, 1])[:, None, None]
    )
    norms = vector_search.remaining_norms(vectors)
    exact_scores = np.einsum("sd,sdn->n", vectors[:, :, 0], vectors)
    # Inflate the trailing dimensions of below-median candidates so they would rank first unless pruned early.
    inflated_vectors = vectors.copy()
    inflated_vectors[1, :, exact_scores < np.median(exact_scores)] = (
        1e9 * vectors[1, :, 0]
    )
    exclusion_mask = np.zeros((1, 500), bool)
    candidate_indices, _ = vector_search.branch_and_bound(
        vectors[:, :, :1], norms[:, :1], inflated_vectors, norms, exclusion_mask, 5
    )
    assert sorted(candidate_indices) == sorted(np.argsort(-exact_scores)[:5])
