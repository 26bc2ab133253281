"""Exact top-k search by integer inner product, using columnar branch and bound.

The method follows de Vries et al., "Efficient k-NN search on vertically decomposed data" (2002).
Candidates are stored by dimension, and scores are accumulated a few dimensions per step. The
remainder of a score is bounded by the product of the two remaining norms; after each step,
candidates that can no longer reach any query's top k are pruned.

Queries and candidates are both hash-partitioned into blocks of bounded size and every pair of blocks is
cogrouped, so neither side is broadcast or collected, and a frequently repeated vector causes no skew.
Columns other than ``vec_id`` and ``vector`` are ignored, whatever their names.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backboard.llm.shipping import ship_library
from backboard.operators.ordering import top_n_per_group
from backboard.session import stage

COMPONENTS_PER_BLOCK = 1 << 19
DIMENSIONS_PER_STEP = 16
QUERIES_PER_BATCH = 16
MAX_SQUARED_NORM = 2.0**61

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)`` in double precision; null if non-finite or out of long range."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**63, F.floor(component))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties go to the smaller ``vec_id``.
    With ``exclude_self``, a query never matches its own id. Short vectors are padded with zeros.
    Rows are deduplicated, and different queries with the same id share one ranking. A row is dropped
    if its id, its vector or a component is null, or if its scores could overflow (``MAX_SQUARED_NORM``).
    The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ship_library(queries.sparkSession)
    queries, num_query_blocks = _assign_blocks(queries, "query_block")
    candidates, num_candidate_blocks = _assign_blocks(candidates, "candidate_block")

    def replicate_and_group(df: DataFrame, name: str, num_blocks: int):
        replicated = df.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        return replicated.groupBy("query_block", "candidate_block")

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_block(
                query_block, candidate_block.sort_by("vec_id"), k, exclude_self
            ),
            _MATCH_SCHEMA,
        )

    query_groups = replicate_and_group(queries, "candidate_block", num_candidate_blocks)
    candidate_groups = replicate_and_group(candidates, "query_block", num_query_blocks)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    top_matches = top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Return the distinct valid rows with their block id in the column ``name``, and the number of blocks."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    valid_df = stage(
        df.filter(
            F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
        ).distinct()
    )
    padded_length = F.greatest(F.max(F.size("vector")), F.lit(DIMENSIONS_PER_STEP))
    [(num_components,)] = valid_df.agg(F.count("*") * padded_length).collect()
    num_blocks = num_components // COMPONENTS_PER_BLOCK + 1
    return (
        valid_df.withColumn(
            name, F.pmod(F.hash("vec_id", "vector"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _search_block(
    query_block: pa.Table, candidate_block: pa.Table, k: int, exclude_self: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches per query for one pair of blocks. Candidates must be sorted by id."""
    if not query_block.num_rows or not candidate_block.num_rows:
        return
    max_length = max(
        pc.max(pc.list_value_length(block["vector"])).as_py()
        for block in (query_block, candidate_block)
    )
    num_steps = max(-(-max_length // DIMENSIONS_PER_STEP), 1)
    queries, candidates = (
        _pad_and_transpose(block["vector"], num_steps * DIMENSIONS_PER_STEP)
        for block in (query_block, candidate_block)
    )
    dimension_order = np.argsort(
        -_squares(queries).sum(axis=1) * _squares(candidates).sum(axis=1)
    )
    queries, candidates = (
        matrix[dimension_order].reshape(num_steps, DIMENSIONS_PER_STEP, -1)
        for matrix in (queries, candidates)
    )
    query_norms = remaining_norms(queries)
    candidate_norms = remaining_norms(candidates)
    if query_norms.max() * candidate_norms.max() < 2.0**52:
        # Sums in this range are exact in float64, and float64 multiplication is much faster.
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)

    query_ids = query_block["vec_id"].to_numpy()
    candidate_ids = candidate_block["vec_id"].to_numpy()
    for offset in range(0, len(query_ids), QUERIES_PER_BATCH):
        batch = slice(offset, offset + QUERIES_PER_BATCH)
        excluded = (query_ids[batch, None] == candidate_ids) & exclude_self
        active_idx, scores = branch_and_bound(
            queries[:, :, batch],
            query_norms[:, batch],
            candidates,
            candidate_norms,
            excluded,
            k,
        )
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        query_idx, rank_idx = np.nonzero(
            ~np.take_along_axis(excluded, active_idx[top_idx], axis=1)
        )
        match_idx = top_idx[query_idx, rank_idx]
        columns = [
            query_ids[batch][query_idx],
            candidate_ids[active_idx[match_idx]],
            scores[query_idx, match_idx].astype(np.int64),
        ]
        yield pa.record_batch(columns, schema=_MATCH_SCHEMA)


def branch_and_bound(
    queries: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidates that may be in some query's top ``k``, and their exact scores for every query.

    Vectors have shape ``[step, dimension, vector]``. A query's pruning threshold is the lowest full score
    among its current top ``k``; a candidate that cannot reach it is outscored by at least ``k`` others.
    """
    excluded_score = (
        -np.inf if candidates.dtype == np.float64 else -5 * int(MAX_SQUARED_NORM) // 2
    )
    rounding_margin = 1e-9 * query_norms[0] * candidate_norms[0].max()
    active_idx = np.arange(excluded.shape[1])
    scores = np.where(excluded, excluded_score, 0)
    threshold = np.full(len(excluded), -np.inf)
    for step, (query_slice, candidate_slice) in enumerate(
        zip(queries, candidates), start=1
    ):
        scores += query_slice.T @ (
            candidate_slice
            if len(active_idx) == candidate_slice.shape[1]
            else candidate_slice.take(active_idx, axis=1)
        )
        if len(active_idx) <= k:
            continue
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        remaining_scores = np.einsum(
            "sdq,sdqk->qk", queries[step:], candidates[step:, :, active_idx[top_idx]]
        )
        threshold = np.maximum(
            threshold,
            (np.take_along_axis(scores, top_idx, axis=1) + remaining_scores).min(axis=1)
            - rounding_margin,
        )
        keep_mask = (
            scores + np.outer(query_norms[step], candidate_norms[step, active_idx])
            >= threshold[:, None]
        ).any(axis=0)
        if not keep_mask.all():
            active_idx = active_idx[keep_mask]
            scores = scores.compress(keep_mask, axis=1)
    return active_idx, scores


def remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's suffix norm at every step, plus a final 0. The input is ``[step, dimension, vector]``."""
    squared_norms = np.pad(_squares(vectors).sum(axis=1), ((0, 1), (0, 0)))
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def _pad_and_transpose(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(lengths), dimensions), np.int64)
    padded[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return padded.T


def _squares(values: np.ndarray) -> np.ndarray:
    return np.square(values, dtype=np.float64)
