"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one
segment differs in at most one bit. Each segment is indexed unchanged and with each bit in turn as a
wildcard. An equi-join on these signatures generates candidate pairs, which are verified by Hamming distance.

Exact duplicates share a fingerprint and enter the join once. Fingerprints in a hot bucket (too many with
the same segment value) are not compared pairwise. Instead, the search repeats on their remaining bits
until no hot buckets remain. This bounds the work per signature without missing any pairs.

Texts are never truncated. Columns other than ``doc_id`` and ``text`` do not affect matching and can have any name.
"""

import json
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from backboard.llm.batches import with_arrow_columns
from backboard.llm.frames import broadcast_if_small, sanitized_text
from backboard.operators.joins import skew_safe_join
from backboard.operators.pools import connected_components
from backboard.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
CROWD = 256
SHINGLES_PER_BATCH = 1 << 16

_BIT_MASKS = [*(1 << position for position in range(63)), -(1 << 63)]


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count once per
    occurrence. A text shorter than a shingle forms a single shingle. Null or blank text gets 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_arrow_columns(
        documents,
        sanitized_text().cast("binary"),
        "fingerprint long",
        compute_fingerprints,
    )


def find_near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, including those of blank texts.
    Duplicate rows are preserved, and sharing an id does not connect rows. Rows with null ids still connect
    other rows; a component with only null ids has a null ``component_id``. Empty input returns no rows.
    """
    fingerprints = stage(
        with_fingerprints(documents.select("doc_id", "text"), shingle_words).drop(
            "text"
        )
    )
    min_ids = _min_per_component(fingerprints, F.col("doc_id"), max_distance)
    return skew_safe_join(
        fingerprints,
        min_ids.withColumnRenamed("least", "component_id"),
        ["fingerprint"],
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicate_components`.

    The row with the smallest id is kept, nulls last. Ties between rows with the same id and text are broken arbitrarily.
    """
    doc_id = documents["doc_id"]
    text_hash = F.xxhash64(documents["text"])
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    keyed = with_fingerprints(documents.select(key.alias("key"), "text"), shingle_words)
    fingerprints = stage(keyed.groupBy("key", "fingerprint").count())
    duplicate_keys = stage(
        skew_safe_join(
            fingerprints,
            _min_per_component(fingerprints, F.col("key"), max_distance),
            ["fingerprint"],
        )
        .filter("key != least OR count > 1")
        .select("key.doc_id", "key.text_hash", F.expr("key = least").alias("stays"))
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        join_condition = doc_id.eqNullSafe(keys["doc_id"]) & (
            text_hash == keys["text_hash"]
        )
        return documents.join(broadcast_if_small(keys, 16), join_condition, how)

    unique_docs = join_documents(duplicate_keys, "left_anti")
    retained_keys = duplicate_keys.filter("stays")
    if retained_keys.isEmpty():
        return unique_docs
    deduplicated = (
        join_documents(retained_keys, "left_semi")
        .select(key.alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return all pairs ``(fingerprint, other)`` of the distinct input fingerprints within ``max_distance``.

    Pairs may be repeated. During the search, each row has two bitmasks: ``open`` for bits not yet
    compared, and ``wild`` for bits in which a match must differ. All other bits must be equal.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    fingerprint = F.col("fingerprint")
    open_mask = F.col("open")
    wildcard_mask = F.col("wild")
    pending = fingerprints.selectExpr("fingerprint", "-1L AS open", "0L AS wild")
    search_states, match_dfs = {(-1, max_distance)}, []
    while True:
        splits = [
            split for state in sorted(search_states) for split in _split_mask(*state)
        ]
        splits_col = F.from_json(
            F.lit(json.dumps(splits)),
            "array<struct<bits: long, budget: int, rest: long, loose: long>>",
        )
        segments = (
            pending.select("*", F.inline(splits_col))
            .filter(
                (open_mask == F.col("bits"))
                & (F.bit_count(wildcard_mask) + F.col("budget") == max_distance)
            )
            .selectExpr(
                "fingerprint",
                "rest AS open",
                "wild",
                "loose",
                "fingerprint & ~rest AS value",
            )
        )
        hot_buckets = segments.groupBy("open", "wild", "value").count()
        hot_buckets = stage(
            hot_buckets.filter(
                (F.col("count") > CROWD) & (F.bit_count(open_mask) > max_distance)
            )
        )
        variants = (
            skew_safe_join(segments, hot_buckets, ["open", "wild", "value"], "left")
            .withColumn("wildcard", F.explode(F.lit([0, *_BIT_MASKS])))
            .filter("wildcard & loose = wildcard")
            .selectExpr(
                "fingerprint",
                "open",
                "wild | wildcard AS wild",
                "count IS NOT NULL AS crowded",
            )
        )
        match_dfs.append(stage(_verified_matches(variants, max_distance)))
        if hot_buckets.isEmpty():
            return reduce(DataFrame.union, match_dfs)
        pending = stage(
            variants.filter("crowded")
            .select(fingerprint, open_mask, wildcard_mask)
            .distinct()
        )
        search_states = {
            (split["rest"], split["budget"] - cost)
            for split in splits
            for cost in (0, bool(split["loose"]))
        }


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, SHINGLES_PER_BATCH):
        shingles = zip(
            *(
                words[start : start + SHINGLES_PER_BATCH]
                for start in range(offset, offset + width)
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _split_mask(bits: int, budget: int) -> list[dict]:
    """Split a bitmask into segments so that, within distance ``budget``, some segment differs by at most one bit.

    ``loose`` marks the bits that can be the wildcard. With an even budget the last segment needs
    no wildcard: if all other segments differ by two bits, it must match exactly.
    """
    set_bits = [bit for bit in _BIT_MASKS if bits & bit]
    n_segments = budget // 2 + 1
    segments = [
        sum(
            set_bits[
                len(set_bits) * i // n_segments : len(set_bits) * (i + 1) // n_segments
            ]
        )
        for i in range(n_segments)
    ]
    return [
        {
            "bits": bits,
            "budget": budget,
            "rest": bits & ~segment,
            "loose": segment if 2 * i < budget else 0,
        }
        for i, segment in enumerate(segments)
    ]


def _verified_matches(variants: DataFrame, max_distance: int) -> DataFrame:
    """Join variants to those outside hot buckets; keep pairs within ``max_distance`` that differ at every wildcard."""
    signatures = variants.withColumn(
        "signature", F.expr("xxhash64(open, wild, fingerprint & ~(open | wild))")
    )
    index = signatures.filter("NOT crowded").selectExpr(
        "signature", "fingerprint AS other"
    )
    # Force a sort-merge join: the planner's size estimate ignores the exploded variants, so it would broadcast the index.
    return (
        signatures.join(index.hint("merge"), "signature")
        .filter(
            "(crowded OR fingerprint > other) AND (fingerprint ^ other) & wild = wild"
        )
        .filter(F.expr("bit_count(fingerprint ^ other)").between(1, max_distance))
        .select("fingerprint", "other")
    )


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with ``least``, the minimum ``value`` in its connected component."""
    nodes = stage(fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least")))
    roots = connected_components(
        find_near_duplicate_pairs(nodes, max_distance).toDF("node", "parent")
    )
    with_roots = skew_safe_join(
        nodes, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_mins = with_roots.groupBy("root").agg(F.min("least").alias("least"))
    return skew_safe_join(with_roots.drop("least"), component_mins, ["root"]).drop(
        "root"
    )
