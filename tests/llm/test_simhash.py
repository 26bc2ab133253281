"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from backboard.llm import queries, simhash
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import collect_multiset, generate_text, read_texts


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_connected_components_match_brute_force(spark, corpus):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in read_texts(corpus)
    ]
    components = {value: {value} for _, value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert collect_multiset(queries.simhash_components(spark, corpus)) == expected


@pytest.mark.parametrize(
    "max_distance, crowd", [(1, 2), (2, 256), (2, 2), (3, 6), (4, 30)]
)
def test_finds_all_near_duplicate_pairs_in_dense_clusters(
    spark, monkeypatch, max_distance, crowd
):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng, fingerprints = random.Random(max_distance), set()
    for flippable_bits in (
        [0, 5, 15, 16, 31, 32, 47, 48, 63],
        range(56, 64),
        range(64),
    ):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 3)))
            for _ in range(60)
        }
    signed_df = make_df(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    actual_pairs = {
        frozenset(value % 2**64 for value in pair)
        for pair in simhash.find_near_duplicate_pairs(signed_df, max_distance).collect()
    }
    assert actual_pairs == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_deduplication_keeps_one_row_per_component(spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (generate_text(rng, "en", 3000) for _ in range(3))
    assert (
        0
        < (
            compute_reference_simhash(text_a)
            ^ compute_reference_simhash(near_duplicate := f"{text_a} {text_b[:200]}")
        ).bit_count()
        <= 2
    )
    rows = [
        (5, text_a),
        (3, near_duplicate),
        (None, text_a.upper()),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (8, None),
        (9, " "),
    ]
    deduped_df = simhash.drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    assert (
        set(collect_sorted(deduped_df))
        == {(3, near_duplicate), (7, text_b), (7, text_c), (8, None)}
        and deduped_df.count() == 4
    )
