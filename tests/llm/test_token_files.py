"""Tests for Simple-8b encoding and the token file format built on it."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from backboard.llm import queries, simple8b
from backboard.llm.token_files import (
    TokenFile,
    read_token_files,
    write_file,
    write_token_files,
)
from tests import helpers
from tests.llm.corpus import make_documents, read_texts


def test_pack_matches_known_encoding():
    values = np.array([1, 2, 3, 2**15 - 1, 2**15, 0, 7, 2**60 + 5, 9], np.uint64)
    words, block_offsets = simple8b.pack(values)
    four_value_word = 12 << 60 | 1 | 2 << 15 | 3 << 30 | (2**15 - 1) << 45
    three_value_word = 13 << 60 | 2**15 | 7 << 40
    assert (words.tolist(), block_offsets.tolist()) == (
        [four_value_word, three_value_word, 15 << 60 | 5, 1, 15 << 60 | 9],
        [0],
    )
    assert simple8b.pack(np.zeros(240, int))[0].tolist() == [1 << 60] * 2


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(runs=st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8))
def test_values_round_trip_from_any_block_offset(runs):
    rng = random.Random(0)
    values = [
        rng.getrandbits(bit_width) for bit_width, count in runs for _ in range(count)
    ]
    words, block_offsets = simple8b.pack(np.array(values, np.uint64))
    assert simple8b.unpack(words).tolist() == values
    for block_index, offset in enumerate(block_offsets):
        assert (
            simple8b.unpack(words[offset:]).tolist()
            == values[block_index * simple8b.BLOCK_SIZE :]
        )


def test_reader_supports_range_reads_and_rejects_truncated_files():
    ids = np.arange(-3, 2997)
    sink = pa.BufferOutputStream()
    batches = [
        (pa.array([None, 4]), np.array([1, 1499]), ids[:1500]),
        (pa.array([6]), np.array([1500]), ids[1500:]),
    ]
    assert write_file(sink, batches) == 3000
    content = sink.getvalue()
    token_file = TokenFile(pa.BufferReader(content))
    assert (token_file.doc_ids.to_pylist(), token_file.bounds.tolist()) == (
        [None, 4, 6],
        [0, 1, 1500, 3000],
    )
    for start, end in [
        (0, 3000),
        (1023, 1025),
        (1024, 2048),
        (2999, 3000),
        (1024, 1024),
    ]:
        assert token_file.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-8]))


def test_token_ids_round_trip_in_document_order(spark, corpus, encode):
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        rows = queries.packed_token_ids(spark, corpus).orderBy("start").collect()
    expected = [
        (doc_id, len(ids := [*encode(text), 2]), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, text in read_texts(corpus)
    ]
    assert sorted(
        ((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows), key=str
    ) == sorted(expected, key=str)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    sort_keys = [-np.inf if row.doc_id is None else row.doc_id for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_orphan_files_are_ignored_and_committed_output_is_not_overwritten(
    spark, vocabulary, encode, tmp_path
):
    output_dir = str(tmp_path / "my tokens")
    documents_df = make_documents(spark, ["some text", None])
    write_token_files(documents_df, output_dir, vocabulary, end_id=2**62)
    Path(output_dir, "tokens-00000000-lost.s8b").write_bytes(b"half")
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, output_dir, vocabulary, end_id=0)
    assert [row.ids for row in read_token_files(spark, output_dir).collect()] == [
        [*encode("some text"), 2**62],
        [2**62],
    ]
