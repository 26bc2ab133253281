"""Tests for byte-level BPE: parity with a reference encoder and encode/decode round trips."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from backboard.llm import batches, bpe, queries
from backboard.llm.vocabulary import Vocabulary
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents,
    sha256,
    read_texts,
)

WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()]
OTHER_CHARS = "     \n\n''sslltAé9...,,…🏀\x00\N{MONGOLIAN VOWEL SEPARATOR}"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*WHITE_SPACE, *OTHER_CHARS]), max_size=25
).map("".join)


def test_token_ids_match_reference_encoder_and_round_trip(spark, corpus, encode):
    expected = Counter(
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text or ""),
        )
        for doc_id, text in read_texts(corpus)
    )
    assert collect_multiset(queries.bpe_round_trip(spark, corpus)) == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_text_splitting_preserves_token_ids(vocabulary, encode, texts):
    assert bpe.codec_for(vocabulary).encode(pa.array(texts)).to_pylist() == [
        encode(text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(vocabulary, encode, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 500)
    monkeypatch.setattr(batches, "SLICE_SIZE", 40)
    codec = bpe.Codec(vocabulary)
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2
    slices = list(batches.iter_slices(pa.array(texts)))
    assert len(slices) > 4
    assert [
        ids for batch_slice in slices for ids in codec.encode(batch_slice).to_pylist()
    ] == [encode(text) for text in texts]


def test_offsets_match_reference_tokenizer_on_unsplit_text(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.post_processor, tokenizer.encode_special_tokens = None, True
    encoded = bpe.encode_texts(
        make_documents(spark, EDGE_CASE_TEXTS), vocabulary, offsets=True
    )
    for row in encoded.collect():
        assert (
            list(zip(row.starts, row.ends)) == tokenizer.encode(row.text or "").offsets
        )


def test_decode_reassembles_multi_token_characters_and_replaces_invalid_sequences(
    spark, vocabulary, encode
):
    emoji_ids = encode("🏀")
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert len(emoji_ids) > 1
    id_sequences = [
        emoji_ids,
        encode("a") + emoji_ids[:1],
        None,
        [],
        [None, -5, 10**12],
        [50256],
    ]
    decoded = bpe.decode_ids(
        make_df(spark, "n long, ids array<long>", enumerate(id_sequences)), vocabulary
    )
    assert collect_sorted(decoded, "n", "text") == list(
        enumerate(
            [
                "🏀",
                f"a{replacement_char}",
                "",
                "",
                replacement_char * 3,
                "<|endoftext|>",
            ]
        )
    )


def test_encodes_invalid_utf8_as_replacement_character(spark, vocabulary, encode):
    # The text is deliberately invalid UTF-8.
    corrupted = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert bpe.encode_texts(corrupted, vocabulary).first().ids == encode(
        "a\N{REPLACEMENT CHARACTER}"
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.load("word_bpe_49k.json")
