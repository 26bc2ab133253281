"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

A token never spans a non-whitespace character followed by whitespace, or a letter followed by a
comma or period, so texts can be split there without changing their token IDs. Each batch is split
into such pieces, the library encodes those missing from the worker's cache, and Arrow gathers the IDs.
Special token strings are treated as ordinary text.
"""

from functools import lru_cache
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backboard.llm.batches import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    with_arrow_columns,
)
from backboard.llm.frames import sanitized_text
from backboard.llm.vocabulary import Vocabulary, bytes_to_token, token_to_bytes

REMEMBERED_BYTES = 16 << 20

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_PENULTIMATE_BYTE = np.isin(
    np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, offsets: bool = False
) -> DataFrame:
    """Add ``ids``, the untruncated token IDs of ``text``, without a shuffle. Null or empty text yields an empty array.

    With ``offsets``, also add ``starts`` and ``ends``: each token's character span, end exclusive.
    A character split across tokens is included in each token's span. Rows are encoded
    independently, so duplicate rows and null document IDs are preserved.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        codec = codec_for(vocabulary)
        ids = codec.encode(texts)
        return [ids, *codec.character_offsets(ids)] if offsets else [ids]

    fields = (
        "ids array<int>, starts array<int>, ends array<int>"
        if offsets
        else "ids array<int>"
    )
    return with_arrow_columns(documents, sanitized_text(), fields, encode)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``decoded`` (raw bytes) and ``text`` (UTF-8). Both are empty if ``ids`` is null.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. A
    character truncated at either end decodes to U+FFFD, as does a null or out-of-vocabulary ID.
    """
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    decoded_df = with_arrow_columns(
        encoded_df,
        ids,
        "decoded binary",
        lambda id_lists: [codec_for(vocabulary).decode(id_lists)],
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` (see :func:`encode_texts`) and ``decoded`` (see :func:`decode_ids`) in a single UDF pass."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        codec = codec_for(vocabulary)
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        documents, sanitized_text(), "ids array<int>, decoded binary", round_trip
    )


@lru_cache(maxsize=1)
def codec_for(vocabulary: Vocabulary) -> "Codec":
    """Return this worker's cached codec, which is reused across tasks."""
    return Codec(vocabulary)


class Codec:
    """Converts Arrow arrays of texts to token ID lists and back, caching up to ``REMEMBERED_BYTES`` of frequent pieces."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._splitter = tokenizer.pre_tokenizer
        self._model = tokenizer.model

        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in tokenizer.get_vocab(False).items()
        }
        bytes_by_id |= {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._unknown = max(bytes_by_id) + 1
        self._tokens = pa.array(
            [
                bytes_by_id.get(token_id, _REPLACEMENT_BYTES)
                for token_id in range(self._unknown + 1)
            ]
        )
        data, byte_offsets = flatten_bytes(self._tokens)
        is_char_start = (data & 0xC0) != 0x80
        self._byte_counts = np.diff(byte_offsets)
        self._characters_opened = np.diff(
            lengths_to_offsets(is_char_start)[byte_offsets]
        )
        self._characters_covered = (
            self._characters_opened + ~is_char_start[byte_offsets[:-1]]
        )

        self._pieces = pa.array([], pa.large_binary())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        data, text_offsets = flatten_bytes(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        pieces = unflatten_bytes(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(split_offsets, text_offsets)), ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        lookup_ids = np.where(
            (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
        )
        data, byte_offsets = flatten_bytes(self._tokens.take(lookup_ids))
        return unflatten_bytes(data, byte_offsets[offsets - offsets[0]])

    def character_offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end character offsets in its text. ``ids`` must come from :meth:`encode`."""
        flat_ids = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        cumulative_chars = lengths_to_offsets(self._characters_opened[flat_ids])
        ends = cumulative_chars[1:] - np.repeat(
            cumulative_chars[offsets[:-1]], np.diff(offsets)
        )
        starts = ends - self._characters_covered[flat_ids]
        return pa.ListArray.from_arrays(offsets, starts), pa.ListArray.from_arrays(
            offsets, ends
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token IDs of distinct pieces, tokenizing only cache misses."""
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        uncached_pieces = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(uncached_pieces)
        )

        self._piece_ids = pa.concat_arrays(
            [self._piece_ids, self._tokenize(uncached_pieces)]
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        self._uses = np.pad(self._uses, (0, len(uncached_pieces)))
        self._uses[cache_indices] += 1
        ids = self._piece_ids.take(cache_indices)
        while self._pieces.nbytes + self._piece_ids.nbytes > REMEMBERED_BYTES:
            retained_indices = np.sort(
                np.argsort(-self._uses, kind="stable")[: len(self._uses) * 3 // 4]
            )
            self._pieces, self._piece_ids = self._pieces.take(
                retained_indices
            ), self._piece_ids.take(retained_indices)
            self._uses = self._uses[retained_indices]
        return ids

    def _tokenize(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize the pieces. Tokens cover their input byte for byte, so byte offsets map them back to their pieces.

        Most pieces are a space followed by letters. The pre-tokenizer never splits those, so they go directly to the model.
        """
        texts, words = pieces.cast(pa.large_string()), []
        for text, is_word in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, r"\A ?\pL+\z").to_pylist(),
        ):
            if is_word:
                words.append(bytes_to_token(text.encode()))
            else:
                words.extend(word for word, _ in self._splitter.pre_tokenize_str(text))
        ids = np.fromiter(
            map(
                attrgetter("id"), chain.from_iterable(map(self._model.tokenize, words))
            ),
            np.int32,
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._byte_counts[ids]), flatten_bytes(pieces)[1]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find text boundaries, spaces and newlines after known non-whitespace, and commas and periods after ASCII letters."""
    space_indices = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A))
    penultimate_bytes = data[space_indices]
    last_bytes = data[space_indices + 1]
    follows_non_whitespace = (last_bytes > 0x20) & (
        (last_bytes < 0x80) | ~_IS_MULTIBYTE_SPACE_PENULTIMATE_BYTE[penultimate_bytes]
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[2:][space_indices] = follows_non_whitespace
    punctuation_indices = np.flatnonzero(
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_split_point[1:][punctuation_indices] = _IS_ASCII_LETTER[
        data[punctuation_indices]
    ]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
