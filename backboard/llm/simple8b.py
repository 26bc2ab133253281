"""Simple-8b word-aligned encoding (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many values are packed into its 60-bit payload, low bits first.
Selector 0 is an escape: it stores the top four bits of the preceding value, so that any 64-bit value
can be encoded. Words never span blocks of ``BLOCK_SIZE`` values, so decoding can start at any block.
Each word is self-describing, so all words with the same selector are processed in one vectorized pass.
"""

import numpy as np

from backboard.llm.batches import lengths_to_offsets

BLOCK_SIZE = 1024
PAYLOAD_BITS = 60
ESCAPE_SELECTOR = 0

# Values per word and bits per value, indexed by selector.
COUNTS = (0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_COUNT_BY_SELECTOR = np.array(COUNTS)
_SINGLE_VALUE_SELECTOR = len(COUNTS) - 1
_PAYLOAD_MASK = (1 << PAYLOAD_BITS) - 1


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers and return the packed words and the word offset of each block."""
    values = values.astype(np.uint64)
    best_selectors = _densest_selectors(values)
    word_starts = _word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[starts + slot] << (slot * WIDTHS[selector])
        words[word_indices] |= payload & _PAYLOAD_MASK

    overflow = values[word_starts] >> PAYLOAD_BITS
    escaped = np.flatnonzero(overflow)
    block_offsets = np.searchsorted(word_starts, np.arange(0, len(values), BLOCK_SIZE))
    return np.insert(
        words, escaped + 1, overflow[escaped]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode the words of complete blocks into unsigned integers."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(_COUNT_BY_SELECTOR[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = offsets[word_indices]
        payload = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (payload >> (slot * width)) & ((1 << width) - 1)
    escapes = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    values[offsets[escapes] - 1] |= words[escapes] << PAYLOAD_BITS
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    best_selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(values)
    )
    for selector in range(_SINGLE_VALUE_SELECTOR - 1, ESCAPE_SELECTOR, -1):
        count = COUNTS[selector]
        fits = values < (1 << WIDTHS[selector])
        window_size = 1
        while window_size < count:
            step = min(window_size, count - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        fits &= remaining_in_block[: len(fits)] >= count
        if not fits.any():
            break
        # A position that fits one selector also fits all higher ones, so each fit decrements its selector by one.
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, greedily taking the densest selector in all blocks at once."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNT_BY_SELECTOR[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE != 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
