"""Vectorized word splitting and shingling on the UTF-8 bytes of a batch of texts.

Words and shingles are represented by 64-bit hashes. The collision probability for any two distinct
values is about 1 in 10^19.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from matchmart.llm.arrays import ArrowColumn, RaggedArray, mix_hash64

# Lookup tables marking the bytes that belong to a word. Both include all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Mask n keeps the first n bytes of a little-endian 64-bit integer.
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Words up to this length are hashed in vectorized 8-byte steps; longer ones individually.
_SHORT_WORD_BYTES = 48


class Words(NamedTuple):
    """Words in a batch of texts. ``hashes`` has one row per text; other fields are per word."""

    hashes: RaggedArray
    starts: np.ndarray
    n_bytes: np.ndarray
    first_bytes: np.ndarray

    def line_starts(self, texts: RaggedArray) -> RaggedArray:
        """Return the batch-wide indices of the words that start a line, grouped by text."""
        is_line_start = np.zeros(len(self.starts) + 1, bool)
        is_line_start[
            np.searchsorted(self.starts, np.flatnonzero(texts.values == ord("\n")))
        ] = True
        is_line_start[self.hashes.offsets] = True
        word_indices = np.flatnonzero(is_line_start[:-1])
        return RaggedArray(
            word_indices, np.searchsorted(word_indices, self.hashes.offsets)
        )


def split_words(column: ArrowColumn, alphabet: bytes = NON_SPACE) -> Words:
    """Split ASCII-lowercased texts into maximal runs of ``alphabet`` bytes. Nulls have no words.

    ``starts`` holds byte offsets from the beginning of the first text.
    """
    texts = RaggedArray.from_binary(column)
    data = texts.values.tobytes().lower()
    is_word_byte = np.frombuffer(data.translate(alphabet), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    n_bytes = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - starts

    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    first_bytes = uint64_windows[starts] & LEADING_BYTE_MASKS[np.minimum(n_bytes, 8)]
    hashes = mix_hash64(first_bytes + n_bytes.view(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(n_bytes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = n_bytes[pending] - offset
        lane = (
            uint64_windows[starts[pending] + offset]
            & LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix_hash64(hashes[pending] ^ lane)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + n_bytes[i]])
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)),
        starts,
        n_bytes,
        first_bytes,
    )


def shingles(words: RaggedArray, n: int) -> RaggedArray:
    """Hash each word n-gram, in order. A non-empty text under ``n`` words yields one shingle."""
    lengths = words.lengths
    pad_lengths = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    padded = RaggedArray.of_lengths(padded, lengths + pad_lengths)
    hashes = padded.values.copy()
    for shift in range(1, n):
        hashes *= GOLDEN_RATIO_64
        hashes[:-shift] += padded.values[shift:]
    is_complete = np.ones(len(hashes), bool)
    is_complete[padded.offsets[1:][lengths > 0, None] - np.arange(1, n)] = False
    return RaggedArray(mix_hash64(hashes), padded.offsets).where(is_complete)
