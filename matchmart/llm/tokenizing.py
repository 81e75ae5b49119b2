"""Batch-encode texts with a ``tokenizers`` tokenizer, caching the token ids of repeated words.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across the splits.
It always splits at two kinds of boundary ("seams"): after an ASCII letter or digit followed by any
other ASCII character, and before a space followed by a non-whitespace character. The segments
between these boundaries can therefore be encoded independently, and most are cache hits.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from matchmart.llm.arrays import ArrowColumn, RaggedArray, numbers, run_start_mask

_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))

# Visible ASCII bytes, plus the UTF-8 lead bytes that never start a whitespace character.
_STARTS_VISIBLE = bytes(
    0x20 < byte < 0x7F or (byte > 0xC2 and not 0xE1 <= byte <= 0xE3)
    for byte in range(256)
)

# The cache is cleared once its segments exceed this many bytes.
_MEMO_BYTES = 12 << 20

# The tokenizer is fastest on strings of about this length.
_JOINED_BYTES = 2_048


class TextEncoder:
    """Batch encoder that exactly matches ``encode(text, add_special_tokens=False)``, untruncated.

    Supports any tokenizer. Anything but a plain byte-level BPE encodes whole texts without caching.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The library's own word cache outlives the tokenizer, so each task would leak one.
        if isinstance(tokenizer.model, BPE) and hasattr(BPE, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        vocabulary = tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._has_seams = _is_plain_byte_level(tokenizer, vocabulary)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # A byte-level vocabulary stores one character per byte, but added tokens verbatim.
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in self._added:
            self._token_bytes[vocabulary[token]] = len(token.encode())
        self._forget()

    def encode(self, column: ArrowColumn) -> RaggedArray:
        """Return the token ids of each text, treating null as empty."""
        texts = RaggedArray.from_binary(column)
        if not self._has_seams:
            return self._encode_each(texts)
        if self._known.nbytes > _MEMO_BYTES:
            self._forget()
        is_boundary = self._seams(texts)
        for token in self._added_in(texts):
            contains_token = numbers(pc.match_substring(column, token).fill_null(False))
            is_boundary[:-1] &= ~np.repeat(contains_token, texts.lengths)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = RaggedArray(texts.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._learn(segments.dictionary)
        ids = self._ids.take(cache_indices).take(numbers(segments.indices))
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Encode and cache unseen segments, and return each distinct segment's cache index."""
        # Build the hash table from this batch's segments; one for the cache would be far larger.
        cache_hits = pc.index_in(self._known, value_set=segments)
        cache_indices = np.full(len(segments), -1)
        cache_indices[numbers(cache_hits.drop_null())] = np.flatnonzero(
            numbers(cache_hits.is_valid())
        )
        is_new = cache_indices < 0
        new_segments = segments.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_segments))
        ids = self._encode_joined(RaggedArray.from_binary(new_segments))
        offsets = np.append(self._ids.offsets[:-1], ids.offsets + len(self._ids.values))
        self._known = pa.concat_arrays([self._known, new_segments])
        self._ids = RaggedArray(np.append(self._ids.values, ids.values), offsets)
        return cache_indices

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = RaggedArray.from_binary(self._known, np.uint32)

    def _added_in(self, texts: RaggedArray) -> list[str]:
        """Return the added tokens found in the texts. These can match across segment boundaries."""
        data = texts.values.tobytes()
        return [token for token in self._added if token.encode() in data]

    @staticmethod
    def _seams(texts: RaggedArray) -> np.ndarray:
        """Return a mask of segment boundaries, including those between texts when concatenated."""
        data = texts.values.tobytes()
        is_boundary = np.zeros(len(texts.values) + 1, bool)
        is_visible = np.frombuffer(data.translate(_STARTS_VISIBLE) + b"\0", bool).copy()
        is_visible[texts.offsets] = False
        is_alnum = np.frombuffer(data.translate(_ALPHANUMERIC), bool)
        is_boundary[:-1] = (texts.values == ord(" ")) & is_visible[1:]
        is_boundary[1:-1] |= is_alnum[:-1] & ~is_alnum[1:] & (texts.values[1:] < 0x80)
        return is_boundary

    def _encode_joined(self, segments: RaggedArray) -> RaggedArray:
        """Return each segment's token ids, batching segments whose junction is a safe boundary."""
        is_break = ~self._seams(segments)[segments.offsets] | run_start_mask(
            segments.offsets // _JOINED_BYTES
        )
        is_break |= bool(self._added_in(segments))
        ids = self._encode_each(
            RaggedArray(segments.values, segments.offsets[is_break])
        ).values
        token_ends = np.cumsum(self._token_bytes[ids])
        return RaggedArray(
            ids, np.searchsorted(token_ends, segments.offsets, side="right")
        )

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        lengths = []

        def encode_text(text: str) -> list[int]:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            lengths.append(len(encoding))
            return encoding.ids

        strings = numbers(texts.to_binary().cast(pa.string()))
        ids = np.fromiter(
            itertools.chain.from_iterable(map(encode_text, strings)), np.uint32
        )
        return RaggedArray.of_lengths(ids, np.array(lengths, np.int64))


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE using the standard split regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not any(
            t.lstrip or t.rstrip for t in tokenizer.get_added_tokens_decoder().values()
        )
    )
