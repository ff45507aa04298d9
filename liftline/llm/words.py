"""Vectorized word tokenization and hashing for batches of text, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from liftline.llm.arrays import (
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

BATCH_BYTES = 2 << 20
_LONG_WORD_BYTES = 32


def slice_by_bytes(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Split a column into slices that exceed ``max_bytes`` by at most one value. Values are never split."""
    row_overhead_bytes = 64
    sizes = pc.binary_length(column).fill_null(0).to_numpy() + row_overhead_bytes
    return (
        slice(int(start), int(end))
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
        )
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``text``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["text"], max_bytes)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view whose element i is ``data[i:i + 8]`` read as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


class Words:
    """A tokenized batch of texts. Word i is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = from_binary_array(texts, np.uint8)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(lengths.view(np.uint64))
        chunks = sliding_uint64_view(self.data, "<")
        low_byte_masks = np.array([256**n - 1 for n in range(9)], np.uint64)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset) if offset else slice(None)
            chunk = (
                chunks[self.starts[active] + offset]
                & low_byte_masks[np.minimum(lengths[active] - offset, 8)]
            )
            hashes[active] = mix64(hashes[active] ^ chunk)
        for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, width: int | np.ndarray, seed: int = 1
) -> np.ndarray:
    """Return the polynomial hash modulo 2**64 of the ``width`` tokens beginning at each index in ``starts``.

    The rolling hash is computed as a difference of prefix sums, so the cost per window is
    independent of its width. Each seed selects a different base.
    """
    base = int(mix64(np.array([seed], np.uint64))[0]) | 1
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * powers)])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]
