"""Weighted word shingles, with ProbMinHash sketches and exact similarity.

Similarity is the probability Jaccard index (Moulton and Jiang, 2018), with each shingle weighted
by its frequency. If no shingle repeats, this equals the standard Jaccard index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftline.llm.arrays import (
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from liftline.llm.words import Words, rabin_karp

REGISTER_DTYPE = np.dtype("<u2")

_MAX_ARRIVALS_PER_BATCH = 32
_MAX_MATRIX_CELLS = 2_000_000


class Shingles:
    """Distinct shingles for a batch of lowercased texts: sorted ``hashes`` and their ``weights`` per text.

    A text with fewer than ``width`` words has a single shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, width: int):
        words = Words(pc.utf8_lower(texts))
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        hashes = rabin_karp(
            words.hashes(),
            concat_ranges(words.offsets[:-1], counts),
            np.minimum(words.counts, width)[text_idx],
        )
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        run_offsets = find_run_offsets(text_idx, hashes)
        self.hashes = hashes[run_offsets[:-1]]
        self.weights = np.diff(run_offsets)
        self.offsets = np.searchsorted(
            text_idx[run_offsets[:-1]], np.arange(len(counts) + 1)
        )

    def sketches(self, num_registers: int) -> np.ndarray:
        """Compute a ProbMinHash sketch (Ertl, 2020) for each text.

        Two sketches match in a register with probability equal to the texts' similarity. Each shingle
        is a Poisson process, seeded by its hash, with its weight as the rate. Every arrival is assigned
        to a random register, which keeps the earliest shingle. Sampling stops for a shingle once its
        arrival time exceeds that of every register of its text, so most need only one arrival.
        """
        min_times = np.full((len(self.offsets) - 1, num_registers), np.inf)
        registers = np.zeros(min_times.shape, REGISTER_DTYPE)
        text_idx = offsets_to_row_indices(self.offsets)
        seeds = mix64(self.hashes)
        rates = self.weights
        last_times, num_draws = np.zeros(len(seeds)), 0
        while len(seeds):
            draw_idx = np.arange(
                num_draws,
                num_draws + min(num_draws // 2 + 1, _MAX_ARRIVALS_PER_BATCH),
                dtype=np.uint64,
            )
            bits = mix64(seeds + mix64(draw_idx + 1)[:, None])
            uniform = ((bits >> 24).view(np.int64) + 0.5) / 2**40
            times = last_times + np.cumsum(-np.log(uniform), axis=0) / rates
            register_idx = (
                text_idx * num_registers
                + ((bits & 0xFFFFFF).view(np.int64) * num_registers >> 24)
            ).ravel()
            np.minimum.at(min_times.ravel(), register_idx, times.ravel())
            earliest_idx = np.flatnonzero(
                min_times.ravel()[register_idx] == times.ravel()
            )
            registers.ravel()[register_idx[earliest_idx]] = mix64(
                bits.ravel()[earliest_idx]
            ).astype(REGISTER_DTYPE)
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            text_idx = text_idx[active]
            seeds = seeds[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_draws += len(draw_idx)
        return registers

    def similarity(self, a: int, b: int) -> float:
        """Return the probability Jaccard index of texts ``a`` and ``b``: sum_i 1 / sum_j max(x_j/x_i, y_j/y_i)."""
        slice_a, slice_b = (
            slice(*self.offsets[text_idx : text_idx + 2]) for text_idx in (a, b)
        )
        _, shared_a, shared_b = np.intersect1d(
            self.hashes[slice_a], self.hashes[slice_b], True, True
        )
        x = self.weights[slice_a][shared_a]
        y = self.weights[slice_b][shared_b]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # After sorting by x/y, the maximum is y_j/y_i for j <= i and x_j/x_i for j > i.
        y_prefix_sum = self.weights[slice_b].sum() - y.sum() + np.cumsum(y)
        x_suffix_sum = self.weights[slice_a].sum() - np.cumsum(x)
        return float((1 / (y_prefix_sum / y + x_suffix_sum / x)).sum())

    def similarity_bounds(self) -> np.ndarray:
        """Return pairwise upper bounds on the similarity, which are exact if no shingle repeats.

        Each bound is the similarity the pair would have if its shared shingles were merged into one.
        """
        num_texts = len(self.offsets) - 1
        text_idx = offsets_to_row_indices(self.offsets)
        normalized_weights = (
            self.weights / np.bincount(text_idx, self.weights)[text_idx]
        )
        order = np.argsort(self.hashes)
        doc_freqs = np.diff(find_run_offsets(self.hashes[order]))
        shared_idx = order[np.repeat(doc_freqs > 1, doc_freqs)]
        doc_freqs = doc_freqs[doc_freqs > 1]
        columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
        shared_weight = np.zeros((num_texts, num_texts))
        chunk_size = _MAX_MATRIX_CELLS // num_texts
        for start in range(0, len(doc_freqs), chunk_size):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            matrix = np.zeros((num_texts, min(chunk_size, len(doc_freqs) - start)))
            matrix[text_idx[shared_idx[chunk]], columns[chunk] - start] = (
                normalized_weights[shared_idx[chunk]]
            )
            shared_weight += matrix @ np.sign(matrix).T
        with np.errstate(divide="ignore"):
            return 1 / (1 / shared_weight + 1 / shared_weight.T - 1)
