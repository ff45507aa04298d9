"""Extract character-class, word and repetition features for each passage of a text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from liftline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from liftline.llm.words import Words, rabin_karp

MAX_PASSAGE_WORDS = 64

# Byte classes for bigram features. Two additional classes cover the remaining ASCII bytes and non-ASCII bytes.
_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
]
_NUM_BYTE_CLASSES = len(_CHARACTER_CLASSES) + 2
_NUM_WORD_LENGTH_BINS = 16
_NUM_WORD_BUCKETS = 64
NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _NUM_WORD_LENGTH_BINS + _NUM_WORD_BUCKETS + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the offsets that group passages by text.

    Each text is split evenly into passages of at most ``MAX_PASSAGE_WORDS`` words, with nothing
    dropped. A text with no words produces one passage.
    """
    words = Words(texts)
    passages_per_text = np.maximum(-(-words.counts // MAX_PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passages_per_text)
    text_idx = offsets_to_row_indices(passage_offsets)
    idx_in_text = concat_ranges(np.zeros_like(passages_per_text), passages_per_text)
    word_offsets = np.append(
        words.offsets[text_idx]
        + idx_in_text * words.counts[text_idx] // passages_per_text[text_idx],
        words.offsets[-1],
    )
    byte_starts = np.where(
        idx_in_text > 0,
        np.append(words.starts, 0)[word_offsets[:-1]],
        words.text_offsets[text_idx],
    )
    byte_offsets = np.append(byte_starts, len(words.data))

    word_hashes = words.hashes()
    word_to_passage = offsets_to_row_indices(word_offsets)
    trigram_text_idx, trigram_starts = words.windows(3)
    is_duplicate_trigram = _flag_duplicates(
        rabin_karp(word_hashes, trigram_starts, 3), trigram_text_idx
    )
    word_counts = np.diff(word_offsets)
    features = [
        _sqrt_histograms(
            _byte_class_bigrams(words), byte_offsets, _NUM_BYTE_CLASSES**2
        ),
        _sqrt_histograms(
            np.minimum(words.ends - words.starts, _NUM_WORD_LENGTH_BINS) - 1,
            word_offsets,
            _NUM_WORD_LENGTH_BINS,
        ),
        _sqrt_histograms(
            (word_hashes % _NUM_WORD_BUCKETS).view(np.int64),
            word_offsets,
            _NUM_WORD_BUCKETS,
        ),
        np.bincount(
            word_to_passage,
            _flag_duplicates(word_hashes, word_to_passage),
            len(text_idx),
        )
        / np.maximum(word_counts, 1),
        np.bincount(
            word_to_passage[trigram_starts], is_duplicate_trigram, len(text_idx)
        )
        / np.maximum(word_counts, 1),
        word_counts / MAX_PASSAGE_WORDS,
        np.log1p(words.counts[text_idx]) / 10,
    ]
    return np.column_stack(features).astype(np.float32), passage_offsets


def _byte_class_bigrams(words: Words) -> np.ndarray:
    """Encode the classes of each byte and its predecessor as a bigram id. Each text is treated as following a newline."""
    byte_to_class = np.where(
        np.arange(256) < 128, len(_CHARACTER_CLASSES), len(_CHARACTER_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class[words.data]
    previous_classes = np.insert(classes, 0, 0)
    previous_classes[words.text_offsets] = byte_to_class[ord("\n")]
    return previous_classes[:-1] * _NUM_BYTE_CLASSES + classes


def _sqrt_histograms(
    bin_ids: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return each passage's normalized histogram, square-root scaled so that frequent bins do not dominate rare ones."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + bin_ids
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
        len(sizes), num_bins
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    keys = hashes ^ mix64(group_ids.view(np.uint64))
    order = np.argsort(keys)
    counts = np.diff(find_run_offsets(keys[order]))
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = np.repeat(counts > 1, counts)
    return is_duplicate
