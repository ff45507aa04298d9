"""Byte-pair encoding (BPE) and decoding with a pair occurrence index.

Each task deduplicates the words in its texts and flattens them into one array of symbols. An index
maps each mergeable pair to all its positions. Merges are applied in ascending rank order, each to
all its positions at once, and only the index entries of adjacent pairs are updated. No shuffle is
needed, and the token ids match those of the ``tokenizers`` library.

Ids are stored in the format training loaders read: a binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer

from liftline.llm.arrays import (
    distinct,
    from_binary_array,
    lengths_to_offsets,
    release_memory,
    find_run_offsets,
    to_binary_array,
    to_list_array,
)
from liftline.llm.words import BATCH_BYTES, is_space, slice_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_BATCH_BYTES = 32 << 20
_INDEXED_WORD_BYTES = 10 << 20
_PAIR_BATCH_SIZE = 200_000
_SENTINEL = -1
# The built-in word pattern of the ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A plain segment is whitespace followed by Latin text ending in a visible character. The separator is outside that range.
_PLAIN_SEGMENT_PATTERN = r"\A[\x20\x09-\x0D][\x00-\x{24F}]*[\x21-\x7E\xA1-\x{24F}]\z"
_SEPARATOR = "\N{CYRILLIC SMALL LETTER ZHE}"
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Lookup table of the bytes that can end a UTF-8 whitespace character.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    range(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)
# Supported normalizer steps.
_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding the token ``ids`` and their count, ``n_tokens``.

    Null text is treated as empty and yields no ids. Special tokens in the text are recognised, but none
    are added. Rows are encoded independently, so duplicates are preserved. Other columns pass through,
    and existing columns with the output names are replaced. When identical pairs overlap, the leftmost
    is merged. Empty input returns an empty DataFrame.
    """

    @arrow_udf("binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, vocabulary)

    return _with_token_count(documents.withColumn("ids", encode_udf("text")))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    If the vocabulary has an end-of-word suffix, each occurrence becomes a space.
    """
    token_bytes = vocabulary.spellings

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _decode_token_ids(batch[chunk], token_bytes)
            for batch in batches
            for chunk in slice_by_bytes(batch)
        )

    return encoded.withColumn("decoded", decode_udf("ids"))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker instead of two, to check that a tokenizer is lossless."""

    @arrow_udf("ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode_batches(batches, vocabulary):
            yield pa.StructArray.from_arrays(
                [ids, _decode_token_ids(ids, vocabulary.spellings)], ["ids", "decoded"]
            )

    result = round_trip_udf("text")
    return _with_token_count(
        documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
    )


def encode_batches(
    batches: Iterable[pa.Array], vocabulary: Vocabulary
) -> Iterator[pa.BinaryArray]:
    """Yield the packed token ids for a task's texts, in input order."""
    for texts in batches:
        for chunk in slice_by_bytes(texts, _BATCH_BYTES):
            yield from _encode_texts(texts[chunk], vocabulary)
            release_memory()


def unpack_token_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an array of integers."""

    @arrow_udf("array<int>")
    def unpack_udf(packed_ids: pa.Array) -> pa.Array:
        return to_list_array(*from_binary_array(packed_ids, np.int32))

    return unpack_udf(ids)


class Vocabulary:
    """Lookup tables loaded from a byte-level BPE tokenizer file, with or without an end-of-word suffix.

    The file is read on the driver. Its truncation, padding and post-processing settings are ignored;
    any other unsupported setting that would change the ids raises ``ValueError``.
    """

    def __init__(self, path: str):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        token_to_id = settings["model"]["vocab"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is not a plain BPE model")
        self.splitter = _PreTokenizer(settings, Tokenizer.from_str(tokenizer_json))
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        word_suffix = model.get("end_of_word_suffix") or ""
        byte_to_unicode = {
            byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()
        }
        alphabet = [chr(byte_to_unicode.get(byte, byte)) for byte in range(256)]
        self.byte_ids = np.array([token_to_id[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [token_to_id[char + word_suffix] for char in alphabet], np.int32
        )

        id_to_bytes = {
            token_id: _token_to_bytes(token) for token, token_id in token_to_id.items()
        }
        if word_suffix:
            id_to_bytes = {
                token_id: token.replace(word_suffix.encode(), b" ")
                for token_id, token in id_to_bytes.items()
            }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        left, right, self.merged = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in merges],
            np.int32,
        ).T
        rank_by_token = np.full(len(self.spellings), _SENTINEL)
        rank_by_token[self.merged] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(f"{path} uses a token before the merge that makes it")
        pairs = _pair_keys(left, right)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        pairs = _pair_keys(left, right)
        indices = np.minimum(self._pairs.searchsorted(pairs), len(self._pairs) - 1)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)


class _PreTokenizer:
    """Normalises short text segments and splits them into words. Merges never cross word boundaries."""

    # Prefix that marks a special token. This byte never occurs in UTF-8, so it cannot collide with a word.
    SPECIAL = b"\xff"

    def __init__(self, settings: dict, tokenizer: Tokenizer):
        normalizer_steps = _get_component_steps(settings["normalizer"], "normalizers")
        match _get_component_steps(settings["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                self._word = regex.compile(_BYTE_LEVEL_PATTERN)
            case [
                {
                    "type": "Split",
                    "behavior": "Removed",
                    "invert": True,
                    "pattern": {"Regex": pattern},
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                self._word = regex.compile(pattern)
            case other:
                raise ValueError(f"unsupported pre-tokenizer: {other}")
        supported_steps = (
            [_NFC, _LOWERCASE]
            if self._word.search(" ")
            else [_NFC, _LOWERCASE, _WHITESPACE_NORMALIZER]
        )
        if any(step not in supported_steps for step in normalizer_steps):
            raise ValueError(f"unsupported normalizer: {normalizer_steps}")
        for token in settings["added_tokens"]:
            is_context_sensitive = any(
                token[flag] for flag in ("single_word", "lstrip", "rstrip")
            )
            if (
                is_context_sensitive
                or regex.search(r"\s", token["content"])
                or (token["normalized"] and normalizer_steps)
            ):
                raise ValueError(f"unsupported added token: {token}")
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        special_pattern = "|".join(map(regex.escape, special_tokens)) or "(?!)"
        self._special = regex.compile(f"({special_pattern})")
        self._specials = special_tokens
        self._lowercase = _LOWERCASE in normalizer_steps
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def split(self, segments: pa.StringArray) -> pa.ListArray:
        """Split each segment into words, returned as bytes."""
        # Latin letters behave the same across Unicode versions. Other text needs the tokenizer's own Unicode tables.
        is_plain = pc.match_substring_regex(segments, _PLAIN_SEGMENT_PATTERN)
        for special_token in self._specials:
            is_plain = pc.and_not(is_plain, pc.match_substring(segments, special_token))
        fallback_words = map(
            self._split_by_tokenizer, segments.filter(pc.invert(is_plain)).to_pylist()
        )
        words = pa.concat_arrays(
            [
                pa.array(fallback_words, pa.list_(pa.binary())),
                self._split_plain(segments.filter(is_plain)),
            ]
        )
        return words.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _split_plain(self, segments: pa.StringArray) -> pa.ListArray:
        """Split all segments in one regex pass, terminating each with a separator that cannot occur in them."""
        text = f" {_SEPARATOR}".join([*segments.to_numpy(zero_copy_only=False), ""])
        words = pa.array(
            self._word.findall(
                text.lower() if self._lowercase else text, concurrent=False
            ),
            pa.string(),
        )
        is_separator = pc.ends_with(words, _SEPARATOR).to_numpy(zero_copy_only=False)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(segments))
        return to_list_array(
            words.filter(~is_separator).view(pa.binary()), np.append(0, end_offsets)
        )

    def _split_by_tokenizer(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(self.SPECIAL + part.encode())
            else:
                part = (
                    self._normalizer.normalize_str(part)
                    if self._normalizer is not None
                    else part
                )
                words += [
                    _token_to_bytes(word)
                    for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words


class _PairIndex:
    """Stores words as doubly linked lists of symbols and indexes pair start positions by merge rank."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ):
        self.symbols = symbols
        self._vocabulary = vocabulary
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _SENTINEL
        self._rank_at = np.full(len(symbols), _SENTINEL, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), _PAIR_BATCH_SIZE):
            self._register(
                start
                + np.flatnonzero(
                    self._next[start : start + _PAIR_BATCH_SIZE] != _SENTINEL
                )
            )

    def merge_all(self) -> None:
        """Apply pending merges in ascending rank order. Symbols consumed by a merge are set to -1."""
        while self._active:
            rank = heapq.heappop(self._active)
            candidates = np.concatenate(self._positions.pop(rank))
            valid_positions = candidates[self._rank_at[candidates] == rank]
            if len(valid_positions):
                self._merge(
                    self._without_overlaps(valid_positions),
                    self._vocabulary.merged[rank],
                )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as "aaaa", keep every second pair, starting from the left."""
        if self.symbols[positions[0]] != self.symbols[self._next[positions[0]]]:
            return positions
        positions = distinct(positions)
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(self._previous[positions] == np.roll(positions, 1), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, left: np.ndarray, token_id: int) -> None:
        right = self._next[left]
        successors = self._next[right]
        self.symbols[left], self.symbols[right] = token_id, _SENTINEL
        self._rank_at[left] = self._rank_at[right] = _SENTINEL
        self._next[left] = successors
        has_successor = successors != _SENTINEL
        self._previous[successors[has_successor]] = left[has_successor]
        predecessors = self._previous[left]
        self._register(
            np.concatenate(
                [predecessors[predecessors != _SENTINEL], left[has_successor]]
            )
        )

    def _register(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self.symbols[positions], self.symbols[self._next[positions]]
        )
        self._rank_at[positions] = ranks
        entries = np.sort(_pair_keys(ranks, positions)[ranks != _SENTINEL])
        ranks = entries >> 32
        positions = entries & 0xFFFFFFFF
        run_offsets = find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[run_offsets[:-1]].tolist(), pairwise(run_offsets.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.BinaryArray]:
    chunk_segments, chunk_offsets = zip(
        *(_split_segments(texts[chunk]) for chunk in slice_by_bytes(texts))
    )
    segments = pa.chunked_array(chunk_segments).dictionary_encode().combine_chunks()
    del chunk_segments
    segment_token_ids = _encode_segments(segments.dictionary, vocabulary)
    for (start, end), offsets in zip(
        pairwise(lengths_to_offsets([offsets[-1] for offsets in chunk_offsets])),
        chunk_offsets,
    ):
        yield _concat_by_offsets(
            segment_token_ids.take(segments.indices[start:end]), offsets
        )


def _encode_segments(
    segments: pa.StringArray, vocabulary: Vocabulary
) -> pa.BinaryArray:
    segment_words = _map_slices(vocabulary.splitter.split, segments, BATCH_BYTES)
    words = segment_words.flatten().dictionary_encode()
    word_token_ids = _map_slices(
        lambda batch: _encode_words(batch, vocabulary),
        words.dictionary,
        _INDEXED_WORD_BYTES,
    )
    return _concat_by_offsets(
        word_token_ids.take(words.indices), segment_words.offsets.to_numpy()
    )


def _map_slices(
    func: Callable[[pa.Array], pa.Array], column: pa.Array, max_bytes: int
) -> pa.Array:
    release_memory()
    return pa.concat_arrays(
        [func(column[chunk]) for chunk in slice_by_bytes(column, max_bytes)]
        or [func(column)]
    )


def _split_segments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts at the start of whitespace runs, which no word crosses. The offsets group segments by text."""
    data, text_offsets = from_binary_array(texts, np.uint8)
    space_positions = np.flatnonzero(is_space(data))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        space_positions[~_IS_WHITESPACE_LAST_BYTE[data[space_positions - 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def _encode_words(words: pa.BinaryArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    data, offsets = from_binary_array(words, np.uint8)
    symbols = vocabulary.byte_ids[data]
    symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    _PairIndex(symbols, offsets, vocabulary).merge_all()
    for word_index in np.flatnonzero(data[offsets[:-1]] == ord(_PreTokenizer.SPECIAL)):
        symbols[offsets[word_index] : offsets[word_index + 1]] = _SENTINEL
        symbols[offsets[word_index]] = vocabulary.special_ids[
            words[word_index].as_py()[1:].decode()
        ]
    token_positions = np.flatnonzero(symbols != _SENTINEL)
    return to_binary_array(
        symbols[token_positions].astype(TOKEN_ID_DTYPE),
        np.searchsorted(token_positions, offsets),
    )


def _decode_token_ids(
    packed_ids: pa.BinaryArray, token_bytes: pa.BinaryArray
) -> pa.StringArray:
    ids, offsets = from_binary_array(packed_ids, TOKEN_ID_DTYPE)
    texts = _concat_by_offsets(
        token_bytes.take(pa.array(ids, mask=ids >= len(token_bytes))), offsets
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def _concat_by_offsets(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between each pair of consecutive offsets."""
    data, value_offsets = from_binary_array(values, np.uint8)
    return to_binary_array(data, value_offsets[offsets])


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _get_component_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
