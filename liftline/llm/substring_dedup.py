"""Substring deduplication: remove passages that occur more than once in a corpus.

Every sliding window of words gets a Rabin-Karp hash. Windows are hash-partitioned into shards and
counted there, and duplicate windows are merged into maximal spans per document.

A second, independent hash selects the shard, and shards have a fixed size. A window can therefore
collide only with the million or so others in its shard, with probability about 1e-13 at any scale.

A window's position (the ``places`` column) is its row id and starting word offset. The document key
(the ``names`` column) is the document's id plus a digest of its text. It is sent once per row rather
than per window, so positions stay compact regardless of the id format.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from liftline.llm.arrays import (
    from_binary_array,
    mix64,
    release_memory,
    find_run_offsets,
    to_list_array,
)
from liftline.llm.corpus import (
    alias_passthrough_columns,
    id_or_surrogate_key,
    estimate_num_partitions,
    restore_passthrough_columns,
)
from liftline.llm.words import Words, rabin_karp, rebatch_by_bytes, slice_by_bytes
from liftline.operators.skew import prepare_for_skew_join

DEFAULT_WINDOW_WORDS = 35

_BATCH_BYTES = 6 << 20
_HASH_BATCH_BYTES = 256 << 10
_TEXT_BYTES_PER_SHARD = 12 << 20
_DOCUMENT_KEY_COLS = ["key", "digest"]
_MESSAGE_SCHEMA = "shard long, hashes binary, places binary, names binary"
_REPEATS_SCHEMA = "shard long, places binary, names binary"
_SPANS_SCHEMA = "key long, digest long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a duplicate window from ``text``, and add ``n_words`` and ``n_removed``.

    All occurrences are removed, including the first, and duplicates are detected on the original input.
    The remaining text keeps its whitespace. No rows are dropped: a text may become empty, and null text
    stays null with a word count of zero. Duplicate rows count as repeats, so their words are removed.
    Ids do not affect the result: they may be null, and different texts with the same id are processed
    separately. Other columns pass through unless an output column of the same name replaces them. Texts
    are never truncated for the search. Empty input produces empty output.
    """

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in slice_by_bytes(texts):
                yield _remove_spans(texts[chunk], spans[chunk])

    spans = _spans_by_document(documents, window)
    df = documents.select(*alias_passthrough_columns(documents), *_document_key_exprs())
    (text_col,) = (
        column
        for column, name in zip(df.columns, documents.columns)
        if name.lower() == "text"
    )
    deduplicated = remove_spans_udf(text_col, "spans")
    output_cols = {
        name: deduplicated[name] for name in ("text", "n_words", "n_removed")
    }
    return df.join(spans, _DOCUMENT_KEY_COLS, "left").select(
        restore_passthrough_columns(documents, output_cols)
    )


def find_repeated_spans(
    documents: DataFrame, window: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Return maximal duplicate spans as ``doc_id`` and zero-based word offsets ``start`` and ``end`` (exclusive)."""
    doc_ids = documents.select(*_document_key_exprs(), "doc_id").distinct()
    return (
        _spans_by_document(documents, window)
        .join(doc_ids, _DOCUMENT_KEY_COLS)
        .select("doc_id", inline("spans"))
    )


def _document_key_exprs() -> list[Column]:
    return [id_or_surrogate_key().alias("key"), xxhash64("text").alias("digest")]


def _spans_by_document(documents: DataFrame, window: int) -> DataFrame:
    shards = estimate_num_partitions(documents, _TEXT_BYTES_PER_SHARD)
    # Sort so that a retried task assigns the same row ids and emits the same messages.
    texts = documents.select(*_document_key_exprs(), "text").sortWithinPartitions(
        *_DOCUMENT_KEY_COLS
    )
    indexed_texts = texts.withColumn("serial", monotonically_increasing_id())
    messages = indexed_texts.mapInArrow(
        partial(_build_shard_messages, window=window, shards=shards), _MESSAGE_SCHEMA
    )
    duplicates = messages.groupBy("shard").applyInArrow(
        lambda shard: _find_repeated_windows(shard, shards), _REPEATS_SCHEMA
    )
    return prepare_for_skew_join(
        duplicates.groupBy("shard")
        .applyInArrow(lambda shard: _merge_windows(shard, window), _SPANS_SCHEMA)
        .distinct()
    )


def _build_shard_messages(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and shard. One row per window would nearly double the shuffle size.

    Hashes are deduplicated per batch, so even a passage shared by a third of the corpus causes no shard
    skew. Windows duplicated within the batch need no further counting. Their positions are sent to
    their row's shard, after the positions that belong to the hashes. That shard also receives the
    row's document key. For duplicate rows, only the first row's key is sent.
    """
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        yield pa.RecordBatch.from_pylist(
            list(_build_batch_messages(batch, window, shards))
        )
        release_memory()


def _build_batch_messages(
    batch: pa.RecordBatch, window: int, shards: int
) -> Iterator[dict]:
    doc_keys = np.column_stack(
        [batch[column].to_numpy() for column in ("serial", *_DOCUMENT_KEY_COLS)]
    )
    distinct_rows = find_run_offsets(doc_keys[:, 1], doc_keys[:, 2])[:-1]
    row_shards = _assign_shards(doc_keys[:, 0], shards)
    hashed_chunks = (
        _hash_windows(batch["text"], chunk, window, shards)
        for chunk in slice_by_bytes(batch["text"], _HASH_BATCH_BYTES)
    )
    rows, starts, hashes, hash_shards = map(np.concatenate, zip(*hashed_chunks))
    is_duplicate, is_representative = _find_duplicate_hashes(hashes)
    emit_idx = np.concatenate(
        [
            np.flatnonzero(is_representative),
            np.flatnonzero(is_duplicate & np.isin(rows, distinct_rows)),
        ]
    )
    num_distinct = np.count_nonzero(is_representative)
    for shard, indices in _group_indices_by_shard(
        np.concatenate(
            [
                hash_shards[is_representative],
                row_shards[rows[emit_idx[num_distinct:]]],
                row_shards[distinct_rows],
            ]
        )
    ):
        num_hashes, num_positions = np.searchsorted(
            indices, [num_distinct, len(emit_idx)]
        )
        window_idx = emit_idx[indices[:num_positions]]
        yield {
            "shard": shard,
            "hashes": hashes[window_idx[:num_hashes]].tobytes(),
            "places": _encode_positions(
                doc_keys[rows[window_idx], 0], starts[window_idx]
            ),
            "names": doc_keys[
                distinct_rows[indices[num_positions:] - len(emit_idx)]
            ].tobytes(),
        }


def _hash_windows(
    texts: pa.Array, chunk: slice, window: int, shards: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, starting word offset, hash and shard of every window in ``texts[chunk]``."""
    words = Words(texts[chunk])
    tokens, (text_idx, word_idx) = words.hashes(), words.windows(window)
    rows = (text_idx + chunk.start).astype(np.int32)
    starts = (word_idx - words.offsets[text_idx]).astype(np.int32)
    return (
        rows,
        starts,
        rabin_karp(tokens, word_idx, window),
        _assign_shards(rabin_karp(tokens, word_idx, window, seed=2), shards),
    )


def _find_repeated_windows(shard: pa.Table, shards: int) -> pa.Table:
    """Find a shard's duplicate windows and route their positions to their rows' shards."""
    hashes, offsets = from_binary_array(shard["hashes"], np.uint64)
    is_duplicate, _ = _find_duplicate_hashes(hashes)
    release_memory()
    duplicates = []
    for positions, (start, end) in zip(shard["places"].to_pylist(), pairwise(offsets)):
        candidates, known_duplicates = np.hsplit(
            _decode_positions(positions), [end - start]
        )
        duplicates += [candidates[:, is_duplicate[start:end]], known_duplicates.copy()]
    positions = np.hstack(duplicates)
    doc_keys = b"".join(shard["names"].to_pylist())
    rows = [
        {
            "shard": shard["shard"][0].as_py(),
            "places": _encode_positions(*positions[:, :0]),
            "names": doc_keys,
        }
    ]
    for target_shard, indices in _group_indices_by_shard(
        _assign_shards(positions[0], shards)
    ):
        rows.append(
            {
                "shard": target_shard,
                "places": _encode_positions(*positions[:, indices]),
                "names": b"",
            }
        )
    return pa.Table.from_pylist(rows)


def _merge_windows(shard: pa.Table, window: int) -> pa.Table:
    """Merge overlapping or adjacent duplicate windows into spans for each document key in the shard."""
    positions = np.hstack(
        [_decode_positions(encoded) for encoded in shard["places"].to_pylist()]
    )
    row_ids, starts = positions[:, np.lexsort(positions[::-1])]
    run_offsets = find_run_offsets(
        row_ids, np.cumsum(np.diff(starts, prepend=0) > window)
    )
    spans = pa.StructArray.from_arrays(
        [starts[run_offsets[:-1]], starts[run_offsets[1:] - 1] + window],
        ["start", "end"],
    )
    row_ids = row_ids[run_offsets[:-1]]
    offsets = find_run_offsets(row_ids)
    doc_keys = from_binary_array(shard["names"], np.int64)[0].reshape(-1, 3)
    _, key_idx, row_idx = np.intersect1d(
        doc_keys[:, 0], row_ids[offsets[:-1]], assume_unique=True, return_indices=True
    )
    return pa.table(
        {
            "key": doc_keys[key_idx, 1],
            "digest": doc_keys[key_idx, 2],
            "spans": to_list_array(spans, offsets).take(row_idx),
        }
    )


def _assign_shards(values: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(values.view(np.uint64)) % shards).astype(np.min_scalar_type(shards))


def _group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with its indices in ascending order."""
    order = np.argsort(shard_ids, kind="stable")
    return (
        (int(shard_ids[order[start]]), order[start:end])
        for start, end in pairwise(find_run_offsets(shard_ids[order]))
    )


def _find_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once, and one representative per distinct hash."""
    order = np.argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    counts = np.diff(run_offsets)
    is_duplicate, is_representative = np.zeros((2, len(hashes)), bool)
    is_duplicate[order[np.repeat(counts > 1, counts)]] = True
    is_representative[order[run_offsets[:-1]]] = True
    return is_duplicate, is_representative


def _encode_positions(row_ids: np.ndarray, starts: np.ndarray) -> bytes:
    """Delta-encode and compress window positions to about one or two bytes each."""
    deltas = np.diff([row_ids, starts], prepend=0)
    deltas[1] = np.where(deltas[0] != 0, starts, deltas[1])
    return zstandard.compress(
        deltas.view(np.uint8).reshape(2, -1, 8).transpose(2, 0, 1).tobytes(), 1
    )


def _decode_positions(encoded: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(
        8, 2, -1
    )
    row_id_deltas, start_deltas = (
        byte_planes.transpose(1, 2, 0).copy().view(np.int64)[:, :, 0]
    )
    row_ids = np.cumsum(row_id_deltas)
    start_cumsum = np.cumsum(start_deltas)
    row_offsets = find_run_offsets(row_ids)
    return np.stack(
        [
            row_ids,
            start_cumsum
            - np.repeat(
                (start_cumsum - start_deltas)[row_offsets[:-1]], np.diff(row_offsets)
            ),
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = Words(texts)
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    num_removed = np.zeros(len(texts), np.int64)
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            text_start, text_end = words.text_offsets[row : row + 2]
            word_starts = (
                np.append(
                    words.starts[words.offsets[row] : words.offsets[row + 1]], text_end
                )
                - text_start
            )
            bounds = np.minimum(
                [(span["start"], span["end"]) for span in row_spans], words.counts[row]
            )
            keep_ranges = np.concatenate(
                [[0], word_starts[bounds.ravel()], [text_end - text_start]]
            ).reshape(-1, 2)
            output_texts[row] = b"".join(
                output_texts[row][start:end] for start, end in keep_ranges.tolist()
            )
            num_removed[row] = np.diff(bounds).sum()
    columns = [pa.array(output_texts, pa.string()), words.counts, num_removed]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
