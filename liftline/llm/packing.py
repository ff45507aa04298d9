"""Best-fit packing of tokenized documents into training sequences, with large-item matching.

Chunks of equal length are interchangeable, so packing is planned from a histogram of chunk lengths,
whose size depends only on the capacity. This yields a single global plan regardless of corpus size.
Spark then numbers the chunks within each length and joins them to the plan to find their positions.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from liftline import storage
from liftline.llm import bpe
from liftline.llm.corpus import alias_passthrough_columns, restore_passthrough_columns

DEFAULT_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1

_CHUNKS_PER_GROUP = 10_000


class Placement(NamedTuple):
    """Assignment of equal-length chunks, numbered from ``first_piece``, to consecutive sequences with the same layout."""

    length: int
    first_piece: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def chunk_documents(
    documents_df: DataFrame,
    vocabulary: bpe.Vocabulary,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into chunks if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length``
    and the binary-encoded ``ids``. Null or empty text produces one chunk containing only the EOS token.
    Duplicate rows and rows with a null id are chunked normally. Other columns are ignored.
    """
    bytes_per_token = bpe.TOKEN_ID_DTYPE.itemsize
    tokenized_df = bpe.encode(documents_df.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        concat("ids", lit(eos_token_id.to_bytes(bytes_per_token, "little"))).alias(
            "ids"
        ),
        sequence(lit(0).cast("long"), "n_tokens", lit(capacity)).alias("starts"),
    )
    token_ids = col("ids").substr(
        (col("start") * bytes_per_token + 1).cast("int"),
        lit(capacity * bytes_per_token),
    )
    return tokenized_df.select(
        "doc_id", "ids", posexplode("starts").alias("piece", "start")
    ).select(
        "doc_id",
        "piece",
        "start",
        (octet_length(token_ids) / bytes_per_token).cast("long").alias("length"),
        token_ids.alias("ids"),
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence. Sequences are contiguous from 0.

    All rows are assigned, including duplicates. The ``order_by`` columns break ties between chunks of equal
    ``length``, so the result is independent of partitioning. Chunks with a null or non-positive length use no
    space and get null assignments. Chunks longer than ``capacity`` raise ``ValueError``. Existing ``sequence_id``
    and ``offset`` columns are overwritten and other columns pass through. Empty input returns an empty DataFrame.
    """
    items_df = chunks_df.select(
        col("length").cast("long"),
        struct(*order_by).alias("order"),
        *alias_passthrough_columns(chunks_df),
    )
    items_df = storage.kept(items_df, "pieces")
    length_counts_df = (
        items_df.filter("length > 0")
        .groupBy(least("length", lit(capacity + 1)))
        .count()
    )
    histogram = dict(length_counts_df.collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than the capacity of {capacity}"
        )

    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(histogram, capacity)], schema
    )
    plan = chunks_df.sparkSession.createDataFrame(plan).withColumnRenamed(
        "length", "planned_length"
    )
    max_count = max(histogram.values(), default=1)
    numbered_df = _with_row_number_by_length(
        items_df, salts=max(math.isqrt(max_count), max_count // _CHUNKS_PER_GROUP)
    )
    join_condition = expr(
        "length = planned_length AND number - first_piece BETWEEN 0 AND pieces - 1"
    )
    placement_cols = {
        "sequence_id": expr("first_sequence + (number - first_piece) DIV per_sequence"),
        "offset": expr("first_offset + (number - first_piece) % per_sequence * length"),
    }
    return numbered_df.join(broadcast(plan), join_condition, "left").select(
        restore_passthrough_columns(chunks_df, placement_cols)
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram mapping chunk length to chunk count.

    At most two chunks longer than a third of the capacity fit in a sequence, so these are matched
    greedily: the longest unmatched chunk is paired with the longest one that fits. The remaining chunks
    are packed using best-fit decreasing. Each length splits at most two runs of sequences with the
    same layout, so the plan size is bounded by the capacity rather than the number of chunks.
    """
    plan = _PackingPlan(histogram, capacity)
    for longer_length, partner_length, count in _match_lengths(
        {n: count for n, count in histogram.items() if 3 * n > capacity}, capacity
    ):
        run = plan.put(plan.new_run(count), longer_length, 1)
        plan.keep_open(plan.put(run, partner_length, 1) if partner_length else run)
    for length in sorted((n for n in histogram if 3 * n <= capacity), reverse=True):
        plan.best_fit(length)
    return plan.placements


def _match_lengths(
    unmatched_counts: dict[int, int], capacity: int
) -> Iterator[tuple[int, int | None, int]]:
    """Greedily pair chunk lengths, yielding ``(length, partner_length or None, count)``."""
    lengths = sorted(unmatched_counts)
    while lengths:
        max_length = lengths[-1]
        num_candidates = bisect.bisect_right(
            lengths,
            capacity - max_length,
            hi=len(lengths) - (unmatched_counts[max_length] == 1),
        )
        partner_length = lengths[num_candidates - 1] if num_candidates else None
        matched_lengths = (
            [max_length, partner_length] if partner_length else [max_length]
        )
        count = min(
            unmatched_counts[length] // matched_lengths.count(length)
            for length in matched_lengths
        )
        yield max_length, partner_length, count
        for length in matched_lengths:
            unmatched_counts[length] -= count
            if not unmatched_counts[length]:
                del lengths[bisect.bisect_left(lengths, length)]


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    """Packing state: the placements made so far and the open runs, sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._placed = dict.fromkeys(histogram, 0)
        self._open: list[_SequenceRun] = []
        self._sequences = 0

    def new_run(self, size: int) -> _SequenceRun:
        self._sequences += size
        return _SequenceRun(self._capacity, self._sequences - size, size)

    def put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        num_chunks = per_sequence * run.size
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(
                length,
                self._placed[length],
                num_chunks,
                per_sequence,
                run.first,
                offset,
            )
        )
        self._placed[length] += num_chunks
        return run._replace(gap=run.gap - per_sequence * length)

    def keep_open(self, run: _SequenceRun) -> None:
        if run.gap and run.size:
            bisect.insort(self._open, run)

    def best_fit(self, length: int) -> None:
        # Place chunks in bulk: a sequence remains the best fit as long as another chunk of this length fits.
        while num_remaining := self._histogram[length] - self._placed[length]:
            best_fit_idx = bisect.bisect_left(self._open, (length,))
            if best_fit_idx < len(self._open):
                run = self._open.pop(best_fit_idx)
            else:
                run = self.new_run(max(num_remaining // (self._capacity // length), 1))
            per_sequence = min(run.gap // length, num_remaining)
            num_filled = min(run.size, num_remaining // per_sequence)
            self.keep_open(
                self.put(run._replace(size=num_filled), length, per_sequence)
            )
            self.keep_open(
                _SequenceRun(run.gap, run.first + num_filled, run.size - num_filled)
            )


def _with_row_number_by_length(items_df: DataFrame, salts: int) -> DataFrame:
    """Add a zero-based row ``number`` within each length, using salting to avoid skew on common lengths."""
    salted_df = items_df.withColumn(
        "group", struct("length", pmod(xxhash64("order"), lit(salts)).alias("salt"))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group.length").orderBy("group.salt")
    )
    group_offsets_df = (
        salted_df.groupBy("group")
        .count()
        .select("group", (cumulative_count - col("count")).alias("earlier"))
    )
    idx_in_group = row_number().over(Window.partitionBy("group").orderBy("order")) - 1
    return salted_df.join(group_offsets_df, "group").withColumn(
        "number", col("earlier") + idx_in_group
    )
