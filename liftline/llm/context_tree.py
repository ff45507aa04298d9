"""Language-model scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is encoded as eight binary decisions. Each decision has a context tree over the preceding bytes,
with a Krichevsky-Trofimov (KT) estimate per node. The weighting recursion gives each node the posterior
probability that longer contexts add no information. Predictions use these to mix the estimates of all depths.

The tree is stored as one DataFrame per depth, counted over all training texts and never pruned or broadcast.
A node has at most 256 children, so no context becomes a hot key. Each distinct text is scored once, in
blocks of bounded size, each of which looks up only its distinct contexts and words.

Keys are 64-bit integers. An *n-gram* is a byte with its context, the latest byte least significant. A *node*
is a context followed by a byte holding a leading 1 and the bits decided so far. A word key is a negative hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lit,
    log,
    log1p,
    log2,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from liftline import storage
from liftline.llm.arrays import (
    distinct,
    from_binary_array,
    from_list_array,
    mix64,
    offsets_to_row_indices,
    find_run_offsets,
    to_list_array,
)
from liftline.llm.corpus import estimate_num_partitions, text_or_empty
from liftline.llm.words import Words, sliding_uint64_view, rebatch_by_bytes

DEFAULT_DEPTH = 4
MAX_DEPTH = 5

_BLOCK_BYTES = 16 << 20
_ROW_BITS = 16
_MAX_CACHED_DIGESTS = 200_000
# Marks the end of a text and pads the context before its start. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = 0xFF
_SCORES_SCHEMA = "digest binary, n_tokens long, n_known long, log_counts double, n_bytes long, bits double"


def score_documents(
    documents: DataFrame, held_out: Column | None = None, depth: int = DEFAULT_DEPTH
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row's full text with A-Z lowercased.

    ``score`` is the log10 probability of the text's bytes and end marker given contexts of up to ``depth``
    bytes, and ``bits_per_byte`` is the mean code length. As a baseline, ``base_score`` is the log10
    probability of its ``n_tokens`` tokens (the words plus one end marker) under a unigram model with
    add-0.5 smoothing; ``n_known`` of them occur among the ``train_tokens``.

    Null text is treated as empty, so only its end marker is scored. Every row is counted and returned,
    including duplicates and rows with a null ``doc_id``. Without training data, each byte costs 8 bits.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = documents.select(
        col("doc_id").cast("long"),
        held_out.alias("held_out"),
        text_or_empty().alias("text"),
    )
    with storage.temporary_folder(documents.sparkSession, "context_tree") as scratch:
        partial_counts = texts.mapInArrow(
            partial(_count_keys, depth=depth), "key long, n long"
        )
        counts = storage.stored(
            partial_counts.groupBy("key").agg(F.sum("n").alias("n")), scratch
        )
        word_counts = counts.filter("key < 0").select(
            "key", col("n").cast("double").alias("value")
        )
        model = storage.kept(
            word_counts.union(
                _compute_code_lengths(counts.filter("key >= 0"), depth, scratch)
            ),
            "context_tree",
        )
        n_words, n_distinct = (
            counts.filter("key < 0 AND n > 0").agg(F.sum("n"), count("*")).first()
        )
    n_train_docs = texts.filter("NOT held_out").count()
    train_tokens = (n_words or 0) + n_train_docs
    vocab_size = n_distinct + (n_train_docs > 0)

    base_score = col("log_counts") - col("n_tokens") * math.log10(
        train_tokens + 0.5 * (vocab_size + 1)
    )
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    return texts.join(
        _score_in_blocks(texts, model, depth, n_train_docs).hint("merge"), "digest"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (-col("bits") * math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _compute_code_lengths(
    ngram_counts: DataFrame, depth: int, scratch: str
) -> DataFrame:
    """Compute the code length in bits of each n-gram's last byte. Held-out n-grams are included with a count of 0."""
    decisions = ngram_counts.withColumn("done", explode(lit(list(range(8))))).select(
        "key",
        "n",
        expr("key & ~255 | shiftright(key & 255 | 256, 8 - done)").alias("node"),
        expr("shiftright(key, 7 - done) & 1").alias("bit"),
    )
    nodes = decisions.groupBy("node").agg(
        expr("sum(n * (1 - bit)) AS zeros"), expr("sum(n * bit) AS ones")
    )
    kt_log_prob = _log_kt(col("zeros"), col("ones"))
    levels = [
        storage.stored(nodes, scratch).withColumns(
            {"log_weighted": kt_log_prob, "stop": lit(1.0)}
        )
    ]
    for child_depth in range(depth, 0, -1):
        nodes = (
            levels[0]
            .groupBy(_parent_node(child_depth).alias("node"))
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("split"),
            )
        )
        log_sum_exp = greatest("own", "split") + log1p(
            exp(-F.abs(col("own") - col("split")))
        )
        weighted = nodes.withColumn("own", kt_log_prob).withColumns(
            {
                "log_weighted": log_sum_exp - math.log(2),
                "stop": 1 / (1 + exp(col("split") - col("own"))),
            }
        )
        levels.insert(0, storage.stored(weighted.drop("own", "split"), scratch))

    # Top-down pass: ``one`` accumulates the mixture probability of a 1, and ``rest`` is the weight left for deeper nodes.
    kt_estimate = (col("ones") + 0.5) / (col("zeros") + col("ones") + 1)
    weight = col("rest") * col("stop")
    update_cols = [
        "node",
        (col("one") + weight * kt_estimate).alias("one"),
        (col("rest") - weight).alias("rest"),
    ]
    mixture = (
        levels[0].withColumns({"one": lit(0.0), "rest": lit(1.0)}).select(update_cols)
    )
    for level in range(1, depth + 1):
        parents = mixture.withColumnRenamed("node", "parent")
        mixture = (
            levels[level]
            .withColumn("parent", _parent_node(level))
            .join(parents, "parent")
            .select(update_cols)
        )
    bit_prob = when(col("bit") == 1, col("one")).otherwise(1 - col("one"))
    return (
        decisions.join(mixture, "node")
        .groupBy("key")
        .agg(F.sum(-log2(bit_prob)).alias("value"))
    )


def _parent_node(depth: int) -> Column:
    """Return the parent's key by dropping the oldest of the node's ``depth`` context bytes."""
    return col("node").bitwiseAND(256**depth - 1)


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of a sequence with these bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series at x + 8 (accurate to 1e-11) and the recurrence back to x."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod((x + i for i in range(1, 8)), start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _score_in_blocks(
    texts: DataFrame, model: DataFrame, depth: int, n_train_docs: int
) -> DataFrame:
    """Look up the keys of each block of texts in the sharded model, and sum the results per ``digest``."""
    num_partitions = estimate_num_partitions(texts, _BLOCK_BYTES)

    @arrow_udf("long")
    def assign_shards_udf(keys: pa.Array) -> pa.Array:
        return pa.array(_assign_shards(keys.to_numpy(), num_partitions))

    # Deduplicate before and after the single shuffle that forms the blocks; ``distinct`` would add another shuffle.
    locally_deduped = texts.select("digest", "text").mapInArrow(
        _deduplicate_by_digest, "digest binary, text string"
    )
    is_duplicate = (
        lag("digest")
        .over(Window.partitionBy("block").orderBy("digest"))
        .eqNullSafe(col("digest"))
    )

    def build_blocks() -> DataFrame:
        bucketed = locally_deduped.withColumn(
            "block", pmod(xxhash64("digest"), lit(num_partitions))
        )
        return (
            bucketed.withColumn("is_copy", is_duplicate)
            .filter("NOT is_copy")
            .drop("is_copy")
        )

    requests = (
        build_blocks()
        .groupBy("block")
        .applyInArrow(
            lambda block: _build_lookup_requests(block, depth, num_partitions),
            "block long, shard long, keys array<long>",
        )
    )
    by_shard = requests.groupBy("shard").cogroup(
        model.withColumn("shard", assign_shards_udf("key")).groupBy("shard")
    )
    responses = by_shard.applyInArrow(
        _lookup_keys, "block long, shard long, found array<double>"
    )
    by_block = build_blocks().groupBy("block").cogroup(responses.groupBy("block"))
    return by_block.applyInArrow(
        lambda block, results: _score_block(
            block, results, depth, num_partitions, n_train_docs
        ),
        _SCORES_SCHEMA,
    )


def _count_keys(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
        keys, counts = [], []
        for batch in rebatch_by_bytes([block]):
            for weight, mask in (
                (0, batch["held_out"]),
                (1, pc.invert(batch["held_out"])),
            ):
                sorted_keys = np.sort(_keys(batch["text"].filter(mask), depth))
                run_offsets = find_run_offsets(sorted_keys)
                keys.append(sorted_keys[run_offsets[:-1]])
                counts.append(np.diff(run_offsets) * weight)
        by_key = pa.table(
            {"key": np.concatenate(keys), "n": np.concatenate(counts)}
        ).group_by("key", use_threads=False)
        yield from by_key.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def _deduplicate_by_digest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a task's rows by ``digest``. The cache is cleared when full, so some duplicates may remain."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_DIGESTS:
            seen.clear()
        unseen = {
            digest: i
            for i, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(unseen)
        yield batch.take(np.fromiter(unseen.values(), np.int64))


def _build_lookup_requests(block: pa.Table, depth: int, shards: int) -> pa.Table:
    keys, request_order, shard_ids = _distinct_keys(block, depth, shards)
    run_offsets = find_run_offsets(shard_ids)
    block_ids = pa.repeat(block["block"][0], len(run_offsets) - 1)
    return pa.table(
        {
            "block": block_ids,
            "shard": shard_ids[run_offsets[:-1]],
            "keys": to_list_array(keys[request_order], run_offsets),
        }
    )


def _lookup_keys(asked: pa.Table, shard: pa.Table) -> pa.Table:
    keys, offsets = from_list_array(asked["keys"])
    values = shard["value"].take(pc.index_in(keys, shard["key"])).combine_chunks()
    return asked.drop("keys").append_column("found", to_list_array(values, offsets))


def _score_block(
    block: pa.Table, responses: pa.Table, depth: int, shards: int, n_train_docs: int
) -> pa.Table:
    keys, request_order, _ = _distinct_keys(block, depth, shards)
    values = np.empty(len(keys))
    values[request_order] = from_list_array(responses.sort_by("shard")["found"])[0]
    batch_scores = []
    for batch in rebatch_by_bytes(block.to_batches()):
        texts = pc.ascii_lower(batch["text"])
        words = Words(texts)
        word_keys = pa.array(_word_keys(words)).dictionary_encode()
        counts = values[np.searchsorted(keys, word_keys.dictionary.to_numpy())][
            word_keys.indices.to_numpy()
        ]
        sum_per_text = partial(
            np.bincount, offsets_to_row_indices(words.offsets), minlength=len(batch)
        )

        # Sort n-grams together with their row indices so that each distinct n-gram is looked up only once.
        ngrams, offsets = _extract_ngrams(texts, depth)
        entries = np.sort(
            ngrams << _ROW_BITS | offsets_to_row_indices(offsets).view(np.uint64)
        )
        ngrams = (entries >> _ROW_BITS).view(np.int64)
        row_indices = (entries & (2**_ROW_BITS - 1)).view(np.int64)
        run_offsets = find_run_offsets(ngrams)
        bits = np.repeat(
            values[np.searchsorted(keys, ngrams[run_offsets[:-1]])],
            np.diff(run_offsets),
        )
        columns = {
            "digest": batch["digest"],
            "n_tokens": words.counts + 1,
            "n_known": sum_per_text(counts > 0).astype(np.int64) + (n_train_docs > 0),
            "log_counts": sum_per_text(np.log10(counts + 0.5))
            + math.log10(n_train_docs + 0.5),
            "n_bytes": np.diff(offsets),
            "bits": np.bincount(row_indices, bits),
        }
        batch_scores.append(pa.table(columns))
    return pa.concat_tables(batch_scores)


def _distinct_keys(
    block: pa.Table, depth: int, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct keys, their lookup request order, and their shard ids in that order."""
    keys_per_batch = [
        distinct(_keys(batch["text"], depth))
        for batch in rebatch_by_bytes(block.to_batches())
    ]
    keys = distinct(np.concatenate(keys_per_batch))
    shard_ids = _assign_shards(keys, shards)
    request_order = np.argsort(shard_ids, kind="stable")
    return keys, request_order, shard_ids[request_order]


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % shards).view(np.int64)


def _keys(texts: pa.Array, depth: int) -> np.ndarray:
    texts = pc.ascii_lower(texts)
    return np.concatenate(
        [_word_keys(Words(texts)), _extract_ngrams(texts, depth)[0].view(np.int64)]
    )


def _word_keys(words: Words) -> np.ndarray:
    return (words.hashes() | np.uint64(1 << 63)).view(np.int64)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and for each text's end marker, as a ragged array."""
    data, offsets = from_binary_array(texts, np.uint8)
    terminated = np.insert(data, offsets[1:], _BOUNDARY_BYTE)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.full(depth, _BOUNDARY_BYTE, np.uint8), terminated])
    ngrams = sliding_uint64_view(padded, ">")[: len(terminated)].astype(
        np.uint64
    ) >> 8 * (7 - depth)
    for position in range(depth):
        padding_mask = 256 ** (depth + 1) - 256 ** (position + 1)
        ngrams[(offsets[:-1] + position)[np.diff(offsets) > position]] |= np.uint64(
            padding_mask
        )
    return ngrams, offsets
