"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. Documents whose signatures match in a band share a bucket, and
buckets with the same minimum id (the leader) form a neighbourhood. Candidate pairs are never materialized.
Instead, each neighbourhood is split into blocks of bounded size, and each tile (one block or a pair of
blocks) is filtered by signature and then verified exactly, emitting at most one edge per document.

The first pass connects the blocks of a large near-duplicate group through their leader. The second
pass compares members outside the largest cluster against all blocks, so blocking loses no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from liftline import storage
from liftline.llm.arrays import from_binary_array
from liftline.llm.corpus import (
    alias_passthrough_columns,
    id_or_surrogate_key,
    restore_passthrough_columns,
    surrogate_key,
)
from liftline.llm.groups import map_groups
from liftline.llm.shingles import REGISTER_DTYPE, Shingles
from liftline.llm.words import rebatch_by_bytes
from liftline.operators.components import connected_components
from liftline.operators.ordering import top_n_per_group
from liftline.operators.skew import (
    broadcast_if_small,
    prefilter_by_keys,
    prepare_for_skew_join,
)

_EPSILON = 1e-9


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 25 bands of 5 registers, the false negative rate at the threshold is about 1 in 20,000.
    The block sizes limit memory usage per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    registers_per_band: int = 5
    block_documents: int = 512
    block_shingles: int = 400_000

    @property
    def registers(self) -> int:
        """Number of registers in a signature."""
        return self.bands * self.registers_per_band

    @property
    def min_agreement(self) -> float:
        """Minimum matching registers for a pair to be verified: five standard errors below the threshold."""
        return self.threshold * self.registers - 5 * math.sqrt(
            self.registers * self.threshold * (1 - self.threshold)
        )


def cluster_near_duplicates(
    documents_df: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the minimum id in its cluster) and a ``kept`` flag for each input row.

    A cluster is a connected component of documents with similarity at or above the threshold, ignoring
    case and whitespace. Null or empty texts match nothing, and texts shorter than a shingle match only
    exact duplicates. Distinct texts that share an id are treated as separate documents: one keeps the id,
    while the others, like rows with a null id, are keyed by a hash of their text. Duplicate rows get the same
    result. Other columns are ignored. Texts are never truncated. Empty input returns an empty DataFrame.
    """
    return _assign_clusters(_with_document_key(documents_df), settings)


def drop_near_duplicates(
    documents_df: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per cluster, keeping the row with the minimum id and all its columns."""
    keyed_df = _with_document_key(
        documents_df, *alias_passthrough_columns(documents_df)
    )
    representative_keys_df = (
        _assign_clusters(keyed_df, settings)
        .filter("kept")
        .select(col("class_id").alias("key"))
    )
    deduplicated_df = top_n_per_group(keyed_df.drop("text"), ["key"], ["doc_id"], 1)
    return deduplicated_df.join(representative_keys_df, "key", "left_semi").select(
        restore_passthrough_columns(documents_df, {})
    )


def _with_document_key(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, and add a ``key`` that only identical texts can share."""
    keyed_df = documents_df.select(
        "doc_id",
        "text",
        id_or_surrogate_key().alias("key"),
        surrogate_key().alias("stand_in"),
        *extra_cols,
    )
    surrogate_bounds_df = keyed_df.groupBy("key").agg(
        F.min("stand_in").alias("owner"), F.max("stand_in").alias("last")
    )
    conflicts_df = storage.kept(
        surrogate_bounds_df.filter("owner < last").select("key", "owner"),
        "contested_ids",
    )
    resolved_key = when(col("stand_in") != col("owner"), col("stand_in")).otherwise(
        col("key")
    )
    return (
        keyed_df.join(broadcast_if_small(conflicts_df), "key", "left")
        .withColumn("key", resolved_key)
        .drop("stand_in", "owner")
    )


def _assign_clusters(keyed_df: DataFrame, settings: MinHashConfig) -> DataFrame:
    texts_df = keyed_df.select("doc_id", "key", "text")
    schema = "doc_id long, key long, digest binary, shingles long, sketch binary"
    with storage.temporary_folder(keyed_df.sparkSession, "minhash") as temp_dir:
        signatures_df = storage.stored(
            texts_df.mapInArrow(
                partial(_compute_signatures, settings=settings), schema
            ),
            temp_dir,
        )
        agg_exprs = [first(name).alias(name) for name in ("shingles", "sketch")]
        deduplicated_df = storage.stored(
            signatures_df.groupBy("digest").agg(F.min("key").alias("key"), *agg_exprs),
            temp_dir,
        )
        members_df = storage.stored(
            _build_lsh_neighbourhoods(deduplicated_df.filter("shingles > 0"), settings),
            temp_dir,
        )

        exact_edges_df = signatures_df.selectExpr("digest", "key AS a").join(
            deduplicated_df.selectExpr("digest", "key AS b"), "digest"
        )
        fuzzy_edges_df = _find_duplicate_edges(
            _build_intra_block_tiles(members_df, settings), texts_df, settings
        )
        first_pass_df = connected_components(
            exact_edges_df.select("a", "b").union(fuzzy_edges_df)
        )
        second_pass_df = connected_components(
            _find_duplicate_edges(
                _build_cross_block_tiles(members_df, first_pass_df, settings, temp_dir),
                texts_df,
                settings,
            )
        )
        clusters_df = _relabel_clusters(
            _relabel_clusters(
                signatures_df.withColumn("class_id", col("key")), first_pass_df
            ),
            second_pass_df,
        )
        is_representative = (col("key") == col("class_id")).alias("kept")
        return storage.kept(
            clusters_df.select("doc_id", "class_id", is_representative),
            "near_duplicates",
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], settings: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, 1 << 20):
        shingles = Shingles(batch["text"], settings.shingle_words)
        weighted_shingles = np.column_stack(
            [shingles.hashes, shingles.weights.view(np.uint64)]
        )
        digests = [
            xxhash.xxh3_128_digest(
                weighted_shingles[start:end] if end > start else str(key)
            )
            for key, (start, end) in zip(
                batch["key"].to_pylist(), pairwise(shingles.offsets.tolist())
            )
        ]
        columns = {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "key": batch["key"],
            "digest": digests,
            "shingles": np.diff(
                np.append(0, np.cumsum(shingles.weights))[shingles.offsets]
            ),
            "sketch": [
                signature.tobytes()
                for signature in shingles.sketches(settings.registers)
            ],
        }
        yield pa.record_batch(columns)


def _build_lsh_neighbourhoods(
    signatures_df: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Pair each ``leader`` with the members of its LSH buckets, including itself. Singleton buckets are dropped."""
    band_bytes = settings.registers_per_band * REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
        for band in range(settings.bands)
    ]
    bucketed_df = signatures_df.select(
        "key", explode(array(*band_hashes)).alias("bucket")
    )
    bucket_bounds_df = bucketed_df.groupBy("bucket").agg(
        F.min("key").alias("leader"), F.max("key").alias("last")
    )
    members_df = (
        bucketed_df.join(
            prepare_for_skew_join(bucket_bounds_df.filter("leader < last")), "bucket"
        )
        .select("leader", "key")
        .distinct()
    )
    return members_df.join(signatures_df.select("key", "shingles", "sketch"), "key")


def _build_intra_block_tiles(
    members_df: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Build first-pass tiles for comparisons within each block, replicating the leader to every block."""
    block_counts_df = members_df.groupBy("leader").agg(
        _required_block_count(lit(True), settings).alias("blocks")
    )
    all_block_ids = sequence(lit(0).cast("long"), col("blocks") - 1)
    block_ids = when(col("key") == col("leader"), all_block_ids).otherwise(
        array(_assign_block(col("blocks")))
    )
    assigned_df = members_df.join(
        prepare_for_skew_join(block_counts_df), "leader"
    ).withColumn("block", explode(block_ids))
    return assigned_df.select(
        xxhash64("leader", "block").alias("tile"),
        "key",
        col("key").alias("class_id"),
        "sketch",
    )


def _build_cross_block_tiles(
    members_df: DataFrame,
    clusters_df: DataFrame,
    settings: MinHashConfig,
    temp_dir: str,
) -> DataFrame:
    """Build second-pass tiles for neighbourhoods that span multiple blocks.

    Members not matched to the largest cluster (flagged ``stray``) are compared with each other and with that cluster.
    """
    multi_block_df = (
        members_df.groupBy("leader")
        .agg(_required_block_count(lit(True), settings).alias("blocks"))
        .filter("blocks > 1")
    )
    members_df = members_df.join(
        prepare_for_skew_join(multi_block_df), "leader", "left_semi"
    ).withColumn("class_id", col("key"))
    members_df = storage.stored(_relabel_clusters(members_df, clusters_df), temp_dir)
    cluster_sizes_df = members_df.groupBy("leader", "class_id").count()
    largest_cluster_df = cluster_sizes_df.groupBy("leader").agg(
        F.max(struct("count", "class_id"))["class_id"].alias("largest")
    )
    members_df = members_df.join(
        prepare_for_skew_join(largest_cluster_df), "leader"
    ).withColumn("stray", col("class_id") != col("largest"))
    block_counts_df = members_df.groupBy("leader").agg(
        _required_block_count(col("stray"), settings).alias("stray_blocks"),
        _required_block_count(~col("stray"), settings).alias("settled_blocks"),
    )
    num_unmatched_blocks = col("stray_blocks")
    num_matched_blocks = col("settled_blocks")
    block_id = when(col("stray"), _assign_block(num_unmatched_blocks)).otherwise(
        num_unmatched_blocks + _assign_block(num_matched_blocks)
    )
    partner_block_ids = sequence(
        lit(0).cast("long"),
        when(col("stray"), num_unmatched_blocks + num_matched_blocks).otherwise(
            num_unmatched_blocks
        )
        - 1,
    )
    assigned_df = members_df.join(
        prepare_for_skew_join(block_counts_df.filter(num_unmatched_blocks > 0)),
        "leader",
    ).withColumn("partner", explode(partner_block_ids))
    tile = xxhash64("leader", least(block_id, "partner"), greatest(block_id, "partner"))
    return assigned_df.select(tile.alias("tile"), "key", "class_id", "sketch")


def _required_block_count(condition: Column, settings: MinHashConfig) -> Column:
    blocks_by_doc_count = count_if(condition) / settings.block_documents
    return ceil(
        greatest(
            blocks_by_doc_count,
            F.sum(when(condition, col("shingles"))) / settings.block_shingles,
        )
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "key"), num_blocks)


def _find_duplicate_edges(
    tiles_df: DataFrame, texts_df: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return verified edges between clusters within each ``tile``. Text is joined only for candidate documents."""
    candidates_df = map_groups(
        tiles_df,
        "tile",
        partial(_filter_tile_candidates, settings=settings),
        "tile long, key long, class_id long",
    )
    candidates_df = storage.checkpoint(candidates_df)
    candidate_texts_df = prefilter_by_keys(
        texts_df.select("key", "text"), candidates_df.select("key")
    ).distinct()
    joined_df = candidates_df.join(prepare_for_skew_join(candidate_texts_df), "key")
    return map_groups(
        joined_df,
        "tile",
        partial(_verify_tile_candidates, settings=settings),
        "a long, b long",
    )


def _filter_tile_candidates(
    tile: pa.Table, settings: MinHashConfig
) -> dict[str, np.ndarray]:
    signatures = from_binary_array(tile["sketch"], REGISTER_DTYPE)[0].reshape(
        len(tile), -1
    )
    cluster_ids = tile["class_id"].to_numpy()
    is_candidate = [
        (
            (signatures[cluster_ids != cluster_id] == signature).sum(axis=1)
            >= settings.min_agreement
        ).any()
        for signature, cluster_id in zip(signatures, cluster_ids)
    ]
    return {
        name: tile[name].to_numpy()[is_candidate]
        for name in ("tile", "key", "class_id")
    }


def _verify_tile_candidates(
    tile: pa.Table, settings: MinHashConfig
) -> dict[str, np.ndarray]:
    shingles = Shingles(tile["text"], settings.shingle_words)
    threshold = settings.threshold - _EPSILON
    initial_ids = tile["class_id"].to_numpy()
    cluster_ids = initial_ids.copy()
    for i, is_candidate in enumerate(
        np.triu(shingles.similarity_bounds() >= threshold)
    ):
        for j in np.flatnonzero(is_candidate & (cluster_ids != cluster_ids[i])):
            if (
                cluster_ids[i] != cluster_ids[j]
                and shingles.similarity(i, j) >= threshold
            ):
                min_id, max_id = sorted(cluster_ids[[i, j]])
                cluster_ids[cluster_ids == max_id] = min_id
    return {
        "a": initial_ids[initial_ids != cluster_ids],
        "b": cluster_ids[initial_ids != cluster_ids],
    }


def _relabel_clusters(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(components_df.toDF("class_id", "component"), "class_id", "left")
    return joined_df.withColumn("class_id", coalesce("component", "class_id")).drop(
        "component"
    )
