"""Skew-tolerant joins and group aggregates for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from liftline import storage

# Both limits cap a broadcast at tens of megabytes: rows containing a file path, or 8-byte hashes.
BROADCAST_ROWS = 200_000
BROADCAST_HASHES = 2_000_000
SALTS = 1024
# Number of narrow rows that one task can aggregate in a hash table of about 100 MB.
ROWS_PER_TASK = 1_000_000


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a join's lookup side for broadcast if it has at most ``limit`` rows.

    Otherwise hint a sort-merge join, where adaptive query execution (AQE) splits the other side's
    skewed partitions. ``rows`` is evaluated twice, so it should be cached or checkpointed.
    """
    return broadcast(rows) if rows.count() <= limit else rows.hint("merge")


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, limit: int = BROADCAST_HASHES
) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` on a null-safe hash of the columns of ``keys_df``.

    This prunes most of a large table before a later exact match. Hashing keeps the broadcast size
    independent of key length, but collisions can very rarely produce false positives.
    """
    key_hash = xxhash64(*keys_df.columns)
    hashes_df = storage.checkpoint(
        keys_df.select(key_hash.alias("wanted_hash")).distinct()
    )
    return rows.join(
        broadcast_if_small(hashes_df, limit),
        key_hash == col("wanted_hash"),
        "left_semi",
    )


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to potentially skewed data.

    AQE splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would not otherwise be shuffled again.
    """
    return lookup_df.hint("rebalance")


def estimate_num_partitions(
    rows: DataFrame, fanout: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Count ``rows`` and return the number of partitions needed for ``fanout`` copies of each.

    The result is at least the default parallelism, to keep all cores busy. AQE sizes tasks by input
    bytes, which does not account for rows that are multiplied after the shuffle.
    """
    return max(
        math.ceil(rows.count() * fanout / rows_per_task),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a group to one task.

    Each aggregation is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its input column. Groups are
    salted with a hash of ``salt_by``; only the partial aggregates are merged per group.
    """
    salted_df = rows.withColumn(
        "piece", struct(*keys, pmod(xxhash64(salt_by), lit(SALTS)).alias("salt"))
    )
    subtotals_df = salted_df.groupBy("piece").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    group_window = Window.partitionBy(*(col("piece")[key] for key in keys))
    totals_df = subtotals_df.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, "piece").drop("piece")
