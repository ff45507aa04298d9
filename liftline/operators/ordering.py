"""Ranks and running aggregates within groups of any size.

A window function processes each group in a single task. This module uses a parallel prefix scan
instead: each group is split into contiguous slices, and each slice is scanned independently and
combined with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from liftline import storage

_HASH_SLICES = 8192


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in a fixed order within their groups. Chain running aggregates, then call ``to_frame``."""

    rows: DataFrame
    keys: Sequence[str]

    @classmethod
    def sorted(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Sort each group. Slices are range partitions, so they follow the data's distribution."""
        sorted_rows = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        indexed_rows = _placed(
            sorted_rows, keys, spark_partition_id(), monotonically_increasing_id()
        )
        # Range boundaries are sampled. Checkpoint so that all readers, including retries, see the same ones.
        return cls(storage.checkpoint(indexed_rows), keys)

    @classmethod
    def shuffled(cls, df: DataFrame, unique_key: str, seed: int) -> OrderedGroups:
        """Create a single group in a pseudo-random order that depends only on the key values and the seed."""
        key_hash = xxhash64(lit(seed), unique_key)
        return cls(
            _placed(
                df, [], pmod(key_hash, lit(_HASH_SLICES)), struct(key_hash, unique_key)
            ),
            [],
        )

    def row_number(self, output_col: str, total: str | None = None) -> OrderedGroups:
        """Number each group's rows from 1, and optionally add the group's size."""
        return self.running_sum(output_col, lit(1), total)

    def running_sum(
        self, output_col: str, value: Column, total: str | None = None
    ) -> OrderedGroups:
        """Add the cumulative sum through the current row, and optionally the group total."""
        return self._scan(
            output_col, value, F.sum, lambda a, b: coalesce(a + b, a, b), total=total
        )

    def running_max(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the cumulative maximum through the current row."""
        return self._scan(output_col, value, F.max, greatest)

    def min_from_here_on(self, output_col: str, value: Column) -> OrderedGroups:
        """Add the reverse cumulative minimum, from the current row to the end of its group."""
        return self._scan(output_col, value, F.min, least, direction=desc)

    def to_frame(self) -> DataFrame:
        """Return the result as a DataFrame, without the internal ordering columns."""
        return self.rows.drop("_slice", "_position")

    def _scan(
        self,
        output_col: str,
        value: Column,
        agg_func: Callable[[Column | str], Column],
        combine_func: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = asc,
        total: str | None = None,
    ) -> OrderedGroups:
        group_window = Window.partitionBy("_slice.group")
        preceding_slices_window = group_window.orderBy(
            direction("_slice.number")
        ).rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = (
            self.rows.groupBy("_slice")
            .agg(agg_func(value).alias("_subtotal"))
            .select(
                "_slice",
                agg_func("_subtotal").over(preceding_slices_window).alias("_carried"),
                *(
                    [agg_func("_subtotal").over(group_window).alias(total)]
                    if total
                    else []
                ),
            )
        )
        cumulative_window = (
            Window.partitionBy("_slice")
            .orderBy(direction("_position"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_value = combine_func(
            col("_carried"), agg_func(value).over(cumulative_window)
        )
        return OrderedGroups(
            self.rows.join(prefix_aggregates, "_slice")
            .withColumn(output_col, running_value)
            .drop("_carried"),
            self.keys,
        )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their ``rank``. Spark pushes the limit down before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _placed(
    df: DataFrame, keys: Sequence[str], slice_id: Column, position: Column
) -> DataFrame:
    # Wrapping the keys in a struct makes joins on them null-safe.
    group_key = struct(*keys) if keys else lit(0)
    return df.withColumns(
        {
            "_slice": struct(group_key.alias("group"), slice_id.alias("number")),
            "_position": position,
        }
    )
