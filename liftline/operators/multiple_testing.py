"""Multiple testing corrections for a ``p_value`` column.

A test family can be large, up to one test per page of a site. Null p-values are excluded from the
family size and stay null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
)

from liftline.operators.ordering import OrderedGroups


def adjust_holm(tests: DataFrame, family_cols: Sequence[str]) -> DataFrame:
    """Add ``p_adjusted`` using Holm's method, which controls the family-wise error rate."""
    scaled_p = col("p_value") * (col("family_size") - col("p_rank") + 1)
    return _cap_adjusted_p_values(
        _rank_p_values(tests, family_cols).running_max("p_adjusted", scaled_p),
        "p_adjusted",
    )


def adjust_holm_small_family(tests: DataFrame) -> DataFrame:
    """Apply the same correction as ``adjust_holm`` to one small, fixed family, such as a few metrics."""
    remaining_tests = count("p_value").over(Window.orderBy(desc("p_value")))
    scaled_tests = tests.withColumn("p_adjusted", col("p_value") * remaining_tests)
    adjusted_p = least(F.max("p_adjusted").over(Window.orderBy("p_value")), lit(1.0))
    return scaled_tests.withColumn(
        "p_adjusted", when(col("p_value").isNotNull(), adjusted_p)
    )


def adjust_benjamini_hochberg(
    tests: DataFrame, family_cols: Sequence[str]
) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``, which controls the false discovery rate in each family."""
    scaled_p = try_divide(col("p_value") * col("family_size"), col("p_rank"))
    return _cap_adjusted_p_values(
        _rank_p_values(tests, family_cols).min_from_here_on("q_value", scaled_p),
        "q_value",
    )


def _rank_p_values(tests: DataFrame, family_cols: Sequence[str]) -> OrderedGroups:
    # Ties get the same adjustment in any order; the hash tiebreaker lets a long run of them span several partitions.
    sorted_tests = OrderedGroups.sorted(
        tests, family_cols, [asc_nulls_last("p_value"), xxhash64(*tests.columns)]
    )
    return sorted_tests.running_sum(
        "p_rank", col("p_value").isNotNull().cast("long"), total="family_size"
    )


def _cap_adjusted_p_values(adjusted_tests: OrderedGroups, col_name: str) -> DataFrame:
    capped_p = when(col("p_value").isNotNull(), least(col_name, lit(1.0)))
    return (
        adjusted_tests.to_frame()
        .withColumn(col_name, capped_p)
        .drop("p_rank", "family_size")
    )
