"""Source-to-target reconciliation of a copied table, for example after an export and load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit

from liftline.functions.numbers import sum_if


def reconcile(source: DataFrame, target: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count source and target rows, and the target's missing and extra rows, grouped by ``by``.

    The comparison covers all columns, is null-safe and counts duplicates, so a changed row is reported
    as one missing and one extra. Identical rows are partially aggregated before the shuffle.
    """
    combined_rows = source.withColumn("_is_copy", lit(False)).unionByName(
        target.withColumn("_is_copy", lit(True))
    )
    distinct_rows = combined_rows.groupBy(source.columns).agg(
        count_if(~col("_is_copy")).alias("_in_source"),
        count_if("_is_copy").alias("_in_copy"),
    )
    count_diff = col("_in_copy") - col("_in_source")
    return distinct_rows.groupBy(*by).agg(
        F.sum("_in_source").alias("source_rows"),
        F.sum("_in_copy").alias("copied_rows"),
        sum_if(count_diff < 0, -count_diff).alias("missing_rows"),
        sum_if(count_diff > 0, count_diff).alias("extra_rows"),
        every(count_diff == 0).alias("is_whole"),
    )
