"""Approximate aggregations using fixed-size, mergeable sketches. Only the sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions import params
from liftline.functions.numbers import utc_date
from liftline.operators.visitors import filter_versioned_events

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
ENGAGEMENT_EVENT = "user_engagement"


def _distinct_sketch(*col_names: str) -> Column:
    """Aggregate distinct column combinations into a HyperLogLog sketch, skipping any with a null."""
    all_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))
    return hll_sketch_agg(when(all_not_null, xxhash64(*col_names)), HLL_LOG_REGISTERS)


def build_approx_overview(events: DataFrame) -> DataFrame:
    """Return daily row counts and approximate user and session counts, plus a grand total with a null date."""
    sketches = {
        "approx_users": _distinct_sketch(USER_COL),
        "approx_sessions": _distinct_sketch("session"),
        "approx_user_sessions": _distinct_sketch(USER_COL, "session"),
    }
    daily_df = (
        events.withColumn("session", params.int_param(params.SESSION_KEY))
        .groupBy("event_date")
        .agg(
            count("*").alias("total_event_rows"),
            *(sketch.alias(name) for name, sketch in sketches.items()),
        )
    )
    total_df = daily_df.agg(
        coalesce(F.sum("total_event_rows"), lit(0)).alias("total_event_rows"),
        *(hll_union_agg(name).alias(name) for name in sketches),
    )
    overview_df = daily_df.unionByName(total_df, allowMissingColumns=True)
    return overview_df.withColumns(
        {name: hll_sketch_estimate(name) for name in sketches}
    )


def build_daily_audience_sketches(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return the view count and a HyperLogLog sketch of viewers for each version and UTC day."""
    views_df = filter_versioned_events(
        events.filter(experiment.is_view & col(USER_COL).isNotNull()), experiment
    )
    return views_df.groupBy(
        VERSION_COL, utc_date(col(TIMESTAMP_COL)).alias("view_day")
    ).agg(count("*").alias("page_views"), _distinct_sketch(USER_COL).alias("audience"))


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, 7-day and cumulative distinct users from ``build_daily_audience_sketches`` output."""
    date_window = Window.partitionBy(VERSION_COL).orderBy(unix_date("view_day"))

    def estimate_reach(start_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("audience").over(date_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        VERSION_COL,
        "view_day",
        "page_views",
        hll_sketch_estimate("audience").alias("reach_day"),
        estimate_reach(-6).alias("reach_7_days"),
        estimate_reach(Window.unboundedPreceding).alias("reach_to_date"),
    )


def engagement_quantiles(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    percent_points: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Estimate engagement time percentiles per version and device, with a rank error of at most 0.1%."""
    extracted_df = events.withColumns(
        {
            "device_category": col("device.category"),
            "engagement": params.int_param(params.ENGAGEMENT_KEY),
        }
    )
    has_engagement = (col("event_name") == ENGAGEMENT_EVENT) & col(
        "engagement"
    ).isNotNull()
    engagement_df = filter_versioned_events(
        extracted_df.filter(has_engagement), experiment
    )
    quantiles = percentile_approx(
        "engagement", [percentile / 100 for percentile in percent_points], accuracy=1000
    )
    quantiles_df = engagement_df.groupBy(VERSION_COL, "device_category").agg(
        count("*").alias("value_count"),
        map_from_arrays(lit(list(percent_points)), quantiles).alias("quantiles"),
    )
    return quantiles_df.select(
        "*", explode("quantiles").alias("percent_point", "engagement_msec")
    ).select(
        VERSION_COL,
        "device_category",
        "percent_point",
        "value_count",
        "engagement_msec",
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the users and page URLs that account for at least ``min_share`` of all rows, in one pass.

    A frequent-items sketch with M counters has an error of at most 3.5/M of the row count. M is
    chosen to keep that below a tenth of ``min_share``, and the threshold is lowered by the same
    amount to avoid false negatives.
    """
    max_error = min_share / 10
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    num_counters = math.ceil(3.5 / max_error)
    dimensions = {"user": col(USER_COL), "page": params.string_param(params.PAGE_KEY)}
    top_items_df = events.withColumns(dimensions).agg(
        count("*").alias("total_rows"),
        *(
            expr(f"approx_top_k(`{name}`, {top_k}, {num_counters})").alias(name)
            for name in dimensions
        ),
    )
    return (
        top_items_df.unpivot("total_rows", list(dimensions), "dimension", "top")
        .select("dimension", inline("top").alias("hitter", "approx_rows"), "total_rows")
        .filter(
            col("hitter").isNotNull()
            & (col("approx_rows") >= (min_share - max_error) * col("total_rows"))
        )
    )
