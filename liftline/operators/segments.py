"""Conversion broken down by day, device, country, traffic medium and page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, getbit, lit, sequence, when

from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.functions import params
from liftline.operators import multiple_testing, visitors
from liftline.operators.significance import (
    round_p_value,
    pivot_arm_counts,
    with_two_by_two_test,
)
from liftline.operators.skew import (
    ROWS_PER_TASK,
    prepare_for_skew_join,
    estimate_num_partitions,
)

CUBE_DIMENSIONS = {
    "event_date": "event_date",
    "device_category": "device.category",
    "country": "geo.country",
    "medium": "traffic_source.medium",
}


def conversion_cube(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute exact distinct visitor and conversion counts for every grouping set of the dashboard dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the most significant bit.
    It distinguishes subtotals from null values. Rows are partitioned by user before being exploded
    into grouping sets, so users are deduplicated per cell without shuffling the exploded rows.
    The partition count is chosen so that each holds at most about ``rows_per_task`` exploded rows.
    """
    dimension_cols = list(CUBE_DIMENSIONS)
    num_grouping_sets = 2 ** len(dimension_cols)
    num_partitions = estimate_num_partitions(
        events.filter(experiment.is_view), num_grouping_sets, rows_per_task
    )
    flattened_events = events.withColumns(
        {name: col(field) for name, field in CUBE_DIMENSIONS.items()}
    )
    visitor_dimensions = (
        visitors.filter_views_and_clicks(flattened_events, experiment)
        .groupBy(USER_COL, VERSION_COL, *dimension_cols)
        .agg(
            F.max(experiment.is_view).alias("viewed"),
            F.max(experiment.is_click).alias("clicked"),
        )
        .repartition(num_partitions, USER_COL)
        .withColumn("is_converted", F.max("clicked").over(Window.partitionBy(USER_COL)))
        .filter("viewed")
    )
    grouping_bits = {
        name: getbit("rolled_up", lit(position))
        for position, name in enumerate(reversed(dimension_cols))
    }
    memberships = (
        visitor_dimensions.withColumn(
            "rolled_up", explode(sequence(lit(0), lit(num_grouping_sets - 1)))
        )
        .withColumns(
            {name: when(bit == 0, col(name)) for name, bit in grouping_bits.items()}
        )
        .select(USER_COL, "is_converted", VERSION_COL, "rolled_up", *dimension_cols)
        .distinct()
    )
    cell_counts = visitors.count_by_version(
        memberships, by=["rolled_up", *dimension_cols]
    )
    rate = col("conversions") / col("visitors")
    return cell_counts.select(
        VERSION_COL,
        "rolled_up",
        *dimension_cols,
        "visitors",
        "conversions",
        rate.alias("conversion_rate"),
    )


def run_segment_tests(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test for a difference in conversion between the arms within each device, country, medium and page.

    ``q_value`` controls the false discovery rate within each dimension.
    """
    dimensions = {
        "device": col("device.category"),
        "country": col("geo.country"),
        "medium": col("traffic_source.medium"),
        "page": params.page_url(),
    }
    views_and_clicks = visitors.filter_views_and_clicks(
        events.withColumns(dimensions), experiment
    )
    memberships = (
        views_and_clicks.filter(experiment.is_view & experiment.is_arm)
        .unpivot([USER_COL, VERSION_COL], list(dimensions), "dimension", "segment")
        .filter(col("segment").isNotNull())
        .distinct()
    )
    # A crawler appears in every page segment and skews the join key, so the memberships side may need splitting.
    converted_users = prepare_for_skew_join(
        visitors.get_converted_users(views_and_clicks, experiment)
    ).withColumn("is_converted", lit(True))
    segment_cols = ["dimension", "segment"]
    counts = visitors.count_by_version(
        memberships.join(converted_users, USER_COL, "left"), by=segment_cols
    )
    test_results = with_two_by_two_test(
        pivot_arm_counts(counts, experiment, by=segment_cols)
    )
    adjusted_results = multiple_testing.adjust_benjamini_hochberg(
        test_results, ["dimension"]
    )
    return adjusted_results.withColumns(
        {"p_value": round_p_value("p_value"), "q_value": round_p_value("q_value")}
    )
