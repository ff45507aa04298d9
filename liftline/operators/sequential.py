"""Sequential testing for early stopping, and sample size planning for future experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.functions.numbers import floor_div
from liftline.functions.proportions import rate_variance, required_sample_size
from liftline.operators.significance import ARM_COUNTS, pivot_arm_counts, with_verdict
from liftline.operators.visitors import filter_versioned_events


def compute_daily_increments(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count new ``visitors`` and ``conversions`` per version and ``event_date``.

    A conversion is attributed to the date of the user's first view of the version or their first click,
    whichever is later. Every day with a versioned event is included; ``has_views`` indicates whether
    a user with a non-null ID viewed the version.
    """
    is_eligible = experiment.is_view_or_click & col(USER_COL).isNotNull()
    daily_activity = (
        filter_versioned_events(events, experiment)
        .groupBy(
            when(is_eligible, col(USER_COL)).alias(USER_COL), VERSION_COL, "event_date"
        )
        .agg(
            F.max(is_eligible & experiment.is_view).alias("viewed"),
            F.max(is_eligible & experiment.is_click).alias("clicked"),
        )
    )
    day = col("event_date")
    flagged_activity = daily_activity.withColumns(
        {
            "first_click": F.min(when(col("clicked"), day)).over(
                Window.partitionBy(USER_COL)
            ),
            "is_arrival": day
            == F.min(when(col("viewed"), day)).over(
                Window.partitionBy(USER_COL, VERSION_COL)
            ),
        }
    )

    def build_increment(
        event_date: Column,
        is_new_visitor: Column | bool,
        is_conversion: Column | bool,
        has_view: Column | bool,
    ) -> Column:
        fields = {
            "event_date": event_date,
            "visitor": is_new_visitor,
            "conversion": is_conversion,
            "view": has_view,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    is_converted = col("is_arrival") & col("first_click").isNotNull()
    increments = array(
        build_increment(day, col("is_arrival"), False, col("viewed")),
        build_increment(
            when(is_converted, greatest(day, "first_click")).otherwise(day),
            False,
            is_converted,
            False,
        ),
    )
    return (
        flagged_activity.select(VERSION_COL, inline(increments))
        .groupBy("event_date", VERSION_COL)
        .agg(
            count_if("visitor").alias("visitors"),
            count_if("conversion").alias("conversions"),
            F.max("view").alias("has_views"),
        )
    )


def run_sequential_test(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    mixing_variance: float = 0.0001,
) -> DataFrame:
    """Compute a daily p-value that remains valid under continuous monitoring.

    This is the mixture sequential probability ratio test (Johari et al., "Always Valid Inference"),
    with a normal prior of variance ``mixing_variance`` on the difference in rates.
    """
    cumulative_window = Window.orderBy("event_date")
    cumulative_counts = pivot_arm_counts(
        compute_daily_increments(events, experiment), experiment, by=["event_date"]
    ).withColumns({name: F.sum(name).over(cumulative_window) for name in ARM_COUNTS})
    visitors_a, conversions_a, visitors_b, conversions_b = map(col, ARM_COUNTS)
    rate_a = try_divide(conversions_a, visitors_a)
    rate_b = try_divide(conversions_b, visitors_b)
    variance = rate_variance(rate_a, visitors_a) + rate_variance(rate_b, visitors_b)
    marginal_variance = variance + mixing_variance
    exponent = (
        mixing_variance * F.pow(rate_b - rate_a, 2) / (2 * variance * marginal_variance)
    )
    inverse_likelihood_ratio = when(
        variance > 0, sqrt(marginal_variance / variance) * exp(-exponent)
    )
    test_results = cumulative_counts.withColumn(
        "p_value",
        least(F.min(inverse_likelihood_ratio).over(cumulative_window), lit(1.0)),
    )
    return with_verdict(test_results, experiment, "can_stop").withColumnRenamed(
        "p_value", "always_valid_p"
    )


def plan_sample_size(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    lifts_percent: Sequence[int] = (1, 2, 5, 10, 20, 50),
) -> DataFrame:
    """Estimate the visitors per version and days needed to detect each relative lift, given the control's traffic."""
    control_stats = (
        compute_daily_increments(events.filter(experiment.is_view_or_click), experiment)
        .filter(experiment.is_control)
        .agg(
            F.sum("visitors").alias("visitors"),
            try_divide(F.sum("conversions"), F.sum("visitors")).alias("baseline_rate"),
            count_if("has_views").alias("days"),
        )
    )
    baseline_rate = col("baseline_rate")
    sample_size = required_sample_size(
        baseline_rate, baseline_rate * (1 + col("lift_percent") / 100)
    )
    return control_stats.withColumn(
        "lift_percent", explode(lit(list(lifts_percent)))
    ).select(
        "lift_percent",
        baseline_rate,
        sample_size.alias("required_per_version"),
        when(
            baseline_rate > 0, -floor_div(-sample_size * col("days"), col("visitors"))
        ).alias("days_needed"),
    )
