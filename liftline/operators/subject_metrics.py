"""Compare arms on metrics other than conversion, with the subject as the unit of analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    hypot,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.functions import params
from liftline.functions.distributions import normal_two_sided_tail
from liftline.functions.numbers import sum_if
from liftline.operators.significance import round_p_value
from liftline.operators.visitors import aggregate_subjects


def run_click_through_test(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return each arm's click-through rate, with a z-test of the difference on the treatment row.

    Views from the same user are not independent, so the standard error is computed for a ratio of
    per-subject sums (the delta method).
    """
    subjects_df = aggregate_subjects(
        events.filter(experiment.is_view_or_click),
        experiment,
        views=count_if(experiment.is_view & experiment.is_arm),
        clicks_a=count_if(experiment.is_click & experiment.is_control),
        clicks_b=count_if(experiment.is_click & experiment.is_treatment),
    )
    x = col("views").cast("double")
    y = (
        when(experiment.is_control, col("clicks_a"))
        .otherwise(col("clicks_b"))
        .cast("double")
    )
    n = count("*")
    views = F.sum(x)
    clicks = F.sum(y)
    # Sum (y - rate * x)^2 over a common denominator, so that a perfect fit gives exactly 0.
    residual_ss = (
        F.sum(y * y) * views**2
        - 2 * F.sum(x * y) * views * clicks
        + F.sum(x * x) * clicks**2
    ) / views**2
    arm_stats_df = subjects_df.groupBy(VERSION_COL).agg(
        n.alias("subjects"),
        views.cast("long").alias("page_views"),
        clicks.cast("long").alias("purchase_clicks"),
        (clicks / views).alias("click_through_rate"),
        (sqrt(try_divide(greatest(residual_ss, lit(0.0)) * n, n - 1)) / views).alias(
            "std_error"
        ),
    )

    def get_control_value(col_name: str) -> Column:
        return F.max(when(experiment.is_control, col(col_name))).over(
            Window.partitionBy()
        )

    difference = col("click_through_rate") - get_control_value("click_through_rate")
    z = try_divide(difference, hypot("std_error", get_control_value("std_error")))
    z_scores_df = arm_stats_df.withColumn("z", when(experiment.is_treatment, z))
    return z_scores_df.withColumn(
        "p_value", round_p_value(normal_two_sided_tail(col("z")))
    )


def compute_cuped_engagement(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return each arm's raw and CUPED-adjusted mean and variance of engagement time per subject.

    CUPED (Deng et al., 2013) uses pre-experiment engagement as the covariate. The adjusted value is
    linear in the pre- and post-start sums, so its mean and variance follow from their moments and
    the events are scanned only once.
    """
    engagement = params.int_param(params.ENGAGEMENT_KEY).cast("double")
    is_pre_period = experiment.is_before_start
    moments_df = (
        aggregate_subjects(
            events,
            experiment,
            x=sum_if(is_pre_period, engagement),
            y=sum_if(~is_pre_period, engagement),
        )
        .groupBy(VERSION_COL)
        .agg(
            count("*").alias("subjects"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            var_pop("x").alias("var_x"),
            var_pop("y").alias("var_y"),
            covar_pop("x", "y").alias("cov_xy"),
        )
    )
    n, theta = col("subjects"), col("theta")
    var_x = col("var_x")
    var_y = col("var_y")
    cov_xy = col("cov_xy")

    def pooled_mean(value: Column) -> Column:
        return F.sum(n * value).over(Window.partitionBy()) / F.sum(n).over(
            Window.partitionBy()
        )

    mean_shifts = {
        f"shift_{v}": col(f"mean_{v}") - pooled_mean(col(f"mean_{v}")) for v in "xy"
    }
    shift_x, shift_y = map(col, mean_shifts)
    slope = try_divide(
        pooled_mean(cov_xy + shift_x * shift_y), pooled_mean(var_x + shift_x * shift_x)
    )
    bessel_correction = try_divide(n, n - 1)
    residual_variance = greatest(
        var_y - 2 * theta * cov_xy + theta * theta * var_x, lit(0.0)
    )
    return (
        moments_df.withColumns(mean_shifts)
        .withColumn("theta", coalesce(slope, lit(0.0)))
        .select(
            VERSION_COL,
            n,
            theta,
            col("mean_y").alias("raw_mean"),
            (var_y * bessel_correction).alias("raw_variance"),
            (col("mean_y") - theta * shift_x).alias("adjusted_mean"),
            (residual_variance * bessel_correction).alias("adjusted_variance"),
        )
    )
