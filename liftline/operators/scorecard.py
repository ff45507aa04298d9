"""Comparison of multiple per-subject metrics between arms in a single pass over the events.

A *metric* is an aggregate over all of a subject's events, such as ``F.count_if(...)``. Events are
pre-aggregated by subject before the only large shuffle, then reduced to one row of moments.
"""

from __future__ import annotations

from collections.abc import Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.functions import params
from liftline.functions.distributions import normal_two_sided_tail
from liftline.functions.numbers import sum_if
from liftline.operators.journeys import SCROLL_EVENT
from liftline.operators.multiple_testing import adjust_holm_small_family
from liftline.operators.significance import round_p_value
from liftline.operators.visitors import aggregate_subjects


def revenue(experiment: Experiment = DEFAULT_EXPERIMENT) -> Column:
    """Return the revenue metric: the sum of the ``value`` parameter over versioned clicks."""
    is_purchase = experiment.is_click & col(VERSION_COL).isNotNull()
    return sum_if(is_purchase, params.number_param(params.VALUE_KEY, finite_only=True))


def outcome_metrics(experiment: Experiment = DEFAULT_EXPERIMENT) -> dict[str, Column]:
    """Return the conversion metric and the guardrail metrics that a winning version should not degrade."""
    return {
        "converted": F.max(experiment.is_click & col(VERSION_COL).isNotNull()),
        "revenue": revenue(experiment),
        **_activity_metrics(experiment, ~experiment.is_before_start),
    }


def pre_test_metrics(experiment: Experiment = DEFAULT_EXPERIMENT) -> dict[str, Column]:
    """Return pre-experiment metrics, on which properly randomised arms differ only by chance."""
    in_pre_period = experiment.is_before_start
    return {
        "visited": F.max(in_pre_period),
        "clicked": F.max(in_pre_period & experiment.is_click),
        **_activity_metrics(experiment, in_pre_period),
    }


def _activity_metrics(experiment: Experiment, in_period: Column) -> dict[str, Column]:
    return {
        "page_views": count_if(in_period & experiment.is_view),
        "scrolls": count_if(in_period & (col("event_name") == SCROLL_EVENT)),
        "engagement_seconds": sum_if(
            in_period, params.int_param(params.ENGAGEMENT_KEY).cast("double")
        )
        / 1000,
    }


def compare_means(
    events: DataFrame,
    metrics: Mapping[str, Column],
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Return one row per metric, with each arm's per-subject mean and a z-test of treatment minus control.

    ``standardised_difference`` is the effect size in subject-level standard deviations, so it does not
    grow with sample size. ``is_significant`` is corrected for multiple testing using Holm's method.
    """
    per_subject = aggregate_subjects(
        events,
        experiment,
        **{name: value.cast("double") for name, value in metrics.items()},
    )
    moments = per_subject.agg(
        array(*(_moments(name, experiment) for name in metrics)).alias("moments")
    )
    difference = col("mean_b") - col("mean_a")
    std_error = sqrt(
        try_divide("variance_a", "subjects_a") + try_divide("variance_b", "subjects_b")
    )
    margin_of_error = NormalDist().inv_cdf(1 - experiment.alpha / 2) * std_error
    pooled_stddev = sqrt((col("variance_a") + col("variance_b")) / 2)
    test_results = moments.select(inline("moments")).select(
        "metric",
        "subjects_a",
        "subjects_b",
        "mean_a",
        "mean_b",
        difference.alias("difference"),
        (difference - margin_of_error).alias("difference_low"),
        (difference + margin_of_error).alias("difference_high"),
        try_divide(difference, pooled_stddev).alias("standardised_difference"),
        normal_two_sided_tail(try_divide(difference, std_error)).alias("p_value"),
    )
    return adjust_holm_small_family(test_results).withColumns(
        {
            "p_value": round_p_value("p_value"),
            "p_adjusted": round_p_value("p_adjusted"),
            "is_significant": experiment.is_significant(col("p_adjusted")),
        }
    )


def _moments(metric: str, experiment: Experiment) -> Column:
    agg_funcs = {"subjects": count, "mean": avg, "variance": var_samp}
    values_by_arm = {
        "a": when(experiment.is_control, col(metric)),
        "b": when(experiment.is_treatment, col(metric)),
    }
    return struct(
        lit(metric).alias("metric"),
        *(
            agg_func(values_by_arm[arm]).alias(f"{name}_{arm}")
            for name, agg_func in agg_funcs.items()
            for arm in values_by_arm
        ),
    )
