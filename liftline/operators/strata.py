"""Sample ratio and treatment effect checks, with subjects stratified by first-view attributes.

Unlike the dashboard's segments, strata are mutually exclusive and determined before exposure to
the page, so they can be tested against each other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    nullif,
    try_divide,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.functions.distributions import chi_squared_tail
from liftline.operators.multiple_testing import adjust_benjamini_hochberg
from liftline.operators.significance import (
    ARM_COUNTS,
    round_p_value,
    pivot_arm_counts,
    with_verdict,
)
from liftline.operators.visitors import (
    aggregate_subjects_with_first_view,
    count_by_version,
)

DIMENSIONS = {
    "first_day": "event_date",
    "device": "device.category",
    "browser": "device.browser",
    "country": "geo.country",
    "medium": "traffic_source.medium",
}


def stratum_counts(
    events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    dimensions: Mapping[str, str] = DIMENSIONS,
) -> DataFrame:
    """Count each arm's subjects and conversions by ``dimension`` and ``stratum``. Null is its own stratum."""
    stratum_cols = ["dimension", "stratum"]
    subjects_df = aggregate_subjects_with_first_view(
        events.filter(experiment.is_view_or_click), experiment, dimensions
    )
    subject_strata_df = subjects_df.unpivot(
        [VERSION_COL, "is_converted"], list(dimensions), *stratum_cols
    )
    return pivot_arm_counts(
        count_by_version(subject_strata_df, by=stratum_cols),
        experiment,
        by=stratum_cols,
    )


def get_planned_treatment_share(
    plan: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> float:
    """Return the treatment's share of the two arms' ``planned_weight``, or 0.5 unless both are positive."""
    active_arms_df = plan.filter(experiment.is_arm & (col("planned_weight") > 0))
    weights = dict(active_arms_df.groupBy(VERSION_COL).max("planned_weight").collect())
    return (
        weights[experiment.treatment] / sum(weights.values())
        if len(weights) == 2
        else 0.5
    )


def check_sample_ratio_by_stratum(
    counts: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    treatment_share: float = 0.5,
) -> DataFrame:
    """Test each stratum for sample ratio mismatch, controlling the false discovery rate per dimension.

    This detects a version that fails to load in one browser or on one day, even if the overall
    split looks correct.
    """
    if not 0 < treatment_share < 1:
        raise ValueError(
            f"treatment_share must lie between 0 and 1, got {treatment_share}"
        )
    n = col("visitors_a") + col("visitors_b")
    observed_share = col("visitors_b") / n
    statistic = (
        n
        * F.pow(observed_share - treatment_share, 2)
        / (treatment_share * (1 - treatment_share))
    )
    chi2_df = counts.drop("conversions_a", "conversions_b").withColumns(
        {
            "share_b": observed_share,
            "chi2": statistic,
            "p_value": chi_squared_tail(statistic),
        }
    )
    return adjust_benjamini_hochberg(chi2_df, ["dimension"]).withColumns(
        {
            "p_value": round_p_value("p_value"),
            "q_value": round_p_value("q_value"),
            "is_mismatch": experiment.is_significant(col("q_value")),
        }
    )


def check_effect_heterogeneity(
    counts: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test whether the treatment effect varies across the strata of each dimension.

    An effect that is significant in one stratum but not another does not necessarily differ between
    them, so this tests the difference directly, using Cochran's Q on Peto's log odds ratios (Yusuf
    et al., 1985). Strata missing an arm or an outcome are uninformative and are excluded.
    """
    n_a, successes_a, n_b, successes_b = (
        col(name).cast("double") for name in ARM_COUNTS
    )
    n = n_a + n_b
    successes = successes_a + successes_b
    deviation = successes_b - n_b * successes / n
    variance = nullif(
        try_divide(n_a * n_b * successes * (n - successes), n * n * (n - 1)), lit(0.0)
    )
    num_strata = count(variance).cast("int")
    statistic = greatest(
        F.sum(deviation**2 / variance) - F.sum(deviation) ** 2 / F.sum(variance),
        lit(0.0),
    )
    chi2_df = counts.groupBy("dimension").agg(
        num_strata.alias("strata"),
        exp(F.sum(deviation) / F.sum(variance)).alias("pooled_odds_ratio"),
        when(num_strata > 1, statistic).alias("chi2"),
    )
    return with_verdict(
        chi2_df.withColumn("p_value", chi_squared_tail(col("chi2"), col("strata") - 1)),
        experiment,
    )
