"""Significance tests and confidence intervals for conversion counts.

``counts`` is a DataFrame with ``test_version``, ``visitors`` and ``conversions`` columns, as
returned by ``visitors.count_by_version``. ``by`` lists additional grouping columns, such as
``round_id``; a separate test is run for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.functions.distributions import Z_95, chi_squared_tail, log_factorial
from liftline.functions.numbers import floor_div, sum_if
from liftline.functions.proportions import (
    rate_variance,
    two_by_two_chi_squared,
    wilson_interval,
)
from liftline.operators import multiple_testing
from liftline.operators.visitors import count_by_version

ARM_COUNTS = ("visitors_a", "conversions_a", "visitors_b", "conversions_b")


def round_p_value(p_value: Column | str) -> Column:
    """Round a p-value for reporting. Significance decisions use the unrounded value."""
    return F.round(p_value, 6)


def pivot_arm_counts(
    counts: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot control and treatment counts into one row per group, using 0 for a missing arm."""
    arm_filters = {"a": experiment.is_control, "b": experiment.is_treatment}
    return counts.groupBy(*by).agg(
        *(
            sum_if(arm_filters[arm], name).alias(f"{name}_{arm}")
            for arm in arm_filters
            for name in ("visitors", "conversions")
        )
    )


def with_two_by_two_test(
    df: DataFrame, count_cols: Sequence[str] = ARM_COUNTS
) -> DataFrame:
    """Add ``chi2`` and an unrounded ``p_value`` from two groups' sample sizes and success counts."""
    chi2_df = df.withColumn("chi2", two_by_two_chi_squared(*map(col, count_cols)))
    return chi2_df.withColumn("p_value", chi_squared_tail(col("chi2")))


def with_verdict(
    df: DataFrame, experiment: Experiment, output_col: str = "is_significant"
) -> DataFrame:
    """Add a significance flag based on ``p_value``, and round ``p_value`` for reporting."""
    return df.withColumns(
        {
            "p_value": round_p_value("p_value"),
            output_col: experiment.is_significant(col("p_value")),
        }
    )


def run_conversion_test(
    results: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Summarize visitor results as one row with both arms' counts, ``chi2`` and ``p_value``."""
    return with_two_by_two_test(
        pivot_arm_counts(
            count_by_version(results.filter(col(USER_COL).isNotNull())), experiment
        )
    )


def build_significance_report(
    results: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return the experiment's outcome as a single human-readable row."""
    report_cols = []
    for arm in "ab":
        n = col(f"visitors_{arm}")
        conversions = col(f"conversions_{arm}")
        non_conversions = (n - conversions).alias(f"non_conversions_{arm}")
        report_cols += [
            n,
            conversions,
            non_conversions,
            _format_percent(conversions, n).alias(f"rate_{arm}"),
        ]
    verdict = when(experiment.is_significant(col("p_value")), "significant").otherwise(
        "not significant"
    )
    return run_conversion_test(results, experiment).select(
        *report_cols,
        F.round("chi2", 4).alias("chi2"),
        F.round("p_value", 4).alias("p_value"),
        verdict.alias("verdict"),
    )


def _format_percent(numerator: Column, denominator: Column) -> Column:
    # Use integer arithmetic so that exact halves always round up.
    basis_points = floor_div(numerator * 20_000 + denominator, denominator * 2)
    return when(
        denominator > 0,
        format_string("%d.%02d%%", floor_div(basis_points, 100), basis_points % 100),
    )


def build_contingency_table(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return observed and expected visitors by version and conversion status, including empty cells."""
    group_window = Window.partitionBy(*by)
    n = col("visitors")
    cells = [
        struct(
            lit(is_converted).alias("is_converted"),
            observed.alias("observed"),
            (
                n.cast("double")
                * F.sum(observed).over(group_window)
                / F.sum(n).over(group_window)
            ).alias("expected"),
        )
        for is_converted, observed in (
            (True, col("conversions")),
            (False, n - col("conversions")),
        )
    ]
    return counts.withColumn("cells", array(*cells)).select(
        *by, VERSION_COL, inline("cells")
    )


def chi_squared_test(
    counts: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    by: Sequence[str] = (),
    correction: bool = True,
) -> DataFrame:
    """Run a chi-squared test of independence between conversion and version, for any number of versions.

    Yates' continuity ``correction`` applies only when there are exactly two versions. The result is
    undefined (null) if there is only one version, or if no visitors or all visitors converted.
    """
    expected = col("expected")
    deviation = F.abs(col("observed") - expected)
    totals_df = (
        build_contingency_table(counts, by)
        .groupBy(*by)
        .agg(
            count_if("is_converted").cast("int").alias("versions"),
            F.sum("observed").alias("visitors"),
            F.min(expected).alias("least_expected"),
            F.sum(try_divide(F.pow(deviation, 2), expected)).alias("plain"),
            F.sum(
                try_divide(F.pow(greatest(deviation - 0.5, lit(0.0)), 2), expected)
            ).alias("corrected"),
        )
    )
    dof = col("versions") - 1
    statistic = when((dof == 1) & lit(correction), col("corrected")).otherwise(
        col("plain")
    )
    is_defined = (dof > 0) & (col("least_expected") > 0)
    chi2_df = totals_df.select(
        *by,
        "versions",
        "visitors",
        dof.alias("dof"),
        when(is_defined, statistic).alias("chi2"),
    )
    return with_verdict(
        chi2_df.withColumn("p_value", chi_squared_tail(col("chi2"), col("dof"))),
        experiment,
    )


def compute_lift_intervals(
    counts: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT, z: float = Z_95
) -> DataFrame:
    """Return each version's conversion rate with a Wilson interval, and its lift over the control."""
    n = col("visitors")
    rate = col("conversion_rate")
    control_stats = when(
        experiment.is_control, struct(rate.alias("rate"), n.alias("size"))
    )
    rates_df = counts.withColumn("conversion_rate", col("conversions") / n).withColumn(
        "control",
        when(~experiment.is_control, F.max(control_stats).over(Window.partitionBy())),
    )
    control_rate = col("control.rate")
    ci_lower, ci_upper = wilson_interval(rate, n, z)
    difference = rate - control_rate
    margin = z * sqrt(
        rate_variance(rate, n) + rate_variance(control_rate, col("control.size"))
    )
    return rates_df.select(
        VERSION_COL,
        n,
        rate,
        F.round(ci_lower, 9).alias("rate_low"),
        F.round(ci_upper, 9).alias("rate_high"),
        difference.alias("difference"),
        (difference - margin).alias("difference_low"),
        (difference + margin).alias("difference_high"),
        (try_divide(rate, control_rate) - 1).alias("relative_lift"),
    )


def pairwise_tests(
    counts: DataFrame, by: Sequence[str], experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test every pair of versions in each group, with Holm's correction for multiple comparisons.

    The self-join runs on one row per version, and each pair becomes exactly one output row.
    """

    def rename_with_suffix(suffix: str) -> DataFrame:
        renames = {
            VERSION_COL: f"version_{suffix}",
            "visitors": f"size_{suffix}",
            "conversions": f"hits_{suffix}",
        }
        return counts.withColumnsRenamed(renames)

    pairs_df = (
        rename_with_suffix("x")
        .join(rename_with_suffix("y"), list(by))
        .filter(col("version_x") < col("version_y"))
    )
    chi2_df = with_two_by_two_test(pairs_df, ["size_x", "hits_x", "size_y", "hits_y"])
    return multiple_testing.adjust_holm(chi2_df, by).select(
        *by,
        "version_x",
        "version_y",
        (col("hits_y") / col("size_y") - col("hits_x") / col("size_x")).alias(
            "difference"
        ),
        "chi2",
        round_p_value("p_value").alias("p_value"),
        round_p_value("p_adjusted").alias("p_adjusted"),
        experiment.is_significant(col("p_adjusted")).alias("is_significant"),
    )


def pooled_test(
    counts: DataFrame, by: Sequence[str], experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run the Cochran-Mantel-Haenszel test of treatment against control, stratified by ``by``.

    Summing strata with different splits and base rates can reverse an effect (Simpson's paradox).
    The crude odds ratio is reported next to the pooled one to show the size of this bias.
    """
    n_a, successes_a, n_b, successes_b = (
        col(name).cast("double") for name in ARM_COUNTS
    )
    n = n_a + n_b
    successes = successes_a + successes_b
    failures_a = n_a - successes_a
    failures_b = n_b - successes_b
    odds_a = try_divide(F.sum(successes_a), F.sum(failures_a))
    odds_b = try_divide(F.sum(successes_b), F.sum(failures_b))
    deviation = greatest(
        F.abs(F.sum(successes_b - n_b * successes / n)) - 0.5, lit(0.0)
    )
    variance = F.sum(n_a * n_b * successes * (n - successes) / (n * n * (n - 1)))
    pooled_df = _pivot_nonempty_arms(counts, experiment, by).agg(
        count("*").cast("int").alias("rounds_used"),
        coalesce(F.sum(n).cast("long"), lit(0)).alias("visitors"),
        try_divide(odds_b, odds_a).alias("crude_odds_ratio"),
        try_divide(
            F.sum(successes_b * failures_a / n), F.sum(successes_a * failures_b / n)
        ).alias("pooled_odds_ratio"),
        try_divide(F.pow(deviation, 2), variance).alias("chi2"),
    )
    return pooled_df.withColumn("p_value", round_p_value(chi_squared_tail(col("chi2"))))


def permutation_test(
    counts: DataFrame, by: Sequence[str], experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run an exact two-sided permutation test on the difference in conversion rates.

    Under random relabelling, treatment conversions are hypergeometric, so the p-value is summed
    exactly instead of being sampled. By Hoeffding's inequality, outcomes more than
    ``max_deviation`` from the mean have a combined probability below 1e-17, so they are skipped.
    """
    n_a, successes_a, n_b, successes_b = map(col, ARM_COUNTS)
    n = n_a + n_b
    successes = successes_a + successes_b
    mean = floor(successes / n * n_b)
    max_deviation = ceil(sqrt(20 * least(n_a, n_b, successes, n - successes))) + 1
    support = sequence(
        greatest(lit(0), successes - n_a, mean - max_deviation),
        least(successes, n_b, mean + max_deviation),
    )
    outcomes_df = (
        _pivot_nonempty_arms(counts, experiment, by)
        .withColumn("outcome", explode(support))
        .hint("rebalance")
    )

    def log_weight(k_b: Column) -> Column:
        k_a = successes - k_b
        return -sum(map(log_factorial, (k_a, n_a - k_a, k_b, n_b - k_b)))

    def scaled_rate_difference(k_b: Column) -> Column:
        # Scale the rate difference by both sample sizes to get an integer, so ties compare exactly.
        return F.abs(
            k_b.cast("decimal(18,0)") * n - successes.cast("decimal(18,0)") * n_b
        )

    weighted_df = outcomes_df.withColumn(
        "weight", exp(log_weight(col("outcome")) - log_weight(mean))
    )
    is_as_extreme = scaled_rate_difference(col("outcome")) >= scaled_rate_difference(
        successes_b
    )
    p_value = least(sum_if(is_as_extreme, "weight") / F.sum("weight"), lit(1.0))
    return weighted_df.groupBy(*by, *ARM_COUNTS).agg(
        (successes_b / n_b - successes_a / n_a).alias("difference"),
        p_value.alias("p_value"),
    )


def _pivot_nonempty_arms(
    counts: DataFrame, experiment: Experiment, by: Sequence[str]
) -> DataFrame:
    return pivot_arm_counts(counts, experiment, by).filter(
        "visitors_a > 0 AND visitors_b > 0"
    )
