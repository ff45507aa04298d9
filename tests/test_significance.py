"""Validate statistical tests against known values and brute-force results."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from liftline import Experiment
from liftline.functions.distributions import chi_squared_tail
from liftline.models.bayesian import probability_best
from liftline.operators import significance, visitors
from tests.builders import A, B
from tests.comparison import assert_rows, collect_rows

COUNTS_SCHEMA = "test string, test_version string, visitors long, conversions long"


def make_results_df(spark, **arms):
    """Build a visitor results DataFrame from (visitors, conversions) counts for arms a and b."""
    rows = [
        (f"{arm}{i}", {"a": A, "b": B}[arm], i < conversions)
        for arm, (size, conversions) in arms.items()
        for i in range(size)
    ]
    return spark.createDataFrame(
        rows, "user_pseudo_id string, test_version string, is_converted boolean"
    )


def make_counts_df(spark, counts_by_test):
    """Build a counts DataFrame from each test's list of (visitors, conversions) for versions A, B, C, etc."""
    rows = [
        (name, f"Version {chr(65 + i)}", *counts)
        for name, arms in counts_by_test.items()
        for i, counts in enumerate(arms)
    ]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def test_report_matches_worked_example(spark):
    results_df = make_results_df(spark, a=(184, 11), b=(154, 8))
    expected = (
        184,
        11,
        173,
        "5.98%",
        154,
        8,
        146,
        "5.19%",
        0.0055,
        0.9407,
        "not significant",
    )
    assert_rows(significance.build_significance_report(results_df), [expected])
    assert_rows(
        significance.run_conversion_test(results_df).select("chi2", "p_value"),
        [(0.00552822373999109, 0.9407302809550816)],
    )
    contingency_df = significance.build_contingency_table(
        visitors.count_by_version(results_df)
    ).withColumn("expected", F.round("expected", 4))
    assert_rows(
        contingency_df,
        [
            (A, True, 11, 10.3432),
            (A, False, 173, 173.6568),
            (B, True, 8, 8.6568),
            (B, False, 146, 145.3432),
        ],
    )


def test_verdict_depends_on_significance_level(spark):
    results_df = make_results_df(spark, a=(200, 20), b=(200, 36))
    verdicts = [
        significance.build_significance_report(results_df, Experiment(alpha=alpha))
        .first()
        .verdict
        for alpha in (0.05, 0.01)
    ]
    assert verdicts == ["significant", "not significant"]


def test_report_rounds_half_up_and_handles_missing_arm(spark):
    expected = (800, 1, 799, "0.13%", 0, 0, 0, None, None, None, "not significant")
    assert_rows(
        significance.build_significance_report(make_results_df(spark, a=(800, 1))),
        [expected],
    )


def test_chi_squared_tail_matches_known_values(spark):
    critical_values = {
        1: 3.841458820694124,
        2: 5.991464547107979,
        10: 18.307038053275146,
        1000: 1074.679448803441,
    }
    cases = [(value, dof, 0.05) for dof, value in critical_values.items()]
    cases += [(0.0, 1, 1.0), (None, 1, None), (2.0, 0, None), (1e9, 3, 0.0)]
    df = spark.createDataFrame(
        [case[:2] for case in cases] + [(300.0, 1)], "chi2 double, dof int"
    )
    p_values = {
        row[:2]: row[2]
        for row in collect_rows(
            df.withColumn("p", chi_squared_tail(col("chi2"), col("dof")))
        )
    }
    assert p_values.pop((300.0, 1)) == pytest.approx(
        math.erfc(math.sqrt(150)), rel=1e-9, abs=0
    )
    assert_rows([(*key, p_value) for key, p_value in p_values.items()], cases)


def test_uncorrected_chi_squared_test_matches_mllib(spark):
    counts_by_test = {"two": [(60, 9), (45, 14)], "three": [(60, 9), (45, 14), (30, 2)]}
    actual_df = significance.chi_squared_test(
        make_counts_df(spark, counts_by_test), by=["test"], correction=False
    )
    for row in actual_df.collect():
        observations = [
            (float(i < conversions), Vectors.dense(arm))
            for arm, (size, conversions) in enumerate(counts_by_test[row.test])
            for i in range(size)
        ]
        expected = ChiSquareTest.test(
            spark.createDataFrame(observations, ["label", "features"]),
            "features",
            "label",
        ).first()
        assert (row.chi2, row.p_value) == pytest.approx(
            (expected.statistics[0], expected.pValues[0]), abs=1e-6
        )


def test_chi_squared_test_returns_null_when_undefined(spark):
    counts_by_test = {
        "one version": [(9, 3)],
        "nobody": [(9, 0), (4, 0)],
        "everybody": [(9, 9), (4, 4), (1, 1)],
    }
    actual_df = significance.chi_squared_test(
        make_counts_df(spark, counts_by_test), by=["test"]
    )
    assert_rows(
        actual_df.select("test", "chi2", "p_value", "is_significant"),
        [(name, None, None, False) for name in counts_by_test],
    )


def test_p_values_stay_accurate_with_billions_of_visitors(spark):
    size = 4_000_000_000
    conversions = 200_000_000
    extra_conversions = 30_000
    counts_df = make_counts_df(
        spark, {"huge": [(size, conversions), (size, conversions + extra_conversions)]}
    )
    pooled_rate = (conversions + extra_conversions / 2) / size
    normal_p = math.erfc(
        extra_conversions
        / math.sqrt(2 * size * pooled_rate * (1 - pooled_rate))
        / math.sqrt(2)
    )
    for run_test in (
        significance.pairwise_tests,
        significance.pooled_test,
        significance.permutation_test,
    ):
        assert run_test(counts_df, ["test"]).first().p_value == pytest.approx(
            normal_p, abs=1e-4
        )
    assert significance.chi_squared_test(counts_df).first().p_value == pytest.approx(
        normal_p, abs=1e-4
    )


def test_permutation_test_matches_brute_force(spark):
    counts_by_test = {
        "tied": [(6, 1), (6, 4)],
        "uneven": [(9, 1), (4, 3)],
        "nobody": [(3, 0), (2, 0)],
        "single": [(1, 1), (1, 0)],
    }
    expected = []
    for name, (
        (size_a, conversions_a),
        (size_b, conversions_b),
    ) in counts_by_test.items():
        conversions = conversions_a + conversions_b
        rate_diffs = {
            k: abs(Fraction(k, size_b) - Fraction(conversions - k, size_a))
            for k in range(conversions + 1)
        }
        permuted_counts = [
            sum(visitor < conversions for visitor in group)
            for group in combinations(range(size_a + size_b), size_b)
        ]
        expected.append(
            (
                name,
                sum(rate_diffs[k] >= rate_diffs[conversions_b] for k in permuted_counts)
                / len(permuted_counts),
            )
        )
    actual_df = significance.permutation_test(
        make_counts_df(spark, {**counts_by_test, "one arm": [(5, 1)]}), ["test"]
    )
    assert_rows(actual_df.select("test", "p_value"), expected)


def test_probability_best_matches_simulation(spark):
    counts_by_test = {
        "close": [(1000, 50), (1000, 55), (900, 52)],
        "alone": [(10, 3)],
        "tiny against huge": [
            (5_000_000_000, 250_000_000),
            (5_000_000_000, 250_010_000),
            (1, 0),
            (3, 0),
        ],
        "no conversions": [(40, 0), (4000, 0)],
        "all converted": [(2, 2), (500, 500), (1, 1)],
        "hopeless": [(100_000, 100), (100_000, 9000)],
        "many": [(20 + i, i % 4) for i in range(25)],
    }
    actual = {
        (row.test, row.test_version): row
        for row in probability_best(
            make_counts_df(spark, counts_by_test), ["test"]
        ).collect()
    }
    rng = np.random.default_rng(0)
    for name, arms in counts_by_test.items():
        sizes, conversions = np.array(arms).T
        samples = rng.beta(
            1 + conversions, 1 + sizes - conversions, (400_000, len(arms))
        )
        best_arms = samples.argmax(axis=1)
        best_rates = samples.max(axis=1)
        for i in range(len(arms)):
            row = actual[name, f"Version {chr(65 + i)}"]
            assert row.posterior_mean == pytest.approx(
                (1 + conversions[i]) / (2 + sizes[i])
            )
            assert row.probability_best == pytest.approx(
                np.mean(best_arms == i), abs=0.003
            )
            assert row.expected_loss == pytest.approx(
                np.mean(best_rates - samples[:, i]), rel=0.02, abs=2e-5
            )
    assert actual["alone", A][-2:] == (1.0, 0.0)
