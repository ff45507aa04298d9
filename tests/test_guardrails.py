"""Tests that guardrail checks detect injected faults without false positives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from liftline.functions.numbers import MICROS_PER_DAY
from liftline.models.identity import run_person_conversion_test
from liftline.operators import scorecard, strata
from liftline.operators.reconciliation import reconcile
from liftline.sources.schemas import BASE_EVENTS
from tests.builders import CLICK, VIEW, A, B, make_event, make_dataframe
from tests.comparison import assert_rows

STRATUM_COUNTS_SCHEMA = """dimension string, stratum string,
    visitors_a long, conversions_a long, visitors_b long, conversions_b long"""


def test_scorecard_supports_custom_metrics(spark):
    views_per_user = {"a1": 1, "a2": 3, "b1": 4, "b2": 8}
    rows = [
        make_event(user, VIEW, A if user < "b" else B)
        for user, count in views_per_user.items()
        for _ in range(count)
    ]
    result = scorecard.compare_means(
        make_dataframe(spark, "web_events", rows), {"events": F.count("*")}
    ).first()
    margin = 1.959964 * 5**0.5
    assert result[1:9] == pytest.approx(
        (2, 2, 2, 6, 4, 4 - margin, 4 + margin, 4 / 5**0.5)
    )
    assert (result.p_value, result.p_adjusted, result.is_significant) == (
        0.073638,
        0.073638,
        False,
    )


def test_balance_check_detects_returning_user_imbalance(spark):
    rows = [make_event(f"u{n}", VIEW, [A, B][n % 2]) for n in range(400)]
    rows += [
        make_event(f"u{n}", "session_start", time=-MICROS_PER_DAY)
        for n in (0, 2, *range(1, 200, 2))
    ]
    balance_df = scorecard.compare_means(
        make_dataframe(spark, "web_events", rows), scorecard.pre_test_metrics()
    )
    assert_rows(
        balance_df.filter("is_significant").select("metric", "mean_a", "mean_b"),
        [("visited", 0.01, 0.5)],
    )


def test_subjects_are_stratified_by_first_view(spark):
    rows = [
        make_event("u1", VIEW, A, 1, device={"category": "mobile"}),
        make_event("u1", VIEW, A, 2, device={"category": "desktop"}),
        make_event("u1", CLICK, A, 3, device={"category": "desktop"}),
        make_event("u2", VIEW, B),
    ]
    counts_df = strata.stratum_counts(
        make_dataframe(spark, "web_events", rows),
        dimensions={"device": "device.category"},
    )
    assert_rows(
        counts_df, [("device", "mobile", 1, 1, 0, 0), ("device", None, 0, 0, 1, 0)]
    )


def test_detects_sample_ratio_mismatch_by_stratum(spark):
    rows = [
        ("browser", "sound", 1000, 0, 1010, 0),
        ("browser", "broken", 900, 0, 100, 0),
    ]
    counts_df = spark.createDataFrame(rows, STRATUM_COUNTS_SCHEMA)
    for share, stratum in ((0.5, "broken"), (0.1, "sound")):
        result_df = strata.check_sample_ratio_by_stratum(
            counts_df, treatment_share=share
        )
        assert_rows(result_df.filter("is_mismatch").select("stratum"), [(stratum,)])
    with pytest.raises(ValueError, match="treatment_share"):
        strata.check_sample_ratio_by_stratum(counts_df, treatment_share=1)


def test_heterogeneity_distinguishes_unequal_effects_from_unequal_base_rates(spark):
    rows = [
        ("opposed", "x", 2000, 100, 2000, 200),
        ("opposed", "y", 2000, 200, 2000, 100),
        ("alike", "x", 2000, 100, 2000, 146),
        ("alike", "y", 2000, 1000, 2000, 1200),
        ("alone", "x", 2000, 100, 2000, 200),
        ("alone", "one arm", 5, 2, 0, 0),
    ]
    result_df = strata.check_effect_heterogeneity(
        spark.createDataFrame(rows, STRATUM_COUNTS_SCHEMA)
    )
    expected = [("opposed", 2, True), ("alike", 2, False), ("alone", 1, False)]
    assert_rows(result_df.select("dimension", "strata", "is_significant"), expected)


def test_counts_cross_device_conversions_and_excludes_persons_in_both_arms(spark):
    rows = [
        make_event("phone", VIEW, A, user_id="login-1"),
        make_event("laptop", CLICK, A, user_id="login-1"),
        make_event("home", VIEW, A, user_id="login-2"),
        make_event("office", VIEW, B, user_id="login-2"),
        make_event("alone", VIEW, B),
    ]
    assert run_person_conversion_test(
        make_dataframe(spark, "web_events", rows)
    ).first()[:5] == (1, 1, 1, 0, 1)


def test_reconciliation_counts_missing_duplicate_and_changed_rows(spark):
    source_rows = [
        ("u1", VIEW, A),
        ("u1", VIEW, A),
        ("u2", VIEW, B),
        ("", VIEW, "C"),
        (None, VIEW, None),
    ]
    target_rows = [
        ("u1", VIEW, A),
        ("u2", VIEW, B),
        ("u2", VIEW, B),
        (None, VIEW, "C"),
        (None, VIEW, None),
    ]
    result_df = reconcile(
        *(
            spark.createDataFrame(rows, BASE_EVENTS)
            for rows in (source_rows, target_rows)
        ),
        by=["test_version"],
    )
    expected = [
        (A, 2, 1, 1, 0, False),
        (B, 1, 2, 0, 1, False),
        ("C", 1, 1, 1, 1, False),
        (None, 1, 1, 0, 0, True),
    ]
    assert_rows(result_df, expected)
