"""Test queries on small synthetic datasets against hand-calculated results, covering ties, nulls and thresholds."""

from __future__ import annotations

import hashlib
import math
from datetime import date

import pytest

from liftline.functions.numbers import MICROS_PER_DAY, MICROS_PER_MINUTE
from liftline.queries import (
    conversion,
    diagnostics,
    events,
    feedback,
    guardrails,
    journeys,
    past_tests,
)
from tests.builders import (
    CLICK,
    T0,
    VIEW,
    A,
    B,
    make_event,
    days_after_start,
    param,
    write_tables,
)
from tests.comparison import assert_rows

MONDAY, TUESDAY = "20250310", "20250311"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, web_events=(), **tables):
        return query(spark, write_tables(tmp_path, web_events=web_events, **tables))

    return run_query


def make_visitor_events(
    version: str,
    num_visitors: int,
    num_converters: int,
    prefix: str = "",
    **event_fields,
) -> list[dict]:
    users = [f"{prefix}{version}{i}" for i in range(num_visitors)]
    return [
        make_event(user, name, version, **event_fields)
        for name, event_users in ((VIEW, users), (CLICK, users[:num_converters]))
        for user in event_users
    ]


def make_reviews(*columns: str, rows: list[tuple]) -> list[dict]:
    return [
        {"doc_id": str(i), **dict(zip(("test_version", *columns), row))}
        for i, row in enumerate(rows)
    ]


def chi2_p_value(chi2: float) -> float:
    """Return the upper-tail p-value of a chi-squared statistic with one degree of freedom."""
    return math.erfc(math.sqrt(chi2 / 2))


def test_event_overview_counts_shared_session_id_once(run):
    sessions = [("u1", 7), ("u1", 7), ("u2", 7), ("u2", "8"), (None, 9)]
    rows = [
        make_event(user, VIEW, params={"ga_session_id": session_id})
        for user, session_id in sessions
    ]
    rows.append(make_event(None, VIEW, time=MICROS_PER_DAY))
    assert_rows(
        run(events.event_overview, rows), [(MONDAY, 5, 2, 2, 2), (TUESDAY, 1, 0, 0, 0)]
    )


def test_event_counts_break_ties_by_code_point(run):
    rows = [
        make_event(None, name) for name in ("scroll", "scroll", VIEW, "Page_View")
    ] + [make_event("u", VIEW, time=MICROS_PER_DAY)]
    expected = [
        (MONDAY, "scroll", 2, 1),
        (MONDAY, "Page_View", 1, 2),
        (MONDAY, VIEW, 1, 3),
        (TUESDAY, VIEW, 1, 1),
    ]
    assert_rows(run(events.event_counts, rows), expected)


def test_users_by_version_event_keeps_groups_with_only_null_user_ids(run):
    rows = [make_event("u", VIEW, A)] * 2 + [
        make_event("u", CLICK, A),
        make_event(None, "a", A),
        make_event("u", VIEW),
        make_event("u", VIEW, ""),
    ]
    expected = [(A, VIEW, 1, 1), (A, CLICK, 1, 2), (A, "a", 0, 3), ("", VIEW, 1, 1)]
    assert_rows(
        run(events.users_by_version_event, rows), [(MONDAY, *row) for row in expected]
    )


def test_flattened_params_use_first_entry_even_if_null(run):
    shadowed_params = [
        param("test_version", None),
        param("test_version", A),
        param("ga_session_id", "1"),
        param("value", 3),
    ]
    full_params = {
        "page_location": "/a?b",
        "ga_session_id": 1,
        "engagement_time_msec": 5,
    }
    rows = [
        make_event("u", VIEW, event_params=shadowed_params),
        make_event(
            None,
            VIEW,
            B,
            params=full_params | {"value": {"float_value": 1.5, "int_value": 9}},
        ),
        make_event("u", CLICK, event_params=None),
    ]
    expected = [
        (VIEW, "u", *[None] * 4, 3.0),
        (VIEW, None, B, "/a?b", 1, 5, 1.5),
        (CLICK, "u", *[None] * 5),
    ]
    assert_rows(
        run(events.event_params_flatten, rows), [(T0, *row) for row in expected]
    )


def test_quality_report_duplicate_check_ignores_landed_at_but_not_param_order(run):
    valid_event = make_event("u", VIEW, A, params={"ga_session_id": 1})
    rows = [
        valid_event,
        {**valid_event, "landed_at": days_after_start(5)},
        {**valid_event, "event_params": valid_event["event_params"][::-1]},
        make_event(None, CLICK, event_params=[]),
        make_event(
            "u", "scroll", event_params=[param("test_version", "version a")] * 2
        ),
        make_event("u", "scroll", event_params=[param(None, 1)] * 2),
    ]
    assert_rows(
        run(events.event_quality_report, rows), [(MONDAY, 6, 1, 1, 1, 1, 3, 1, 1)]
    )


def test_param_profile_counts_entries_and_events_separately(run):
    param_lists = [
        [param("k", "x"), param("k", "x"), param("k", 1)],
        [param("k", 2.0), param("k", None), param(None, "y")],
    ]
    rows = [
        make_event("u", VIEW, event_params=entries)
        for entries in [*param_lists, None, []]
    ]
    assert_rows(
        run(events.event_param_profile, rows), [(VIEW, "k", 5, 2, 0.5, 2, 1, 1, 1, 1)]
    )


def test_restatement_counts_user_from_earliest_landed_event(run):
    late_arrival = {"landed_at": days_after_start(3)}
    rows = [
        make_event("u", VIEW),
        make_event("u", VIEW, **late_arrival),
        make_event("u", CLICK, **late_arrival),
        make_event(None, VIEW, **late_arrival),
    ]
    expected = [(MONDAY, 1, 1, 1, 0, 0.25), (MONDAY, 3, 4, 1, 1, 1.0)]
    assert_rows(run(events.export_delay_restatement, rows).drop("landed_at"), expected)


def test_lift_intervals_handle_zero_control_conversions(run):
    # Published Wilson intervals for 0/10 and 5/10; the lift's margin of error is 1.959964 * sqrt(0.25 / 10).
    expected = [
        (A, 10, 0.0, 0.0, 0.27753, *[None] * 4),
        (B, 10, 0.5, 0.23659, 0.76341, 0.5, 0.19010, 0.80990, None),
    ]
    assert_rows(
        run(
            conversion.conversion_lift_intervals,
            make_visitor_events(A, 10, 0) + make_visitor_events(B, 10, 5),
        ),
        expected,
        1e-4,
    )


def test_cube_counts_visitor_once_per_cell_and_once_in_total(run):
    rows = [
        make_event("u1", VIEW, A, device={"category": "mobile"}),
        make_event("u1", VIEW, A),
        make_event("u1", CLICK, B),
    ]
    cube_df = run(
        conversion.dashboard_conversion_cube,
        [*rows, make_event("u2", VIEW, A), make_event(None, VIEW, A)],
    )
    by_device_df = cube_df.filter("rolled_up IN (11, 15)").drop(
        "event_date", "country", "medium"
    )
    assert_rows(
        by_device_df,
        [
            (A, 11, "mobile", 1, 1, 1.0),
            (A, 11, None, 2, 1, 0.5),
            (A, 15, None, 2, 1, 0.5),
        ],
    )
    assert cube_df.count() == 8 * 2 + 8


def test_p_value_adjustment_excludes_untestable_segments(run):
    segments = [
        ("mobile", A, 4, 0),
        ("mobile", B, 4, 4),
        ("tv", A, 2, 1),
        ("tv", B, 2, 1),
        ("tablet", A, 1, 1),
    ]
    rows = [
        row
        for category, *args in segments
        for row in make_visitor_events(
            *args, prefix=category, device={"category": category}
        )
    ]
    # On mobile, each cell has an expected count of 2 and deviates by 2, so Yates-corrected chi2 is 4 * 1.5 ** 2 / 2.
    expected = [
        ("device", "mobile", 4, 0, 4, 4, 4.5, 0.033895, 0.06779),
        ("device", "tv", 2, 1, 2, 1, 0.0, 1.0, 1.0),
        ("device", "tablet", 1, 1, 0, 0, None, None, None),
    ]
    assert_rows(run(conversion.segment_significance, rows), expected)


def test_sequential_p_value_never_increases(run):
    rows = (
        make_visitor_events(A, 100, 1)
        + make_visitor_events(B, 100, 100)
        + [make_event("early", "scroll", A, -MICROS_PER_DAY)]
    )
    rows += [make_event(f"{A}{i}", CLICK, B, MICROS_PER_DAY) for i in range(100)]
    expected = [
        ("20250309", 0, 0, 0, 0, 1.0, False),
        (MONDAY, 100, 1, 100, 100, 0.0, True),
        (TUESDAY, 100, 100, 100, 100, 0.0, True),
    ]
    assert_rows(run(conversion.sequential_daily_test, rows), expected)


def test_sample_size_is_null_when_target_rate_reaches_one(run):
    plan_df = run(
        conversion.sample_size_plan,
        [*make_visitor_events(A, 4, 3), make_event(f"{A}0", VIEW, A, MICROS_PER_DAY)],
    ).filter("lift_percent >= 20")
    # For 0.75 vs. 0.9: n = (1.959964 * 0.53735 + 0.841621 * 0.52678) ** 2 / 0.15 ** 2 = 99.5, at two visitors per day.
    assert_rows(plan_df, [(20, 0.75, 100, 50), (50, 0.75, None, None)])


def test_click_through_rate_standard_errors_are_clustered_by_user(run):
    rows = (
        make_visitor_events(A, 2, 1)
        + make_visitor_events(B, 2, 2)
        + [make_event(f"{B}0", VIEW, B)] * 2
        + [make_event(f"{B}0", CLICK, A)]
    )
    rows += [
        make_event("both", VIEW, A),
        make_event("both", VIEW, B),
        make_event(f"{B}1", CLICK, B),
    ]
    # In B the residuals are 1 - 0.75 * 3 and 2 - 0.75, so the standard error is 1.25 / 2.
    z = 0.25 / math.hypot(0.5, 0.625)
    expected = [
        (A, 2, 2, 1, 0.5, 0.5, None, None),
        (B, 2, 4, 3, 0.75, 0.625, z, round(chi2_p_value(z**2), 6)),
    ]
    assert_rows(run(conversion.click_through_rate_test, rows), expected)


def test_adjusted_variance_is_zero_when_pre_exposure_engagement_is_perfectly_correlated(
    run,
):
    rows = [
        make_event(
            user,
            VIEW,
            event_version,
            time,
            {"engagement_time_msec": baseline_msec * factor},
        )
        for user, version, baseline_msec in (("u1", A, 0), ("u2", A, 10), ("u3", B, 20))
        for event_version, time, factor in ((None, -1, 1), (version, 0, 2))
    ]
    expected = [
        (A, 2, 2.0, 10.0, 200.0, 20.0, 0.0),
        (B, 1, 2.0, 40.0, None, 20.0, None),
    ]
    assert_rows(run(conversion.engagement_variance_reduction, rows), expected)


def make_round_event(
    round_id: int, user: str | None, version: str | None, event_name: str = VIEW
) -> dict:
    return {
        "round_id": round_id,
        "user_pseudo_id": user,
        "event_name": event_name,
        "test_version": version,
    }


def test_sample_ratio_ignores_unplanned_versions_and_rounds_that_never_ran(run):
    weights = [(1, A, 1), (1, B, 3), (1, "off", 0), (2, A, 1), (2, B, 1)]
    plan = [
        dict(zip(("round_id", "test_version", "planned_weight"), row))
        for row in weights
    ]
    round_events = [make_round_event(1, user, A) for user in (*"aabcd", None)] + [
        make_round_event(1, "e", "off"),
        make_round_event(1, "f", B, CLICK),
    ]
    chi2_result = 9 / 1 + 9 / 3, 0.000532, True
    expected = [
        (1, A, 4, 1.0, *chi2_result),
        (1, B, 0, 3.0, *chi2_result),
        *((2, v, 0, 0.0, None, None, False) for v in (A, B)),
    ]
    assert_rows(
        run(past_tests.sample_ratio_check, round_events=round_events, round_plan=plan),
        expected,
    )


def test_stratum_ratios_are_checked_against_planned_split(run):
    plan = [
        {"test_version": version, "planned_weight": weight}
        for version, weight in ((A, 1), (B, 9), ("off", 0))
    ]
    result_df = run(
        guardrails.stratum_ratio_check,
        make_visitor_events(A, 2, 0) + make_visitor_events(B, 18, 0),
        live_plan=plan,
    )
    assert_rows(
        result_df.select("share_b", "chi2", "is_mismatch"), [(0.9, 0.0, False)] * 5
    )


def test_cross_version_users_break_timestamp_ties_by_version(run):
    views = [(B, 1), (B, 2), (A, 2), (A, 2), (B, 3 * MICROS_PER_DAY)]
    rows = [make_event("u", VIEW, *view) for view in views] + [
        make_event("u", CLICK),
        make_event("v", VIEW, A),
        make_event("v", CLICK, B),
    ]
    assert_rows(
        run(diagnostics.cross_version_users, rows), [("u", [A, B], B, B, 2, False)]
    )


def test_orphan_conversions_are_classified_by_reason_and_exclude_timestamp_ties(run):
    rows = [
        make_event(user, CLICK, A, 5)
        for user in ("none", "other", "early", "tie", None)
    ]
    rows += [
        make_event("other", VIEW, B),
        make_event("early", VIEW, A, 6),
        make_event("tie", VIEW, A, 5),
        make_event("none", VIEW),
    ]
    expected = [
        ("none", None, "no_view"),
        ("other", None, "other_version"),
        ("early", T0 + 6, "click_before_view"),
    ]
    assert_rows(
        run(diagnostics.orphan_conversions, rows),
        [(user, A, T0 + 5, *rest) for user, *rest in expected],
    )


@pytest.mark.parametrize(
    "others, expected",
    [
        (99, [(A, False, 1, 99, 0, 0.0, 99), (A, True, 1, 1, 1, 1.0, 4)]),
        (98, [(A, False, 5, 99, 1, 1 / 99, 102)]),
    ],
)
def test_heavy_users_are_limited_to_top_one_percent(run, others, expected):
    rows = (
        make_visitor_events(A, others, 0)
        + [make_event("bot", VIEW, A)] * 4
        + [make_event("bot", CLICK, B), make_event("bot", VIEW)]
    )
    assert_rows(run(diagnostics.heavy_user_sensitivity, rows), expected)


def test_each_aa_split_uses_one_hex_digit_of_user_hash(run):
    rows = [
        make_event("abc", VIEW, A),
        make_event("abc", CLICK, B),
        make_event("other", VIEW, B),
    ]
    split_counts = [
        (1, 1, 0, 0) if digit < "8" else (0, 0, 1, 1)
        for digit in hashlib.sha256(b"abc").hexdigest()
    ]
    expected = [
        (split_id, *counts, None, None, False)
        for split_id, counts in enumerate(split_counts, 1)
    ]
    assert_rows(run(diagnostics.aa_split_calibration, rows), expected)


def test_carryover_uses_min_version_from_latest_round_with_a_view(run):
    user = f"{B}0"
    round_events = [
        make_round_event(1, user, A),
        make_round_event(2, user, "Z"),
        make_round_event(2, user, B),
        make_round_event(3, user, A, CLICK),
        make_round_event(4, user, None),
    ]
    result_df = run(
        diagnostics.round_carryover,
        make_visitor_events(B, 3, 2),
        round_events=round_events,
    )
    assert_rows(result_df, [(B, B, 1, 1, 1.0), (None, B, 2, 1, 0.5)])


def test_attribution_rules_credit_different_versions(run):
    journeys_by_user = {
        "switcher": [(VIEW, A, 1), (VIEW, B, 2), (CLICK, B, 2), (VIEW, A, 3)],
        "tied": [(VIEW, B, 1), (VIEW, A, 1), (CLICK, B, 5)],
        "hasty": [(CLICK, A, 1), (VIEW, B, 2)],
    }
    rows = [
        make_event(user, *step)
        for user, steps in journeys_by_user.items()
        for step in steps
    ]
    assert_rows(
        run(diagnostics.attribution_comparison, rows),
        [(A, 2, 2, 0, 2, 1), (B, 3, 3, 2, 0, 1)],
    )


def test_session_facts_use_earliest_non_null_values(run):
    session_params = {"ga_session_id": 1}
    rows = [
        make_event(
            "u",
            "scroll",
            None,
            1,
            session_params | {"page_location": "/scrolled", "engagement_time_msec": 4},
        ),
        make_event("u", VIEW, B, 2, session_params | {"page_location": "/a?x"}),
        make_event("u", VIEW, A, 2, session_params | {"page_location": "/b"}),
        make_event("v", CLICK, None, 3, session_params),
        make_event("v", VIEW, A),
    ]
    expected = [
        ("u", 1, T0 + 1, T0 + 2, 3, 2, 0, 4, A, "/a?x"),
        ("v", 1, T0 + 3, T0 + 3, 1, 0, 1, 0, None, None),
    ]
    assert_rows(run(journeys.session_facts, rows), expected)


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(run):
    times_by_user = {
        "instant": (1, 1, 1),
        "early click": (1, 3, 2),
        "early scroll": (2, 1, 3),
        "slow": (0, MICROS_PER_DAY, 2 * MICROS_PER_DAY),
    }
    rows = [
        make_event(user, name, A, time)
        for user, step_times in times_by_user.items()
        for name, time in zip((VIEW, "scroll", CLICK), step_times)
    ]
    expected = [
        (A, 1, VIEW, 4, 1.0, None),
        (A, 2, "scroll", 3, 0.75, 0.75),
        (A, 3, CLICK, 2, 0.5, 2 / 3),
    ]
    expected += [
        (B, 1, VIEW, 1, 1.0, None),
        (B, 2, "scroll", 0, 0.0, 0.0),
        (B, 3, CLICK, 0, 0.0, None),
    ]
    assert_rows(
        run(journeys.conversion_funnel, [*rows, make_event("instant", VIEW, B)]),
        expected,
    )


def test_survival_censors_late_entrant_at_end_of_follow_up(run):
    rows = [make_event(user, VIEW, A) for user in ("quick", "slow", "never")] + [
        make_event("late", VIEW, A, 9 * MICROS_PER_MINUTE)
    ]
    rows += [
        make_event("quick", CLICK, B, 2 * MICROS_PER_MINUTE - 1),
        make_event("slow", CLICK, A, 10 * MICROS_PER_MINUTE),
        make_event("never", CLICK, A, -1),
    ]
    assert_rows(
        run(journeys.time_to_convert_survival, rows),
        [(A, 1, 4, 1, 0.25), (A, 10, 2, 1, 1 - 0.75 * 0.5)],
    )


def test_retention_counts_calendar_days_from_first_view(run):
    rows = [
        make_event("u", VIEW, A, MICROS_PER_DAY - 1),
        make_event("u", CLICK, B, MICROS_PER_DAY),
        make_event("u", "scroll", A, -1),
        make_event("v", VIEW, A),
    ]
    result_df = run(
        journeys.exposure_cohort_retention,
        [*rows, make_event("v", VIEW, None, MICROS_PER_DAY)],
    )
    assert_rows(
        result_df,
        [
            (A, date(2025, 3, 10), 0, 2, 2, 0, 1.0),
            (A, date(2025, 3, 10), 1, 2, 1, 1, 0.5),
        ],
    )


def test_rating_quantiles_interpolate_over_finite_times(run):
    rows = [(A, 5, seconds) for seconds in (-1.0, 2.0, 2.0, 12.0, math.inf, None)] + [
        (A, None, math.nan)
    ] * 2
    reviews = make_reviews(
        "star_rating", "time_to_convert_seconds", rows=[*rows, (None, 11, 3.0)]
    )
    expected = [
        (A, 5, 6, 0.75, 2.0, 9.0),
        (A, None, 2, 0.25, None, None),
        (None, 11, 1, 1.0, 3.0, 3.0),
    ]
    assert_rows(run(feedback.rating_distribution, comment_docs=reviews), expected)


def test_mann_whitney_counts_ties_as_half_and_requires_nonzero_variance(run):
    rows = [
        (A, 1, 4.0),
        (A, 3, -1.0),
        (B, 3, 4.0),
        (B, 5, math.nan),
        (B, 6, None),
        ("other", 1, 1.0),
    ]
    # B ranks higher in three of four pairs and ties in one, so U = 3.5. The variance is 4 / 12 * (5 - 6 / 12) = 1.5.
    expected = [
        ("star_rating", 2, 2, 2.0, 4.0, 3.5, math.sqrt(1.5), 0.220671),
        ("time_to_convert_seconds", 1, 1, 4.0, 4.0, 0.5, None, None),
    ]
    reviews = make_reviews("star_rating", "time_to_convert_seconds", rows=rows)
    assert_rows(run(feedback.rating_significance, comment_docs=reviews), expected)


def test_tag_shares_include_untagged_reviews_and_deduplicate_tags(run):
    reviews = make_reviews(
        "tags",
        rows=[
            (A, None),
            (A, []),
            (A, [None]),
            (A, [" x"]),
            *[(B, ["x", "x"])] * 4,
            ("other", ["y"]),
        ],
    )
    expected = [("x", 0, 4, 0.0, 1.0, 4.5, 0.033895), (" x", 1, 0, 0.25, 0.0, 0.0, 1.0)]
    assert_rows(run(feedback.tag_version_association, comment_docs=reviews), expected)


def test_tag_polarity_ignores_case_whitespace_and_duplicates(run):
    polarity_by_tag = {
        "fast": "positive",
        "slow": "negative",
        "new": "neutral",
        "plain": None,
    }
    catalog = [
        {"tag_name": name, "polarity": polarity}
        for name, polarity in polarity_by_tag.items()
    ]
    rows = [
        (A, [" Fast\n", "fast", "", None]),
        (A, ["fast", "slow", "new", "plain", "typed"]),
        (B, None),
        (None, ["fast"]),
    ]
    result_df = run(
        feedback.tag_polarity_balance,
        comment_docs=make_reviews("tags", rows=rows),
        tag_catalog=catalog,
    )
    assert_rows(result_df, [(A, 2, 2, 1, 1, 2, 1 / 3), (B, 1, 0, 0, 0, 0, None)])


def test_frequent_tag_sets_require_min_review_count_and_min_support(run):
    rows = [(A, ["b", "a", "a", None])] * 3 + [(A, ["a", "c"])] * 2 + [(A, None)] * 1495
    rows += [(B, ["a"])] * 3 + [(B, [])] * 1498
    expected = [
        (A, ["a"], 5, 5 / 1500, 1.0),
        (A, ["b"], 3, 0.002, 1.0),
        (A, ["a", "b"], 3, 0.002, 300.0),
    ]
    assert_rows(
        run(feedback.frequent_tag_sets, comment_docs=make_reviews("tags", rows=rows)),
        expected,
    )


def test_terms_require_min_document_frequency_and_count_once_per_comment(run):
    rows = [
        (A, "Très, très rare", 1),
        (A, "", 5),
        (A, None, 5),
        (B, "TRÈS1", 9),
        *[(B, "très rare", 5)] * 3,
    ]
    result_df = run(
        feedback.comment_terms_by_version,
        comment_docs=make_reviews("comment_text", "star_rating", rows=rows),
    )
    assert_rows(result_df, [("très", 1, 4, (5 / 6) / (2 / 4), 4.0)])
