"""Tests for event parameter lookups, visitor results and version assignment."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import pytest

from liftline import Experiment
from liftline.functions import params
from liftline.operators import assignment, exploration, visitors
from liftline.sources.schemas import BASE_EVENTS
from tests.builders import CLICK, VIEW, A, B, make_event, make_dataframe, param
from tests.comparison import assert_rows, collect_rows

EDGE_CASES = [
    ("u1", VIEW, "A"),
    ("u1", VIEW, "A"),
    ("u1", VIEW, "B"),
    ("u1", CLICK, "A"),
    (None, VIEW, "A"),
    (None, CLICK, "A"),
    (None, VIEW, "C"),
    ("u2", VIEW, "B"),
    ("u3", CLICK, "B"),
    ("u4", VIEW, None),
]


@pytest.fixture
def base(spark):
    return spark.createDataFrame(EDGE_CASES, BASE_EVENTS)


def test_click_marks_user_converted_for_all_viewed_versions(base):
    expected = [
        (None, "A", False),
        (None, "C", False),
        ("u1", "A", True),
        ("u1", "B", True),
        ("u2", "B", False),
        ("u4", None, False),
    ]
    assert_rows(visitors.visitor_results(base), expected)


def test_results_match_left_join_of_visitors_and_converted_users(base):
    converted_df = visitors.get_converted_users(base).selectExpr(
        "*", "true AS is_converted"
    )
    joined_df = (
        visitors.visitors(base)
        .join(converted_df, "user_pseudo_id", "left")
        .fillna(False)
    )
    assert_rows(visitors.visitor_results(base), collect_rows(joined_df))


def test_same_version_attributes_clicks_to_matching_version_only(base):
    results_df = visitors.visitor_results(base, same_version=True)
    assert_rows(results_df.filter("is_converted"), [("u1", "A", True)])


def test_conversion_rates_exclude_null_user_ids(base):
    expected = [
        ("A", 1, 1, 1.0),
        ("B", 2, 1, 0.5),
        ("C", 0, 0, None),
        (None, 1, 0, 0.0),
    ]
    assert_rows(visitors.conversion_rates(visitors.visitor_results(base)), expected)


def test_event_names_and_version_key_are_configurable(spark):
    rows = [
        make_event("u1", "open", params={"layout": "wide"}),
        make_event("u1", "subscribe", params={"layout": "wide"}),
        make_event("u2", "open", params={"layout": "narrow"}),
        make_event("u2", CLICK, A, params={"layout": "narrow"}),
        make_event("u3", "open", A),
    ]
    experiment = Experiment(
        view_event="open", conversion_event="subscribe", version_key="layout"
    )
    results_df = visitors.build_known_visitor_results(
        make_dataframe(spark, "web_events", rows), experiment
    )
    assert_rows(results_df, [("u1", "wide", True), ("u2", "narrow", False)])


@pytest.mark.parametrize(
    "settings", [{"alpha": 0}, {"alpha": 5}, {"treatment": A}, {"view_event": CLICK}]
)
def test_experiment_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Experiment(**settings)


def test_param_lookup_uses_first_exact_key_match(spark):
    cases = {
        "null list": (None, None),
        "empty list": ([], None),
        "other case": ([param("K", "x")], None),
        "repeated": ([param("k", "first"), param("k", "second")], "first"),
        "null first": ([param("k", None), param("k", "second")], None),
        "other type first": ([param("k", 3), param("k", "second")], None),
        "after null entries": ([None, param(None, "x"), param("k", "")], ""),
    }
    events_df = make_dataframe(
        spark,
        "web_events",
        [
            make_event(name, VIEW, event_params=entries)
            for name, (entries, _) in cases.items()
        ],
    )
    assert_rows(
        events_df.select("user_pseudo_id", params.string_param("k")),
        [(name, value) for name, (_, value) in cases.items()],
    )


def test_duplicate_key_check_ignores_null_keys(spark):
    keys_by_case = {
        "a,b": "ab",
        "a,b,a": "aba",
        "nulls": [None, None],
        "nulls,a": [None, "a", None],
        "null,a,a": ["a", None, "a"],
    }
    rows = [
        make_event(name, VIEW, event_params=[param(key, 1) for key in keys])
        for name, keys in keys_by_case.items()
    ]
    duplicate_key_df = make_dataframe(spark, "web_events", rows).filter(
        params.has_duplicate_key()
    )
    assert_rows(duplicate_key_df.select("user_pseudo_id"), [("a,b,a",), ("null,a,a",)])


def test_subjects_include_only_users_who_viewed_exactly_one_arm(spark):
    versions_by_user = {
        "a": [A, A, None],
        "b": [B],
        "both": [A, B],
        "odd": [A, ""],
        "none": [None],
        None: [A],
    }
    rows = [
        make_event(user_id, VIEW, version)
        for user_id, versions in versions_by_user.items()
        for version in versions
    ] + [make_event("a", CLICK, B)]
    assert_rows(
        visitors.aggregate_subjects(make_dataframe(spark, "web_events", rows)),
        [("a", A), ("b", B)],
    )


@pytest.mark.parametrize("size", [3, 40])
def test_preview_returns_up_to_ten_unchanged_rows(spark, size):
    events_df = make_dataframe(
        spark,
        "web_events",
        [make_event(f"u{i}" if i else None, VIEW, A, i) for i in range(size)],
    )
    preview_df = exploration.preview(events_df)
    preview_counts = Counter(map(repr, collect_rows(preview_df)))
    assert preview_counts.total() == min(size, 10)
    assert preview_counts <= Counter(
        map(repr, collect_rows(events_df.select(preview_df.columns)))
    )


def make_users_df(spark, num_users):
    return spark.range(num_users).selectExpr("concat('ü', id) AS user_pseudo_id")


def test_hash_assignment_uses_salt_and_weights(spark):
    assignments = collect_rows(
        assignment.assign_by_hash(
            make_users_df(spark, 600),
            "spring",
            {"old": 7, "off": 0, "new": 2, "bold": 1},
        )
    )
    for user_id, bucket, version in assignments:
        assert (
            bucket
            == int(hashlib.md5(f"{user_id}:spring".encode()).hexdigest()[:8], 16) % 100
        )
        assert version == ("old" if bucket < 70 else "new" if bucket < 90 else "bold")


@pytest.mark.parametrize("weights", [{}, {A: 0}, {A: 2, B: -1}])
def test_hash_assignment_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        assignment.assign_by_hash(make_users_df(spark, 1), "spring", weights)


@pytest.mark.parametrize("size", [1, 2, 20_001])
def test_even_assignment_puts_remainder_in_control(spark, size):
    arm_sizes = Counter(
        version
        for _, version in collect_rows(
            assignment.assign_evenly(make_users_df(spark, size))
        )
    )
    assert (arm_sizes[A], arm_sizes[B]) == ((size + 1) // 2, size // 2)


def test_even_assignment_is_random_but_reproducible(spark):
    users_df = make_users_df(spark, 4000)
    assignments = sorted(collect_rows(assignment.assign_evenly(users_df, seed=1)))
    assert assignments == sorted(
        collect_rows(assignment.assign_evenly(users_df.repartition(3), seed=1))
    )
    other_seed_assignments = sorted(
        collect_rows(assignment.assign_evenly(users_df, seed=2))
    )
    other_seed_control = [
        row
        for row, (_, version) in zip(assignments, other_seed_assignments)
        if version == A
    ]
    for subset in (
        assignments[:900],
        assignments[::2],
        assignments[1::7],
        other_seed_control,
    ):
        assert abs(
            sum(version == A for _, version in subset) - len(subset) / 2
        ) < 2.5 * math.sqrt(len(subset))
