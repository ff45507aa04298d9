"""Validate sketch-based estimates against exact values."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from liftline.queries import estimates
from liftline.queries.sql_parts import EVENTS
from tests.builders import make_dirty_events, write_tables
from tests.comparison import collect_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "unruly"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("unruly"),
        web_events=make_dirty_events(random.Random(8)),
    )


def assert_close_counts(actual, expected, num_exact_columns: int) -> None:
    actual, expected = (
        {
            row[:num_exact_columns]: row[num_exact_columns:]
            for row in collect_rows(table)
        }
        for table in (actual, expected)
    )
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(counts, rel=0.03, abs=1)


def test_approx_overview_is_within_three_percent(spark, data_dir):
    sql = f"""WITH {EVENTS}
        SELECT event_date, count(*), count(DISTINCT user_pseudo_id), count(DISTINCT ga_session_id),
               count(DISTINCT ga_session_id || ':' || user_pseudo_id)
        FROM flat GROUP BY ROLLUP (event_date)"""
    assert_close_counts(
        estimates.approx_event_overview(spark, data_dir), run_sql(sql, data_dir), 2
    )


def test_rolling_reach_uses_calendar_day_windows(spark, data_dir):
    sql = f"""WITH {EVENTS},
        seen AS (SELECT test_version, user_pseudo_id, make_timestamp(event_timestamp)::DATE AS seen_day FROM views)
        SELECT test_version, view_day, count(*) FILTER (seen_day = view_day),
               count(DISTINCT user_pseudo_id) FILTER (seen_day = view_day),
               count(DISTINCT user_pseudo_id) FILTER (view_day - seen_day < 7), count(DISTINCT user_pseudo_id)
        FROM (SELECT DISTINCT test_version, seen_day AS view_day FROM seen) JOIN seen USING (test_version)
        WHERE seen_day <= view_day GROUP BY ALL"""
    assert_close_counts(
        estimates.rolling_reach_sketches(spark, data_dir), run_sql(sql, data_dir), 3
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {EVENTS} SELECT test_version, device.category, list(engagement_time_msec) FROM versioned
        WHERE event_name = 'user_engagement' AND engagement_time_msec IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        row[:2]: np.array(row[2]) for row in collect_rows(run_sql(sql, data_dir))
    }
    actual = collect_rows(estimates.approx_engagement_quantiles(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, percentile)
        for group in values_by_group
        for percentile in (25, 50, 90, 99)
    )
    for version, device, percentile, count, value in actual:
        values = values_by_group[version, device]
        assert count == len(values) and value in values
        assert (
            100 * np.mean(values < value) - 0.3
            <= percentile
            <= 100 * np.mean(values <= value) + 0.3
        )


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(
    spark, data_dir
):
    rows = collect_rows(
        run_sql(
            f"WITH {EVENTS} SELECT user_pseudo_id, page_location FROM flat", data_dir
        )
    )
    exact_counts = Counter(
        pair
        for row in rows
        for pair in zip(("user", "page"), row)
        if pair[1] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_hitters(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    }
    for key, (estimate, total) in actual.items():
        assert total == len(rows) and exact_counts[key] >= 0.004 * total
        assert estimate == pytest.approx(exact_counts[key], abs=0.0005 * total)
