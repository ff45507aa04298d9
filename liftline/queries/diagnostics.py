"""Queries that diagnose bias in the current experiment: mixed exposure, orphan conversions, bots and carryover effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.operators import diagnostics
from liftline.operators.visitors import build_known_visitor_results
from liftline.queries.sql_parts import EVENTS, VISITORS, two_by_two_test
from liftline.sources.tables import read_table


def cross_version_users(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find users exposed to more than one version, which contaminates the comparison."""
    return diagnostics.cross_version_users(
        read_table(spark, data_dir, "web_events"), experiment
    )


CROSS_VERSION_USERS_SQL = f"""WITH {EVENTS},
seen AS (
    SELECT user_pseudo_id, list(test_version ORDER BY event_timestamp, test_version) AS sequence
    FROM (SELECT DISTINCT user_pseudo_id, event_timestamp, test_version FROM views) GROUP BY ALL)
SELECT user_pseudo_id, list_sort(list_distinct(sequence)) AS versions,
       sequence[1] AS first_version, sequence[-1] AS last_version,
       len(list_filter(list_zip(sequence[:-2], sequence[2:]), lambda pair: pair[1] != pair[2])) AS switches,
       user_pseudo_id IN (SELECT user_pseudo_id FROM clicks) AS is_converted
FROM seen WHERE list_unique(sequence) > 1"""


def orphan_conversions(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find purchases with no prior page view of the same version."""
    return diagnostics.find_orphan_conversions(
        read_table(spark, data_dir, "web_events"), experiment
    )


ORPHAN_CONVERSIONS_SQL = f"""WITH {EVENTS}
SELECT *, CASE WHEN first_view IS NOT NULL THEN 'click_before_view'
               WHEN user_pseudo_id IN (SELECT user_pseudo_id FROM views) THEN 'other_version'
               ELSE 'no_view' END AS reason
FROM (SELECT user_pseudo_id, test_version, min(event_timestamp) AS first_click FROM clicks GROUP BY ALL)
LEFT JOIN (SELECT user_pseudo_id, test_version, min(event_timestamp) AS first_view FROM views GROUP BY ALL)
    USING (user_pseudo_id, test_version)
WHERE first_view IS NULL OR first_view > first_click"""


def heavy_user_sensitivity(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Measure how the most active 1% of users affect each version's traffic and conversion."""
    return diagnostics.heavy_user_sensitivity(
        read_table(spark, data_dir, "web_events"), experiment
    )


HEAVY_USER_SENSITIVITY_SQL = f"""WITH {VISITORS},
volumes AS (SELECT user_pseudo_id, count(*) AS volume FROM versioned WHERE user_pseudo_id IS NOT NULL GROUP BY ALL),
covering AS (SELECT volume FROM volumes QUALIFY count(*) OVER (ORDER BY volume) * 100 >= count(*) OVER () * 99),
limited AS (SELECT *, (SELECT min(volume) FROM covering) AS volume_limit FROM volumes)
SELECT test_version, volume > volume_limit AS is_heavy, volume_limit, count(*) AS visitors,
       count(*) FILTER (is_converted) AS conversions, avg(is_converted::INT) AS conversion_rate,
       sum(view_rows)::BIGINT AS page_views
FROM visitors JOIN limited USING (user_pseudo_id)
JOIN (SELECT user_pseudo_id, test_version, count(*) AS view_rows FROM views GROUP BY ALL)
    USING (user_pseudo_id, test_version)
GROUP BY ALL"""


def aa_split_calibration(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run the significance test on 64 A/A splits of the control group and flag false positives."""
    events = read_table(spark, data_dir, "web_events")
    return diagnostics.run_aa_calibration(
        build_known_visitor_results(events, experiment), experiment
    )


AA_SPLIT_CALIBRATION_SQL = f"""WITH {VISITORS},
sides AS (
    SELECT split_no::INT AS split_no, is_converted, sha256(user_pseudo_id)[split_no] <= '7' AS is_left
    FROM generate_series(1, 64) splits(split_no) LEFT JOIN visitors ON test_version = 'Version A'),
counts AS (
    SELECT split_no, count(*) FILTER (is_left) AS visitors_left,
           count(*) FILTER (is_left AND is_converted) AS conversions_left,
           count(*) FILTER (NOT is_left) AS visitors_right,
           count(*) FILTER (NOT is_left AND is_converted) AS conversions_right
    FROM sides GROUP BY ALL)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS false_alarm
FROM ({two_by_two_test("counts", "visitors_left conversions_left visitors_right conversions_right")})"""


def round_carryover(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Break down conversion in the current experiment by the version users last saw in an earlier one."""
    results = build_known_visitor_results(
        read_table(spark, data_dir, "web_events"), experiment
    )
    return diagnostics.analyse_carryover(
        results, read_table(spark, data_dir, "round_events"), experiment
    )


ROUND_CARRYOVER_SQL = f"""WITH {VISITORS},
earlier AS (
    SELECT user_pseudo_id, first(test_version ORDER BY round_id DESC, test_version) AS previous_version
    FROM round_events WHERE event_name = 'page_view' AND test_version IS NOT NULL GROUP BY ALL)
SELECT previous_version, test_version, count(*) AS visitors, count(*) FILTER (is_converted) AS conversions,
       avg(is_converted::INT) AS conversion_rate
FROM visitors LEFT JOIN earlier USING (user_pseudo_id) GROUP BY ALL"""


def attribution_comparison(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare each version's conversions under four attribution rules."""
    return diagnostics.attribution_comparison(
        read_table(spark, data_dir, "web_events"), experiment
    )


ATTRIBUTION_COMPARISON_SQL = f"""WITH {VISITORS},
touches AS (
    SELECT user_pseudo_id, first(test_version ORDER BY event_timestamp, test_version) AS first_seen,
           first(test_version ORDER BY event_timestamp DESC, test_version) AS last_seen
    FROM views
    JOIN (SELECT user_pseudo_id, min(event_timestamp) AS click FROM clicks GROUP BY ALL) USING (user_pseudo_id)
    WHERE event_timestamp <= click GROUP BY ALL)
SELECT test_version, count(*) AS visitors, count(*) FILTER (is_converted) AS by_user, count(clicked) AS by_version,
       count(*) FILTER (first_seen = test_version) AS first_touch,
       count(*) FILTER (last_seen = test_version) AS last_touch
FROM visitors LEFT JOIN touches USING (user_pseudo_id)
LEFT JOIN (SELECT DISTINCT user_pseudo_id, test_version, true AS clicked FROM clicks)
    USING (user_pseudo_id, test_version)
GROUP BY ALL"""
