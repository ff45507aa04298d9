"""Queries for conversion in the current experiment and user assignment in the next one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.operators import (
    assignment,
    segments,
    sequential,
    significance,
    subject_metrics,
)
from liftline.operators import visitors as cohort
from liftline.queries.sql_parts import (
    ARM_COUNTS,
    EVENTS,
    IS_ARM,
    SUBJECTS,
    VISITORS,
    chi_squared_tail,
    two_by_two_test,
)
from liftline.sources.csv_exports import export_csv
from liftline.sources.tables import read_table, replace_table


def visitors(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return the distinct (user, version) pairs with a page view."""
    events = read_table(spark, data_dir, "web_events")
    return cohort.visitors(cohort.base_events(events, experiment), experiment)


VISITORS_SQL = f"WITH {VISITORS} SELECT user_pseudo_id, test_version FROM results"


def converters(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return the distinct users with a versioned purchase click."""
    events = read_table(spark, data_dir, "web_events")
    return cohort.get_converted_users(
        cohort.base_events(events, experiment), experiment
    )


CONVERTERS_SQL = f"WITH {EVENTS} SELECT DISTINCT user_pseudo_id FROM versioned WHERE event_name = 'purchase_click'"


def visitor_results(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Write each version's visitors, with a conversion flag, to a table and a CSV export."""
    output_dir = tables_dir or storage.generate_folder_path(spark, "visitor_results")
    base_events = cohort.base_events(
        read_table(spark, data_dir, "web_events"), experiment
    )
    results = replace_table(
        cohort.visitor_results(base_events, experiment), f"{output_dir}/visitor_results"
    )
    export_csv(results, f"{output_dir}/visitor_results_csv")
    return results


VISITOR_RESULTS_SQL = f"WITH {VISITORS} SELECT * FROM results"


def conversion_rates(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute visitors, conversions and conversion rate per version."""
    base_events = cohort.base_events(
        read_table(spark, data_dir, "web_events"), experiment
    )
    return cohort.conversion_rates(cohort.visitor_results(base_events, experiment))


CONVERSION_RATES_SQL = f"""WITH {VISITORS}
SELECT test_version, count(user_pseudo_id) AS total_visitors, count(*) FILTER (is_converted) AS total_conversions,
       total_conversions / nullif(total_visitors, 0) AS conversion_rate
FROM results GROUP BY test_version"""


def significance_report(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare control and treatment conversion, reporting counts, rates, chi-squared statistic, p-value and verdict."""
    results = cohort.build_known_visitor_results(
        read_table(spark, data_dir, "web_events"), experiment
    )
    return significance.build_significance_report(results, experiment)


SIGNIFICANCE_REPORT_SQL = f"""WITH {VISITORS}, arms AS (SELECT {ARM_COUNTS} FROM visitors)
SELECT visitors_a, conversions_a, visitors_a - conversions_a AS non_conversions_a,
       printf('%.2f%%', round(conversions_a * 10000 / nullif(visitors_a, 0)) / 100) AS rate_a,
       visitors_b, conversions_b, visitors_b - conversions_b AS non_conversions_b,
       printf('%.2f%%', round(conversions_b * 10000 / nullif(visitors_b, 0)) / 100) AS rate_b,
       round(chi2, 4) AS chi2, round(p, 4) AS p_value, if(p < 0.05, 'significant', 'not significant') AS verdict
FROM ({two_by_two_test("arms")})"""


def conversion_lift_intervals(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute each version's conversion rate and lift over the control, with 95% confidence intervals."""
    results = cohort.build_known_visitor_results(
        read_table(spark, data_dir, "web_events"), experiment
    )
    return significance.compute_lift_intervals(
        cohort.count_by_version(results), experiment
    )


CONVERSION_LIFT_INTERVALS_SQL = f"""WITH {VISITORS},
rates AS (
    SELECT test_version, count(*) AS n, avg(is_converted::INT) AS p, 1.959964::DOUBLE AS z FROM visitors GROUP BY ALL)
SELECT v.test_version, v.n AS visitors, v.p AS conversion_rate,
       round((2 * n * p + z * z - z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z)), 9) AS rate_low,
       round((2 * n * p + z * z + z * sqrt(z * z + 4 * n * p * (1 - p))) / (2 * (n + z * z)), 9) AS rate_high,
       p - q AS difference,
       p - q - z * sqrt(p * (1 - p) / n + q * (1 - q) / m) AS difference_low,
       p - q + z * sqrt(p * (1 - p) / n + q * (1 - q) / m) AS difference_high,
       p / nullif(q, 0) - 1 AS relative_lift
FROM rates v
LEFT JOIN (SELECT n AS m, p AS q FROM rates WHERE test_version = 'Version A') ON test_version != 'Version A'"""


def dashboard_conversion_cube(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Write a cube of visitor and conversion counts by day, device, country and medium."""
    cube = segments.conversion_cube(
        read_table(spark, data_dir, "web_events"), experiment
    )
    output_dir = tables_dir or storage.generate_folder_path(spark, "dashboard")
    return replace_table(cube, f"{output_dir}/conversion_cube")


DASHBOARD_CONVERSION_CUBE_SQL = f"""WITH {VISITORS},
placed AS (
    SELECT *, device.category AS device_category, geo.country AS country, traffic_source.medium AS medium
    FROM views JOIN visitors USING (user_pseudo_id, test_version))
SELECT test_version, grouping(event_date, device_category, country, medium)::INT AS rolled_up,
       event_date, device_category, country, medium, count(DISTINCT user_pseudo_id) AS visitors,
       count(DISTINCT user_pseudo_id) FILTER (is_converted) AS conversions, conversions / visitors AS conversion_rate
FROM placed GROUP BY test_version, CUBE (event_date, device_category, country, medium)"""


def segment_significance(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test significance per device, country, medium and page segment, controlling the false discovery rate."""
    return segments.run_segment_tests(
        read_table(spark, data_dir, "web_events"), experiment
    )


SEGMENT_SIGNIFICANCE_SQL = f"""WITH {VISITORS},
members AS (
    SELECT DISTINCT user_pseudo_id, test_version, is_converted,
           unnest(['device', 'country', 'medium', 'page']) AS dimension,
           unnest([device.category, geo.country, traffic_source.medium, page]) AS segment
    FROM views JOIN visitors USING (user_pseudo_id, test_version) WHERE {IS_ARM}),
arms AS (SELECT dimension, segment, {ARM_COUNTS} FROM members WHERE segment IS NOT NULL GROUP BY ALL),
scaled AS (
    SELECT *, p * count(p) OVER (PARTITION BY dimension) / count(p) OVER (PARTITION BY dimension ORDER BY p) AS q
    FROM ({two_by_two_test("arms")}))
SELECT * EXCLUDE (p, q), round(p, 6) AS p_value,
       round(min(q) OVER (PARTITION BY dimension ORDER BY p DESC NULLS FIRST), 6) AS q_value
FROM scaled"""


def sequential_daily_test(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return cumulative results per day, with an always-valid p-value that is safe to monitor daily."""
    return sequential.run_sequential_test(
        read_table(spark, data_dir, "web_events"), experiment
    )


SEQUENTIAL_DAILY_TEST_SQL = f"""WITH {EVENTS},
known AS (
    SELECT d.event_date, test_version, click_day <= d.event_date AS is_converted
    FROM (SELECT DISTINCT event_date FROM versioned) d
    LEFT JOIN (SELECT user_pseudo_id, test_version, min(event_date) AS view_day FROM views GROUP BY ALL)
        ON view_day <= d.event_date
    LEFT JOIN (SELECT user_pseudo_id, min(event_date) AS click_day FROM clicks GROUP BY ALL) USING (user_pseudo_id)),
days AS (
    SELECT *, conversions_a / nullif(visitors_a, 0) AS a, conversions_b / nullif(visitors_b, 0) AS b,
           a * (1 - a) / visitors_a + b * (1 - b) / visitors_b AS v,
           if(v > 0, sqrt(v / (v + 1e-4)) * exp(1e-4 * (b - a) ^ 2 / (2 * v * (v + 1e-4))), 1) AS evidence
    FROM (SELECT event_date, {ARM_COUNTS} FROM known GROUP BY ALL))
SELECT event_date, visitors_a, conversions_a, visitors_b, conversions_b,
       round(p, 6) AS always_valid_p, p < 0.05 AS can_stop
FROM (SELECT *, least(1, min(1 / evidence) OVER (ORDER BY event_date)) AS p FROM days)"""


def sample_size_plan(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate the sample size and duration a follow-up experiment needs to detect lifts of 1% to 50%."""
    return sequential.plan_sample_size(
        read_table(spark, data_dir, "web_events"), experiment
    )


SAMPLE_SIZE_PLAN_SQL = f"""WITH {VISITORS},
control AS (
    SELECT count(*) AS n, avg(is_converted::INT) AS p,
           (SELECT count(DISTINCT event_date) FROM views WHERE test_version = 'Version A') AS days
    FROM visitors WHERE test_version = 'Version A'),
lifts AS (
    SELECT *, p * (1 + lift_percent / 100) AS q, (p + q) / 2 AS m
    FROM (SELECT *, unnest([1, 2, 5, 10, 20, 50]) AS lift_percent FROM control))
SELECT lift_percent, p AS baseline_rate,
       CASE WHEN p > 0 AND q < 1 THEN ceil(
           (1.959964 * sqrt(2 * m * (1 - m)) + 0.841621 * sqrt(p * (1 - p) + q * (1 - q))) ^ 2 / (q - p) ^ 2
       )::BIGINT END AS required_per_version,
       ceil(required_per_version * days / n)::BIGINT AS days_needed
FROM lifts"""


def click_through_rate_test(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare clicks per page view between arms, with standard errors clustered by user to account for repeat views."""
    return subject_metrics.run_click_through_test(
        read_table(spark, data_dir, "web_events"), experiment
    )


CLICK_THROUGH_RATE_TEST_SQL = f"""WITH {SUBJECTS},
sums AS (
    SELECT arm, count(*) FILTER (event_name = 'page_view') AS x, count(*) FILTER (event_name = 'purchase_click') AS y
    FROM subjects JOIN versioned USING (user_pseudo_id) WHERE test_version = arm GROUP BY user_pseudo_id, arm),
arms AS (
    SELECT arm AS test_version, count(*) AS subjects, sum(x)::BIGINT AS page_views, sum(y)::BIGINT AS purchase_clicks,
           r AS click_through_rate, stddev_samp(y - r * x) / avg(x) / sqrt(count(*)) AS std_error
    FROM (SELECT *, sum(y) OVER (PARTITION BY arm) / sum(x) OVER (PARTITION BY arm) AS r FROM sums) GROUP BY arm, r),
scored AS (
    SELECT b.*, (b.click_through_rate - a.click_through_rate) / nullif(sqrt(a.std_error ^ 2 + b.std_error ^ 2), 0) AS z
    FROM arms b LEFT JOIN arms a ON a.test_version < b.test_version)
SELECT *, round({chi_squared_tail("(z * z)")}, 6) AS p_value FROM scored"""


def engagement_variance_reduction(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute CUPED-adjusted engagement time per arm, using each subject's pre-experiment engagement as the covariate."""
    return subject_metrics.compute_cuped_engagement(
        read_table(spark, data_dir, "web_events"), experiment
    )


ENGAGEMENT_VARIANCE_REDUCTION_SQL = f"""WITH {SUBJECTS},
sums AS (
    SELECT arm, coalesce(sum(engagement_time_msec) FILTER (event_date < '20250310'), 0)::DOUBLE AS x,
           coalesce(sum(engagement_time_msec) FILTER (event_date >= '20250310'), 0)::DOUBLE AS y
    FROM subjects JOIN flat USING (user_pseudo_id) GROUP BY user_pseudo_id, arm),
adjusted AS (
    SELECT *, coalesce(covar_pop(x, y) OVER () / nullif(var_pop(x) OVER (), 0), 0) AS theta,
           y - theta * (x - avg(x) OVER ()) AS value
    FROM sums)
SELECT arm AS test_version, count(*) AS subjects, theta, avg(y) AS raw_mean, var_samp(y) AS raw_variance,
       avg(value) AS adjusted_mean, var_samp(value) AS adjusted_variance
FROM adjusted GROUP BY ALL"""


def assign_variant(
    spark: SparkSession,
    data_dir: str,
    salt: str = "next_round",
    weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Assign each user a version deterministically by hashing their id with the salt."""
    return assignment.assign_by_hash(
        assignment.get_distinct_users(read_table(spark, data_dir, "web_events")),
        salt,
        weights,
    )


ASSIGN_VARIANT_SQL = """
SELECT user_pseudo_id, (('0x' || md5(user_pseudo_id || ':next_round')[:8])::BIGINT % 100)::INT AS bucket,
       if(bucket < 50, 'Version A', 'Version B') AS assigned_version
FROM (SELECT DISTINCT user_pseudo_id FROM web_events WHERE user_pseudo_id IS NOT NULL)"""


def balanced_assignment(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly split all known users into two groups of equal size."""
    return assignment.assign_evenly(
        assignment.get_distinct_users(read_table(spark, data_dir, "web_events")), seed
    )
