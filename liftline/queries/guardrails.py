"""Guardrail queries to review before acting on a result: side effects, arm imbalance and effect heterogeneity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.operators import scorecard, strata
from liftline.queries.sql_parts import (
    ARM_COUNTS,
    IS_ARM,
    SUBJECTS,
    chi_squared_tail,
    param,
)
from liftline.sources.tables import read_table

_CLICKED_VALUE = f"""list_filter(
    [{param("value", "double_value")}, {param("value", "float_value")}, {param("value", "int_value")}],
    lambda x: isfinite(x))[1]"""

_STRATA = f"""{SUBJECTS},
first_views AS (
    SELECT arm AS test_version, user_pseudo_id IN (SELECT user_pseudo_id FROM clicks) AS is_converted,
           [event_date, device.category, device.browser, geo.country, traffic_source.medium] AS strata
    FROM subjects JOIN views USING (user_pseudo_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY event_timestamp, event_date, device.category NULLS FIRST, device.browser NULLS FIRST,
                 geo.country NULLS FIRST, traffic_source.medium NULLS FIRST) = 1),
counts AS (
    SELECT dimension, stratum, {ARM_COUNTS}, visitors_a + visitors_b AS n, conversions_a + conversions_b AS k
    FROM (SELECT *, unnest(['first_day', 'device', 'browser', 'country', 'medium']) AS dimension,
                 unnest(strata) AS stratum
          FROM first_views)
    GROUP BY dimension, stratum)"""


def _compare_means_sql(period_filter: str, **metrics: str) -> str:
    """Build SQL comparing arm means of per-subject ``metrics`` and of activity matching ``period_filter``."""
    metrics |= {
        "page_views": f"count(*) FILTER ({period_filter} AND event_name = 'page_view')",
        "scrolls": f"count(*) FILTER ({period_filter} AND event_name = 'scroll')",
        "engagement_seconds": f"coalesce(sum(engagement_time_msec) FILTER ({period_filter}), 0) / 1000",
    }
    metric_exprs = ", ".join(f"({aggregate})::DOUBLE" for aggregate in metrics.values())
    return f"""WITH {SUBJECTS},
measured AS (
    SELECT arm = 'Version B' AS in_b, unnest({list(metrics)}) AS metric, unnest([{metric_exprs}]) AS value
    FROM subjects JOIN flat USING (user_pseudo_id) GROUP BY user_pseudo_id, arm),
arms AS (
    SELECT metric, count(*) FILTER (NOT in_b) AS subjects_a, count(*) FILTER (in_b) AS subjects_b,
           avg(value) FILTER (NOT in_b) AS mean_a, avg(value) FILTER (in_b) AS mean_b, mean_b - mean_a AS difference,
           var_samp(value) FILTER (NOT in_b) AS var_a, var_samp(value) FILTER (in_b) AS var_b,
           sqrt(var_a / subjects_a + var_b / subjects_b) AS error, (difference / nullif(error, 0)) ^ 2 AS chi2
    FROM (SELECT unnest({list(metrics)}) AS metric) LEFT JOIN measured USING (metric) GROUP BY metric),
scaled AS (
    SELECT *, p * count(p) OVER (ORDER BY p DESC) AS step FROM (SELECT *, {chi_squared_tail("chi2")} AS p FROM arms))
SELECT metric, subjects_a, subjects_b, mean_a, mean_b, difference,
       difference - 1.959963984540054 * error AS difference_low,
       difference + 1.959963984540054 * error AS difference_high,
       difference / nullif(sqrt((var_a + var_b) / 2), 0) AS standardised_difference,
       round(p, 6) AS p_value, round(holm, 6) AS p_adjusted, coalesce(holm < 0.05, false) AS is_significant
FROM (SELECT *, CASE WHEN p IS NOT NULL THEN least(max(step) OVER (ORDER BY p), 1) END AS holm FROM scaled)"""


def metric_scorecard(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compare per-subject conversion, revenue and activity between arms to reveal trade-offs among metrics."""
    events = read_table(spark, data_dir, "web_events")
    return scorecard.compare_means(
        events, scorecard.outcome_metrics(experiment), experiment
    )


METRIC_SCORECARD_SQL = _compare_means_sql(
    "event_date >= '20250310'",
    converted="count(test_version) FILTER (event_name = 'purchase_click') > 0",
    revenue=f"coalesce(sum({_CLICKED_VALUE}) FILTER (event_name = 'purchase_click' AND test_version IS NOT NULL), 0)",
)


def pre_test_balance(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Check for pre-test differences between the arms, which would suggest biased assignment."""
    events = read_table(spark, data_dir, "web_events")
    return scorecard.compare_means(
        events, scorecard.pre_test_metrics(experiment), experiment
    )


PRE_TEST_BALANCE_SQL = _compare_means_sql(
    "event_date < '20250310'",
    visited="min(event_date) < '20250310'",
    clicked="bool_or(event_date < '20250310' AND event_name = 'purchase_click')",
)


def stratum_ratio_check(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Check for sample ratio mismatch by first exposure day, device, browser, country and medium."""
    events = read_table(spark, data_dir, "web_events")
    treatment_share = strata.get_planned_treatment_share(
        read_table(spark, data_dir, "live_plan"), experiment
    )
    return strata.check_sample_ratio_by_stratum(
        strata.stratum_counts(events, experiment), experiment, treatment_share
    )


STRATUM_RATIO_CHECK_SQL = f"""WITH {_STRATA},
plan AS (
    SELECT if(count(*) = 2, sum(planned_weight) FILTER (test_version = 'Version B') / sum(planned_weight), 0.5) AS b
    FROM live_plan WHERE {IS_ARM} AND planned_weight > 0),
tested AS (
    SELECT *, {chi_squared_tail("chi2")} AS p
    FROM (SELECT *, (visitors_b - n * b) ^ 2 / (n * b) + (visitors_a - n * (1 - b)) ^ 2 / (n * (1 - b)) AS chi2
          FROM counts, plan)),
scaled AS (
    SELECT *, p * count(*) OVER (PARTITION BY dimension) / count(*) OVER (PARTITION BY dimension ORDER BY p) AS step
    FROM tested)
SELECT dimension, stratum, visitors_a, visitors_b, visitors_b / n AS share_b, chi2, round(p, 6) AS p_value,
       round(q, 6) AS q_value, q < 0.05 AS is_mismatch
FROM (SELECT *, min(step) OVER (PARTITION BY dimension ORDER BY p DESC) AS q FROM scaled)"""


def effect_heterogeneity(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Test whether the treatment effect varies by first exposure day, device, browser, country or medium."""
    events = read_table(spark, data_dir, "web_events")
    return strata.check_effect_heterogeneity(
        strata.stratum_counts(events, experiment), experiment
    )


EFFECT_HETEROGENEITY_SQL = f"""WITH {_STRATA},
effects AS (
    SELECT dimension, nullif(visitors_a / n * visitors_b / n * k * (n - k) / nullif(n - 1, 0), 0) AS weight,
           (conversions_b - visitors_b * k / n) / weight AS effect
    FROM counts),
tests AS (
    SELECT dimension, count(weight)::INT AS strata, exp(max(pooled)) AS pooled_odds_ratio,
           CASE WHEN count(weight) > 1 THEN sum(weight * (effect - pooled) ^ 2) END AS chi2
    FROM (SELECT *, sum(weight * effect) OVER alike / sum(weight) OVER alike AS pooled
          FROM effects WINDOW alike AS (PARTITION BY dimension))
    GROUP BY dimension)
SELECT * EXCLUDE (p), round(p, 6) AS p_value, coalesce(p < 0.05, false) AS is_significant
FROM (SELECT *, {chi_squared_tail("chi2", "(strata - 1)")} AS p FROM tests)"""
