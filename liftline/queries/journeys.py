"""User journey queries: sessions, conversion funnel, time to convert and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.operators import journeys
from liftline.queries.sql_parts import ACTIVITY_COUNTS, EVENTS
from liftline.sources.tables import read_table, replace_table


def session_facts(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Write a fact table with one row per session, including its version, landing page and outcome."""
    sessions = journeys.build_session_facts(
        read_table(spark, data_dir, "web_events"), experiment
    )
    output = tables_dir or storage.generate_folder_path(spark, "journeys")
    return replace_table(sessions, f"{output}/sessions")


SESSION_FACTS_SQL = f"""WITH {EVENTS}
SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS started, max(event_timestamp) AS ended,
       {ACTIVITY_COUNTS}, coalesce(sum(engagement_time_msec), 0)::BIGINT AS engagement_msec,
       first(test_version ORDER BY event_timestamp, test_version) FILTER (test_version IS NOT NULL) AS test_version,
       first(page_location ORDER BY event_timestamp, page_location)
           FILTER (event_name = 'page_view' AND page_location IS NOT NULL) AS landing_page
FROM flat WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL"""


def conversion_funnel(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Build the page view, scroll and purchase click funnel per version to show where users drop off."""
    return journeys.conversion_funnel(
        read_table(spark, data_dir, "web_events"), experiment
    )


CONVERSION_FUNNEL_SQL = f"""WITH {EVENTS},
viewed AS (SELECT user_pseudo_id, test_version, min(event_timestamp) AS since FROM views GROUP BY ALL),
scrolled AS (
    SELECT user_pseudo_id, test_version, min(event_timestamp) AS since
    FROM viewed JOIN versioned USING (user_pseudo_id, test_version)
    WHERE event_name = 'scroll' AND event_timestamp >= viewed.since GROUP BY ALL),
clicked AS (
    SELECT DISTINCT user_pseudo_id, test_version, since
    FROM scrolled JOIN clicks USING (user_pseudo_id, test_version) WHERE event_timestamp >= since),
steps AS (
    SELECT test_version, unnest([1, 2, 3]) AS step_no, unnest(['page_view', 'scroll', 'purchase_click']) AS step_name,
           unnest([count(*), count(scrolled.since), count(clicked.since)]) AS users_reached
    FROM viewed LEFT JOIN scrolled USING (user_pseudo_id, test_version)
    LEFT JOIN clicked USING (user_pseudo_id, test_version) GROUP BY test_version)
SELECT *, users_reached / first(users_reached) OVER funnel AS share_of_first,
       users_reached / nullif(lag(users_reached) OVER funnel, 0) AS share_of_previous
FROM steps WINDOW funnel AS (PARTITION BY test_version ORDER BY step_no)"""


def time_to_convert_survival(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Estimate the Kaplan-Meier time-to-convert curve per version, accounting for right-censored visitors."""
    return journeys.estimate_time_to_convert(
        read_table(spark, data_dir, "web_events"), experiment
    )


TIME_TO_CONVERT_SURVIVAL_SQL = f"""WITH {EVENTS},
clocks AS (
    SELECT test_version,
           (SELECT min(event_timestamp) FROM clicks c
            WHERE c.user_pseudo_id = v.user_pseudo_id AND event_timestamp >= started) AS click, started
    FROM (SELECT user_pseudo_id, test_version, min(event_timestamp) AS started FROM views GROUP BY ALL) v),
minutes AS (
    SELECT test_version, click,
           (coalesce(click, (SELECT max(event_timestamp) FROM versioned)) - started) // 60000000 AS elapsed_minutes
    FROM clocks),
curve AS (
    SELECT test_version, elapsed_minutes,
           sum(count(*)) OVER (PARTITION BY test_version ORDER BY elapsed_minutes DESC)::BIGINT AS at_risk,
           count(click) AS conversions
    FROM minutes GROUP BY test_version, elapsed_minutes)
SELECT *, 1 - product(1 - conversions / at_risk)
                  OVER (PARTITION BY test_version ORDER BY elapsed_minutes) AS converted_share
FROM curve WHERE conversions > 0"""


def exposure_cohort_retention(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Compute cohort retention and purchaser counts by days since first exposure to a version."""
    return journeys.compute_cohort_retention(
        read_table(spark, data_dir, "web_events"), experiment
    )


EXPOSURE_COHORT_RETENTION_SQL = f"""WITH {EVENTS},
members AS (
    SELECT user_pseudo_id, test_version, make_timestamp(min(event_timestamp))::DATE AS cohort_day,
           count(*) OVER (PARTITION BY test_version, cohort_day) AS cohort_size
    FROM views GROUP BY user_pseudo_id, test_version)
SELECT m.test_version, cohort_day, (make_timestamp(event_timestamp)::DATE - cohort_day)::INT AS day_offset, cohort_size,
       count(DISTINCT user_pseudo_id) AS active_users,
       count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase_click') AS purchasers,
       count(DISTINCT user_pseudo_id) / cohort_size AS retention
FROM members m JOIN versioned USING (user_pseudo_id) WHERE day_offset >= 0 GROUP BY 1, 2, 3, 4"""
