"""Queries that replay historical data through a streaming job and return its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.queries.sql_parts import (
    ACTIVITY_COUNTS,
    ARM_COUNTS,
    EVENTS,
    REVIEWS,
    two_by_two_test,
    to_naive_utc,
)
from liftline.sources.tables import read_table
from liftline.streaming.base_ingest import BaseIngest
from liftline.streaming.click_attribution import ClickAttribution
from liftline.streaming.feedback_trend import FeedbackTrend
from liftline.streaming.hourly_activity import HourlyActivity
from liftline.streaming.job import LiveJob
from liftline.streaming.replay import replay
from liftline.streaming.significance_monitor import SignificanceMonitor
from liftline.streaming.visitor_state import VisitorResults
from liftline.streaming.visits import Visits


def _replay(
    kind: type[LiveJob],
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    table: str = "web_events",
) -> DataFrame:
    job = kind(spark, storage.generate_folder_path(spark, kind.__name__), experiment)
    return replay(job, read_table(spark, data_dir, table))


def stream_base_ingest(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Flatten and deduplicate incoming events into the base table."""
    return _replay(BaseIngest, spark, data_dir, experiment)


STREAM_BASE_INGEST_SQL = f"""WITH {EVENTS}
SELECT DISTINCT user_pseudo_id, event_timestamp, event_name, test_version FROM versioned"""


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Maintain hourly counts of page views and purchase clicks per version."""
    return _replay(HourlyActivity, spark, data_dir, experiment)


STREAM_HOURLY_ACTIVITY_SQL = f"""WITH {EVENTS}
SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start, test_version, {ACTIVITY_COUNTS},
       purchase_clicks / nullif(page_views, 0) AS click_through_rate
FROM flat GROUP BY 1, 2"""


def stream_visitor_results(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Maintain each visitor's exposure and conversion state, handling out-of-order events."""
    return _replay(VisitorResults, spark, data_dir, experiment)


STREAM_VISITOR_RESULTS_SQL = f"""WITH {EVENTS}
SELECT *, first_click IS NOT NULL AS is_converted
FROM (SELECT user_pseudo_id, test_version, min(event_timestamp) AS first_view, max(event_timestamp) AS last_view,
             count(*) AS page_views
      FROM views GROUP BY ALL)
LEFT JOIN (SELECT user_pseudo_id, min(event_timestamp) AS first_click FROM clicks GROUP BY ALL)
    USING (user_pseudo_id)"""


def stream_click_attribution(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Attribute each purchase click to the user's preceding page view, regardless of arrival order."""
    return _replay(ClickAttribution, spark, data_dir, experiment)


STREAM_CLICK_ATTRIBUTION_SQL = f"""WITH {EVENTS}
SELECT c.user_pseudo_id, c.event_timestamp AS click_time, v.event_timestamp AS view_time,
       v.test_version AS view_version, (click_time - view_time) / 1e6 AS seconds_to_click
FROM flat c LEFT JOIN views v
    ON v.user_pseudo_id = c.user_pseudo_id AND c.event_timestamp - v.event_timestamp BETWEEN 0 AND 1800000000
WHERE c.event_name = 'purchase_click' AND c.user_pseudo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.user_pseudo_id, click_time ORDER BY view_time DESC, view_version) = 1"""


def stream_gap_sessions(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Group events into sessions using a 30-minute inactivity gap."""
    return _replay(Visits, spark, data_dir, experiment)


STREAM_GAP_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS gap
    FROM web_events WHERE user_pseudo_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS visit
    FROM gaps)
SELECT user_pseudo_id, min(event_timestamp) AS started, max(event_timestamp) AS ended, {ACTIVITY_COUNTS}
FROM numbered GROUP BY user_pseudo_id, visit"""


def stream_significance_monitor(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Rerun the significance test after each ingestion batch and return the history of results."""
    return _replay(SignificanceMonitor, spark, data_dir, experiment)


STREAM_SIGNIFICANCE_MONITOR_SQL = f"""WITH {EVENTS},
known AS (
    SELECT d.landed_at, test_version, click_at <= d.landed_at AS is_converted
    FROM (SELECT DISTINCT landed_at FROM versioned) d
    LEFT JOIN (SELECT user_pseudo_id, test_version, min(landed_at) AS view_at FROM views GROUP BY ALL)
        ON view_at <= d.landed_at
    LEFT JOIN (SELECT user_pseudo_id, min(landed_at) AS click_at FROM clicks GROUP BY ALL) USING (user_pseudo_id)),
arms AS (SELECT {to_naive_utc("landed_at")} AS landed_at, {ARM_COUNTS} FROM known GROUP BY ALL)
SELECT * EXCLUDE (p), round(p, 6) AS p_value FROM ({two_by_two_test("arms")})"""


def stream_feedback_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily review counts and ratings per version as JSON exports arrive."""
    return _replay(FeedbackTrend, spark, data_dir, table="feedback_lines")


STREAM_FEEDBACK_TREND_SQL = f"""WITH {REVIEWS}
SELECT CASE WHEN written_epoch BETWEEN 0 AND 4e9 THEN make_timestamp(floor(written_epoch)::BIGINT * 1000000)::DATE END
           AS review_day,
       test_version, count(*) AS reviews, count(*) FILTER (star_rating BETWEEN 1 AND 5) AS rated_reviews,
       count(*) FILTER (star_rating IN (1, 2)) AS low_ratings,
       avg(star_rating) FILTER (star_rating BETWEEN 1 AND 5) AS average_star_rating
FROM (SELECT DISTINCT line_text, written_epoch, test_version, star_rating FROM reviews) GROUP BY ALL"""
