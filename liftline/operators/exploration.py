"""Exploratory queries on the raw event export: table sizes, event types and parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, row_number

from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions import params
from liftline.operators.visitors import filter_versioned_events


def preview(events: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary events. Spark stops scanning once it reaches the limit."""
    return events.select(
        "event_date", TIMESTAMP_COL, "event_name", USER_COL, "event_params"
    ).limit(num_rows)


def list_events(events: DataFrame) -> DataFrame:
    """Select each event's scalar columns and its parameter count."""
    return events.select(
        "event_date",
        TIMESTAMP_COL,
        "event_name",
        USER_COL,
        "landed_at",
        params.param_count().alias("param_count"),
    )


def flatten_params(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Extract each event's commonly used parameters into typed columns."""
    return events.select(
        TIMESTAMP_COL,
        "event_name",
        USER_COL,
        experiment.version.alias(VERSION_COL),
        params.string_param(params.PAGE_KEY).alias("page_location"),
        params.int_param(params.SESSION_KEY).alias("ga_session_id"),
        params.int_param(params.ENGAGEMENT_KEY).alias("engagement_time_msec"),
        params.number_param(params.VALUE_KEY).alias("click_value"),
    )


def compute_table_sizes(daily_events: DataFrame) -> DataFrame:
    """Compute the row count, parameter entry count and timestamp range of each daily table."""
    return daily_events.groupBy("table_name").agg(
        count("*").alias("event_rows"),
        F.sum(params.param_count()).alias("param_entries"),
        F.min(TIMESTAMP_COL).alias("first_timestamp"),
        F.max(TIMESTAMP_COL).alias("last_timestamp"),
    )


def build_event_overview(events: DataFrame) -> DataFrame:
    """Compute exact row, user and session counts per day.

    Session IDs collide across users, so sessions are counted both by ID and by (user, ID). Spark
    replicates its input once per distinct count, so events are pre-aggregated by session.
    """
    sessions = events.groupBy(
        "event_date", USER_COL, params.int_param(params.SESSION_KEY).alias("session")
    ).count()
    return sessions.groupBy("event_date").agg(
        F.sum("count").alias("total_event_rows"),
        count_distinct(USER_COL).alias("unique_users"),
        count_distinct("session").alias("unique_sessions"),
        count_if(col(USER_COL).isNotNull() & col("session").isNotNull()).alias(
            "unique_user_sessions"
        ),
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Count rows per day and event name, ranked by descending count within each day."""
    rank_window = Window.partitionBy("event_date").orderBy(
        desc("event_count"), "event_name"
    )
    counts = events.groupBy("event_date", "event_name").agg(
        count("*").alias("event_count")
    )
    return counts.withColumn("count_rank", row_number().over(rank_window))


def count_users_by_version_event(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count distinct users per day, version and event name, ranked within each day and version."""
    rank_window = Window.partitionBy("event_date", VERSION_COL).orderBy(
        desc("unique_users_count"), "event_name"
    )
    return (
        filter_versioned_events(events, experiment)
        .groupBy("event_date", VERSION_COL, "event_name")
        .agg(count_distinct(USER_COL).alias("unique_users_count"))
        .withColumn("count_rank", row_number().over(rank_window))
    )
