"""Queries that ingest, flatten, profile and validate the raw event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.operators import exploration, quality, visitors
from liftline.queries.sql_parts import EVENTS, IS_ARM, param, to_naive_utc
from liftline.sources import csv_exports, daily_tables, schemas
from liftline.sources.tables import read_checked_table, read_table, get_table_path


def _get_daily_folder(spark: SparkSession, tables_dir: str | None) -> str:
    output = tables_dir or storage.generate_folder_path(spark, "events")
    return f"{output}/daily_events"


def land_daily_events(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Write the export as one table per day and return size statistics for each written table."""
    folder = _get_daily_folder(spark, tables_dir)
    daily_tables.land_days(read_checked_table(spark, data_dir, "web_events"), folder)
    return exploration.compute_table_sizes(daily_tables.read_all_days(spark, folder))


LAND_DAILY_EVENTS_SQL = """
SELECT 'events_' || event_date AS table_name, count(*) AS event_rows,
       sum(coalesce(len(event_params), 0))::BIGINT AS param_entries,
       min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp
FROM web_events GROUP BY ALL"""


def events_one_day(
    spark: SparkSession,
    data_dir: str,
    day: str = "20250321",
    tables_dir: str | None = None,
) -> DataFrame:
    """Return one day's events, reading only that day's table.

    If the export is already stored as daily tables, it is read directly. Otherwise the full export
    is first written to daily tables in ``tables_dir``, so that late-arriving rows are included.
    """
    folder = get_table_path(data_dir, "web_events")
    if not daily_tables.list_stored_days(spark, folder):
        folder = _get_daily_folder(spark, tables_dir)
        daily_tables.land_days(
            read_checked_table(spark, data_dir, "web_events"), folder
        )
    return exploration.list_events(daily_tables.read_day(spark, folder, day))


EVENTS_ONE_DAY_SQL = f"""
SELECT event_date, event_timestamp, event_name, user_pseudo_id, {to_naive_utc("landed_at")} AS landed_at,
       coalesce(len(event_params), 0)::INT AS param_count
FROM web_events WHERE event_date = '20250321'"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary raw events as a preview."""
    return exploration.preview(read_table(spark, data_dir, "web_events"))


def event_params_flatten(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return all events with their key-value parameters flattened into typed columns."""
    return exploration.flatten_params(
        read_table(spark, data_dir, "web_events"), experiment
    )


EVENT_PARAMS_FLATTEN_SQL = f"""WITH {EVENTS}
SELECT event_timestamp, event_name, user_pseudo_id, test_version, page_location, ga_session_id, engagement_time_msec,
       coalesce({param("value", "double_value")}, {param("value", "float_value")},
                {param("value", "int_value")}) AS click_value
FROM flat"""


def base_events(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Build the base table: user ID, event name and test version for every event that has a version."""
    return visitors.base_events(read_table(spark, data_dir, "web_events"), experiment)


BASE_EVENTS_SQL = (
    f"WITH {EVENTS} SELECT user_pseudo_id, event_name, test_version FROM versioned"
)


def base_events_export(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Export the base table as gzip-compressed CSV files and read them back."""
    output = tables_dir or storage.generate_folder_path(spark, "base_export")
    folder = f"{output}/base_events_csv"
    csv_exports.export_csv(
        base_events(spark, data_dir, experiment), folder, compression="gzip"
    )
    return csv_exports.read_export(spark, folder, schemas.BASE_EVENTS)


BASE_EVENTS_EXPORT_SQL = BASE_EVENTS_SQL


def event_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, distinct users and distinct sessions per day."""
    return exploration.build_event_overview(read_table(spark, data_dir, "web_events"))


EVENT_OVERVIEW_SQL = f"""WITH {EVENTS}
SELECT event_date, count(*) AS total_event_rows, count(DISTINCT user_pseudo_id) AS unique_users,
       count(DISTINCT ga_session_id) AS unique_sessions,
       count(DISTINCT ga_session_id || ':' || user_pseudo_id) AS unique_user_sessions
FROM flat GROUP BY ALL"""


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by day and event type, and rank the types within each day."""
    return exploration.event_counts(read_table(spark, data_dir, "web_events")).orderBy(
        "event_date", "count_rank"
    )


EVENT_COUNTS_SQL = """
SELECT event_date, event_name, count(*) AS event_count,
       row_number() OVER (PARTITION BY event_date ORDER BY event_count DESC, event_name)::INT AS count_rank
FROM web_events GROUP BY event_date, event_name"""


def users_by_version_event(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count distinct users by day, version and event type."""
    user_counts = exploration.count_users_by_version_event(
        read_table(spark, data_dir, "web_events"), experiment
    )
    return user_counts.orderBy("event_date", VERSION_COL, "count_rank")


USERS_BY_VERSION_EVENT_SQL = f"""WITH {EVENTS}
SELECT event_date, test_version, event_name, count(DISTINCT user_pseudo_id) AS unique_users_count,
       row_number() OVER (PARTITION BY event_date, test_version
                          ORDER BY unique_users_count DESC, event_name)::INT AS count_rank
FROM versioned GROUP BY event_date, test_version, event_name"""


def event_quality_report(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count data quality issues per day. Fails if the export does not match the expected schema."""
    return quality.build_quality_report(
        read_checked_table(spark, data_dir, "web_events"), experiment
    )


EVENT_QUALITY_REPORT_SQL = f"""WITH {EVENTS}
SELECT event_date, count(*) AS total_rows,
       count(*) - count(DISTINCT (event_timestamp, event_name, event_params, user_pseudo_id, user_id,
                                  device, geo, traffic_source)) AS repeated_rows,
       count(*) FILTER (user_pseudo_id IS NULL) AS null_user_rows,
       count(*) FILTER (coalesce(len(event_params), 0) = 0) AS no_params_rows,
       count(*) FILTER (list_unique(names) < list_count(names)) AS repeated_key_rows,
       count(*) FILTER (ga_session_id IS NULL) AS no_session_rows,
       count(*) FILTER (event_name IN ('page_view', 'purchase_click') AND test_version IS NULL) AS unversioned_rows,
       count(*) FILTER (NOT {IS_ARM}) AS unknown_version_rows
FROM (SELECT *, list_transform(event_params, lambda p: p.key) AS names FROM flat) GROUP BY ALL"""


def event_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parameter keys of each event type, including their frequency and value types."""
    return quality.profile_params(read_table(spark, data_dir, "web_events"))


EVENT_PARAM_PROFILE_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER () AS event_no, count(*) OVER (PARTITION BY event_name) AS events FROM web_events),
entries AS (
    SELECT event_name, event_no, events, p.key AS param_key, p.value.string_value AS text, p.value.int_value AS whole,
           coalesce(p.value.float_value, p.value.double_value) AS fraction
    FROM (SELECT *, unnest(event_params) AS p FROM numbered))
SELECT event_name, param_key, count(*) AS entries, count(DISTINCT event_no) AS events_with_key,
       count(DISTINCT event_no) / max(events) AS coverage,
       count(text) AS string_entries, count(whole) AS int_entries, count(fraction) AS real_entries,
       count(*) FILTER (text IS NULL AND whole IS NULL AND fraction IS NULL) AS empty_entries,
       count(DISTINCT text) AS distinct_strings
FROM entries WHERE param_key IS NOT NULL GROUP BY ALL"""


def export_delay_restatement(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return each day's cumulative metrics by ingestion time, showing the effect of late-arriving data."""
    return quality.compute_late_arrival_restatements(
        read_table(spark, data_dir, "web_events"), experiment
    )


EXPORT_DELAY_RESTATEMENT_SQL = f"""
SELECT event_date, {to_naive_utc("d.landed_at")} AS landed_at,
       count(*) FILTER (e.landed_at = d.landed_at) AS rows_added,
       count(*) FILTER (e.landed_at <= d.landed_at) AS rows_so_far,
       count(DISTINCT user_pseudo_id)
           FILTER (e.landed_at <= d.landed_at AND event_name = 'page_view') AS viewers_so_far,
       count(DISTINCT user_pseudo_id)
           FILTER (e.landed_at <= d.landed_at AND event_name = 'purchase_click') AS purchasers_so_far,
       rows_so_far / count(*) AS completeness
FROM (SELECT DISTINCT event_date, landed_at FROM web_events) d JOIN web_events e USING (event_date)
GROUP BY event_date, d.landed_at"""
