"""Queries that run the multi-stage batch jobs and return their output tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.plans import direct_etl
from liftline.plans.end_to_end import analyse_experiment
from liftline.plans.feedback_collection import FeedbackCollection
from liftline.plans.incremental_results import IncrementalResults
from liftline.plans.recommendation import recommend_design
from liftline.queries.sql_parts import (
    ARM_COUNTS,
    EVENTS,
    REVIEWS,
    VISITORS,
    two_by_two_test,
    to_naive_utc,
)
from liftline.sources.connectors import Endpoint
from liftline.sources.csv_exports import lossless_options
from liftline.sources.tables import read_table, get_table_path
from liftline.streaming.replay import compute_period_ends

_FEEDBACK_TARGET = """
SELECT 'feedback' AS target, user_pseudo_id, test_version, comment_text, star_rating, tags, time_to_convert_seconds
FROM comment_docs"""


def experiment_end_to_end(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Run the full analysis: export, load, results table, conversion rates, ratings and significance test."""
    events_path = get_table_path(data_dir, "web_events")
    feedback_path = get_table_path(data_dir, "feedback_lines")
    output = tables_dir or storage.generate_folder_path(spark, "analysis")
    return analyse_experiment(
        spark, events_path, feedback_path, f"{output}/experiment", experiment
    )


EXPERIMENT_END_TO_END_SQL = f"""WITH {VISITORS}, {REVIEWS},
rates AS (
    SELECT test_version, count(*) AS size, count(*) FILTER (is_converted) AS hits FROM visitors GROUP BY ALL),
ratings AS (SELECT test_version, count(*) AS reviews, avg(star_rating) AS stars FROM reviews GROUP BY ALL),
arms AS (SELECT {ARM_COUNTS} FROM visitors),
test AS ({two_by_two_test("arms")})
SELECT test_version, coalesce(size, 0) AS total_visitors, coalesce(hits, 0) AS total_conversions,
       hits / size AS conversion_rate, coalesce(reviews, 0) AS total_reviews, stars AS average_star_rating,
       (SELECT chi2 FROM test) AS chi2, (SELECT round(p, 6) FROM test) AS p_value,
       (SELECT coalesce(p < 0.05, false) FROM test) AS is_significant
FROM rates FULL JOIN ratings USING (test_version) WHERE test_version IS NOT NULL"""


def launch_recommendation(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Recommend a design, with supporting metrics, from raw events and feedback exports staged as text files."""
    output = tables_dir or storage.generate_folder_path(spark, "launch")
    events_path = get_table_path(data_dir, "web_events")
    tag_catalog_path = get_table_path(data_dir, "tag_catalog")
    lines = read_table(spark, data_dir, "feedback_lines").selectExpr(
        "unix_micros(exported_at) AS export", "line_text"
    )
    with storage.temporary_folder(spark, "exports") as exports_dir:
        lines.hint("rebalance", "export").write.mode("append").partitionBy(
            "export"
        ).text(exports_dir)
        return recommend_design(
            spark,
            events_path,
            exports_dir,
            tag_catalog_path,
            f"{output}/launch",
            experiment,
        )


LAUNCH_RECOMMENDATION_SQL = f"""WITH
feedback_lines AS (
    SELECT line_id, unnest(regexp_split_to_array(line_text, '[\\r\\n]')) AS line_text FROM main.feedback_lines),
{VISITORS}, {REVIEWS},
arms AS (SELECT {ARM_COUNTS} FROM visitors),
mentions AS (
    SELECT test_version, tag_name, count(*) AS n FROM (SELECT test_version, unnest(tags) AS tag_name FROM reviews)
    WHERE tag_name IS NOT NULL GROUP BY ALL),
evidence AS (
    SELECT test_version, coalesce(size, 0) AS total_visitors, conversion_rate, coalesce(reviews, 0) AS total_reviews,
           stars AS average_star_rating, (SELECT p FROM ({two_by_two_test("arms")})) AS p_value,
           coalesce(positive, 0)::BIGINT AS positive_mentions, coalesce(negative, 0)::BIGINT AS negative_mentions,
           top_tag, positive_mentions / nullif(positive_mentions + negative_mentions, 0) AS praise
    FROM (VALUES ('Version A'), ('Version B')) arm(test_version)
    LEFT JOIN (SELECT test_version, count(*) AS size, avg(is_converted::INT) AS conversion_rate
               FROM visitors GROUP BY ALL) USING (test_version)
    LEFT JOIN (SELECT test_version, count(*) AS reviews, avg(star_rating) AS stars FROM reviews GROUP BY ALL)
        USING (test_version)
    LEFT JOIN (SELECT test_version, sum(n) FILTER (polarity = 'positive') AS positive,
                      sum(n) FILTER (polarity = 'negative') AS negative,
                      first(tag_name ORDER BY n DESC, tag_name) AS top_tag
               FROM mentions LEFT JOIN tag_catalog USING (tag_name) GROUP BY ALL) USING (test_version)),
leads AS (
    SELECT own.test_version,
           CASE WHEN own.p_value < 0.05 THEN if(own.conversion_rate > other.conversion_rate, 'conversion', NULL)
                WHEN own.average_star_rating > other.average_star_rating AND own.praise > other.praise
                THEN 'feedback' END AS basis
    FROM evidence own JOIN evidence other ON own.test_version != other.test_version)
SELECT * EXCLUDE (praise) REPLACE (round(p_value, 6) AS p_value),
       (SELECT test_version FROM leads WHERE basis IS NOT NULL) AS recommended_version,
       (SELECT coalesce(max(basis), 'inconclusive') FROM leads) AS basis
FROM evidence"""


def direct_etl_job(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Run the daily ETL job for every day in the export and return the results and feedback tables."""
    output = tables_dir or storage.generate_folder_path(spark, "direct_etl")
    return direct_etl.run_daily(
        spark,
        _build_file_stores(data_dir, f"{output}/daily_job"),
        experiment=experiment,
    )


DIRECT_ETL_JOB_SQL = f"""WITH {EVENTS}
SELECT DISTINCT 'results' AS target, event_date, user_pseudo_id, test_version,
       EXISTS (FROM clicks c WHERE c.user_pseudo_id = v.user_pseudo_id AND c.event_date = v.event_date) AS is_converted
FROM versioned v WHERE event_name = 'page_view'
UNION ALL BY NAME {_FEEDBACK_TARGET}"""


def hosted_store_sync(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    stores: direct_etl.Stores | None = None,
) -> DataFrame:
    """Overwrite the experiment's results and feedback tables through connectors, and return both.

    Pass ``stores`` to connect to hosted systems. By default, sources are read from ``data_dir`` and
    feedback is written to a CSV table that simulates a warehouse without array support.
    """
    output = storage.generate_folder_path(spark, "store_sync")
    stores = stores or replace(
        _build_file_stores(data_dir, output),
        feedback=_build_csv_endpoint(f"{output}/feedback"),
    )
    return direct_etl.sync_stores(spark, stores, experiment)


HOSTED_STORE_SYNC_SQL = f"""WITH {VISITORS}
SELECT 'results' AS target, * FROM results UNION ALL BY NAME {_FEEDBACK_TARGET}"""


def feedback_warehouse_export(
    spark: SparkSession, data_dir: str, sink: Endpoint | None = None
) -> DataFrame:
    """Write feedback to a warehouse without array support and read it back with tags parsed from JSON.

    Pass ``sink`` to write to a hosted warehouse. The default sink is CSV, which also lacks array support.
    """
    sink = sink or _build_csv_endpoint(
        storage.generate_folder_path(spark, "feedback_export")
    )
    return direct_etl.export_feedback(read_table(spark, data_dir, "comment_docs"), sink)


FEEDBACK_WAREHOUSE_EXPORT_SQL = """
SELECT doc_id, user_pseudo_id, test_version, comment_text, star_rating, time_to_convert_seconds,
       to_json(tags)::VARCHAR AS tags_json, tags
FROM comment_docs"""


def _build_csv_endpoint(path: str) -> Endpoint:
    return Endpoint("csv", {"path": path, **lossless_options()}, arrays_as_json=True)


def _build_file_stores(data_dir: str, output: str) -> direct_etl.Stores:
    return direct_etl.Stores(
        events=Endpoint.files(get_table_path(data_dir, "web_events")),
        documents=Endpoint.files(get_table_path(data_dir, "comment_docs")),
        results=Endpoint.files(f"{output}/results"),
        feedback=Endpoint.files(f"{output}/feedback"),
    )


def results_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    batches: int = 3,
    tables_dir: str | None = None,
) -> DataFrame:
    """Build the results table incrementally by merging batches of events in ingestion order."""
    events = read_table(spark, data_dir, "web_events")
    output = tables_dir or storage.generate_folder_path(spark, "merge")
    results = IncrementalResults(spark, f"{output}/merged_results", experiment)
    for batch_end in compute_period_ends(events, "landed_at", batches):
        results.merge(events, batch_end)
    return results.read()


RESULTS_INCREMENTAL_MERGE_SQL = f"""WITH {EVENTS}
SELECT user_pseudo_id, test_version, click_at IS NOT NULL AS is_converted, {to_naive_utc("view_at")} AS inserted_at,
       CASE WHEN is_converted THEN {to_naive_utc("greatest(view_at, click_at)")} END AS converted_at
FROM (SELECT user_pseudo_id, test_version, min(landed_at) AS view_at FROM views GROUP BY ALL)
LEFT JOIN (SELECT user_pseudo_id, min(landed_at) AS click_at FROM clicks GROUP BY ALL) USING (user_pseudo_id)"""


def feedback_upsert(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Upsert the JSON exports into the feedback collection, keeping the latest record for each document."""
    output = tables_dir or storage.generate_folder_path(spark, "upsert")
    collection = FeedbackCollection(spark, f"{output}/feedback_collection")
    collection.seed(read_table(spark, data_dir, "comment_docs"))
    collection.upsert(read_table(spark, data_dir, "feedback_lines"))
    return collection.read()


FEEDBACK_UPSERT_SQL = f"""WITH {REVIEWS}
SELECT doc_id, user_pseudo_id, test_version, comment_text, star_rating, tags, time_to_convert_seconds, written_epoch,
       CASE WHEN doc_id NOT IN (SELECT doc_id FROM comment_docs) THEN 'inserted'
            WHEN line_id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM (FROM comment_docs UNION ALL BY NAME FROM reviews WHERE doc_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY nullif(written_epoch, 'NaN'::DOUBLE) DESC NULLS LAST, line_id DESC NULLS LAST) = 1"""
