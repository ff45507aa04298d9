"""Ingestion queries for staged CSV files, JSON exports and dashboard downloads.

The data directory stores file contents as tables, so each query first materializes them as files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.operators import visitors
from liftline.operators.reconciliation import reconcile
from liftline.plans import warehouse
from liftline.queries.events import BASE_EVENTS_SQL
from liftline.queries.sql_parts import REVIEWS, STAGED, WHITE_SPACE, to_naive_utc
from liftline.sources import csv_exports, downloads, stage
from liftline.sources.catalog import Database
from liftline.sources.tables import read_table
from liftline.streaming.replay import split_by_arrival
from liftline.streaming.staged_load import StagedLoad, load_export_once


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    tables_dir: str | None = None,
) -> DataFrame:
    """Build the warehouse from staged CSV and JSON files, and count each object's rows per version."""
    with storage.temporary_folder(
        spark, "csv_stage"
    ) as csv_dir, storage.temporary_folder(spark, "json_stage") as json_dir:
        stage.put_deliveries(read_table(spark, data_dir, "staged_lines"), csv_dir)
        stage.put_exports(read_table(spark, data_dir, "feedback_lines"), json_dir)
        with _database(spark, tables_dir) as database:
            return warehouse.build_warehouse(database, csv_dir, json_dir, experiment)


WAREHOUSE_BUILD_SQL = f"""WITH {STAGED}, {REVIEWS},
results AS (
    SELECT DISTINCT user_pseudo_id, test_version,
           user_pseudo_id IN (SELECT user_pseudo_id FROM records WHERE event_name = 'purchase_click') AS is_converted
    FROM records WHERE event_name = 'page_view')
SELECT 'results' AS object_name, test_version, count(*) AS row_count, count(*) FILTER (is_converted) AS converted_rows
FROM results GROUP BY test_version
UNION ALL SELECT 'base_data', test_version, count(*), NULL FROM records GROUP BY test_version
UNION ALL SELECT 'feedback', NULL, count(*), NULL FROM documents
UNION ALL SELECT 'feedback_parsed', test_version, count(*), NULL FROM reviews GROUP BY test_version"""


def staged_csv_load(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Bulk load the staged gzip CSV files into the base table, quarantining malformed lines."""
    with storage.temporary_folder(spark, "csv_stage") as stage_dir, _database(
        spark, tables_dir
    ) as database:
        stage.put_deliveries(read_table(spark, data_dir, "staged_lines"), stage_dir)
        return warehouse.load_base_table(database, stage_dir)


STAGED_CSV_LOAD_SQL = f"WITH {STAGED} SELECT * FROM records"


def staged_load_resume(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Incrementally load staged files in arrival order over several runs, and return the load history."""
    job = StagedLoad(spark, storage.generate_folder_path(spark, "staged_load"))
    with storage.temporary_folder(spark, "csv_stage") as stage_dir:
        for batch_df in split_by_arrival(
            read_table(spark, data_dir, "staged_lines"), "staged_at", runs
        ):
            stage.put_deliveries(batch_df, stage_dir)
            job.catch_up(stage_dir)
    return job.result()


STAGED_LOAD_RESUME_SQL = f"""WITH {STAGED}
SELECT file_name, {to_naive_utc("staged_at")} AS staged_at, if(is_first, 'loaded', 'skipped') AS status,
       count(*) FILTER (line_no != 1) AS data_lines,
       count(*) FILTER (line_no != 1 AND is_first AND is_valid) AS rows_loaded,
       count(*) FILTER (line_no != 1 AND is_first AND NOT is_valid) AS rows_rejected,
       min(line_no) FILTER (line_no != 1 AND is_first AND NOT is_valid) AS first_error_line
FROM staged GROUP BY ALL"""


def load_once(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Export the base table as gzip CSV and load each exported file exactly once."""
    with storage.temporary_folder(spark, "base_export") as export_dir:
        events = read_table(spark, data_dir, "web_events")
        csv_exports.export_csv(
            visitors.base_events(events, experiment), export_dir, "gzip"
        )
        return load_export_once(
            spark, export_dir, storage.generate_folder_path(spark, "base_load")
        )


LOAD_ONCE_SQL = BASE_EVENTS_SQL


def base_load_reconciliation(
    spark: SparkSession, data_dir: str, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Export and reload the base table, then count missing, extra or changed rows per version."""
    source_df = visitors.base_events(
        read_table(spark, data_dir, "web_events"), experiment
    )
    return reconcile(
        source_df, load_once(spark, data_dir, experiment), by=[VERSION_COL]
    )


BASE_LOAD_RECONCILIATION_SQL = f"""
SELECT test_version, count(*) AS source_rows, count(*) AS copied_rows, 0::BIGINT AS missing_rows,
       0::BIGINT AS extra_rows, true AS is_whole
FROM ({BASE_EVENTS_SQL}) GROUP BY test_version"""


def feedback_json_load(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Load the JSON exports as raw documents and return the load status of each line."""
    with _database(spark, tables_dir) as database:
        return _load_exports(spark, data_dir, database)


FEEDBACK_JSON_LOAD_SQL = f"""WITH {REVIEWS}
SELECT line_id,
       CASE WHEN trim(l.line_text, {WHITE_SPACE}) = '' THEN 'blank' WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) = 'OBJECT' THEN 'loaded' ELSE 'not_object' END AS status,
       doc_id, CASE WHEN status = 'loaded' THEN list_unique(json_keys(doc))::INT END AS field_count
FROM json_lines l LEFT JOIN reviews USING (line_id)"""


def feedback_parsed(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    tables_dir: str | None = None,
) -> DataFrame:
    """Load the JSON exports and return the typed view of the stored documents."""
    with _database(spark, tables_dir) as database:
        _load_exports(spark, data_dir, database)
        return warehouse.create_review_view(database, strict)


FEEDBACK_PARSED_SQL = f"""WITH {REVIEWS}
SELECT line_id, user_pseudo_id, test_version, comment_text, star_rating, time_to_convert_seconds, tags FROM reviews"""


def report_csv_import(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Import the dashboard's CSV downloads as typed rows."""
    output_dir = tables_dir or storage.generate_folder_path(spark, "report_import")
    with storage.temporary_folder(spark, "downloads") as input_dir:
        downloads.put_downloads(read_table(spark, data_dir, "report_files"), input_dir)
        return downloads.import_downloads(
            spark,
            input_dir,
            f"{output_dir}/report_reviews",
            f"{output_dir}/report_quarantine",
        )


def _load_exports(spark: SparkSession, data_dir: str, database: Database) -> DataFrame:
    with storage.temporary_folder(spark, "json_stage") as stage_dir:
        stage.put_exports(read_table(spark, data_dir, "feedback_lines"), stage_dir)
        return warehouse.load_documents(database, stage_dir)


@contextmanager
def _database(spark: SparkSession, tables_dir: str | None) -> Iterator[Database]:
    """Yield the warehouse database, named by a hash of its path. Drop it on exit if ``tables_dir`` is not set."""
    output_dir = tables_dir or storage.generate_folder_path(spark, "load")
    database = Database(
        spark,
        f"experiment_{hashlib.sha256(output_dir.encode()).hexdigest()[:16]}",
        f"{output_dir}/warehouse",
    )
    try:
        yield database
    finally:
        if not tables_dir:
            # The tables are external, so their files are kept and the returned DataFrames remain readable.
            spark.sql(f"DROP DATABASE {database.name} CASCADE")
