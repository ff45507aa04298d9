"""The experiment's warehouse: a database loaded from staged CSV files and JSON exports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit, xxhash64

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.operators import documents, staged_records, visitors
from liftline.operators.skew import prefilter_by_keys
from liftline.sources import stage
from liftline.sources.catalog import Database

BASE = "base_data"
BASE_QUARANTINE = "base_data_quarantine"
RESULTS = "results"
FEEDBACK = "feedback"
FEEDBACK_QUARANTINE = "feedback_quarantine"
FEEDBACK_FILES = "feedback_files"
FEEDBACK_PARSED = "feedback_parsed"

_LINE_COLUMNS = "file_name STRING, line_id BIGINT, line_digest BIGINT, line_text STRING"
_LINE_KEY = ["file_name", "line_id", "line_digest"]


def build_warehouse(
    database: Database,
    csv_stage: str,
    json_stage: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Create or replace all tables and the review view, and return the row counts from ``build_inventory``."""
    load_base_table(database, csv_stage)
    load_documents(database, json_stage, replace=True)
    database.replace_table(
        RESULTS, visitors.visitor_results(database.read(BASE), experiment)
    )
    create_review_view(database)
    return build_inventory(database)


def load_base_table(database: Database, csv_stage: str) -> DataFrame:
    """Overwrite the base table with the records from the first delivery of each staged CSV file.

    Redeliveries are skipped. Lines without exactly three well-formed fields are quarantined.
    """
    with stage.numbered_lines(
        csv_stage,
        stage.filter_first_deliveries(stage.list_files(database.spark, csv_stage)),
    ) as lines:
        database.replace_table(BASE, staged_records.select_accepted_records(lines))
        database.replace_table(
            BASE_QUARANTINE, staged_records.select_rejected_lines(lines)
        )
    return database.read(BASE)


def load_documents(
    database: Database, json_stage: str, *, replace: bool = False
) -> DataFrame:
    """Load staged JSON lines incrementally (full refresh with ``replace``) and return a load report for all lines.

    JSON objects are stored whole in a variant column; other lines are quarantined with their status.
    Previously loaded files are not opened. Lines are keyed by file name, line number and content
    hash, so overwriting an export under the same name appends only the lines that changed.
    """
    files = stage.list_files(database.spark, json_stage)
    replace = replace or not database.has_table(FEEDBACK)
    if not replace:
        database.create_table(FEEDBACK, f"{_LINE_COLUMNS}, data VARIANT")
        database.create_table(FEEDBACK_QUARANTINE, f"{_LINE_COLUMNS}, status STRING")
        database.create_table(FEEDBACK_FILES, stage.FILE_COLUMNS)
        files = stage.filter_new_files(files, database.read(FEEDBACK_FILES))
    files = storage.checkpoint(files)
    with stage.numbered_lines(json_stage, files) as lines:
        keyed_lines = lines.select(
            "file_name", "line_no", xxhash64("line_text"), "line_text"
        ).toDF(*_LINE_KEY, "line_text")
        with storage.cached(
            documents.clear_redundant_line_text(documents.parse_lines(keyed_lines))
        ) as parsed:
            tables = {
                FEEDBACK: documents.filter_loaded_lines(parsed),
                FEEDBACK_QUARANTINE: documents.filter_rejected_lines(parsed),
            }
            for table, df in tables.items():
                if replace:
                    database.replace_table(table, df)
                else:
                    existing_keys = prefilter_by_keys(
                        database.read(table).select(_LINE_KEY),
                        files.select("file_name"),
                    )
                    database.append(
                        table, df.join(existing_keys, _LINE_KEY, "left_anti")
                    )
    (database.replace_table if replace else database.append)(FEEDBACK_FILES, files)
    return documents.build_load_report(
        database.read(FEEDBACK), database.read(FEEDBACK_QUARANTINE)
    )


def create_review_view(database: Database, strict: bool = False) -> DataFrame:
    """Create or replace the typed view of the documents. With ``strict``, the view fails on invalid values."""
    database.replace_view(
        FEEDBACK_PARSED, FEEDBACK, ["line_id", *documents.review_columns(strict)]
    )
    return database.read(FEEDBACK_PARSED)


def build_inventory(database: Database) -> DataFrame:
    """Return row counts for the data tables and the review view, per version where available."""
    row_count = count("*").alias("row_count")
    converted_rows = count_if("is_converted").alias("converted_rows")
    counts = {
        RESULTS: database.read(RESULTS)
        .groupBy(VERSION_COL)
        .agg(row_count, converted_rows),
        BASE: database.read(BASE).groupBy(VERSION_COL).agg(row_count),
        FEEDBACK: database.read(FEEDBACK).agg(row_count),
        FEEDBACK_PARSED: database.read(FEEDBACK_PARSED)
        .groupBy(VERSION_COL)
        .agg(row_count),
    }
    labelled_counts = (
        df.select(lit(name).alias("object_name"), "*") for name, df in counts.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_counts
    )
