"""End-to-end job that computes conversion rates, ratings and significance from raw events and feedback exports."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, struct, xxhash64

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, VERSION_COL, Experiment
from liftline.operators import documents, feedback, significance, visitors
from liftline.sources import csv_exports, schemas, stage
from liftline.sources.tables import get_published_path, replace_table

_log = logging.getLogger(__name__)


def analyse_experiment(
    spark: SparkSession,
    events_path: str,
    feedback_path: str,
    output_dir: str,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Build all of the experiment's tables under ``output_dir`` and return its summary.

    The events are a Parquet table. The feedback is a JSON Lines file, a folder of such files, or a
    Parquet table of ``line_text``. The stages overwrite ``export`` (gzip CSV) and the tables ``base``,
    ``results``, ``feedback``, ``quarantine`` and ``summary``. Each output is marked with a fingerprint of
    its inputs, so a restart skips completed stages, and new feedback does not rerun event-only stages.
    """
    events = schemas.require_schema(
        spark.read.parquet(events_path), schemas.VERSIONED_EVENTS
    )
    events_fingerprint = _compute_fingerprint(spark, events_path, experiment)
    feedback_fingerprint = _compute_fingerprint(spark, feedback_path)

    def is_up_to_date(folder: str | None, fingerprint: str) -> bool:
        return folder is not None and storage.exists(
            spark, f"{folder}/_built_from_{fingerprint}"
        )

    def materialise_table(name: str, df: DataFrame, fingerprint: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        if not is_up_to_date(get_published_path(spark, path), fingerprint):
            _log.info("building %s", path)
            replace_table(df, path)
            storage.touch(
                spark, f"{get_published_path(spark, path)}/_built_from_{fingerprint}"
            )
        return spark.read.schema(df.schema).parquet(get_published_path(spark, path))

    export_path = f"{output_dir}/export"
    if not is_up_to_date(export_path, events_fingerprint):
        csv_exports.export_csv(
            visitors.base_events(events, experiment), export_path, compression="gzip"
        )
        storage.touch(spark, f"{export_path}/_built_from_{events_fingerprint}")
    base_events = materialise_table(
        "base",
        csv_exports.read_export(spark, export_path, schemas.BASE_EVENTS),
        events_fingerprint,
    )
    results = materialise_table(
        "results", visitors.visitor_results(base_events, experiment), events_fingerprint
    )
    with storage.cached(
        documents.clear_redundant_line_text(
            documents.parse_lines(_read_feedback_lines(spark, feedback_path))
        )
    ) as parsed:
        feedback_docs = materialise_table(
            "feedback", documents.filter_loaded_lines(parsed), feedback_fingerprint
        )
        materialise_table(
            "quarantine", documents.filter_rejected_lines(parsed), feedback_fingerprint
        )
    reviews = feedback_docs.selectExpr(*documents.review_columns())
    return materialise_table(
        "summary",
        build_summary(results, reviews, experiment),
        events_fingerprint + feedback_fingerprint,
    )


def build_summary(
    results: DataFrame, reviews: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return one row per version with visitors or reviews, with the significance test result on every row.

    Visitors and review authors have different ids, so version is the only join key.
    """
    rates = visitors.conversion_rates(results).filter(col("total_visitors") > 0)
    ratings = feedback.summarise_ratings(reviews).select(
        VERSION_COL, "total_reviews", "average_star_rating"
    )
    test_result = significance.with_verdict(
        significance.run_conversion_test(results, experiment), experiment
    )
    return (
        rates.join(ratings, VERSION_COL, "full")
        .filter(col(VERSION_COL).isNotNull())
        .fillna(0, ["total_visitors", "total_conversions", "total_reviews"])
        .withColumn(
            "test",
            test_result.select(struct("chi2", "p_value", "is_significant")).scalar(),
        )
        .select("*", "test.*")
        .drop("test")
    )


def _read_feedback_lines(spark: SparkSession, path: str) -> DataFrame:
    if _list_files(spark, path).filter(col("path").endswith(".parquet")).isEmpty():
        return stage.read_plain_lines(spark, path)
    return schemas.require_schema(
        spark.read.parquet(path),
        schemas.select_fields(schemas.FEEDBACK_LINES, "line_text"),
    )


def _compute_fingerprint(
    spark: SparkSession, path: str, experiment: Experiment | None = None
) -> str:
    """Hash the experiment settings and the input files' paths, sizes and modification times. No file is opened."""
    file_stats = (
        _list_files(spark, path)
        .agg(count("*"), bit_xor(xxhash64("path", "length", "modificationTime")))
        .first()
    )
    return hashlib.sha256(repr((tuple(file_stats), experiment)).encode()).hexdigest()[
        :16
    ]


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)
