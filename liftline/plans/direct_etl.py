"""Direct ETL jobs from the event and feedback stores to result tables, without intermediate files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.operators import visitors
from liftline.sources import schemas
from liftline.sources.connectors import Endpoint

PREVIEW_ROWS = 5
_EVENTS_SCHEMA = schemas.select_fields(
    schemas.WEB_EVENTS, "event_date", *schemas.VERSIONED_EVENTS.names
)
_FEEDBACK_SCHEMA = schemas.select_fields(
    schemas.COMMENT_DOCS,
    USER_COL,
    VERSION_COL,
    "comment_text",
    "star_rating",
    "tags",
    "time_to_convert_seconds",
)
_SCALAR_FIELDS = [name for name in _FEEDBACK_SCHEMA.names if name != "tags"]


@dataclass(frozen=True)
class Stores:
    """A job's source endpoints (events, documents) and sink endpoints (results, feedback)."""

    events: Endpoint
    documents: Endpoint
    results: Endpoint
    feedback: Endpoint


def run_daily(
    spark: SparkSession,
    stores: Stores,
    days: Sequence[str] | None = None,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    preview: bool = False,
) -> DataFrame:
    """Overwrite the feedback table and the visitor results for ``days`` (YYYYMMDD, all days by default).

    Each day is analysed independently. Returns the union of both stored tables, labelled by ``target``.
    """
    events = stores.events.read(spark, _EVENTS_SCHEMA)
    if days is not None:
        events = events.filter(col("event_date").isin(list(days)))
    results = visitors.visitor_results(
        visitors.filter_versioned_events(events, experiment),
        experiment,
        within=["event_date"],
    )
    return _write_outputs(
        spark, stores, stores.results.overwrite_days(results, days), preview
    )


def sync_stores(
    spark: SparkSession,
    stores: Stores,
    experiment: Experiment = DEFAULT_EXPERIMENT,
    preview: bool = False,
) -> DataFrame:
    """Overwrite the feedback table and the visitor results for the whole experiment.

    Returns the union of both stored tables, labelled by ``target``.
    """
    base_events = visitors.base_events(
        stores.events.read(spark, schemas.VERSIONED_EVENTS), experiment
    )
    return _write_outputs(
        spark,
        stores,
        stores.results.overwrite(visitors.visitor_results(base_events, experiment)),
        preview,
    )


def export_feedback(docs: DataFrame, sink: Endpoint) -> DataFrame:
    """Export the documents to a sink without array support, overwriting it, and return the stored table.

    ``tags`` is serialised to the JSON string column ``tags_json`` and deserialised on read.
    """
    sink = replace(sink, arrays_as_json=True)
    export_df = docs.select("doc_id", *_SCALAR_FIELDS, "tags")
    sink.overwrite(export_df)
    return sink.read_stored(docs.sparkSession, export_df.schema)


def _write_outputs(
    spark: SparkSession, stores: Stores, results: DataFrame, preview: bool
) -> DataFrame:
    outputs = {
        "results": results,
        "feedback": stores.feedback.overwrite(
            stores.documents.read(spark, _FEEDBACK_SCHEMA)
        ),
    }
    if preview:
        for table in outputs.values():
            table.show(PREVIEW_ROWS)
    results_df, feedback_df = (
        table.select(lit(name).alias("target"), "*") for name, table in outputs.items()
    )
    return results_df.unionByName(feedback_df, allowMissingColumns=True)
