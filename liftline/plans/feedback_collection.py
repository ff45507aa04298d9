"""The feedback collection, which stores the latest record for each document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lit, max_by, struct, when

from liftline import storage
from liftline.operators import documents
from liftline.sources.batch_tables import KeyedTable
from liftline.sources.schemas import COMMENT_DOCS

_CONTENT_COLUMNS = [name for name in COMMENT_DOCS.names if name != "doc_id"]
_QUARANTINE_COLUMNS = "line_id BIGINT, reason STRING, line_text STRING"


class FeedbackCollection:
    """Feedback documents stored under ``folder`` and upserted from overlapping JSON exports.

    The record with the highest ``written_epoch`` is kept. On ties, an exported line takes precedence
    over the seed row, and a later line over an earlier one. Each row stores its ``line_id``, so
    upserts are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema_ddl = f"{COMMENT_DOCS.toDDL()}, line_id BIGINT, was_seeded BOOLEAN"
        self._table = KeyedTable(spark, f"{folder}/documents", schema_ddl, ["doc_id"])
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_COLUMNS, ["line_id"]
        )

    def seed(self, docs: DataFrame) -> None:
        """Initialise the collection from the document store's typed rows. No-op if already initialised."""
        self._table.write(
            docs.withColumns(
                {"line_id": lit(None).cast("long"), "was_seeded": lit(True)}
            ),
            batch=0,
        )

    def upsert(self, lines: DataFrame) -> None:
        """Upsert exported lines, writing only new or updated documents. Lines without a document id are quarantined."""
        parsed = documents.parse_lines(lines).selectExpr(
            "line_id",
            f"{documents.DOC_ID} AS doc_id",
            f"{documents.WRITTEN_EPOCH} AS written_epoch",
            *documents.review_columns(),
            f"IF(status = '{documents.STATUS_LOADED}', 'no_document_id', status) AS reason",
            f"IF({documents.DOC_ID} IS NULL, line_text, NULL) AS line_text",
        )
        with storage.cached(parsed):
            rejected_lines = parsed.filter("doc_id IS NULL").select(
                "line_id", "reason", "line_text"
            )
            self.quarantine.write(rejected_lines, self.quarantine.next_batch())
            incoming_docs = parsed.filter("doc_id IS NOT NULL").drop(
                "reason", "line_text"
            )
            existing_docs = self._table.read(
                matching=incoming_docs.select("doc_id")
            ).withColumn("is_stored", lit(True))
            candidates = existing_docs.unionByName(
                incoming_docs.withColumn("is_stored", lit(False)),
                allowMissingColumns=True,
            )
            self._table.write(
                _select_lines_to_upsert(candidates), self._table.next_batch()
            )

    def read(self) -> DataFrame:
        """Return every document with its ``outcome`` relative to the seed: kept, updated or inserted."""
        outcome = (
            when(~col("was_seeded"), "inserted")
            .when(col("line_id").isNull(), "kept")
            .otherwise("updated")
        )
        return self._table.read().select(*COMMENT_DOCS.names, outcome.alias("outcome"))


def _select_lines_to_upsert(candidates: DataFrame) -> DataFrame:
    # Nulls sort lowest within a struct. The final tiebreaker prefers the stored row, so a replayed line is not rewritten.
    precedence = struct(
        when(~isnan("written_epoch"), col("written_epoch")), "line_id", "is_stored"
    )
    latest_docs = candidates.groupBy("doc_id").agg(
        max_by(struct(*_CONTENT_COLUMNS, "line_id", "is_stored"), precedence).alias(
            "winner"
        ),
        coalesce(F.max("was_seeded"), lit(False)).alias("was_seeded"),
    )
    return (
        latest_docs.select("doc_id", "winner.*", "was_seeded")
        .filter("NOT is_stored")
        .drop("is_stored")
    )
