"""Per-visitor exposure and conversion state, updated incrementally with each batch."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from liftline import storage
from liftline.experiment import TIMESTAMP_COL, USER_COL, VERSION_COL, Experiment
from liftline.operators.visitors import filter_views_and_clicks
from liftline.sources.batch_tables import KeyedTable
from liftline.streaming.job import LiveJob


class VisitorStateTable:
    """Stores view statistics per user and version, along with the user's first click across all versions.

    A click that arrives before any view is stored in a row with a null ``first_view``. Each row also
    records the values of ``first_view`` and ``first_click`` prior to the batch that wrote it, so
    consumers can process changes without scanning the table.
    """

    _COLUMNS = """user_pseudo_id STRING, test_version STRING, first_view BIGINT, last_view BIGINT, page_views BIGINT,
        first_click BIGINT, former_first_view BIGINT, former_first_click BIGINT"""

    def __init__(self, spark: SparkSession, path: str, experiment: Experiment) -> None:
        self.table = KeyedTable(spark, path, self._COLUMNS, [USER_COL, VERSION_COL])
        self._experiment = experiment

    def merge(self, events_df: DataFrame, time_col: Column, batch_id: int) -> None:
        """Merge versioned views and clicks of known users, timestamped by ``time_col``. Only changed rows are upserted."""
        view_time = when(self._experiment.is_view, time_col)
        click_time = when(self._experiment.is_click, time_col)
        updates_df = events_df.groupBy(USER_COL, VERSION_COL).agg(
            F.min(view_time).alias("first_view"),
            F.max(view_time).alias("last_view"),
            count(view_time).alias("page_views"),
            F.min(click_time).alias("first_click"),
            lit(False).alias("is_stored"),
        )
        with storage.cached(updates_df):
            stored_df = self.table.read(
                before=batch_id, matching=updates_df.select(USER_COL)
            )
            combined_df = (
                stored_df.withColumn("is_stored", lit(True))
                .select(updates_df.columns)
                .unionByName(updates_df)
            )
            self.table.write(_get_changed_rows(combined_df), batch_id)

    def visitors(self, changed_in: int | None = None) -> DataFrame:
        """Return rows that have a view, with an ``is_converted`` flag, optionally limited to one batch's changes."""
        state_df = (
            self.table.read() if changed_in is None else self.table.changes(changed_in)
        )
        is_converted = col("first_click").isNotNull().alias("is_converted")
        return state_df.filter(col("first_view").isNotNull()).select(
            USER_COL,
            VERSION_COL,
            "first_view",
            "last_view",
            "page_views",
            "first_click",
            is_converted,
        )


def conversion_time(first_view_col: str, first_click_col: str) -> Column:
    """Return the conversion time: the later of the first view and first click, or null if either is missing."""
    return when(
        col(first_view_col).isNotNull() & col(first_click_col).isNotNull(),
        greatest(first_view_col, first_click_col),
    )


def _get_changed_rows(combined_df: DataFrame) -> DataFrame:
    is_stored = col("is_stored")
    # A user has at most two rows per version here, so one shuffle by user serves both the aggregation and the window.
    merged_df = (
        combined_df.repartition(USER_COL)
        .groupBy(USER_COL, VERSION_COL)
        .agg(
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
            F.sum("page_views").alias("page_views"),
            F.min("first_click").alias("first_click"),
            F.min(when(is_stored, col("first_view"))).alias("former_first_view"),
            F.min(when(is_stored, col("first_click"))).alias("former_first_click"),
            F.max(~is_stored & (col("page_views") > 0)).alias("has_new_views"),
        )
        .withColumn(
            "first_click", F.min("first_click").over(Window.partitionBy(USER_COL))
        )
    )
    return merged_df.filter(
        "has_new_views OR first_click IS DISTINCT FROM former_first_click"
    ).drop("has_new_views")


class VisitorResults(LiveJob):
    """Incrementally updates visitor results, handling out-of-order views and clicks."""

    @cached_property
    def ledger(self) -> VisitorStateTable:
        """The visitor state table, based on event time."""
        return VisitorStateTable(self.spark, f"{self.folder}/visitors", self.experiment)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_views_and_clicks(stream_df, self.experiment).select(
            USER_COL, VERSION_COL, "event_name", TIMESTAMP_COL
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch_df, col(TIMESTAMP_COL), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.visitors()

    def published(self, batch_id: int) -> DataFrame:
        """Return the visitors inserted or updated by a batch, as of that batch."""
        return self.ledger.visitors(changed_in=batch_id)
