"""Sessionize events into visits by inactivity gap rather than by browser-provided session IDs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count_if,
    explode,
)

from liftline import storage
from liftline.experiment import TIMESTAMP_COL, USER_COL
from liftline.functions.numbers import MICROS_PER_MINUTE, floor_div
from liftline.operators.journeys import activity_counts
from liftline.sources.batch_tables import IS_REMOVED, KeyedTable
from liftline.streaming.job import LiveJob

MAX_GAP = 30 * MICROS_PER_MINUTE
_COUNT_COLUMNS = ("event_rows", "page_views", "purchase_clicks")


class Visits(LiveJob):
    """Maintains one row per visit. A late event may extend a visit or merge two; superseded rows are deleted.

    A user's events in the same fixed 30-minute bucket always belong to one visit, so they are pre-aggregated
    into one segment before the shuffle. Even a monitoring bot then has at most 48 segments per day.
    """

    @cached_property
    def table(self) -> KeyedTable:
        """The visits, keyed by user and start time."""
        schema = "user_pseudo_id STRING, " + ", ".join(
            f"{name} BIGINT" for name in ("started", "ended", *_COUNT_COLUMNS)
        )
        return KeyedTable(
            self.spark, f"{self.folder}/visits", schema, [USER_COL, "started"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col(USER_COL).isNotNull()).select(
            USER_COL, TIMESTAMP_COL, "event_name"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        segments_df = (
            batch_df.groupBy(
                USER_COL, floor_div(col(TIMESTAMP_COL), MAX_GAP).alias("half_hour")
            )
            .agg(
                F.min(TIMESTAMP_COL).alias("started"),
                F.max(TIMESTAMP_COL).alias("ended"),
                *activity_counts(self.experiment),
            )
            .drop("half_hour")
        )
        with storage.cached(segments_df):
            stored_df = self.table.read(
                before=batch_id, matching=segments_df.select(USER_COL)
            )
            combined_df = stored_df.withColumn("stored_as", col("started")).unionByName(
                segments_df, allowMissingColumns=True
            )
            self.table.write(_get_changed_visits(combined_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _get_changed_visits(segments_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy(USER_COL).orderBy("started", "ended", "stored_as")
    inactivity_gap = col("started") - F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    visits_df = (
        segments_df.withColumn("opens_visit", inactivity_gap > MAX_GAP)
        .withColumn("visit", count_if("opens_visit").over(user_window))
        .groupBy(USER_COL, "visit")
        .agg(
            F.min("started").alias("start"),
            F.max("ended").alias("ended"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            collect_list("stored_as").alias("stored_as"),
            F.max(col("stored_as").isNull()).alias("is_changed"),
        )
    )
    changes_df = visits_df.filter("is_changed").withColumn(
        "started", explode(array_union(array("start"), "stored_as"))
    )
    return changes_df.select(
        USER_COL,
        "started",
        "ended",
        *_COUNT_COLUMNS,
        (col("started") != col("start")).alias(IS_REMOVED),
    )
