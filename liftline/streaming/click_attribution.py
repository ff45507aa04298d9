"""Last-touch attribution of purchase clicks to page views."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, struct, when

from liftline import storage
from liftline.experiment import TIMESTAMP_COL, USER_COL, VERSION_COL
from liftline.functions.numbers import MICROS_PER_MINUTE, MICROS_PER_SECOND, floor_div
from liftline.functions.reuse import with_pushdown_barrier
from liftline.sources.batch_tables import (
    PART,
    AppendTable,
    KeyedTable,
    day_partition,
    lookup_rows,
)
from liftline.streaming.job import LiveJob

LOOKBACK = 30 * MICROS_PER_MINUTE


class ClickAttribution(LiveJob):
    """Attributes each click to the user's latest versioned view within a 30-minute lookback window.

    A late-arriving view updates the stored attribution. Events are grouped into time buckets (``period``)
    the size of the lookback, and each click is matched against its own bucket and the previous one. This
    spreads skewed users across tasks and avoids sorting the many views with no nearby click.
    """

    @cached_property
    def views(self) -> AppendTable:
        """All versioned views, retained to attribute clicks that arrive later."""
        schema = "user_pseudo_id STRING, event_timestamp BIGINT, test_version STRING"
        return AppendTable(
            self.spark,
            f"{self.folder}/views",
            schema,
            day_partition(col(TIMESTAMP_COL)),
        )

    @cached_property
    def clicks(self) -> KeyedTable:
        """One row per click, with its currently attributed view."""
        schema = "user_pseudo_id STRING, click_time BIGINT, view_time BIGINT, view_version STRING"
        partition_expr = day_partition(col("click_time"))
        return KeyedTable(
            self.spark,
            f"{self.folder}/clicks",
            schema,
            [USER_COL, "click_time"],
            partition_expr,
        )

    def prepare(self, input_df: DataFrame) -> DataFrame:
        """Select versioned views and clicks. Clicks are identified by a null version."""
        experiment = self.experiment
        return (
            input_df.filter(experiment.is_view_or_click & col(USER_COL).isNotNull())
            .withColumn(
                VERSION_COL,
                with_pushdown_barrier(when(experiment.is_view, experiment.version)),
            )
            .filter(experiment.is_click | col(VERSION_COL).isNotNull())
            .select(USER_COL, TIMESTAMP_COL, VERSION_COL)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_view = col(VERSION_COL).isNotNull()
        with storage.cached(batch_df):
            self.views.write(batch_df.filter(is_view), batch_id)
            # A view can affect clicks on the same day and, if it occurs shortly before midnight, the next day.
            affected_days = array_distinct(
                array(
                    day_partition(col(TIMESTAMP_COL)),
                    day_partition(col(TIMESTAMP_COL) + LOOKBACK),
                )
            )
            stored_clicks = self.clicks.read(
                before=batch_id,
                matching=batch_df.select(USER_COL, explode(affected_days).alias(PART)),
            )
            clicks = storage.checkpoint(
                _get_clicks_to_attribute(batch_df.filter(~is_view), stored_clicks)
            )

        def read_views(days: list[int]) -> DataFrame:
            return self.views.read(batch_id + 1, days).withColumn(
                "period", floor_div(col(TIMESTAMP_COL), LOOKBACK)
            )

        views = lookup_rows(
            read_views,
            clicks.select(
                USER_COL, "period", day_partition(col("period") * LOOKBACK).alias(PART)
            ),
        )
        self.clicks.write(_get_changed_clicks(clicks, views), batch_id)

    def result(self) -> DataFrame:
        return self.clicks.read().withColumn(
            "seconds_to_click",
            (col("click_time") - col("view_time")) / MICROS_PER_SECOND,
        )


def _get_clicks_to_attribute(
    new_clicks: DataFrame, stored_clicks: DataFrame
) -> DataFrame:
    """Explode each click into its own and the previous time bucket. ``former`` is the stored attribution, or null if new."""
    existing_clicks = stored_clicks.select(
        USER_COL,
        col("click_time").alias(TIMESTAMP_COL),
        struct("view_time", "view_version").alias("former"),
    )
    clicks = existing_clicks.unionByName(
        new_clicks.select(USER_COL, TIMESTAMP_COL).distinct(), allowMissingColumns=True
    )
    time_bucket = floor_div(col(TIMESTAMP_COL), LOOKBACK)
    return clicks.withColumn("period", explode(array(time_bucket - 1, time_bucket)))


def _get_changed_clicks(clicks: DataFrame, views: DataFrame) -> DataFrame:
    """Attribute clicks to views and return those that are new or whose attribution changed."""
    partition_columns = [USER_COL, "period"]
    candidates = (
        views.distinct()
        # Negate the timestamp so that min() selects the latest view, breaking ties by the lowest version.
        .select(
            *partition_columns,
            TIMESTAMP_COL,
            struct((-col(TIMESTAMP_COL)).alias("negated_time"), VERSION_COL).alias(
                "view"
            ),
        )
    )
    is_within_lookback = col(TIMESTAMP_COL) + col("found.negated_time") <= LOOKBACK
    return (
        clicks.unionByName(candidates, allowMissingColumns=True)
        .withColumn(
            "found",
            F.min("view").over(
                Window.partitionBy(partition_columns).orderBy(TIMESTAMP_COL)
            ),
        )
        .filter(col("view").isNull())
        .groupBy(USER_COL, col(TIMESTAMP_COL).alias("click_time"))
        .agg(
            F.min(when(is_within_lookback, col("found"))).alias("best"),
            F.min("former").alias("former"),
        )
        .withColumns(
            {
                "view_time": -col("best.negated_time"),
                "view_version": col("best")[VERSION_COL],
            }
        )
        .filter(~col("former").eqNullSafe(struct("view_time", "view_version")))
        .drop("best", "former")
    )
