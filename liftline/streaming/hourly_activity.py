"""Hourly traffic per version, used to detect tracking failures early."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, try_divide, unix_micros

from liftline.experiment import TIMESTAMP_COL, VERSION_COL
from liftline.functions.numbers import MICROS_PER_DAY, MICROS_PER_HOUR, floor_div
from liftline.operators.journeys import activity_counts
from liftline.sources.batch_tables import KeyedTable
from liftline.streaming.job import LiveJob


class HourlyActivity(LiveJob):
    """Counts rows, views and clicks per UTC hour and version. Late rows update their event-time hour.

    The aggregates are small enough for Spark's state store, and only updated hours are emitted.
    """

    output_mode = "update"

    @cached_property
    def table(self) -> KeyedTable:
        """The counts per hour and version."""
        count_fields = "event_rows BIGINT, page_views BIGINT, purchase_clicks BIGINT"
        schema = f"hour_start TIMESTAMP, test_version STRING, {count_fields}"
        return KeyedTable(
            self.spark,
            f"{self.folder}/hours",
            schema,
            ["hour_start", VERSION_COL],
            _get_week_index(),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        hour_start = timestamp_micros(
            floor_div(col(TIMESTAMP_COL), MICROS_PER_HOUR) * MICROS_PER_HOUR
        )
        hourly_groups = stream_df.groupBy(
            hour_start.alias("hour_start"), self.experiment.version.alias(VERSION_COL)
        )
        return hourly_groups.agg(*activity_counts(self.experiment))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Spark only commits state when the batch is evaluated, so run it even if it was already written.
            batch_df.write.format("noop").mode("append").save()
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "click_through_rate", try_divide("purchase_clicks", "page_views")
        )


def _get_week_index() -> Column:
    return floor_div(unix_micros("hour_start"), 7 * MICROS_PER_DAY)
