"""Streaming ingestion of deduplicated events into the base table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftline import storage
from liftline.experiment import TIMESTAMP_COL, USER_COL, VERSION_COL
from liftline.operators.visitors import filter_versioned_events
from liftline.sources.batch_tables import AppendTable, day_partition
from liftline.streaming.job import LiveJob


class BaseIngest(LiveJob):
    """Appends versioned events, dropping duplicates no matter how late they arrive."""

    @cached_property
    def table(self) -> AppendTable:
        """The base table. The event timestamp distinguishes duplicate deliveries from repeated user actions."""
        schema = "user_pseudo_id STRING, event_timestamp BIGINT, event_name STRING, test_version STRING"
        return AppendTable(
            self.spark, f"{self.folder}/base", schema, day_partition(col(TIMESTAMP_COL))
        )

    def prepare(self, input_df: DataFrame) -> DataFrame:
        return filter_versioned_events(input_df, self.experiment).select(
            USER_COL, TIMESTAMP_COL, "event_name", VERSION_COL
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df):
            # Duplicates share an event timestamp, so only the date partitions present in this batch are scanned.
            self.table.write_unseen(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
