"""Continuous, exactly-once loading of CSV files into the base table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from liftline import storage
from liftline.operators import staged_records
from liftline.operators.skew import broadcast_if_small
from liftline.operators.staged_records import DELIVERY_KEY
from liftline.sources import csv_exports, stage
from liftline.sources.batch_tables import AppendTable
from liftline.sources.schemas import BASE_EVENTS
from liftline.streaming.job import LiveJob

_COUNT_COLUMNS = ("data_lines", "rows_loaded", "rows_rejected")


class StagedLoad(LiveJob):
    """Loads the first delivery of each file name in a stage, skips redeliveries, and records load history.

    Spark's file source tracks files by path only, so it would miss a redelivery to the same path.
    Instead, each batch compares a listing of the stage with the manifests of earlier batches.
    """

    @cached_property
    def taken(self) -> AppendTable:
        """The file manifest for each batch, committed before reading so that a retry uses the same files."""
        return AppendTable(self.spark, f"{self.folder}/files", stage.FILE_COLUMNS)

    @cached_property
    def base(self) -> AppendTable:
        """The accepted records of all loaded files."""
        return AppendTable(
            self.spark, f"{self.folder}/base", staged_records.RECORD_COLUMNS
        )

    @cached_property
    def quarantine(self) -> AppendTable:
        """The rejected lines of all loaded files."""
        return AppendTable(
            self.spark, f"{self.folder}/quarantine", staged_records.REJECT_COLUMNS
        )

    @cached_property
    def history(self) -> AppendTable:
        """The load history, with one row per delivery and batch. A multipart delivery may span several batches."""
        count_fields = ", ".join(
            f"{name} BIGINT" for name in (*_COUNT_COLUMNS, "first_error_line")
        )
        schema = f"file_name STRING, staged_at TIMESTAMP, status STRING, {count_fields}"
        return AppendTable(self.spark, f"{self.folder}/history", schema)

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Poll for new files on each trigger of a rate stream, or only once if ``interval`` is omitted."""
        writer = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
            .writeStream
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer = writer.option(
            "checkpointLocation", storage.generate_folder_path(self.spark, "ticks")
        )
        return writer.foreachBatch(
            lambda *_: self.catch_up(landing_dir, files_per_batch)
        ).start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        staged_files_df = stage.list_files(self.spark, landing_dir)
        while self.taken.has_batch(batch_id := self.history.next_batch()) or self._take(
            staged_files_df, files_per_batch, batch_id
        ):
            with stage.numbered_lines(
                landing_dir, self.taken.read_batches([batch_id])
            ) as lines_df:
                self.apply(lines_df, batch_id)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = storage.checkpoint(self._history_entries(batch_df, batch_id))
        load_keys_df = broadcast_if_small(
            history_df.filter("status = 'loaded'").select(DELIVERY_KEY)
        )
        loadable_df = batch_df.join(load_keys_df, DELIVERY_KEY, "left_semi")
        self.base.write(staged_records.select_accepted_records(loadable_df), batch_id)
        self.quarantine.write(
            staged_records.select_rejected_lines(loadable_df), batch_id
        )
        self.history.write(history_df, batch_id)

    def result(self) -> DataFrame:
        """Return the load history, aggregated to one row per delivery."""
        return (
            self.history.read()
            .groupBy(*DELIVERY_KEY, "status")
            .agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                F.min("first_error_line").alias("first_error_line"),
            )
        )

    def _take(
        self, staged_files_df: DataFrame, max_files: int | None, batch_id: int
    ) -> bool:
        """Write the oldest new files to the batch's manifest and return whether there were any."""
        new_files_df = stage.filter_new_files(staged_files_df, self.taken.read())
        if new_files_df.isEmpty():
            return False
        self.taken.write(
            (
                new_files_df.orderBy("staged_at", "path").limit(max_files)
                if max_files
                else new_files_df
            ),
            batch_id,
        )
        return True

    def _history_entries(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        error_line = when(staged_records.is_rejected(), col("line_no"))
        deliveries_df = (
            staged_records.with_fields(lines_df)
            .groupBy(*DELIVERY_KEY)
            .agg(
                count_if(staged_records.is_data_line()).alias("data_lines"),
                count(error_line).alias("errors"),
                F.min(error_line).alias("first_error"),
            )
        )
        loaded_df = self.history.read(before=batch_id).filter("status = 'loaded'")
        first_loads_df = loaded_df.groupBy("file_name").agg(
            F.min("staged_at").alias("loaded_delivery")
        )
        first_staged_at = F.min("staged_at").over(Window.partitionBy("file_name"))
        should_load = col("staged_at") == coalesce("loaded_delivery", first_staged_at)
        return deliveries_df.join(first_loads_df, "file_name", "left").select(
            *DELIVERY_KEY,
            when(should_load, "loaded").otherwise("skipped").alias("status"),
            "data_lines",
            when(should_load, col("data_lines") - col("errors"))
            .otherwise(0)
            .alias("rows_loaded"),
            when(should_load, col("errors")).otherwise(0).alias("rows_rejected"),
            when(should_load, col("first_error")).alias("first_error_line"),
        )


def load_export_once(
    spark: SparkSession, export_path: str, output_dir: str
) -> DataFrame:
    """Append base-table export files that have not been loaded yet, and return the table.

    Intended for files written by ``csv_exports.export_csv``, which need no quarantine. Spark's file
    source and file sink together provide exactly-once semantics.
    """
    writer = csv_exports.stream_export(
        spark, export_path, BASE_EVENTS
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{output_dir}/base", "parquet", checkpointLocation=f"{output_dir}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(BASE_EVENTS).parquet(f"{output_dir}/base")
