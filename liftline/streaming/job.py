"""Base class for streaming jobs, covering startup, shutdown and checkpoint recovery."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from liftline.experiment import DEFAULT_EXPERIMENT, Experiment
from liftline.sources.schemas import WEB_EVENTS


class LiveJob(ABC):
    """A job that incrementally processes files from a landing directory into tables under ``folder``.

    Spark's checkpoint records which files belong to each batch ID, and the tables commit each ID
    only once. A job can therefore be stopped at any point and resume without data loss or duplicates.
    """

    input_schema: StructType = WEB_EVENTS
    arrival_column = "landed_at"
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        experiment: Experiment = DEFAULT_EXPERIMENT,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.experiment = experiment

    def read(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the landing directory as a stream, oldest file first, with no effective file age limit."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxFileAge", "36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(landing_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, where Spark can prune source columns."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one prepared micro-batch into the tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, or process all available files and stop if it is omitted."""
        writer = self.prepare(
            self.read(landing_dir, files_per_batch)
        ).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()
