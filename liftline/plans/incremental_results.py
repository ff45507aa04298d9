"""Incremental batch updates to the visitor results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.operators.visitors import filter_views_and_clicks
from liftline.streaming.visitor_state import VisitorStateTable, conversion_time


class IncrementalResults:
    """Visitor results stored at ``path``, with a ``landed_at`` watermark that tracks merge progress.

    Every published column is a minimum, so merges are idempotent. The watermark advances only after a
    merge completes, and the delivery at the watermark is reprocessed to pick up late-arriving events.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        experiment: Experiment = DEFAULT_EXPERIMENT,
    ) -> None:
        self._ledger = VisitorStateTable(spark, path, experiment)
        self._spark = spark
        self._marks = f"{path}/merged_until"
        self._experiment = experiment

    def merged_until(self) -> int | None:
        """Return the watermark in epoch microseconds, or None before the first merge."""
        marker_paths = storage.glob(self._spark, f"{self._marks}/*")
        return max(
            (int(path.rpartition("/")[2]) for path in marker_paths), default=None
        )

    def merge(self, events: DataFrame, until: int | None = None) -> None:
        """Merge events that landed from the watermark through ``until`` (epoch microseconds, latest by default)."""
        landed_at = col("landed_at")
        watermark = self.merged_until()
        if watermark is not None:
            events = events.filter(landed_at >= timestamp_micros(lit(watermark)))
        if until is None:
            until = events.agg(unix_micros(F.max(landed_at))).first()[0]
        if until is None or (watermark is not None and until < watermark):
            return
        batch_events = filter_views_and_clicks(
            events.filter(landed_at <= timestamp_micros(lit(until))), self._experiment
        )
        self._ledger.merge(
            batch_events, unix_micros(landed_at), self._ledger.table.next_batch()
        )
        storage.touch(self._spark, f"{self._marks}/{until}")

    def read(self) -> DataFrame:
        """Return one row per visitor, with the landing times at which it was inserted and marked converted."""
        return self._ledger.visitors().select(
            USER_COL,
            VERSION_COL,
            "is_converted",
            timestamp_micros("first_view").alias("inserted_at"),
            timestamp_micros(conversion_time("first_view", "first_click")).alias(
                "converted_at"
            ),
        )
