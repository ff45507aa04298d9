"""Repeated distributed sums over a table of weighted cells, the only operation the iterative fits need."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from liftline import storage


class DistributedTable:
    """A numeric table, usually a histogram, that is checkpointed once and aggregated many times.

    The cells stay on the executors and only the sums are collected to the driver. Each sum triggers
    a Spark job, so callers should batch as many statistics as possible into one call.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = storage.checkpoint(
            table.select(*(col(name).cast("double") for name in table.columns))
        )

    def sum(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all batches. It must map a matrix of cells to an array of fixed shape."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = statistic(np.column_stack(batch.columns)).ravel()
                yield pa.record_batch(
                    {"position": np.arange(values.size), "value": values}
                )

        partial_sums = self.table.mapInArrow(
            compute_partial_sums, "position long, value double"
        )
        total = np.zeros_like(statistic(np.empty((0, len(self.table.columns)))))
        for position, value in partial_sums.groupBy("position").sum("value").collect():
            total.flat[position] = value
        return total
