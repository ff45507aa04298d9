"""Grouped map optimized for a large number of small groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from liftline.llm.arrays import find_run_offsets

_GROUPS_PER_BATCH = 256


def map_groups(
    df: DataFrame,
    key_col: str,
    func: Callable[[pa.Table], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``key_col`` and apply ``func`` to each group. The caller must bound group size.

    ``applyInArrow`` opens a stream to Python per group, and that overhead dominates for groups of
    two or three rows. This function batches many groups together on both input and output.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in pairwise(
                find_run_offsets(batch[key_col].to_numpy()).tolist()
            )
        )
        groups = (
            pa.Table.from_batches(group_slices)
            for _, group_slices in groupby(
                slices, lambda part: part[key_col][0].as_py()
            )
        )
        for results in batched(map(func, groups), _GROUPS_PER_BATCH):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            )

    return (
        df.repartition(key_col)
        .sortWithinPartitions(key_col)
        .mapInArrow(process_partition, schema)
    )
