"""Parquet tables for incremental jobs, with one directory per batch ID.

A batch is committed once Spark writes its ``_SUCCESS`` marker. Readers therefore see the last committed
state if a job is interrupted, a partially written batch is overwritten on retry, and a committed batch
is never rewritten.

State is partitioned by day or by key hash, with one ``part`` subdirectory per partition in each batch.
A new batch reads only the partitions it affects, so its cost does not grow with the table's history.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from liftline import storage
from liftline.functions.numbers import MICROS_PER_DAY, floor_div
from liftline.operators import skew

IS_REMOVED = "is_removed"
PART = "part"

_log = logging.getLogger(__name__)


def day_partition(micros: Column) -> Column:
    """Return the daily partition value for a timestamp in epoch microseconds."""
    return floor_div(micros, MICROS_PER_DAY)


class AppendTable:
    """An append-only table. ``schema_ddl`` is its DDL schema; ``part`` is an optional integer partition expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        part: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = schema_ddl
        self._part = part

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = storage.glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker).group(1)) for marker in markers
        )

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return storage.exists(self.spark, f"{self.folder(batch)}/_SUCCESS")

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def folder(self, batch: int, part: int | None = None) -> str:
        """Return the path of a batch or one of its partitions."""
        return f"{self.path}/batch={batch}" + (
            "" if part is None else f"/{PART}={part}"
        )

    def batches_by_part(
        self, parts: Iterable[int] | None = None, before: int | None = None
    ) -> dict[int, list[int]]:
        """Map each partition in ``parts`` (default: all) to the committed batches that contain rows for it."""
        committed = {
            batch for batch in self.batches() if before is None or batch < before
        }
        part_glob = "*" if parts is None else "{" + ",".join(map(str, parts)) + "}"
        by_part = defaultdict(list)
        for path in (
            storage.glob(self.spark, f"{self.path}/batch=*/{PART}={part_glob}")
            if committed
            else ()
        ):
            batch, part = (
                int(segment.partition("=")[2]) for segment in path.split("/")[-2:]
            )
            if batch in committed:
                by_part[part].append(batch)
        return by_part

    def write(self, df: DataFrame, batch: int) -> None:
        """Write ``df`` as the given batch, unless that batch is already committed."""
        if self.has_batch(batch):
            _log.info("%s is already complete", self.folder(batch))
            return
        _log.info("writing %s", self.folder(batch))
        writer = df.write
        if self._part is not None:
            writer = (
                df.withColumn(PART, self._part)
                .hint("rebalance", PART)
                .write.partitionBy(PART)
            )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "partitionOverwriteMode": "static",
        }
        writer.mode("overwrite").options(**options).parquet(self.folder(batch))

    def write_unseen(self, df: DataFrame, batch: int) -> None:
        """Append to a partitioned table the distinct rows not found in earlier batches. Cache ``df`` first.

        Unlike an anti join, aggregating the union of both sides deduplicates rows before the shuffle.
        """
        existing_df = self.read_folders([])
        if any(committed < batch for committed in self.batches()):
            existing_df = lookup_rows(
                lambda parts: self.read(batch, parts), df.withColumn(PART, self._part)
            )
        flagged_df = existing_df.withColumn("is_stored", lit(True))
        combined_df = flagged_df.unionByName(df.withColumn("is_stored", lit(False)))
        deduped_df = combined_df.groupBy(*existing_df.columns).agg(
            F.max("is_stored").alias("is_stored")
        )
        self.write(deduped_df.filter("NOT is_stored").drop("is_stored"), batch)

    def read(
        self, before: int | None = None, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read committed rows, optionally limited to batch IDs below ``before`` and to the given partitions."""
        if parts is None:
            return self.read_batches(
                [batch for batch in self.batches() if before is None or batch < before]
            )
        by_part = self.batches_by_part(parts, before)
        return self.read_folders(
            [
                self.folder(batch, part)
                for part, batches in by_part.items()
                for batch in batches
            ]
        )

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given committed batches."""
        return self.read_folders([self.folder(batch) for batch in batches])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories using the table's schema."""
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{self.columns}>>)) LIMIT 0"
            )
        return self.spark.read.schema(self.columns).parquet(
            *paths, recursiveFileLookup=True
        )


class KeyedTable:
    """A merge-on-read table in which each batch upserts or deletes rows by key.

    A batch stores only changed rows, and reads return the latest row per key. The partition expression
    ``part`` must depend only on the key. It defaults to a hash bucket of the first key column, with the
    bucket count fixed to the cluster's default parallelism when the table is first written.

    A partition is compacted into a snapshot after ``compact_every`` changes. Files superseded by its
    previous snapshot then expire, giving readers one compaction interval to finish. A job deletes only
    the directories it wrote; ``superseded`` lists those left over from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        keys: Sequence[str],
        part: Column | None = None,
        compact_every: int = 16,
    ) -> None:
        self.spark, self.path = spark, path
        self._keys = list(keys)
        self._given_part = part
        self._compact_every = compact_every
        storage_ddl = f"{schema_ddl}, {IS_REMOVED} BOOLEAN, changed_in BIGINT"
        self._changes = AppendTable(spark, f"{path}/changes", storage_ddl, col(PART))
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", storage_ddl, col(PART)
        )
        self._own_folders = storage.OwnedFolderTracker(spark)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._changes.batches()

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return self._changes.has_batch(batch)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return self._changes.next_batch()

    def write(self, changes_df: DataFrame, batch: int) -> None:
        """Upsert one row per changed key; a row with ``is_removed`` set to true deletes its key."""
        if self.has_batch(batch):
            return
        if any(committed > batch for committed in self.batches()):
            raise ValueError(
                f"batch {batch} comes after a later batch; numbers must increase"
            )
        if IS_REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(IS_REMOVED, lit(False))
        self._store(self._changes, changes_df, batch)
        if len(self.batches()) >= self._compact_every:
            self._compact(batch)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        parts: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, optionally limited to ``parts``.

        ``matching`` holds lookup values for some or all key columns, plus ``part`` unless it can be
        derived from them. Only those partitions are scanned, and nearly all non-matching rows are
        filtered out before the merge.
        """

        def read_active_rows(selected_parts: Iterable[int] | None) -> DataFrame:
            return self._changes.read_folders(
                [
                    path
                    for paths in self._live(selected_parts, before).values()
                    for path in paths
                ]
            )

        n_batches = sum(before is None or batch < before for batch in self.batches())
        if matching is not None and n_batches:
            df = lookup_rows(
                read_active_rows,
                (
                    matching
                    if PART in matching.columns
                    else matching.withColumn(PART, self._part)
                ),
            )
        else:
            df = read_active_rows(parts)
        if n_batches > 1:
            latest_window = Window.partitionBy(*self._keys).orderBy(desc("changed_in"))
            df = (
                df.withColumn("age", row_number().over(latest_window))
                .filter("age = 1")
                .drop("age")
            )
        return df.filter(~col(IS_REMOVED)).drop(IS_REMOVED, "changed_in")

    def changes(self, batch: int) -> DataFrame:
        """Return the change records of a batch, including the ``is_removed`` flag."""
        return self._changes.read_batches([batch]).drop("changed_in")

    def parts(self, before: int | None = None) -> list[int]:
        """Return the partitions that have stored rows, in ascending order."""
        return sorted(self._live(None, before))

    def superseded(self, parts: Iterable[int] | None = None) -> list[str]:
        """Return the directories superseded by each partition's second-latest snapshot, which are no longer read."""
        change_batches = self._changes.batches_by_part(parts)
        expired_paths = []
        for part, snapshots in self._snapshots.batches_by_part(parts).items():
            *older, _ = sorted(snapshots)
            expired_paths += [
                self._snapshots.folder(batch, part) for batch in older[:-1]
            ]
            expired_paths += [
                self._changes.folder(batch, part)
                for batch in change_batches[part]
                if older and batch <= older[-1]
            ]
        return expired_paths

    @cached_property
    def _part(self) -> Column:
        if self._given_part is not None:
            return self._given_part
        marker_prefix = f"{self.path}/_buckets="
        if not storage.glob(self.spark, f"{marker_prefix}*"):
            storage.touch(
                self.spark,
                f"{marker_prefix}{self.spark.sparkContext.defaultParallelism}",
            )
        n_buckets = int(
            storage.glob(self.spark, f"{marker_prefix}*")[0].rpartition("=")[2]
        )
        return pmod(xxhash64(self._keys[0]), lit(n_buckets))

    def _live(
        self, parts: Iterable[int] | None, before: int | None
    ) -> dict[int, list[str]]:
        """Map each partition to the paths of its latest snapshot, if any, and of its subsequent changes."""
        snapshots = {
            part: max(batches)
            for part, batches in self._snapshots.batches_by_part(parts, before).items()
        }
        active_paths = defaultdict(
            list,
            {
                part: [self._snapshots.folder(batch, part)]
                for part, batch in snapshots.items()
            },
        )
        for part, batches in self._changes.batches_by_part(parts, before).items():
            uncompacted = [
                batch
                for batch in batches
                if part not in snapshots or batch > snapshots[part]
            ]
            active_paths[part] += [
                self._changes.folder(batch, part) for batch in uncompacted
            ]
        return active_paths

    def _store(self, table: AppendTable, df: DataFrame, batch: int) -> None:
        table.write(
            df.withColumns({"changed_in": lit(batch).cast("long"), PART: self._part}),
            batch,
        )
        self._own_folders.add(table.folder(batch))

    def _compact(self, batch: int) -> None:
        written_paths = storage.glob(
            self.spark, f"{self._changes.folder(batch)}/{PART}=*"
        )
        active_paths = self._live(
            [int(path.rpartition("=")[2]) for path in written_paths], before=None
        )
        change_counts = {
            part: sum(path.startswith(self._changes.path) for path in paths)
            for part, paths in active_paths.items()
        }
        if parts_to_compact := [
            part
            for part, count in change_counts.items()
            if count >= self._compact_every
        ]:
            self._store(
                self._snapshots,
                self.read(parts=parts_to_compact).withColumn(IS_REMOVED, lit(False)),
                batch,
            )
            self._own_folders.remove(self.superseded(parts_to_compact))


def lookup_rows(
    read_parts: Callable[[list[int]], DataFrame], keys_df: DataFrame
) -> DataFrame:
    """Return stored rows matching ``keys_df``, with rare false positives. ``keys_df`` must include ``part``.

    Partitions are scanned in chunks whose lookup keys fit in a broadcast, so stored rows are not shuffled
    even for a very large batch, unless the keys of a single partition exceed the broadcast limit.
    """
    chunks: list[list[int]] = [[]]
    remaining_capacity = skew.BROADCAST_HASHES
    for part, n_keys in sorted(keys_df.groupBy(PART).count().collect()):
        if n_keys > remaining_capacity and chunks[-1]:
            chunks.append([])
            remaining_capacity = skew.BROADCAST_HASHES
        chunks[-1].append(part)
        remaining_capacity -= n_keys

    def scan_chunk(parts: list[int]) -> DataFrame:
        return skew.prefilter_by_keys(
            read_parts(parts), keys_df.filter(col(PART).isin(parts)).drop(PART)
        )

    *earlier_chunks, last_chunk = chunks
    return reduce(
        DataFrame.union,
        [storage.checkpoint(scan_chunk(parts)) for parts in earlier_chunks],
        scan_chunk(last_chunk),
    )
