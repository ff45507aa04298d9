"""Batch processing cost must scale with batch size, regardless of the amount of stored history."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from liftline.functions.numbers import MICROS_PER_DAY
from liftline.operators import skew
from liftline.sources.batch_tables import AppendTable, KeyedTable
from liftline.streaming.base_ingest import BaseIngest
from liftline.streaming.click_attribution import ClickAttribution
from liftline.streaming.significance_monitor import SignificanceMonitor
from tests.builders import CLICK, T0, VIEW, A, make_event, make_dataframe
from tests.comparison import assert_rows


def get_input_folders(df: DataFrame) -> set[str]:
    return {"/".join(Path(file_path).parts[-4:-1]) for file_path in df.inputFiles()}


def apply(job, rows: list[dict], batch_id: int) -> None:
    job.apply(job.prepare(make_dataframe(job.spark, "web_events", rows)), batch_id)


def corrupt_day_partitions(folder: Path, days: range) -> None:
    files = [
        path
        for day in days
        for path in folder.glob(f"**/part={T0 // MICROS_PER_DAY + day}/*.parquet")
    ]
    assert len(files) >= len(days)
    for path in files:
        path.write_bytes(b"corrupted for this test")


def test_append_table_writes_are_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id BIGINT", col("id") % 2)
    assert table.read().isEmpty()
    table.write(spark.range(2), 0)
    table.write(spark.range(50), 0)
    table.write_unseen(spark.range(4).union(spark.range(4)), 1)
    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])
    assert_rows(table.read(before=1), [(0,), (1,)])
    assert_rows(table.read(parts=[1, 7]), [(1,), (3,)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key STRING, value INT", ["key"], compact_every=2
    )
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *"abcde"], 3)
        ]
        table.write(
            spark.createDataFrame(changes, "key string, value int, is_removed boolean"),
            batch_id,
        )
        assert_rows(table.read(before=batch_id), expected.items())
        expected |= {
            key: None if is_removed else value for key, value, is_removed in changes
        }
        expected = {key: value for key, value in expected.items() if value is not None}
    assert_rows(table.read(), expected.items())
    with pytest.raises(ValueError, match="numbers must increase"):
        table.write(table.read(), -1)


def test_compacts_only_changed_partitions_and_expires_only_current_run_folders(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            "id BIGINT, value INT",
            ["id"],
            col("id") % 4,
            compact_every=4,
        )

    open_table().write(spark.range(8).withColumn("value", lit(0)), 0)
    table = open_table()
    for batch_id in range(1, 21):
        table.write(spark.range(1, 2).withColumn("value", lit(batch_id)), batch_id)
    matched_df = table.read(matching=spark.range(1, 2))
    assert get_input_folders(matched_df) == {
        "snapshots/batch=19/part=1",
        "changes/batch=20/part=1",
    }
    assert_rows(matched_df, [(1, 20)])
    assert_rows(table.read(), [(key, 20 * (key == 1)) for key in range(8)])
    assert {path.parent.name for path in tmp_path.glob("snapshots/*/part=*")} == {
        "batch=15",
        "batch=19",
    }
    assert len(list(tmp_path.glob("changes/*/part=1"))) == 6
    assert table.superseded() == [f"{tmp_path}/changes/batch=0/part=1"]


def test_lookup_is_chunked_when_batch_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ["id"], col("id") % 4)
    table.write(spark.range(100), 0)
    monkeypatch.setattr(skew, "BROADCAST_HASHES", 20)
    matched_df = table.read(matching=spark.range(40))
    assert get_input_folders(matched_df) == {
        "changes/batch=0/part=2",
        "changes/batch=0/part=3",
    }
    assert_rows(matched_df, [(key,) for key in range(40)])


def test_late_batch_reads_only_matching_day_partitions(spark, tmp_path):
    job = BaseIngest(spark, str(tmp_path))
    for day in range(20):
        apply(job, [make_event("u", VIEW, A, day * MICROS_PER_DAY)], day)
    corrupt_day_partitions(tmp_path, range(1, 19))
    apply(
        job,
        [
            make_event("u", VIEW, A),
            make_event("late", VIEW, A),
            make_event("u", VIEW, A, 19 * MICROS_PER_DAY),
        ],
        20,
    )
    assert_rows(job.table.read_batches([20]), [("late", T0, VIEW, A)])


def test_late_view_matches_click_across_midnight_without_reading_later_partitions(
    spark, tmp_path
):
    job = ClickAttribution(spark, str(tmp_path))
    apply(
        job,
        [
            make_event("u", event_name, A, day * MICROS_PER_DAY + offset)
            for day in range(9)
            for event_name, offset in ((CLICK, 0), (VIEW, 1))
        ],
        0,
    )
    corrupt_day_partitions(tmp_path, range(2, 9))
    apply(
        job,
        [
            make_event("u", VIEW, A, MICROS_PER_DAY - 1),
            make_event("u", VIEW, A, 12 * MICROS_PER_DAY),
        ],
        1,
    )
    assert_rows(
        job.clicks.changes(1),
        [("u", T0 + MICROS_PER_DAY, T0 + MICROS_PER_DAY - 1, A, False)],
    )


def test_monitor_carries_totals_forward_without_scanning_history(spark, tmp_path):
    job = SignificanceMonitor(spark, str(tmp_path))
    apply(
        job,
        [make_event(f"u{day}", VIEW, A, day * MICROS_PER_DAY) for day in range(9)],
        0,
    )
    corrupt_day_partitions(tmp_path / "history", range(1, 9))
    apply(job, [make_event("u0", CLICK, A, 15 * MICROS_PER_DAY)], 1)
    assert_rows(job.history.changes(1).select("visitors_a", "conversions_a"), [(9, 1)])
