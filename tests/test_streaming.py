"""Streaming jobs must produce the same tables regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import gzip
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from liftline.functions.numbers import MICROS_PER_MINUTE
from liftline.queries import live
from liftline.sources.csv_exports import export_csv
from liftline.sources.schemas import BASE_EVENTS
from liftline.sources.stage import put_deliveries
from liftline.streaming.base_ingest import BaseIngest
from liftline.streaming.click_attribution import ClickAttribution
from liftline.streaming.feedback_trend import FeedbackTrend
from liftline.streaming.hourly_activity import HourlyActivity
from liftline.streaming.replay import split_by_arrival, replay
from liftline.streaming.significance_monitor import SignificanceMonitor
from liftline.streaming.staged_load import StagedLoad, load_export_once
from liftline.streaming.visitor_state import VisitorResults
from liftline.streaming.visits import Visits
from tests.builders import (
    CLICK,
    T0,
    VIEW,
    A,
    B,
    make_arrow_table,
    make_delivery,
    make_event,
    make_feedback_export,
    make_dataframe,
    days_after_start,
    make_dirty_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

JOBS = {
    BaseIngest: live.STREAM_BASE_INGEST_SQL,
    HourlyActivity: live.STREAM_HOURLY_ACTIVITY_SQL,
    VisitorResults: live.STREAM_VISITOR_RESULTS_SQL,
    ClickAttribution: live.STREAM_CLICK_ATTRIBUTION_SQL,
    Visits: live.STREAM_GAP_SESSIONS_SQL,
    SignificanceMonitor: live.STREAM_SIGNIFICANCE_MONITOR_SQL,
    FeedbackTrend: live.STREAM_FEEDBACK_TREND_SQL,
}


class LandingFolder:
    """A landing folder that assigns increasing modification times to files as they are added."""

    def __init__(self, folder: Path, table: str = "web_events") -> None:
        self.folder = folder
        self.table = table
        self.files = 0
        folder.mkdir()

    def add(self, rows) -> str:
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), path)
        os.utime(path, (0, days_after_start(30 * self.files).timestamp()))
        return str(self.folder)


def remove_checkpoint_commit(job, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        Path(job.folder, "checkpoint/commits", file_name).unlink(missing_ok=True)


@pytest.mark.parametrize("kind", JOBS)
def test_result_is_unaffected_by_out_of_order_input_and_crash(spark, tmp_path, kind):
    table = "feedback_lines" if kind is FeedbackTrend else "web_events"
    rows = make_dirty_tables(3)[table]
    random.Random(0).shuffle(rows)
    job = kind(spark, str(tmp_path / "job"))
    landing = LandingFolder(tmp_path / "landing", table)
    landing.add(rows[0::3])
    job.catch_up(landing.add(rows[1::3]), files_per_batch=1)
    remove_checkpoint_commit(job, 1)
    success_markers = sorted(
        (tmp_path / "job").glob("**/batch=1/_SUCCESS"),
        key=lambda path: path.stat().st_mtime_ns,
    )
    if len(success_markers) > 1:
        success_markers[-1].unlink()
    job.catch_up(landing.add(rows[2::3]))
    assert_matches_sql(
        job.result(), JOBS[kind], write_tables(tmp_path / "data", **{table: rows})
    )


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    job = HourlyActivity(spark, str(tmp_path / "job"))
    landing = LandingFolder(tmp_path / "landing")
    query = job.start(str(landing.folder), interval="1 second")
    try:
        for expected_count, event_name in enumerate((VIEW, CLICK), 1):
            make_dataframe(
                spark, "web_events", [make_event("u1", event_name, A)]
            ).write.mode("append").parquet(str(landing.folder))
            query.processAllAvailable()
            assert_rows(job.result().select("event_rows"), [(expected_count,)])
    finally:
        query.stop()


def test_skewed_arrivals_do_not_reduce_split_count(spark):
    rows = [
        make_event("u", VIEW, landed_at=days_after_start(day))
        for day in [1, *[2] * 50, 3]
    ]
    assert [
        split_df.count()
        for split_df in split_by_arrival(
            make_dataframe(spark, "web_events", rows), "landed_at", 3
        )
    ] == [1, 50, 1]


def test_late_click_publishes_all_rows_for_affected_user_only(spark, tmp_path):
    job = VisitorResults(spark, str(tmp_path / "job"))
    landing = LandingFolder(tmp_path / "landing")
    job.catch_up(
        landing.add(
            [
                make_event("u1", VIEW, A, 5),
                make_event("u1", VIEW, B, 6),
                make_event("u2", VIEW, A, 7),
            ]
        )
    )
    job.catch_up(
        landing.add([make_event("u1", CLICK, B, 1), make_event("u3", CLICK, A, 2)])
    )
    assert_rows(
        job.published(1).select("user_pseudo_id", "test_version", "is_converted"),
        [("u1", A, True), ("u1", B, True)],
    )


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = Visits(spark, str(tmp_path / "job"))
    landing = LandingFolder(tmp_path / "landing")
    job.catch_up(
        landing.add(
            [
                make_event("u", VIEW),
                make_event("u", CLICK, time=60 * MICROS_PER_MINUTE),
                make_event("u", VIEW, time=90 * MICROS_PER_MINUTE + 1),
            ]
        )
    )
    assert job.result().count() == 3
    job.catch_up(landing.add([make_event("u", "scroll", time=30 * MICROS_PER_MINUTE)]))
    last_event_ts = T0 + 90 * MICROS_PER_MINUTE + 1
    assert_rows(
        job.result(),
        [
            ("u", T0, T0 + 60 * MICROS_PER_MINUTE, 3, 1, 1),
            ("u", last_event_ts, last_event_ts, 1, 1, 0),
        ],
    )


def test_late_view_updates_click_attribution(spark, tmp_path):
    job = ClickAttribution(spark, str(tmp_path / "job"))
    landing = LandingFolder(tmp_path / "landing")
    job.catch_up(
        landing.add(
            [
                make_event("u", CLICK, time=30 * MICROS_PER_MINUTE),
                make_event("u", CLICK, time=30 * MICROS_PER_MINUTE + 1),
            ]
        )
    )
    job.catch_up(
        landing.add(
            [
                make_event("u", VIEW, B),
                make_event("u", VIEW, A),
                make_event("u", VIEW, None, 9),
            ]
        )
    )
    assert_rows(
        job.result(),
        [
            ("u", T0 + 30 * MICROS_PER_MINUTE, T0, A, 1800.0),
            ("u", T0 + 30 * MICROS_PER_MINUTE + 1, None, None, None),
        ],
    )


def test_invalid_feedback_lines_are_quarantined(spark, tmp_path):
    job = FeedbackTrend(spark, str(tmp_path / "job"))
    landing = LandingFolder(tmp_path / "landing", "feedback_lines")
    job.catch_up(
        landing.add(
            make_feedback_export(
                ["cut {", {"star_rating": 2}, "[]", {"star_rating": 2}]
            )
        )
    )
    assert_rows(
        job.quarantine.read(), [(1, "malformed", "cut {"), (3, "not_object", "[]")]
    )
    assert_rows(job.result(), [(None, None, 1, 1, 1, 2.0)])


def test_staged_files_load_exactly_once(spark, tmp_path):
    job = StagedLoad(spark, str(tmp_path / "job"))
    stage_dir = tmp_path / "stage"
    lines = [f"u1,{VIEW},{A}", "bad", f"u2,{VIEW},{B}", "", f"u3,{VIEW},{B}"]
    put_deliveries(
        make_dataframe(spark, "staged_lines", make_delivery("a.gz", 1, lines)),
        str(stage_dir),
        lines_per_part=3,
    )
    job.catch_up(str(stage_dir), files_per_batch=1)
    (tmp_path / "job/history/batch=1/_SUCCESS").unlink()
    for file_name in ("a.gz", "b.gz"):
        (stage_dir / file_name).write_bytes(
            gzip.compress(f"header\nu9,{VIEW},{A}\n".encode())
        )
    job.catch_up(str(stage_dir))
    load_history = collect_rows(job.result())
    expected = [
        ("a.gz", "loaded", 5, 3, 2, 3),
        ("a.gz", "skipped", 1, 0, 0, None),
        ("b.gz", "loaded", 1, 1, 0, None),
    ]
    assert_rows(job.result().drop("staged_at"), expected)
    job.catch_up(str(stage_dir))
    assert_rows(job.result(), load_history)
    assert_rows(
        job.base.read().select("file_name", "line_no"),
        [("a.gz", 2), ("a.gz", 4), ("a.gz", 6), ("b.gz", 2)],
    )
    assert_rows(job.quarantine.read(), [("a.gz", 3, "bad"), ("a.gz", 5, "")])


def test_file_redelivered_to_same_path_is_recorded_as_skipped(spark, tmp_path):
    job = StagedLoad(spark, str(tmp_path / "job"))
    path = tmp_path / "stage/a.csv"
    path.parent.mkdir()
    for day, user_id in enumerate(("u1", "u2")):
        path.write_text(f"header\n{user_id},{VIEW},{A}\n")
        os.utime(path, (0, days_after_start(day).timestamp()))
        job.start(str(path.parent)).awaitTermination()
    assert_rows(
        job.result().drop("staged_at"),
        [("a.csv", "loaded", 1, 1, 0, None), ("a.csv", "skipped", 1, 0, 0, None)],
    )
    assert_rows(job.base.read().select("user_pseudo_id"), [("u1",)])


def test_replay_writes_rows_to_landing_folder_unchanged(spark, tmp_path):
    landed_rows = []

    class RecordingJob(HourlyActivity):
        def catch_up(self, landing, files_per_batch=None):
            landed_rows[:] = collect_rows(spark.read.parquet(landing))

    history_df = make_dataframe(
        spark,
        "web_events",
        [
            make_event(
                "u", VIEW, A, params={"page_location": "/a"}, geo={"country": "Peru"}
            )
        ],
    )
    replay(RecordingJob(spark, str(tmp_path)), history_df)
    assert_rows(history_df, landed_rows)


def test_export_load_is_idempotent_and_incremental(spark, tmp_path):
    rows = [("u1", VIEW, ""), (None, VIEW, 'two\n"lines"')]
    export_csv(
        spark.createDataFrame(rows, BASE_EVENTS), str(tmp_path / "export"), "gzip"
    )
    for _ in range(2):
        assert_rows(
            load_export_once(spark, str(tmp_path / "export"), str(tmp_path / "job")),
            rows,
        )
    (tmp_path / "export/late.csv").write_text(
        f"user_pseudo_id,event_name,test_version\nu2,{VIEW},{A}\n"
    )
    assert_rows(
        load_export_once(spark, str(tmp_path / "export"), str(tmp_path / "job")),
        [*rows, ("u2", VIEW, A)],
    )
