"""End-to-end tests for every CLI command."""

from __future__ import annotations

import json

import pytest

from liftline import cli
from liftline.functions.numbers import MICROS_PER_DAY
from liftline.plans.incremental_results import IncrementalResults
from liftline.sources.tables import get_table_path
from tests.builders import (
    CLICK,
    VIEW,
    A,
    B,
    make_event,
    make_feedback_export,
    make_dataframe,
    write_tables,
)
from tests.comparison import assert_rows

EVENTS = [
    make_event("u1", VIEW, A),
    make_event("u1", CLICK, A, MICROS_PER_DAY),
    make_event("u2", VIEW, B, MICROS_PER_DAY),
    make_event("u2", CLICK, B, MICROS_PER_DAY),
]
LINES = make_feedback_export(
    [{"test_version": A, "star_rating": 4}, "cut {", {"test_version": "C"}]
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "data", web_events=EVENTS, feedback_lines=LINES)


def test_lists_runs_and_saves_queries(spark, run, data_dir, tmp_path):
    assert "conversion_rates: " in run("list")
    assert "conversion_rate" in run(
        "query", "conversion_rates", "--data", data_dir, "--output", tmp_path / "rates"
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "rates")), [(A, 1, 1, 1.0), (B, 1, 1, 1.0)]
    )


def test_query_respects_experiment_options(run, data_dir):
    assert "u1" in run("query", "converters", "--data", data_dir)
    assert "u1" not in run(
        "query", "converters", "--data", data_dir, "--conversion-event", "subscribe"
    )


def test_query_writes_tables_to_requested_directory(run, data_dir, tmp_path):
    run("query", "visitor_results", "--data", data_dir, "--tables", tmp_path / "kept")
    assert {path.name for path in (tmp_path / "kept").iterdir()} == {
        "visitor_results",
        "visitor_results_csv",
    }
    with pytest.raises(SystemExit, match="does not take --tables"):
        run("query", "event_counts", "--data", data_dir, "--tables", tmp_path / "kept")


def test_analyse_prints_summary(run, data_dir, tmp_path):
    events_path = get_table_path(data_dir, "web_events")
    feedback_path = get_table_path(data_dir, "feedback_lines")
    assert "is_significant" in run(
        "analyse",
        "--events",
        events_path,
        "--feedback",
        feedback_path,
        "--output",
        tmp_path / "out",
    )


def test_recommend_runs_on_raw_export(run, data_dir, tmp_path):
    (tmp_path / "reviews.json").write_text("{}\n")
    table_args = (
        "--events",
        get_table_path(data_dir, "web_events"),
        "--tag-catalog",
        get_table_path(data_dir, "tag_catalog"),
    )
    stdout = run(
        "recommend",
        *table_args,
        "--feedback",
        tmp_path / "reviews.json",
        "--output",
        tmp_path / "out",
    )
    assert "inconclusive" in stdout


def test_merge_respects_experiment_options(spark, run, data_dir, tmp_path):
    run(
        "land",
        "--events",
        get_table_path(data_dir, "web_events"),
        "--output",
        tmp_path / "days",
    )
    run(
        "merge",
        "--events",
        tmp_path / "days",
        "--output",
        tmp_path / "merged",
        "--conversion-event",
        "none",
    )
    merged_df = IncrementalResults(spark, str(tmp_path / "merged")).read()
    assert_rows(merged_df.select("is_converted"), [(False,), (False,)])


def test_land_rejects_overwriting_partition_with_only_late_rows(
    spark, run, data_dir, tmp_path
):
    def land_and_count(source_dir: str, *options: str) -> int:
        run(
            "land",
            "--events",
            get_table_path(source_dir, "web_events"),
            "--output",
            tmp_path / "days",
            *options,
        )
        return spark.read.parquet(str(tmp_path / "days")).count()

    late_data_dir = write_tables(
        tmp_path / "late",
        web_events=[
            make_event("u3", VIEW, A, MICROS_PER_DAY),
            make_event("u3", VIEW, A, 2 * MICROS_PER_DAY),
        ],
    )
    assert land_and_count(data_dir) == 4
    with pytest.raises(SystemExit, match="stored for 20250311;"):
        land_and_count(late_data_dir)
    assert land_and_count(late_data_dir, "--days", "20250312") == 5
    assert land_and_count(late_data_dir, "--allow-fewer-rows") == 3


def test_store_options_expand_environment_variables(
    run, data_dir, tmp_path, monkeypatch
):
    run(
        "land",
        "--events",
        get_table_path(data_dir, "web_events"),
        "--output",
        tmp_path / "days",
    )
    paths = {
        "events": str(tmp_path / "days"),
        "documents": get_table_path(data_dir, "comment_docs"),
    }
    paths |= {"results": "${SINK_ROOT}/results", "feedback": "${SINK_ROOT}/feedback"}
    endpoints = {
        role: {"format": "parquet", "options": {"path": path}}
        for role, path in paths.items()
    }
    config_path = tmp_path / "stores.json"
    config_path.write_text(json.dumps(endpoints))
    with pytest.raises(SystemExit, match="SINK_ROOT"):
        run("sync", "--stores", config_path)
    monkeypatch.setenv("SINK_ROOT", str(tmp_path / "whole"))
    assert "u2" in run("sync", "--stores", config_path, "--preview")
    monkeypatch.setenv("SINK_ROOT", str(tmp_path / "by day"))
    stdout = run("daily", "--stores", config_path, "--days", "20250310", "--preview")
    assert "u1" in stdout and "u2" not in stdout


def test_warehouse_builds_from_staged_files(run, tmp_path):
    (tmp_path / "base.csv").write_text(f"header\nu1,{VIEW},{A}\n")
    (tmp_path / "reviews.json").write_text("{}\n")
    stage_args = (
        "--csv-stage",
        tmp_path / "base.csv",
        "--json-stage",
        tmp_path / "reviews.json",
    )
    assert "feedback_parsed" in run(
        "warehouse", *stage_args, "--database", "shop", "--location", tmp_path / "shop"
    )


def test_live_job_processes_available_data_and_stops(spark, run, tmp_path):
    make_dataframe(spark, "web_events", EVENTS).write.parquet(str(tmp_path / "landing"))
    assert "u2" in run(
        "live",
        "visitors",
        "--landing",
        tmp_path / "landing",
        "--output",
        tmp_path / "job",
    )
