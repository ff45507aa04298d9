"""Tests for the multi-stage batch jobs: idempotency, crash recovery and persisted outputs."""

from __future__ import annotations

import inspect
import json
import os
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import to_json, unix_micros

from liftline import Experiment, storage
from liftline.functions.numbers import MICROS_PER_DAY
from liftline.plans import direct_etl, end_to_end, recommendation, warehouse
from liftline.plans.feedback_collection import FeedbackCollection
from liftline.plans.incremental_results import IncrementalResults
from liftline.queries import jobs
from liftline.queries.catalogue import get_all_queries
from liftline.sources import daily_tables, stage
from liftline.sources.catalog import Database
from liftline.sources.connectors import Endpoint
from liftline.sources.schemas import SchemaMismatch
from liftline.sources.tables import read_published, read_table, get_table_path
from tests.builders import (
    CLICK,
    T0,
    VIEW,
    A,
    B,
    make_delivery,
    make_event,
    make_feedback_export,
    make_dataframe,
    make_dirty_events,
    make_dirty_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_rows, collect_rows

EVENTS = [
    make_event("u1", VIEW, A),
    make_event("u1", CLICK, A, MICROS_PER_DAY),
    make_event("u2", VIEW, B, MICROS_PER_DAY),
    make_event("u2", CLICK, B, MICROS_PER_DAY),
]
LINES = make_feedback_export(
    [{"test_version": A, "star_rating": 4}, "cut {", {"test_version": "C"}]
)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before_marker(stage_name: str):
    original_touch = storage.touch

    def touch_or_crash(spark, location):
        if stage_name in Path(location).parts[-3:]:
            raise SimulatedCrash
        original_touch(spark, location)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "touch", touch_or_crash)
        yield


def run_analysis(spark, data_dir, output_dir, experiment=Experiment()):
    input_paths = get_table_path(data_dir, "web_events"), get_table_path(
        data_dir, "feedback_lines"
    )
    return end_to_end.analyse_experiment(
        spark, *input_paths, str(output_dir), experiment
    )


def test_analysis_recovers_from_crash_at_every_stage(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", web_events=EVENTS * 2, feedback_lines=LINES
    )
    output_dir = tmp_path / "out"
    for stage_name in (
        "export",
        "base",
        "results",
        "feedback",
        "quarantine",
        "summary",
    ):
        with stopping_before_marker(stage_name):
            run_analysis(spark, data_dir, output_dir)
    exported_paths = sorted((output_dir / "export").iterdir())
    assert_matches_sql(
        run_analysis(spark, data_dir, output_dir),
        jobs.EXPERIMENT_END_TO_END_SQL,
        data_dir,
    )
    assert sorted((output_dir / "export").iterdir()) == exported_paths
    table_names = "base", "results", "feedback", "quarantine"
    row_counts = {
        name: read_published(spark, str(output_dir / name)).count()
        for name in table_names
    }
    assert row_counts == {"base": 8, "results": 2, "feedback": 2, "quarantine": 1}


def test_analysis_is_recomputed_when_inputs_or_settings_change(spark, tmp_path):
    def get_visitor_counts(events, experiment=Experiment()):
        data_dir = (
            write_tables(tmp_path / "data", web_events=events)
            if events
            else str(tmp_path / "data")
        )
        return run_analysis(spark, data_dir, tmp_path / "out", experiment).select(
            "test_version", "total_visitors"
        )

    assert_rows(get_visitor_counts(EVENTS), [(A, 1), (B, 1)])
    assert_rows(
        get_visitor_counts(
            [*EVENTS, make_event("u3", VIEW, B), make_event("u3", "scroll", B)]
        ),
        [(A, 1), (B, 2)],
    )
    assert_rows(get_visitor_counts(None, Experiment(view_event="scroll")), [(B, 1)])


def test_analysis_reads_daily_tables_by_wildcard(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", web_events=EVENTS, feedback_lines=LINES)
    for day in ("20250310", "20250311"):
        daily_df = make_dataframe(
            spark, "web_events", [row for row in EVENTS if row["event_date"] == day]
        )
        daily_df.write.parquet(str(tmp_path / f"events_{day}"))
    paths = (
        str(tmp_path / "events_*"),
        get_table_path(data_dir, "feedback_lines"),
        str(tmp_path / "out"),
    )
    assert_matches_sql(
        end_to_end.analyse_experiment(spark, *paths),
        jobs.EXPERIMENT_END_TO_END_SQL,
        data_dir,
    )


def test_analysis_ingests_new_raw_feedback_without_rebuilding_event_stages(
    spark, tmp_path
):
    events_path = get_table_path(
        write_tables(tmp_path / "data", web_events=EVENTS), "web_events"
    )
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    for file_name, lines in (("monday.json", LINES[:2]), ("tuesday.json", LINES[2:])):
        (exports_dir / file_name).write_text(
            "\n".join(line["line_text"] for line in lines)
        )
        summary_df = end_to_end.analyse_experiment(
            spark, events_path, str(exports_dir), str(tmp_path / "out")
        )
    full_data_dir = write_tables(
        tmp_path / "whole", web_events=EVENTS, feedback_lines=LINES
    )
    assert_matches_sql(summary_df, jobs.EXPERIMENT_END_TO_END_SQL, full_data_dir)
    assert [
        len(list(tmp_path.glob(f"out/{name}/build-*")))
        for name in ("base", "results", "feedback")
    ] == [1, 1, 2]


def test_recommendation_prefers_conversion_to_feedback_and_reloads_overwritten_export(
    spark, tmp_path
):
    tags = [
        {"tag_name": "fast", "polarity": "positive"},
        {"tag_name": "slow", "polarity": "negative"},
    ]

    def recommend(events, tags_of_b):
        data_dir = write_tables(tmp_path / "data", web_events=events, tag_catalog=tags)
        reviews = [(A, 2, ["slow", "fast"]), (B, 5, tags_of_b)]
        lines = [
            json.dumps(dict(zip(("test_version", "star_rating", "tags"), review)))
            for review in reviews
        ]
        (tmp_path / "reviews.json").write_text("\r".join([*lines, "cut {"]))
        input_paths = (
            get_table_path(data_dir, "web_events"),
            str(tmp_path / "reviews.json"),
            get_table_path(data_dir, "tag_catalog"),
        )
        return recommendation.recommend_design(
            spark, *input_paths, str(tmp_path / "out")
        )

    expected_metrics = [
        (A, 1, 1.0, 1, 2.0, None, 1, 1, "fast"),
        (B, 1, 1.0, 1, 5.0, None, 2, 0, "fast"),
    ]
    assert_rows(
        recommend(EVENTS, ["fast", "fast", None]),
        [(*row, B, "feedback") for row in expected_metrics],
    )
    assert_rows(
        recommend(EVENTS, ["typed"]).select("recommended_version", "basis"),
        [(None, "inconclusive")] * 2,
    )
    a_wins_events = [
        make_event(f"{version}{n}", name, version)
        for n in range(5)
        for version, name in ((A, VIEW), (A, CLICK), (B, VIEW))
    ]
    assert_rows(
        recommend(a_wins_events, ["fast"]).select("recommended_version", "basis"),
        [(A, "conversion")] * 2,
    )
    assert_rows(
        read_published(spark, str(tmp_path / "out/quarantine")),
        [("reviews.json", "cut {", "malformed")],
    )


def test_stateful_queries_are_idempotent_in_shared_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_dirty_tables(9))
    stateful_queries = [
        query
        for query in get_all_queries().values()
        if "tables_dir" in inspect.signature(query).parameters
    ]

    def assert_idempotent(queries):
        for query in queries:
            first_run, second_run = (
                query(spark, data_dir, tables_dir=str(tmp_path / "tables")).toArrow()
                for _ in range(2)
            )
            assert_rows(second_run, collect_rows(first_run))

    # Queries in the same module may share tables, so parallelise across modules only.
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_idempotent,
                [
                    list(queries)
                    for _, queries in groupby(stateful_queries, inspect.getmodule)
                ],
            )
        )


@pytest.fixture
def database(spark, tmp_path):
    return Database(
        spark, storage.generate_unique_name("test"), str(tmp_path / "warehouse's files")
    )


def test_warehouse_build_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, database
):
    first_delivery = make_delivery(
        "f.gz", 1, [f"u1,{VIEW},{A}", f"u1,{CLICK},", 'u2,"open', f",{VIEW},"]
    )
    stage_dirs = str(tmp_path / "csv"), str(tmp_path / "json")
    stage.put_deliveries(
        make_dataframe(
            spark,
            "staged_lines",
            first_delivery + make_delivery("f.gz", 2, [f"u9,{VIEW},{B}", "x"]),
        ),
        stage_dirs[0],
    )
    stage.put_exports(make_dataframe(spark, "feedback_lines", LINES), stage_dirs[1])
    expected = [
        ("base_data", A, 1, None),
        ("base_data", None, 2, None),
        ("results", A, 1, 1),
        ("results", None, 1, 0),
        ("feedback", None, 2, None),
        ("feedback_parsed", A, 1, None),
        ("feedback_parsed", "C", 1, None),
    ]
    for _ in range(2):
        assert_rows(warehouse.build_warehouse(database, *stage_dirs), expected)
    assert_rows(database.read(warehouse.BASE_QUARANTINE), [("f.gz", 4, 'u2,"open')])
    assert_rows(
        database.read(warehouse.FEEDBACK_QUARANTINE).drop("file_name", "line_digest"),
        [(2, "cut {", "malformed")],
    )


def test_existing_warehouse_tables_are_recovered_when_missing_from_catalog(
    spark, tmp_path, database
):
    stage_dirs = str(tmp_path / "csv"), str(tmp_path / "json")
    stage.put_deliveries(
        make_dataframe(
            spark, "staged_lines", make_delivery("f.gz", 1, [f"u1,{VIEW},{A}"])
        ),
        stage_dirs[0],
    )
    stage.put_exports(make_dataframe(spark, "feedback_lines", LINES), stage_dirs[1])
    expected = collect_rows(warehouse.build_warehouse(database, *stage_dirs))
    first_db, second_db = (
        Database(spark, storage.generate_unique_name("reopened"), database.location)
        for _ in range(2)
    )
    assert_rows(warehouse.build_warehouse(first_db, *stage_dirs), expected)
    stage.put_exports(
        make_dataframe(
            spark, "feedback_lines", make_feedback_export(["{}"], day=1, first_id=4)
        ),
        str(tmp_path / "later"),
    )
    assert_rows(
        warehouse.load_documents(second_db, str(tmp_path / "later")).select("line_id"),
        [(1,), (2,), (3,), (4,)],
    )


def test_documents_load_once_and_view_reflects_new_loads(spark, tmp_path, database):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    document = {
        "_id": {"$oid": "d1"},
        "star_rating": 4,
        "Star_Rating": [1, {"x": None}],
        "": "unnamed",
        "a.b`": 2.5,
    }
    (exports_dir / "monday.json").write_text(json.dumps(document) + "\n\n")
    warehouse.load_documents(database, str(exports_dir))
    warehouse.create_review_view(database)
    (exports_dir / "tuesday.json").write_text('{"star_rating": "five"}\n')
    report_df = warehouse.load_documents(database, str(exports_dir))
    assert_rows(
        report_df,
        [(1, "loaded", "d1", 5), (2, "blank", None, None), (1, "loaded", None, 1)],
    )
    assert_rows(
        database.read(warehouse.FEEDBACK_PARSED).select("star_rating"), [(4,), (None,)]
    )
    stored_df = (
        database.read(warehouse.FEEDBACK)
        .filter("file_name = 'monday.json'")
        .select(to_json("data"))
    )
    assert json.loads(stored_df.first()[0]) == document
    with pytest.raises(PySparkException, match="cannot read star_rating"):
        warehouse.create_review_view(database, strict=True).collect()


def test_overwritten_export_loses_no_lines_and_loaded_files_are_skipped(
    spark, tmp_path, database
):
    path = tmp_path / "reviews.json"
    for ratings in ([1, 2], [1, 4, 5]):
        path.write_text(
            "\n".join(json.dumps({"star_rating": stars}) for stars in ratings)
        )
        warehouse.load_documents(database, str(path))
    # Deliberately corrupt the file, preserving the size and mtime that identify it as already loaded.
    original_stat = path.stat()
    path.write_text("x" * original_stat.st_size)
    os.utime(path, ns=(0, original_stat.st_mtime_ns))
    assert_rows(
        warehouse.load_documents(database, str(path)).select("status"),
        [("loaded",)] * 4,
    )
    assert_rows(
        warehouse.create_review_view(database).select("star_rating"),
        [(1,), (2,), (4,), (5,)],
    )


def test_failed_load_preserves_existing_base_table(spark, tmp_path, database):
    (tmp_path / "good.csv").write_text(f"header\nu1,{VIEW},{A}\n")
    (tmp_path / "bad.csv.gz").write_text("corrupted for this test")
    warehouse.load_base_table(database, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="bad.csv.gz"):
        warehouse.load_base_table(database, str(tmp_path / "bad.csv.gz"))
    assert_rows(database.read(warehouse.BASE).select("user_pseudo_id"), [("u1",)])


def make_stores(spark, base_dir: Path, events) -> direct_etl.Stores:
    """Write daily event tables and a JSON document, and return them as sources with ORC and JSON sinks."""
    daily_tables.land_days(
        make_dataframe(spark, "web_events", events), str(base_dir / "events")
    )
    (base_dir / "documents.json").write_text(
        json.dumps({"_id": "d1", "test_version": A, "star_rating": 4, "tags": ["fast"]})
    )
    formats = {
        "events": "parquet",
        "documents.json": "json",
        "results": "orc",
        "feedback": "json",
    }
    return direct_etl.Stores(
        *(
            Endpoint.files(str(base_dir / name), file_format)
            for name, file_format in formats.items()
        )
    )


def test_daily_job_overwrites_only_requested_days(spark, tmp_path, capsys):
    def run_job(events, days, **options):
        output_df = direct_etl.run_daily(
            spark, make_stores(spark, tmp_path, events), days, **options
        )
        assert_rows(
            output_df.filter("target = 'feedback'").select("star_rating", "tags"),
            [(4, ["fast"])],
        )
        return output_df.filter("target = 'results'").select(
            "event_date", "user_pseudo_id", "is_converted"
        )

    monday_row = ("20250310", "u1", False)
    tuesday_row = ("20250311", "u2", True)
    assert_rows(run_job(EVENTS, ["20250310"]), [monday_row])
    assert_rows(run_job(EVENTS, ["20250311", "20250312"]), [monday_row, tuesday_row])
    assert capsys.readouterr().out == ""
    restated_events = [
        make_event("u1", "scroll", A),
        make_event("u7", VIEW, B, MICROS_PER_DAY),
    ]
    assert_rows(run_job(restated_events, ["20250310"], preview=True), [tuesday_row])
    assert "is_converted" in capsys.readouterr().out
    assert_rows(run_job(restated_events, None), [("20250311", "u7", False)])


def test_endpoints_validate_schemas_and_hide_options_in_repr(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "wrong"))
    bad_endpoint = Endpoint.files(str(tmp_path / "wrong"))
    with pytest.raises(SchemaMismatch, match="event_params is missing"):
        direct_etl.sync_stores(
            spark,
            direct_etl.Stores(bad_endpoint, bad_endpoint, bad_endpoint, bad_endpoint),
        )
    # Dummy password, used only in this test.
    assert "not-a-real-password" not in repr(
        Endpoint("jdbc", {"password": "not-a-real-password"})
    )


def test_incremental_merge_is_idempotent_and_recovers_from_crash(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", web_events=make_dirty_events(random.Random(4), 600)
    )
    events_df = read_table(spark, data_dir, "web_events")
    results = IncrementalResults(spark, str(tmp_path / "results"))
    results.merge(events_df, T0 + MICROS_PER_DAY)
    committed_rows = collect_rows(results.read())
    with stopping_before_marker("merged_until"):
        results.merge(events_df, T0 + 2 * MICROS_PER_DAY)
    (tmp_path / "results/changes/batch=1/_SUCCESS").unlink()
    assert results.merged_until() == T0 + MICROS_PER_DAY
    assert_rows(results.read(), committed_rows)
    results.merge(events_df, T0 + MICROS_PER_DAY)
    assert_rows(results.read(), committed_rows)
    # The merge only needs events that landed after the watermark.
    results.merge(events_df.filter(unix_micros("landed_at") > T0 + MICROS_PER_DAY))
    results.merge(events_df)
    assert_matches_sql(results.read(), jobs.RESULTS_INCREMENTAL_MERGE_SQL, data_dir)


def test_delivery_can_be_split_across_two_merges(spark, tmp_path):
    rows = [
        make_event("u1", VIEW, A),
        make_event("u1", CLICK, A),
        make_event("u2", VIEW, B),
    ]
    results = IncrementalResults(spark, str(tmp_path))
    for available_rows in (rows[:1], rows):
        results.merge(make_dataframe(spark, "web_events", available_rows))
    assert_rows(
        results.read().select("user_pseudo_id", "is_converted"),
        [("u1", True), ("u2", False)],
    )


def test_export_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_dirty_tables(2))
    lines_df = read_table(spark, data_dir, "feedback_lines")
    docs_df = read_table(spark, data_dir, "comment_docs")
    collection = FeedbackCollection(spark, str(tmp_path / "collection"))
    for batch_df in (
        lines_df.filter("line_id > 300"),
        lines_df.filter("line_id <= 400"),
        lines_df,
    ):
        collection.seed(docs_df)
        collection.upsert(batch_df)
    assert_matches_sql(collection.read(), jobs.FEEDBACK_UPSERT_SQL, data_dir)
    assert [
        path.name for path in tmp_path.glob("collection/documents/changes/batch=3/*")
    ] == ["_SUCCESS"]
    quarantined_rows = collect_rows(collection.quarantine.read())
    assert {reason for _, reason, _ in quarantined_rows} == {
        "blank",
        "malformed",
        "not_object",
        "no_document_id",
    }
    assert len(quarantined_rows) == len(set(quarantined_rows))
