"""Tests for file I/O: data must round-trip unchanged, and malformed lines must be quarantined."""

from __future__ import annotations

import csv
import gzip
import io
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from liftline.functions.numbers import MICROS_PER_DAY
from liftline.operators import quality, staged_records, tags
from liftline.queries import events as event_queries
from liftline.queries import loading
from liftline.sources import csv_exports, daily_tables, downloads, stage
from liftline.sources.schemas import BASE_EVENTS, SchemaMismatch
from liftline.sources.tables import read_published, replace_table
from tests.builders import (
    VIEW,
    A,
    B,
    make_delivery,
    make_event,
    make_dataframe,
    days_after_start,
    make_edge_case_text,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows, session_settings


def test_csv_export_round_trips_any_text(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        tuple(rng.choice([None, *[make_edge_case_text(rng)] * 5]) for _ in range(3))
        for _ in range(5000)
    ]
    csv_exports.export_csv(
        spark.createDataFrame(rows, BASE_EVENTS), str(tmp_path), "gzip"
    )
    assert_rows(csv_exports.read_export(spark, str(tmp_path), BASE_EVENTS), rows)


def test_csv_export_overwrites_output_and_writes_header_per_file(spark, tmp_path):
    csv_exports.export_csv(
        spark.createDataFrame([("old", VIEW, A)], BASE_EVENTS), str(tmp_path), "gzip"
    )
    flags_df = spark.range(4, numPartitions=2).selectExpr(
        "id", "id > 0 AS is_converted"
    )
    csv_exports.export_csv(flags_df, str(tmp_path), "gzip")
    contents = [
        gzip.decompress(path.read_bytes()).decode()
        for path in sorted(tmp_path.glob("*.csv.gz"))
    ]
    assert contents == [
        "id,is_converted\n0,false\n1,true\n",
        "id,is_converted\n2,true\n3,true\n",
    ]


def test_dashboard_feed_is_readable_by_python_csv_reader(spark, tmp_path):
    comment = ' Nice, "very"\r\nnice\\ '
    schema = """line_id long, user_pseudo_id string, test_version string, comment_text string, star_rating int,
        time_to_convert_seconds double, tags array<string>"""
    feed_df = tags.build_dashboard_feed(
        spark.createDataFrame([(1, "u", A, comment, 4, 2.5, ["\n fast\t"])], schema)
    )
    csv_exports.export_csv(feed_df.coalesce(1), str(tmp_path))
    with next(tmp_path.glob("*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [
            feed_df.columns,
            ["1", "0", "u", A, comment, "4", "2.5", "fast"],
        ]


def test_reloading_day_overwrites_only_its_partition(spark, tmp_path):
    output_dir = str(tmp_path / "days")
    daily_tables.land_days(
        make_dataframe(
            spark,
            "web_events",
            [make_event("u1", VIEW, A), make_event("u2", VIEW, A, MICROS_PER_DAY)] * 2,
        ),
        output_dir,
    )
    replacement_df = make_dataframe(
        spark,
        "web_events",
        [make_event("u3", VIEW, B, MICROS_PER_DAY, device={"category": "mobile"})],
    )
    daily_tables.land_days(replacement_df, output_dir)
    stored_df = daily_tables.read_all_days(spark, output_dir).select(
        "table_name", "user_pseudo_id"
    )
    assert_rows(
        stored_df,
        [
            ("events_20250310", "u1"),
            ("events_20250310", "u1"),
            ("events_20250311", "u3"),
        ],
    )
    assert_rows(
        daily_tables.read_day(spark, output_dir, "20250311").drop("table_name"),
        collect_rows(replacement_df),
    )


def test_read_day_prunes_other_partitions(spark, tmp_path):
    daily_tables.land_days(
        make_dataframe(
            spark,
            "web_events",
            [make_event("u1", VIEW), make_event("u2", VIEW, time=MICROS_PER_DAY)],
        ),
        str(tmp_path),
    )
    for path in (tmp_path / "event_date=20250310").glob("*.parquet"):
        path.write_bytes(b"corrupted for this test")
    assert_rows(
        daily_tables.read_day(spark, str(tmp_path), "20250311").select(
            "user_pseudo_id"
        ),
        [("u2",)],
    )
    assert daily_tables.read_day(spark, str(tmp_path), "20990101").isEmpty()


def test_events_one_day_prunes_partitions_and_includes_late_rows(spark, tmp_path):
    rows = [make_event("u1", VIEW), make_event("u2", VIEW, time=MICROS_PER_DAY)]
    for export_rows in (
        rows,
        [*rows, make_event("late", VIEW, landed_at=days_after_start(9))],
    ):
        data_dir = write_tables(tmp_path / "data", web_events=export_rows)
        day_df = event_queries.events_one_day(
            spark, data_dir, "20250310", tables_dir=str(tmp_path)
        )
    next(tmp_path.glob("daily_events/event_date=20250311/*.parquet")).write_bytes(
        b"corrupted for this test"
    )
    assert_rows(day_df.select("user_pseudo_id"), [("u1",), ("late",)])


def test_replace_table_is_atomic_and_preserves_reader_snapshot(spark, tmp_path):
    table_path = str(tmp_path / "table")
    old_rows = [(n,) for n in range(5)]
    with pytest.raises(FileNotFoundError):
        read_published(spark, table_path)
    old_snapshot_df = replace_table(spark.range(5), table_path)
    with pytest.raises(PySparkException, match="disk full"):
        replace_table(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk full')) AS id"
            ),
            table_path,
        )
    assert_rows(read_published(spark, table_path), old_rows)
    replace_table(spark.range(0), table_path)
    assert_rows(read_published(spark, table_path), [])
    assert_rows(old_snapshot_df, old_rows)


def test_land_days_writes_landed_at_statistics_for_data_skipping(spark, tmp_path):
    daily_tables.land_days(
        make_dataframe(spark, "web_events", [make_event("u1", VIEW)]), str(tmp_path)
    )
    columns = (
        pq.read_metadata(next(tmp_path.glob("*/*.parquet")))
        .row_group(0)
        .to_dict()["columns"]
    )
    (landed_at_metadata,) = (
        column for column in columns if column["path_in_schema"] == "landed_at"
    )
    assert landed_at_metadata["statistics"]["max"] == days_after_start(1)


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    events_df = make_dataframe(spark, "web_events", [make_event("u1", VIEW)])
    invalid_df = events_df.drop("user_id").withColumns(
        {"event_timestamp": lit("noon"), "device": col("device").dropFields("category")}
    )
    message = "event_timestamp is string, not bigint; user_id is missing; device.category is missing"
    with pytest.raises(SchemaMismatch, match=message):
        daily_tables.land_days(invalid_df, str(tmp_path))
    with pytest.raises(SchemaMismatch, match=message):
        quality.build_quality_report(invalid_df)
    assert (
        quality.build_quality_report(events_df.withColumn("extra", lit(1))).count() == 1
    )


def read_stage(spark, stage_dir) -> list[tuple]:
    with stage.numbered_lines(
        str(stage_dir), stage.list_files(spark, str(stage_dir))
    ) as lines_df:
        return collect_rows(lines_df)


def test_large_delivery_is_staged_as_standard_gzip_parts(spark, tmp_path):
    lines = make_delivery("base.csv.gz", 1, [f"u{n},{VIEW},{A}" for n in range(24)])
    input_df = make_dataframe(
        spark, "staged_lines", random.Random(0).sample(lines, len(lines))
    )
    stage.put_deliveries(input_df, str(tmp_path), lines_per_part=10)
    part_paths = sorted(
        tmp_path.glob("*/*.gz"), key=lambda path: int(path.parent.name.split("_")[1])
    )
    assert len(part_paths) == 3
    assert b"".join(
        gzip.decompress(path.read_bytes()) for path in part_paths
    ).decode().splitlines() == [line["line_text"] for line in lines]
    assert_rows(read_stage(spark, tmp_path), collect_rows(input_df))


def test_staging_preserves_file_names_line_numbers_and_text(spark, tmp_path):
    rng = random.Random(1)
    names = [
        "",
        "a/b c%2F+~=*.gz",
        "_hidden",
        ".dot",
        "ü\U0001f600",
        "x._COPYING_",
        "long" * 100,
    ]
    rows = [
        {
            "file_name": name,
            "staged_at": days_after_start(day),
            "line_no": line_no,
            "line_text": make_edge_case_text(rng),
        }
        for name in names
        for day in (-30_000, 0.123456)
        for line_no in rng.sample(range(-3, 30), 28)
    ]
    input_df = make_dataframe(spark, "staged_lines", rows)
    stage.put_deliveries(input_df, str(tmp_path))
    assert_rows(read_stage(spark, tmp_path), collect_rows(input_df))


def test_external_file_lines_are_numbered_across_input_splits(spark, tmp_path):
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3001)]
    (tmp_path / "day=1").mkdir()
    files = {
        tmp_path / "plain a+b.csv": "\r\n".join(texts).encode(),
        tmp_path / "day=1/z.gz": gzip.compress("\n".join(texts).encode()),
    }
    for path, content in files.items():
        path.write_bytes(content)
        os.utime(path, (0, days_after_start(2).timestamp()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = read_stage(spark, tmp_path)
    staged_at = days_after_start(2).replace(tzinfo=None)
    names = ["plain a+b.csv", "day=1/z.gz"]
    assert_rows(
        actual,
        [
            (name, staged_at, line_no, text)
            for name in names
            for line_no, text in enumerate(texts, 1)
        ],
    )


@pytest.mark.parametrize("pattern", ["", "/day=*"])
def test_same_file_name_in_different_directories_is_not_a_redelivery(
    spark, tmp_path, pattern
):
    for day in (1, 2):
        path = tmp_path / f"day={day}/part.csv"
        path.parent.mkdir()
        path.write_text("header")
        os.utime(path, (0, days_after_start(day).timestamp()))
    stage_path = f"{tmp_path}{pattern}"
    with stage.numbered_lines(
        stage_path, stage.filter_first_deliveries(stage.list_files(spark, stage_path))
    ) as lines_df:
        assert_rows(
            lines_df.select("file_name"), [("day=1/part.csv",), ("day=2/part.csv",)]
        )


def test_line_numbers_are_stable_after_cache_eviction(spark, tmp_path):
    input_df = make_dataframe(
        spark,
        "staged_lines",
        make_delivery("base.csv.gz", 1, [f"u{n},{VIEW},{A}" for n in range(200)]),
    )
    stage.put_deliveries(input_df, str(tmp_path), lines_per_part=10)
    with stage.numbered_lines(
        str(tmp_path), stage.list_files(spark, str(tmp_path))
    ) as lines_df:
        cached_rdds = list(spark.sparkContext._jsc.getPersistentRDDs().values())
        assert cached_rdds
        for rdd in cached_rdds:
            rdd.unpersist(True)
        assert_rows(lines_df, collect_rows(input_df))


def parse_csv_line_strict(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character and return its fields, or None if it is malformed."""
    fields, rest = [], line
    while True:
        if rest.startswith('"'):
            value, rest = "", rest[1:]
            while not rest.startswith('"') or rest.startswith('""'):
                if not rest:
                    return None
                value = value + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            rest = rest[1:]
        else:
            value = rest.split(",")[0]
            value, rest = value or None, rest[len(value) :]
            if value and '"' in value:
                return None
        fields.append(value)
        if not rest.startswith(","):
            return None if rest else fields
        rest = rest[1:]


def test_staged_lines_are_parsed_strictly(spark):
    rng = random.Random(2)
    fragments = [",", ",", ",", '"', '""', '"a,b"', "a", " ", "\\", "\n", "é"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(4000)
    ] + ['a,b,"' + '""x' * 100_000 + '"']
    lines_df = make_dataframe(spark, "staged_lines", make_delivery("f", 0, texts))
    fields_by_line = {
        line_no: parse_csv_line_strict(text) or []
        for line_no, text in enumerate(texts, 2)
    }
    valid_rows = [
        ("f", line_no, *fields)
        for line_no, fields in fields_by_line.items()
        if len(fields) == 3
    ]
    assert len(valid_rows) > 100
    assert_rows(staged_records.select_accepted_records(lines_df), valid_rows)
    assert_rows(
        staged_records.select_rejected_lines(lines_df),
        [
            ("f", n, texts[n - 2])
            for n, fields in fields_by_line.items()
            if len(fields) != 3
        ],
    )


def import_with_python(files: list[dict]) -> list[tuple]:
    rows = []
    for file in files:
        _, *records = csv.reader(io.StringIO(file["file_text"], newline=""))
        for user, version, comment, stars, seconds, tag in (
            record for record in records if len(record) == 6
        ):
            stars = (
                int(stars)
                if re.fullmatch("-?[0-9]+", stars) and -(2**31) <= int(stars) < 2**31
                else None
            )
            seconds = (
                float(seconds)
                if re.fullmatch(r"-?[0-9]{1,300}(\.[0-9]+)?", seconds)
                else None
            )
            text_fields = (user or None, version or None, comment or None)
            rows.append(
                (
                    file["file_name"],
                    *text_fields,
                    stars,
                    seconds,
                    tag.strip(" \t\r\n") or None,
                )
            )
    return rows


HEADER = "USER_PSEUDO_ID,TEST_VERSION,COMMENT_TEXT,STAR_RATING,TIME_TO_CONVERT_SECONDS,Feedback Tag\r\n"


def test_csv_import_matches_python_reference_on_sample_files(spark, data_root):
    files = pq.read_table(data_root / "sf0.01/report_files.parquet").to_pylist()
    assert_rows(
        loading.report_csv_import(spark, str(data_root / "sf0.01")),
        import_with_python(files),
    )


def test_csv_import_matches_python_reference_on_dirty_files(spark, tmp_path):
    rng = random.Random(3)
    numeric_strings = [
        "4",
        "-0",
        "007",
        "2147483648",
        "-2147483648",
        "4.5",
        "-1.25",
        "4.",
        ".5",
    ]
    numeric_strings += ["+4", " 4", "4\n", "1e3", "NaN", "٤", "", "9" * 400]
    files = []
    for index, name in enumerate(
        ["007", "", "a b/c%+=ü.csv", "_x", "A", "a", "long" * 100, "header only"]
    ):
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer, quoting=[csv.QUOTE_MINIMAL, csv.QUOTE_ALL][index % 2]
        )
        for _ in range(0 if name == "header only" else 400):
            record = [
                *(make_edge_case_text(rng) for _ in range(3)),
                *rng.choices(numeric_strings, k=2),
                make_edge_case_text(rng),
                "",
            ]
            writer.writerow(record[: rng.choice([6] * 12 + [0, 1, 5, 7])])
        content = (
            "\ufeff" * (index % 3 > 0)
            + ("\r\n" if name in ("_x", "A") else HEADER)
            + buffer.getvalue()
        )
        files.append(
            {"file_name": name, "file_text": content[:-2] if index == 1 else content}
        )
    assert_rows(
        loading.report_csv_import(spark, write_tables(tmp_path, report_files=files)),
        import_with_python(files),
    )


def test_import_downloads_from_directory_quarantines_truncated_records(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/march report.csv").write_bytes(
        f'\ufeff{HEADER}u,{A},"a\r\nb",4,1.5,"\n fast"\r\nExport cut short\r\n'.encode()
    )
    imported_df = downloads.import_downloads(
        spark, *(str(tmp_path / name) for name in ("in", "table", "quarantine"))
    )
    assert_rows(imported_df, [("march report.csv", "u", A, "a\r\nb", 4, 1.5, "fast")])
    assert_rows(
        read_published(spark, str(tmp_path / "quarantine")),
        [("march report.csv", "Export cut short")],
    )
