"""Builders for small test input tables. All IDs, pages and comments are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from liftline.functions.numbers import MICROS_PER_DAY, MICROS_PER_MINUTE
from liftline.sources.tables import INPUT_TABLES

A, B = "Version A", "Version B"
VIEW, CLICK = "page_view", "purchase_click"
START = datetime(2025, 3, 10, tzinfo=UTC)
T0 = int(START.timestamp()) * 1_000_000

_VERSIONS = (
    [A] * 8
    + [B] * 8
    + [
        None,
        None,
        "",
        "Version B ",
        'Version B, "new"',
        "Versión \U0001f600",
        "Versión ｂ",
    ]
)
# Synthetic text is built from fragments that CSV readers and writers can mishandle.
_EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    *",\n\r",
    "\r\n",
    *" \t\\#'\ufeff\x00é\U0001f600a",
    "null",
    "\\N",
]


def make_edge_case_text(rng: random.Random) -> str:
    return "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(5)))


def days_after_start(days: float) -> datetime:
    return START + timedelta(days=days)


def param(key: str | None, value: object) -> dict:
    field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {field: value} if field else value}


def make_event(
    user: str | None,
    name: str,
    version: str | None = None,
    time: int = 0,
    params: Mapping | None = None,
    **overrides,
) -> dict:
    """Build a nested event that occurs ``time`` microseconds after the experiment start."""
    event_params = {
        **({} if version is None else {"test_version": version}),
        **(params or {}),
    }
    return {
        "event_date": days_after_start(time // MICROS_PER_DAY).strftime("%Y%m%d"),
        "event_timestamp": T0 + time,
        "event_name": name,
        "event_params": [param(key, value) for key, value in event_params.items()],
        "user_pseudo_id": user,
        "landed_at": days_after_start(time // MICROS_PER_DAY + 1),
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_delivery(file_name: str, day: float, lines: Iterable[str]) -> list[dict]:
    """Build the staged lines for one delivery, prepending a CSV header."""
    return [
        {
            "file_name": file_name,
            "staged_at": days_after_start(day),
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(
            ["user_pseudo_id,event_name,test_version", *lines], 1
        )
    ]


def make_feedback_export(
    records: Iterable[str | dict], day: float = 0, first_id: int = 1
) -> list[dict]:
    """Build the lines of one feedback export, serializing dictionaries as JSON."""
    return [
        {
            "line_id": line_id,
            "exported_at": days_after_start(day),
            "line_text": record if isinstance(record, str) else json.dumps(record),
        }
        for line_id, record in enumerate(records, first_id)
    ]


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the input tables with many nulls, duplicates, ties and deliberately malformed text."""
    rng = random.Random(seed)
    tags = [
        "fast",
        "slow",
        "Fast",
        " fast\n",
        "tidy",
        "plain",
        "ünknown",
        "\U0001f600",
        "ｂ",
        "",
        None,
    ]

    def make_review() -> dict:
        words = rng.choices(
            ["Quick", "quick", "slow,", "très", "好", "it's", "42", '"so"\n', "a\\b"],
            k=rng.randrange(5),
        )
        return {
            "user_pseudo_id": rng.choice(["author-1", "author-2", None]),
            "test_version": rng.choice(_VERSIONS),
            "comment_text": rng.choice([" ".join(words)] * 5 + [None]),
            "star_rating": rng.choice([1, 2, 3, 4, 5, 5, 0, -1, 11, None]),
            "tags": rng.choice([rng.choices(tags, k=rng.randrange(6))] * 5 + [None]),
            "time_to_convert_seconds": rng.choice(
                [0.0, -0.0, -2.5, 3.0, 3.0, 1e9, None, rng.random(), rng.random()]
            ),
        }

    def make_comment_doc(index: int) -> dict:
        non_finite_override = (
            {"time_to_convert_seconds": float(rng.choice(["nan", "inf", "-inf"]))}
            if index % 9 == 0
            else {}
        )
        epoch = rng.choice([1.7e9, 1.8e9, None, float("nan")])
        return {
            "doc_id": f"doc{index}",
            **make_review(),
            **non_finite_override,
            "written_epoch": epoch,
        }

    def make_feedback_line() -> str:
        edge_cases = {
            "star_rating": [
                "4",
                "4.5",
                2.5,
                -2.5,
                " 3",
                "five",
                [4],
                True,
                1e30,
                "1e1",
            ],
            "time_to_convert_seconds": ["2.5", "NaN", {"$numberDouble": "NaN"}, 7],
            "tags": ["fast", [404, "fast", None, 2.0, {"z": 1, "a": [2]}], {"fast": 1}],
            "test_version": [2, True, {"z": 1, "a": 2}],
            "_id": ["doc1", {"$oid": 5}, None, {}],
            "timestamp": ["1700000000", -1, 4e9, 4e9 + 1, 0, None, True],
            "extra": [None, False, {"a": 1}, "x"],
            "Star_Rating": [1],
        }
        document = {
            "_id": {"$oid": f"doc{rng.randrange(160)}"},
            **make_review(),
            "timestamp": rng.choice([1.7e9, 1.8e9, 1.75e9]),
        }
        document.update(
            {
                name: rng.choice(edge_cases[name])
                for name in rng.sample(list(edge_cases), rng.choice([0, 0, 1, 2]))
            }
        )
        document.pop(rng.choice([*document, *[""] * 20]), None)
        text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
        return rng.choice(
            [text] * 30
            + [
                f" {text}\t",
                f"\n{text}\r\n",
                text[:40],
                text + "x",
                text * 2,
                f"[{text}]",
                "",
                " ",
                "7",
            ]
        )

    def make_csv_line() -> str:
        user = rng.choice(
            [f"u{rng.randrange(25)}", f'"u{rng.randrange(25)}"', "", '""', " u1"]
        )
        version = rng.choice(
            [A, B, f'"{A}"', '"B, ""new"""', "", '""', "é\\", '"two\nlines"']
        )
        line = f"{user},{rng.choice([VIEW, VIEW, CLICK, 'scroll'])},{version}"
        return rng.choice(
            [line] * 15
            + [
                "",
                line + ",x",
                line + '"',
                '"' + line,
                "a,b",
                "\ufeff" + line,
                "\x1e" + line,
            ]
        )

    feedback_lines = [make_feedback_line() for _ in range(200)]
    feedback_lines += rng.choices(feedback_lines, k=30)
    staged_lines = [
        line
        for name, day in [
            ("a.csv.gz", 1),
            ("a.csv.gz", 3),
            ("A.csv.gz", 1),
            ("in/b c%+é~=.gz", 2),
            ("007", 4),
            ("", 2),
            ("007", 0),
        ]
        for line in make_delivery(
            name, day, [make_csv_line() for _ in range(rng.randrange(60))]
        )
        if rng.random() > 0.02
    ]
    return {
        "web_events": make_dirty_events(rng),
        "round_events": [
            {
                "round_id": round_id,
                "user_pseudo_id": rng.choice([f"u{rng.randrange(70)}"] * 15 + [None]),
                "event_name": rng.choice(event_names),
                "test_version": rng.choice(versions),
            }
            for round_id, event_names, versions, num_events in [
                (1, [VIEW] * 5 + [CLICK, None], _VERSIONS, 300),
                (2, [VIEW] * 3 + [CLICK], [A, B], 90),
                (3, [VIEW], [A, B], 20),
                (4, [VIEW, CLICK], [A], 30),
                (5, [CLICK], [A, B], 5),
                (-7, [VIEW, CLICK], [A, B, "C"], 900),
            ]
            for _ in range(num_events)
        ],
        "round_plan": [
            {"round_id": round_id, "test_version": version, "planned_weight": weight}
            for round_id, weights in {
                1: (1, 1, 0),
                2: (9, 1, 5),
                3: (1, -1, 0),
                4: (1, 1, 1),
                9: (1, 2, 0),
            }.items()
            for version, weight in zip((A, B, "C"), weights)
        ],
        "staged_lines": staged_lines + make_delivery("header_only.csv.gz", 5, []),
        "comment_docs": [make_comment_doc(index) for index in range(140)],
        "feedback_lines": [
            {
                "line_id": 3 * index - 20,
                "exported_at": days_after_start(rng.randrange(4)),
                "line_text": text,
            }
            for index, text in enumerate(feedback_lines)
        ],
        "tag_catalog": [
            {"tag_name": name, "polarity": polarity}
            for name, polarity in {
                "fast": "positive",
                "slow": "negative",
                "tidy": "neutral",
                "plain": None,
                "": "positive",
            }.items()
        ],
    }


def make_dirty_events(rng: random.Random, num_events: int = 2500) -> list[dict]:
    """Generate events with tied timestamps at day, half-hour and minute boundaries. About a third belong to one user."""
    rows = []
    for _ in range(num_events):
        user_index = int(rng.random() ** 2 * 220)
        user = rng.choice(
            [f"u{user_index}"] * 18 + ["monitor"] * 10 + [None, "", "ｂ", "\U0001f600"]
        )
        version = (
            [A, B][user_index % 2]
            if user != "monitor" and rng.random() < 0.85
            else rng.choice(_VERSIONS)
        )
        event_name = rng.choice(
            [VIEW] * 9
            + ["scroll"] * 4
            + ["user_engagement"] * 3
            + [CLICK, CLICK, "gallery_open", "Page_View"]
        )
        day = rng.choice([-2, 0, 0, 0, 1, 11])
        offset_micros = (
            day * MICROS_PER_DAY
            + rng.choice([0, 0, 1, 5, 30, 31, 60, 90, 150]) * MICROS_PER_MINUTE
            + rng.choice([-1, 0, 0, 1])
        )
        event_params = [
            param("test_version", version),
            param("ga_session_id", rng.choice([1, 1, 2, 3, "1", None])),
            param(
                "page_location",
                rng.choice(
                    [
                        "/a",
                        "/a?x=1#y",
                        "/b#z?q",
                        "/b",
                        "?only",
                        f"/p{rng.randrange(25)}",
                        None,
                    ]
                ),
            ),
            param(
                "engagement_time_msec", rng.choice([0, -5, rng.randrange(10**6), None])
            ),
            param(
                "value",
                rng.choice(
                    [7, 19.99, 250.5, float("nan"), {"float_value": 1.5}, "3", None]
                ),
            ),
            *rng.sample(
                [
                    param("test_version", B),
                    param("Test_Version", A),
                    param(None, "x"),
                    param("k", {}),
                    None,
                ],
                2,
            ),
        ]
        event_params = (
            rng.sample(event_params, len(event_params))
            if rng.random() < 0.1
            else event_params[:5]
        )
        rows.append(
            make_event(
                user,
                event_name,
                time=offset_micros,
                event_params=rng.choice([event_params] * 25 + [[], None]),
                user_id=rng.choice(
                    [None] * 20
                    + [
                        "",
                        "u1",
                        f"login{rng.randrange(90)}",
                        f"login{rng.randrange(90)}",
                    ]
                ),
                device=rng.choice(
                    [{"category": "mobile"}]
                    + [{"category": "desktop"}] * 6
                    + [{}, None]
                ),
                geo=rng.choice([{"country": "Côte, d'Or"}, {"country": ""}, {}, None]),
                traffic_source=rng.choice(
                    [{"medium": "cpc"}, {"medium": "email"}]
                    + [{"medium": "organic"}] * 9
                    + [None]
                ),
                landed_at=days_after_start(day + rng.choice([1, 1, 1, 2, 14])),
            )
        )
    return rows + [
        {**row, "landed_at": days_after_start(rng.choice([1, 12, 30]))}
        for row in rng.choices(rows, k=num_events // 10)
    ]


def make_null_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a few rows per table with every nullable column set to null."""
    required_columns = {
        "web_events": ["event_date", "event_timestamp", "event_name", "landed_at"],
        "round_events": ["round_id"],
        "comment_docs": ["doc_id"],
        "tag_catalog": ["tag_name"],
    }
    tables = {
        name: [
            {column: row[column] for column in required_columns.get(name, row)}
            for row in rows[:40]
        ]
        for name, rows in make_dirty_tables(seed).items()
    }
    return tables | {
        "feedback_lines": make_feedback_export(["{}", ""]),
        "report_files": [{"file_name": "", "file_text": ""}],
    }


def make_single_arm_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with no control arm, one delivery per event, and some invalid dates and timestamps."""
    rng = random.Random(seed)
    tables = {
        name: [row for row in rows if A not in repr(row)]
        for name, rows in make_dirty_tables(seed).items()
    }
    for row in tables["web_events"]:
        row["landed_at"] += timedelta(microseconds=rng.randrange(10**9))
        row["event_timestamp"] = rng.choice(
            [row["event_timestamp"]] * 6 + [0, -1, -MICROS_PER_DAY - 1, 4 * 10**15]
        )
        row["event_date"] = rng.choice(
            [row["event_date"]] * 9 + ["2025-03-21", "020250321", "n/a é", ""]
        )
    return tables
