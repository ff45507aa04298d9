"""Tests for jobs that access data stores through connectors rather than as files."""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from liftline.functions.numbers import MICROS_PER_DAY
from liftline.plans import direct_etl
from liftline.queries import jobs
from liftline.sources.connectors import Endpoint
from liftline.sources.schemas import VERSIONED_EVENTS
from liftline.sources.tables import get_table_path
from tests.builders import (
    CLICK,
    VIEW,
    A,
    B,
    make_event,
    make_edge_case_text,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows

EVENTS = [
    make_event("u1", VIEW, A),
    make_event("u2", VIEW, B, MICROS_PER_DAY),
    make_event("u2", CLICK, B, MICROS_PER_DAY),
]


@pytest.fixture(scope="module")
def connector(spark) -> str:
    """Register a fake cloud warehouse connector that truncates before writing and rejects array columns.

    Each table is a JSON file of rows, with a schema unless it simulates a document store collection.
    The classes are defined locally so that they are pickled by value for the Python workers.
    """

    class JsonTable(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.file = Path(options["dbtable"])
            self.table_schema = schema

        def read(self, partition):
            return (
                tuple(map(row.get, self.table_schema.names))
                for row in json.loads(self.file.read_text())["rows"]
            )

        def write(self, iterator):
            message = WriterCommitMessage()
            message.rows = [row.asDict() for row in iterator]
            if any(row["user_pseudo_id"] == "poison" for row in message.rows):
                raise ConnectionError("the connection was lost")
            return message

        def commit(self, messages):
            rows = [row for message in messages for row in message.rows]
            self.file.write_text(
                json.dumps({"schema": self.table_schema.jsonValue(), "rows": rows})
            )

    class Hosted(DataSource):
        def schema(self):
            return StructType.fromJson(
                json.loads(Path(self.options["dbtable"]).read_text())["schema"]
            )

        def reader(self, schema):
            return JsonTable(self.options, schema)

        def writer(self, schema, overwrite):
            if "array" in schema.simpleString():
                raise TypeError("there are no array columns here")
            table = JsonTable(self.options, schema)
            table.commit([])
            return table

    spark.dataSource.register(Hosted)
    return Hosted.name()


def test_daily_overwrite_preserves_other_days_even_on_failure(
    spark, tmp_path, connector
):
    def run_daily_etl(events, days):
        data_dir = write_tables(
            tmp_path / "data",
            web_events=events,
            comment_docs=[{"doc_id": "d1", "tags": ["fast"]}],
        )
        sources = (
            Endpoint.files(get_table_path(data_dir, name))
            for name in ("web_events", "comment_docs")
        )
        sinks = Endpoint(
            connector, {"dbtable": str(tmp_path / "results")}
        ), Endpoint.files(str(tmp_path / "feedback"))
        result_df = direct_etl.run_daily(
            spark, direct_etl.Stores(*sources, *sinks), days
        )
        return result_df.select("event_date", "user_pseudo_id", "is_converted", "tags")

    review_row = (None, None, None, ["fast"])
    other_day_path = tmp_path / "results_20250311"
    assert_rows(
        run_daily_etl(EVENTS, None),
        [review_row, ("20250310", "u1", False, None), ("20250311", "u2", True, None)],
    )
    other_day_path.write_text(
        "corrupted for this test, to show that it is neither read nor written"
    )
    with pytest.raises(PySparkException, match="connection was lost"):
        run_daily_etl([make_event("poison", VIEW, A)], ["20250310"])
    assert_rows(
        run_daily_etl([make_event("u3", VIEW, A)], ["20250310"]),
        [review_row, ("20250310", "u3", False, None)],
    )
    assert other_day_path.read_text().startswith("corrupted")


def test_syncs_warehouse_and_schemaless_sources_to_sink_without_array_support(
    spark, tmp_path, connector
):
    events = [{name: row[name] for name in VERSIONED_EVENTS.names} for row in EVENTS]
    (tmp_path / "events").write_text(
        json.dumps({"schema": VERSIONED_EVENTS.jsonValue(), "rows": events})
    )
    (tmp_path / "documents").write_text(
        json.dumps(
            {"rows": [{"tags": ['a "b"', None], "extra": 1}, {"star_rating": 4}]}
        )
    )
    endpoint_kwargs = {
        "events": {},
        "documents": {"schemaless": True},
        "results": {},
        "feedback": {"arrays_as_json": True},
    }
    stores = {
        role: Endpoint(connector, {"dbtable": str(tmp_path / role)}, **kwargs)
        for role, kwargs in endpoint_kwargs.items()
    }
    result_df = direct_etl.sync_stores(spark, direct_etl.Stores(**stores))
    expected = [
        ("u1", False, None, None),
        ("u2", True, None, None),
        (None, None, None, ['a "b"', None]),
        (None, None, 4, None),
    ]
    assert_rows(
        result_df.select("user_pseudo_id", "is_converted", "star_rating", "tags"),
        expected,
    )
    assert {
        row["tags_json"]
        for row in json.loads((tmp_path / "feedback").read_text())["rows"]
    } == {r'["a \"b\"",null]', None}


def test_endpoint_rejects_unsafe_day_in_table_name():
    with pytest.raises(ValueError, match="table's name"):
        Endpoint("jdbc", {"dbtable": "results"}).of_day("1; DROP TABLE results")


def test_feedback_export_round_trips_losslessly(spark, tmp_path):
    rng = random.Random(0)

    def generate_text() -> str | None:
        return rng.choice([None, "long " * 5000, *[make_edge_case_text(rng)] * 30])

    docs = [
        {
            "doc_id": f"d{index}",
            **{
                name: generate_text()
                for name in ("user_pseudo_id", "test_version", "comment_text")
            },
            "star_rating": rng.choice([None, -(2**31), 11]),
            "time_to_convert_seconds": rng.choice(
                [None, math.nan, math.inf, -math.inf, 5e-324, rng.random()]
            ),
            "tags": rng.choice(
                [None, [], [generate_text(), generate_text(), None, ""]]
            ),
        }
        for index in range(500)
    ]
    exported_df = jobs.feedback_warehouse_export(
        spark, write_tables(tmp_path, comment_docs=docs)
    )
    assert_rows(
        exported_df.drop("tags_json"), [doc.values() for doc in docs], tolerance=0
    )
    assert all(
        (tags_json and json.loads(tags_json)) == tags and tags_json != "null"
        for *_, tags_json, tags in collect_rows(exported_df)
    )
