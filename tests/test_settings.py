"""Queries must not depend on the default event names, version names or version parameter key."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

from liftline import Experiment
from liftline.queries.catalogue import get_all_queries, get_reference_sql
from tests.builders import CLICK, VIEW, A, B, make_dirty_tables, write_tables
from tests.comparison import assert_rows, collect_rows, run_sql

DEFAULT_NAMES = {
    "view_event": VIEW,
    "conversion_event": CLICK,
    "version_key": "test_version",
    "control": A,
    "treatment": B,
}
# Excluded because values parsed from raw CSV or JSON lines are not renamed here.
QUERIES_READING_LINES = {
    "experiment_end_to_end",
    "launch_recommendation",
    "warehouse_build",
}


def rename_defaults(value):
    """Recursively append a tab to each default name. The tab suffix preserves string sort order."""
    if isinstance(value, dict):
        return {key: rename_defaults(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [rename_defaults(item) for item in value]
    return f"{value}\t" if value in DEFAULT_NAMES.values() else value


def test_queries_support_custom_event_and_version_names(spark, tmp_path, subtests):
    tables = make_dirty_tables(11)
    original_dir = write_tables(tmp_path / "original", **tables)
    renamed_dir = write_tables(tmp_path / "new", **rename_defaults(tables))
    experiment = Experiment(**rename_defaults(DEFAULT_NAMES))
    queries = [
        query
        for name, query in get_all_queries().items()
        if get_reference_sql(query)
        and "experiment" in inspect.signature(query).parameters
        and name not in QUERIES_READING_LINES
    ]
    with ThreadPoolExecutor(6) as pool:
        results = list(
            pool.map(
                lambda query: query(spark, renamed_dir, experiment).toArrow(), queries
            )
        )
    for query, result in zip(queries, results):
        with subtests.test(query.__name__):
            assert_rows(
                result,
                rename_defaults(
                    collect_rows(run_sql(get_reference_sql(query), original_dir))
                ),
            )
