"""Check each query against its reference SQL, where available, on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from liftline.queries.catalogue import get_all_queries, get_reference_sql
from tests.builders import (
    make_null_tables,
    make_single_arm_tables,
    make_dirty_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
SYNTHETIC_DATASETS = {
    "unruly": make_dirty_tables(1),
    "hollow": make_null_tables(1),
    "one_armed": make_single_arm_tables(1),
    "empty": {},
}


@pytest.fixture(scope="module", params=["sample", *SYNTHETIC_DATASETS])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    return write_tables(
        tmp_path_factory.mktemp(request.param), **SYNTHETIC_DATASETS[request.param]
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because small queries leave most cores idle."""
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(name, results, data_dir):
    assert_matches_sql(
        results[name].result(), get_reference_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_reference_sql(query)]
)
def test_query_without_reference_sql_returns_no_nan(name, results):
    assert all(
        value == value
        for row in results[name].result().to_pylist()
        for value in row.values()
    )
