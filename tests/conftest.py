"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from liftline import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, so favor fast JIT compilation, cache compiled code and skip checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])
