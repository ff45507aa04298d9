"""Deterministic train/holdout split shared by all trained models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import md5


def is_holdout(key_col: str) -> Column:
    """Return true for the 25% of keys whose MD5 digest starts with 0 to 3. The split is stable as data is added."""
    return md5(key_col) < "4"
