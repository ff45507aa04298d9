"""Synthetic test texts and edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftline.llm.words import WORD_PATTERN

_SYLLABLES = (
    "an ber co de é fi gu ha in jo ka lu me no ös pa qui ro sa tu ve wi".split()
)


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "two\x0bwords",
    " Leading and TRAILING \n",
    "no\u00a0break\u2003spaces\x1c \x00nul",
    "日本語のテキスト 🙂 e\u0301 İstanbul ΟΔΟΣ",
    "x" * 5000,
    "same line\nsame line\n\n\nsame line \n",
]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def make_labels_df(
    spark: SparkSession, labels: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    rows = [{"doc_id": doc_id, "quality": quality} for doc_id, quality in labels]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
        )
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to their own names, to test collisions with an operator's internal or output columns."""
    return df.withColumns({name: lit(name) for name in names})
