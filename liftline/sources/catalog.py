"""A wrapper around a Spark catalog database, with the table and view operations used by the load jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftline import storage
from liftline.sources import tables


class Database:
    """A handle to the database ``name``, which is created at ``location`` if it does not exist.

    All tables are external and stored under ``location``, so later sessions can read their data
    with or without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = storage.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {_quote_literal(self._folder('_database'))}"
        )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in storage, written by this session or an earlier one."""
        return tables.get_published_path(self.spark, self._folder(table)) is not None

    def create_table(self, table: str, schema_ddl: str) -> None:
        """Create a table with the given DDL schema, preserving any existing data."""
        if data_path := tables.get_published_path(self.spark, self._folder(table)):
            self._point(table, StructType.fromDDL(schema_ddl), data_path)
        else:
            self.replace_table(
                table,
                self.spark.sql(
                    f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema_ddl}>>))"
                ),
            )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, selecting the table's columns by name."""
        df.select(self.read(table).columns).write.insertInto(self._qualify(table))

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Create or replace a table from ``df``. The old data remains readable until the write completes."""
        published_df = tables.replace_table(df, self._folder(table))
        self._point(
            table,
            published_df.schema,
            tables.get_published_path(self.spark, self._folder(table)),
        )

    def replace_view(self, view: str, table: str, expressions: Sequence[str]) -> None:
        """Create or replace a view over a table. It is evaluated on read, so it includes rows added later."""
        query = f"SELECT {', '.join(expressions)} FROM {self._qualify(table)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._qualify(view)} AS {query}")

    def read(self, name: str) -> DataFrame:
        """Read a table or view from this database."""
        return self.spark.table(self._qualify(name))

    def _point(self, table: str, schema: StructType, data_path: str) -> None:
        qualified_name = self._qualify(table)
        location_clause = f"LOCATION {_quote_literal(data_path)}"
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET {location_clause}")
            if self.read(table).schema == schema:
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {location_clause}"
        )

    def _qualify(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"

    def _folder(self, table: str) -> str:
        return f"{self.location}/{table}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
