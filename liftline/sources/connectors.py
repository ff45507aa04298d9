"""Sources and sinks defined by a Spark format and its options.

Hosted warehouses and document stores publish Spark connectors. With the connector's JAR on the
classpath, an ``Endpoint`` reads and writes them through the same interface as files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, from_json, to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from liftline import storage
from liftline.sources.daily_tables import restore_blank_day, list_stored_days
from liftline.sources.schemas import select_fields, require_schema

_FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv"}
_SCHEMALESS_FORMATS = {"json", "csv"}


@dataclass(frozen=True)
class Endpoint:
    """A table accessed through a connector. Options may contain credentials, so ``repr`` omits them.

    Set ``schemaless`` for a store that would otherwise infer its schema by sampling, as document
    stores do. Set ``arrays_as_json`` for one without array support: ``tags`` is then serialized to the JSON
    string ``tags_json`` and parsed on read. ``table_option`` is the option key that holds the table name.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schemaless: bool = False
    arrays_as_json: bool = False
    table_option: str = "dbtable"

    @classmethod
    def files(cls, path: str, file_format: str = "parquet") -> Endpoint:
        """Create an endpoint for a file or a directory of files."""
        return cls(file_format, {"path": path})

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the schema's columns, applying the schema to schemaless stores and validating all others."""
        if self.format in _FILE_FORMATS - _SCHEMALESS_FORMATS:
            # Don't validate event_date as a partition column: it has no stored type, and Spark would infer a number.
            stored_schema = self._stored_schema(schema)
            data_columns = [
                name
                for name in stored_schema.names
                if name != "event_date" or not self._day_folders(spark)
            ]
            require_schema(
                spark.read.format(self.format).options(**self.options).load(),
                select_fields(stored_schema, *data_columns),
            )
        return self.read_back(spark, schema)

    def read_back(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read a table written with this schema. Data files are not inspected, so the table may have none."""
        return self.read_stored(spark, schema).select(schema.names)

    def read_stored(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Like ``read_back``, but return the stored columns followed by any arrays parsed from JSON."""
        reader = spark.read.format(self.format).options(**self.options)
        stored_schema = self._stored_schema(schema)
        if self.schemaless or self.format in _FILE_FORMATS:
            reader = reader.schema(stored_schema)
        df = require_schema(reader.load(), stored_schema).select(stored_schema.names)
        json_columns = self._json_columns(schema).items()
        df = df.withColumns(
            {
                name: from_json(json_name, schema[name].dataType)
                for name, json_name in json_columns
            }
        )
        return (
            restore_blank_day(df)
            if "event_date" in schema.names and self._day_folders(spark)
            else df
        )

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the stored result."""
        self._writer(df).save()
        return self.read_back(df.sparkSession, df.schema)

    def overwrite_days(self, df: DataFrame, days: Sequence[str] | None) -> DataFrame:
        """Overwrite the given days (all if ``None``) with ``df``. No other day is read or written.

        File formats are partitioned by ``event_date``, and the full table is returned. Connectors can only
        overwrite entire tables, so each day goes to its own ``<table>_YYYYMMDD`` table, and only the
        written days are returned.
        """
        if self.format in _FILE_FORMATS:
            self._overwrite_day_folders(df, days)
            return self.read_back(df.sparkSession, df.schema)
        with storage.temporary_folder(df.sparkSession, "days") as temp_dir:
            # Materialize before modifying any table, partitioned so that each day is scanned only once.
            staged_df = Endpoint.files(f"{temp_dir}/rows").overwrite_days(df, None)
            days = sorted(
                list_stored_days(df.sparkSession, f"{temp_dir}/rows")
                if days is None
                else set(days)
            )
            tables = {day: self.of_day(day) for day in days}
            written_dfs = [
                table.overwrite(staged_df.filter(col("event_date") == day))
                for day, table in tables.items()
            ]
        return reduce(DataFrame.unionByName, written_dfs, df.limit(0))

    def of_day(self, day: str) -> Endpoint:
        """Return the endpoint of the date-sharded table for ``day``."""
        if self.table_option not in self.options:
            raise ValueError(
                f"set table_option to the option that names the table; it is not {self.table_option!r}"
            )
        if not re.fullmatch(r"\w+", day, re.ASCII):
            raise ValueError(f"{day!r} cannot be part of a table's name")
        return replace(
            self,
            options={
                **self.options,
                self.table_option: f"{self.options[self.table_option]}_{day}",
            },
        )

    def _overwrite_day_folders(self, df: DataFrame, days: Sequence[str] | None) -> None:
        rebalanced_df = df.hint("rebalance", "event_date")
        if days is None:
            self._writer(rebalanced_df).option(
                "partitionOverwriteMode", "static"
            ).partitionBy("event_date").save()
            return
        with storage.cached(rebalanced_df):
            self._writer(rebalanced_df).option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("event_date").save()
            written_days = {
                row.event_date
                for row in rebalanced_df.select("event_date").distinct().take(len(days))
            }
        # Dynamic overwrite skips partitions that no longer have any rows, so clear them explicitly.
        for day in set(days) & (self._day_folders(df.sparkSession) - written_days):
            partition_path = f"{self.options['path']}/event_date={day}"
            self._writer(df.drop("event_date").limit(0)).option(
                "path", partition_path
            ).save()

    def _day_folders(self, spark: SparkSession) -> set[str]:
        return (
            list_stored_days(spark, self.options["path"])
            if self.format in _FILE_FORMATS
            else set()
        )

    def _json_columns(self, schema: StructType) -> dict[str, str]:
        """Map each array column that is serialized as JSON to its stored column name."""
        array_columns = [
            column.name for column in schema if isinstance(column.dataType, ArrayType)
        ]
        return (
            {name: f"{name}_json" for name in array_columns}
            if self.arrays_as_json
            else {}
        )

    def _stored_schema(self, schema: StructType) -> StructType:
        json_columns = self._json_columns(schema)
        return StructType(
            [
                (
                    StructField(json_columns[column.name], StringType())
                    if column.name in json_columns
                    else column
                )
                for column in schema
            ]
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        json_columns = self._json_columns(df.schema)
        serialized_df = df.withColumns(
            {name: to_json(name) for name in json_columns}
        ).withColumnsRenamed(json_columns)
        return (
            serialized_df.write.format(self.format)
            .options(**self.options)
            .mode("overwrite")
        )
