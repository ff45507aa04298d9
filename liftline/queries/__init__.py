"""Built-in queries. Each takes a SparkSession and a data folder and returns a DataFrame.

Queries that depend on event or version names also take an ``experiment``.

The data folder contains the Parquet tables listed in ``liftline.sources.tables``. Queries that persist
tables take a ``tables_dir``, where reruns overwrite or update them; several queries may share
one. If it is omitted, tables are written to a new folder under ``spark.checkpoint.dir``.

Most queries are followed by a ``*_SQL`` constant: a reference implementation in DuckDB SQL, written
for clarity rather than for scale. The tests compare each query against its reference.
"""
