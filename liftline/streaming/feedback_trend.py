"""Daily review counts and ratings, aggregated incrementally from JSON exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    lit,
    sha2,
    try_divide,
    unhex,
    unix_date,
    when,
)

from liftline import storage
from liftline.experiment import VERSION_COL
from liftline.functions import json_fields
from liftline.functions.numbers import MICROS_PER_SECOND, utc_date
from liftline.operators import documents
from liftline.operators.feedback import valid_rating
from liftline.sources.batch_tables import AppendTable, KeyedTable
from liftline.sources.schemas import FEEDBACK_LINES
from liftline.streaming.job import LiveJob

# Epoch values above this limit (the year 2096) are assumed to be in a unit other than seconds.
_MAX_EPOCH_SECONDS = 4_000_000_000
_DAILY_KEY_COLUMNS = ["review_day", VERSION_COL]
_SUM_COLUMNS = ("reviews", "rated_reviews", "low_ratings", "stars")


class FeedbackTrend(LiveJob):
    """Aggregates deduplicated review lines by the day they were written, and quarantines invalid lines.

    Lines are deduplicated by SHA-256 digest to keep the state table small.
    """

    input_schema = FEEDBACK_LINES
    arrival_column = "exported_at"

    @cached_property
    def quarantine(self) -> AppendTable:
        """Quarantine table for lines that are not JSON objects."""
        return AppendTable(
            self.spark,
            f"{self.folder}/quarantine",
            "line_id BIGINT, status STRING, line_text STRING",
        )

    @cached_property
    def counted(self) -> AppendTable:
        """Deduplication state, with one row per distinct review line processed so far."""
        schema = "digest BINARY, review_day DATE, test_version STRING, star_rating INT"
        partition_expr = coalesce(unix_date("review_day"), lit(-1))
        return AppendTable(self.spark, f"{self.folder}/counted", schema, partition_expr)

    @cached_property
    def trend(self) -> KeyedTable:
        """Totals per day and version; ``stars`` is the sum of valid ratings."""
        schema = "review_day DATE, test_version STRING, " + ", ".join(
            f"{name} BIGINT" for name in _SUM_COLUMNS
        )
        return KeyedTable(
            self.spark, f"{self.folder}/trend", schema, _DAILY_KEY_COLUMNS
        )

    def prepare(self, input_df: DataFrame) -> DataFrame:
        written_epoch = expr(documents.WRITTEN_EPOCH)
        return documents.parse_lines(input_df).select(
            "line_id",
            "status",
            when(col("status") != documents.STATUS_LOADED, col("line_text")).alias(
                "line_text"
            ),
            unhex(sha2("line_text", 256)).alias("digest"),
            when(
                written_epoch.between(0, _MAX_EPOCH_SECONDS),
                utc_date(floor(written_epoch) * MICROS_PER_SECOND),
            ).alias("review_day"),
            expr(json_fields.as_text(VERSION_COL)).alias(VERSION_COL),
            expr(json_fields.as_int("star_rating")).alias("star_rating"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_review = col("status") == documents.STATUS_LOADED
        with storage.cached(batch_df):
            self.quarantine.write(
                batch_df.filter(~is_review).select("line_id", "status", "line_text"),
                batch_id,
            )
            self.counted.write_unseen(
                batch_df.filter(is_review).select(
                    "digest", *_DAILY_KEY_COLUMNS, "star_rating"
                ),
                batch_id,
            )
        rating = valid_rating()
        increments = self.counted.read_batches([batch_id]).select(
            *_DAILY_KEY_COLUMNS,
            lit(1).alias("reviews"),
            rating.isNotNull().cast("int").alias("rated_reviews"),
            when(rating <= 2, 1).otherwise(0).alias("low_ratings"),
            rating.alias("stars"),
            lit(True).alias("is_changed"),
        )
        daily_totals = (
            increments.unionByName(
                self.trend.read(
                    batch_id, matching=increments.select(_DAILY_KEY_COLUMNS)
                ),
                allowMissingColumns=True,
            )
            .groupBy(*_DAILY_KEY_COLUMNS)
            .agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
                F.max("is_changed").alias("is_changed"),
            )
        )
        self.trend.write(daily_totals.filter("is_changed").drop("is_changed"), batch_id)

    def result(self) -> DataFrame:
        return (
            self.trend.read()
            .withColumn("average_star_rating", try_divide("stars", "rated_reviews"))
            .drop("stars")
        )
