"""Point-in-time significance test results after each delivery."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from liftline import storage
from liftline.experiment import USER_COL, VERSION_COL
from liftline.functions.numbers import MICROS_PER_DAY, MICROS_PER_MINUTE, floor_div
from liftline.operators.significance import (
    ARM_COUNTS,
    round_p_value,
    pivot_arm_counts,
    with_two_by_two_test,
)
from liftline.operators.visitors import filter_versioned_events
from liftline.sources.batch_tables import KeyedTable, day_partition
from liftline.streaming.job import LiveJob
from liftline.streaming.visitor_state import VisitorStateTable, conversion_time


class SignificanceMonitor(LiveJob):
    """Adds a history row for each ``landed_at``, using only the data available at that time.

    Counts are updated incrementally from the visitors that a batch changed, so the visitor table is
    never fully recounted. A batch may contain several deliveries or part of one.
    """

    @cached_property
    def ledger(self) -> VisitorStateTable:
        """The visitor state table, based on arrival time."""
        return VisitorStateTable(self.spark, f"{self.folder}/visitors", self.experiment)

    @cached_property
    def history(self) -> KeyedTable:
        """The cumulative counts and test results after each delivery."""
        count_fields = ", ".join(f"{name} BIGINT" for name in ARM_COUNTS)
        schema = f"landed_at TIMESTAMP, {count_fields}, chi2 DOUBLE, p_value DOUBLE"
        partition_expr = day_partition(unix_micros("landed_at"))
        return KeyedTable(
            self.spark, f"{self.folder}/history", schema, ["landed_at"], partition_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_versioned_events(stream_df, self.experiment).select(
            USER_COL, VERSION_COL, "event_name", "landed_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df):
            events_df = batch_df.filter(
                self.experiment.is_view_or_click & col(USER_COL).isNotNull()
            )
            self.ledger.merge(events_df, unix_micros("landed_at"), batch_id)
            visitor_deltas_df = self._gains(batch_id).unionByName(
                batch_df.select("landed_at"), allowMissingColumns=True
            )
            deltas_df = storage.checkpoint(
                pivot_arm_counts(visitor_deltas_df, self.experiment, by=["landed_at"])
            )
        start_micros = deltas_df.agg(unix_micros(F.min("landed_at"))).first()[0]
        if start_micros is not None:
            totals_df = _compute_running_totals(
                self._history_from(start_micros, batch_id), deltas_df
            ).filter(unix_micros("landed_at") >= start_micros)
            self.history.write(
                with_two_by_two_test(totals_df).withColumn(
                    "p_value", round_p_value("p_value")
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.history.read()

    def _history_from(self, start_micros: int, batch_id: int) -> DataFrame:
        """Read totals from ``start_micros`` onward (usually none) plus the latest prior row, pruning older partitions."""
        days = self.history.parts(before=batch_id)
        is_before = unix_micros("landed_at") < start_micros
        partitions = [day for day in days if day < start_micros // MICROS_PER_DAY][
            -1:
        ] + [day for day in days if day >= start_micros // MICROS_PER_DAY]
        recent_df = self.history.read(before=batch_id, parts=partitions)
        return (
            recent_df.filter(is_before)
            .orderBy(desc("landed_at"))
            .limit(1)
            .union(recent_df.filter(~is_before))
        )

    def _gains(self, batch_id: int) -> DataFrame:
        """Return count deltas for changed exposure or conversion times: +1 at the new time, -1 at the previous one."""
        times_by_increment = {
            (1, 0): (col("first_view"), col("former_first_view")),
            (0, 1): (
                conversion_time("first_view", "first_click"),
                conversion_time("former_first_view", "former_first_click"),
            ),
        }
        deltas = [
            struct(
                when(~new_time.eqNullSafe(previous_time), timestamp_micros(time)).alias(
                    "landed_at"
                ),
                lit(sign * visitors).alias("visitors"),
                lit(sign * conversions).alias("conversions"),
            )
            for (visitors, conversions), (
                new_time,
                previous_time,
            ) in times_by_increment.items()
            for time, sign in ((new_time, 1), (previous_time, -1))
        ]
        changes_df = self.ledger.table.changes(batch_id)
        return changes_df.select(VERSION_COL, inline(array(*deltas))).filter(
            "landed_at IS NOT NULL"
        )


def _compute_running_totals(history_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Add the cumulative deltas at each arrival time to the latest stored totals, which are also the largest.

    The running sum is partitioned by minute, so only the per-minute subtotals are sorted in a single task.
    """

    def build_subtotals(window: WindowSpec | None = None) -> Column:
        aggregates = {
            "stored": F.max("stored"),
            **{name: F.sum(name) for name in ARM_COUNTS},
        }
        return struct(
            *(
                (agg.over(window) if window else agg).alias(name)
                for name, agg in aggregates.items()
            )
        )

    stored_df = history_df.select("landed_at", struct(*ARM_COUNTS).alias("stored"))
    combined_df = stored_df.unionByName(deltas_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "minute", floor_div(unix_micros("landed_at"), MICROS_PER_MINUTE)
    )
    minute_totals_df = (
        combined_df.groupBy("minute")
        .agg(build_subtotals().alias("own"))
        .select("minute", "own.*")
    )
    prior_totals = build_subtotals(
        Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    )
    running_df = combined_df.withColumn(
        "within", build_subtotals(Window.partitionBy("minute").orderBy("landed_at"))
    )
    terms = [greatest("earlier.stored", "within.stored"), col("earlier"), col("within")]
    totals = [
        sum(coalesce(term[name], lit(0)) for term in terms).alias(name)
        for name in ARM_COUNTS
    ]
    joined_df = running_df.join(
        minute_totals_df.select("minute", prior_totals.alias("earlier")), "minute"
    )
    return joined_df.select("landed_at", *totals).distinct()
