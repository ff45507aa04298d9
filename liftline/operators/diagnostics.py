"""Validity checks for experiment results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    asc_nulls_last,
    bitwise_not,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lag,
    lit,
    row_number,
    sequence,
    sha2,
    struct,
    substr,
    try_divide,
    when,
)

from liftline.experiment import (
    DEFAULT_EXPERIMENT,
    TIMESTAMP_COL,
    USER_COL,
    VERSION_COL,
    Experiment,
)
from liftline.functions.distributions import chi_squared_tail
from liftline.operators import visitors
from liftline.operators.significance import with_two_by_two_test, with_verdict
from liftline.operators.timelines import build_spans_around_anchor, time_slot

# One split for each hex digit of a SHA-256 digest.
AA_SPLITS = 64


def check_sample_ratio(
    round_events: DataFrame,
    round_plan: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Test each ``round_id`` for sample ratio mismatch (SRM) against its planned visitor split."""
    group_keys = ["round_id", VERSION_COL]
    counts = (
        round_events.filter(experiment.is_view)
        .groupBy(*group_keys)
        .agg(count_distinct(USER_COL).alias("observed"))
    )
    plan_with_counts = (
        round_plan.filter(col("planned_weight") > 0)
        .join(counts, group_keys, "left")
        .fillna(0, "observed")
    )
    round_window = Window.partitionBy("round_id")
    observed = col("observed")
    expected = col("expected")
    weight = col("planned_weight").cast("double")
    expected_expr = (
        F.sum(observed).over(round_window) * weight / F.sum(weight).over(round_window)
    )
    cells = plan_with_counts.select(
        *group_keys, observed, expected_expr.alias("expected")
    )
    dof = count("*").over(round_window) - 1
    statistic = F.sum(try_divide(F.pow(observed - expected, 2), expected)).over(
        round_window
    )
    test_results = cells.withColumns(
        {"dof": dof, "chi2": when(dof > 0, statistic)}
    ).withColumn("p_value", chi_squared_tail(col("chi2"), col("dof")))
    return with_verdict(test_results.drop("dof"), experiment, "is_mismatch")


def run_aa_calibration(
    results: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run A/A tests on 64 independent 50/50 splits of the control; expect a false positive rate near ``alpha``."""
    assignments = (
        results.filter(experiment.is_control & col(USER_COL).isNotNull())
        .select("is_converted", sha2(USER_COL, 256).cast("binary").alias("digest"))
        .withColumn("split_no", explode(sequence(lit(1), lit(AA_SPLITS))))
        .withColumn("is_left", substr("digest", "split_no", lit(1)) < lit(b"8"))
    )
    count_conditions = {
        "visitors_left": col("is_left"),
        "conversions_left": col("is_left") & col("is_converted"),
        "visitors_right": ~col("is_left"),
        "conversions_right": ~col("is_left") & col("is_converted"),
    }
    counts = assignments.groupBy("split_no").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    splits = results.sparkSession.range(1, AA_SPLITS + 1, numPartitions=1).selectExpr(
        "int(id) AS split_no"
    )
    test_results = with_two_by_two_test(
        splits.join(counts, "split_no", "left").fillna(0), list(count_conditions)
    )
    return with_verdict(test_results, experiment, "false_alarm")


def cross_version_users(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find users who viewed multiple versions and count their version switches.

    Views are ordered by time, then version. Switches are counted within each time slot, and then
    across slot boundaries by comparing the last version of one slot with the first of the next.
    """
    version = col(VERSION_COL)
    user_window = Window.partitionBy(USER_COL)
    slot_summaries = (
        _build_version_spans(events, experiment)
        .withColumns(
            {
                "is_mixed": F.min(version).over(user_window)
                != F.max(version).over(user_window),
                "is_converted": F.max(version.isNull()).over(user_window),
            }
        )
        .filter(col("is_mixed") & version.isNotNull())
        .groupBy(USER_COL, "is_converted", "slot")
        .agg(
            collect_set(version).alias("versions"),
            F.min(struct("first_time", version)).alias("first"),
            F.max(struct("last_time", version)).alias("last"),
            F.sum("switches").alias("switches"),
        )
    )
    previous_version = lag(col("last")[VERSION_COL]).over(user_window.orderBy("slot"))
    return (
        slot_summaries.withColumn(
            "is_switch", col("first")[VERSION_COL] != previous_version
        )
        .groupBy(USER_COL)
        .agg(
            array_sort(array_distinct(flatten(collect_set("versions")))).alias(
                "versions"
            ),
            F.min("first")[VERSION_COL].alias("first_version"),
            F.max("last")[VERSION_COL].alias("last_version"),
            (F.sum("switches") + count_if("is_switch")).alias("switches"),
            F.max("is_converted").alias("is_converted"),
        )
    )


def _build_version_spans(events: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the first and last view times and the switches to each version, per user and time slot.

    A user's clicks are collapsed into one row with a null slot and version.
    """
    distinct_events = (
        visitors.filter_views_and_clicks(events, experiment)
        .select(
            USER_COL,
            *(
                when(experiment.is_view, col(name)).alias(name)
                for name in (TIMESTAMP_COL, VERSION_COL)
            ),
        )
        .distinct()
        .withColumn("slot", time_slot())
    )
    previous_version = lag(VERSION_COL).over(
        Window.partitionBy(USER_COL, "slot").orderBy(TIMESTAMP_COL, VERSION_COL)
    )
    return (
        distinct_events.withColumn("is_switch", col(VERSION_COL) != previous_version)
        .groupBy(USER_COL, "slot", VERSION_COL)
        .agg(
            F.min(TIMESTAMP_COL).alias("first_time"),
            F.max(TIMESTAMP_COL).alias("last_time"),
            count_if("is_switch").alias("switches"),
        )
    )


def find_orphan_conversions(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Find (user, version) pairs with no view at or before their first click, and classify the ``reason``."""
    user_versions = (
        visitors.filter_views_and_clicks(events, experiment)
        .groupBy(USER_COL, VERSION_COL)
        .agg(
            F.min(when(experiment.is_click, col(TIMESTAMP_COL))).alias("first_click"),
            F.min(when(experiment.is_view, col(TIMESTAMP_COL))).alias("first_view"),
        )
    )
    first_click = col("first_click")
    first_view = col("first_view")
    reason = (
        when(first_view.isNotNull(), "click_before_view")
        .when(count(first_view).over(Window.partitionBy(USER_COL)) > 0, "other_version")
        .otherwise("no_view")
    )
    return user_versions.withColumn("reason", reason).filter(
        first_click.isNotNull() & (first_view.isNull() | (first_view > first_click))
    )


def heavy_user_sensitivity(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT, percentile: int = 99
) -> DataFrame:
    """Compute traffic and conversion per version, split by whether a user's event volume exceeds the percentile.

    The percentile is exact. It is computed from a histogram of per-user volumes, which stays small
    because N events yield at most sqrt(2N) distinct volumes.
    """
    user_versions = (
        visitors.filter_versioned_events(
            events.filter(col(USER_COL).isNotNull()), experiment
        )
        .groupBy(USER_COL, VERSION_COL)
        .agg(
            count("*").alias("event_rows"),
            count_if(experiment.is_view).alias("page_views"),
            F.max(experiment.is_click).alias("clicked"),
        )
    )
    user_window = Window.partitionBy(USER_COL)
    is_visitor = col("page_views") > 0
    histogram = (
        user_versions.withColumns(
            {
                "volume": F.sum("event_rows").over(user_window),
                "is_converted": F.max("clicked").over(user_window),
                "stands_for_user": col(VERSION_COL)
                == F.min(VERSION_COL).over(user_window),
            }
        )
        .groupBy("volume", VERSION_COL)
        .agg(
            count_if("stands_for_user").alias("users"),
            count_if(is_visitor).alias("visitors"),
            count_if(is_visitor & col("is_converted")).alias("conversions"),
            F.sum("page_views").alias("page_views"),
        )
    )
    global_window = Window.partitionBy()
    reaches_percentile = (
        F.sum("users").over(global_window.orderBy("volume")) * 100
        >= F.sum("users").over(global_window) * percentile
    )
    with_threshold = histogram.withColumn(
        "candidate", when(reaches_percentile, col("volume"))
    ).withColumn("volume_limit", F.min("candidate").over(global_window))
    return (
        with_threshold.filter(col("visitors") > 0)
        .groupBy(
            VERSION_COL,
            (col("volume") > col("volume_limit")).alias("is_heavy"),
            "volume_limit",
        )
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum("conversions").alias("conversions"),
            (F.sum("conversions") / F.sum("visitors")).alias("conversion_rate"),
            F.sum("page_views").alias("page_views"),
        )
    )


def analyse_carryover(
    results: DataFrame,
    round_events: DataFrame,
    experiment: Experiment = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Break down the current experiment's conversion by the version each user last viewed in an earlier round."""
    latest_round_sort_key = struct(
        bitwise_not("round_id"), VERSION_COL
    )  # Ties go to the smallest version.
    previous_versions = (
        round_events.filter(
            experiment.is_view
            & col(VERSION_COL).isNotNull()
            & col(USER_COL).isNotNull()
        )
        .groupBy(USER_COL)
        .agg(F.min(latest_round_sort_key)[VERSION_COL].alias("previous_version"))
    )
    counts = visitors.count_by_version(
        results.join(previous_versions, USER_COL, "left"), by=["previous_version"]
    )
    return counts.withColumn("conversion_rate", col("conversions") / col("visitors"))


def attribution_comparison(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Count converted users per version under four attribution rules.

    ``by_user`` credits every version the user viewed, and ``by_version`` credits the version clicked.
    ``first_touch`` and ``last_touch`` credit the earliest and latest view at or before the user's first click.
    """
    is_view = experiment.is_view
    is_click = experiment.is_click
    spans = build_spans_around_anchor(
        visitors.filter_views_and_clicks(events, experiment),
        [USER_COL],
        [VERSION_COL, "event_name"],
        is_click,
    )
    is_touch = is_view & (col("last_time") <= col("anchor"))
    user_versions = spans.groupBy(USER_COL, VERSION_COL).agg(
        F.max(is_view).alias("viewed"),
        F.max(col("anchor").isNotNull()).alias("by_user"),
        F.max(is_click).alias("by_version"),
        F.min(when(is_touch, col("first_time"))).alias("earliest"),
        F.max(when(is_touch, col("last_time"))).alias("latest"),
    )

    def is_attributed(order_by: Column) -> Column:
        rank = row_number().over(
            Window.partitionBy(USER_COL).orderBy(order_by, VERSION_COL)
        )
        return col("earliest").isNotNull() & (rank == 1)

    rules = ["by_user", "by_version", "first_touch", "last_touch"]
    return (
        user_versions.filter("viewed")
        .withColumns(
            {
                "first_touch": is_attributed(asc_nulls_last("earliest")),
                "last_touch": is_attributed(desc("latest")),
            }
        )
        .groupBy(VERSION_COL)
        .agg(
            count("*").alias("visitors"),
            *(count_if(rule).alias(rule) for rule in rules),
        )
    )
