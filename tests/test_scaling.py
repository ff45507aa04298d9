"""Scalability tests for query plans and the helpers that handle large datasets."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number

from liftline import storage
from liftline.models import page_chain
from liftline.operators import segments, sketches, skew, strata
from liftline.operators.ordering import OrderedGroups
from liftline.queries.catalogue import get_all_queries
from liftline.sources.batch_tables import KeyedTable
from liftline.sources.tables import read_table
from tests.builders import CLICK, VIEW, A, B, make_event, make_dataframe
from tests.comparison import assert_rows, collect_rows, session_settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def as_on_large_data(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows share a hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 11 > 0 THEN string(id % 40) END AS key"
    return spark.range(6000, numPartitions=6).selectExpr(
        "id", key_expr, "if(id % 7 = 0, NULL, hash(id) % 100) AS value"
    )


def test_conversion_rates_use_single_scan_with_column_pruning_and_filter_pushdown(
    spark, data_root
):
    plan = get_executed_plan(
        get_all_queries()["conversion_rates"](spark, str(data_root / "sf0.001"))
    )
    (read_schema,) = re.findall(r"ReadSchema: (\S+)", plan)
    pruned_params_type = "array<struct<key:string,value:struct<string_value:string>>>"
    assert (
        read_schema
        == f"struct<event_name:string,event_params:{pruned_params_type},user_pseudo_id:string>"
    )
    assert "In(event_name, [page_view,purchase_click])" in plan
    assert "Join" not in plan and "lambda" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "approx_event_overview",
        "approx_heavy_hitters",
        "attribution_comparison",
        "balanced_assignment",
        "chi_squared_test",
        "conversion_funnel",
        "cross_version_users",
        "engagement_variance_reduction",
        "event_param_profile",
        "export_delay_restatement",
        "exposure_cohort_retention",
        "heavy_user_sensitivity",
        "sequential_daily_test",
    ],
)
def test_query_scans_once_without_cross_joins_or_python_udfs(spark, data_root, name):
    plan = get_executed_plan(get_all_queries()[name](spark, str(data_root / "sf0.001")))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|InArrow", plan)


def test_version_is_looked_up_once_per_event(spark, data_root):
    assert (
        get_executed_plan(
            get_all_queries()["base_events"](spark, str(data_root / "sf0.001"))
        ).count("array_position")
        == 1
    )


@pytest.mark.parametrize(
    "operator",
    [
        segments.conversion_cube,
        sketches.engagement_quantiles,
        strata.stratum_counts,
        page_chain.transitions,
    ],
)
def test_unused_nested_fields_are_pruned(spark, data_root, operator):
    plan = get_executed_plan(
        operator(read_table(spark, data_root / "sf0.001", "web_events"))
    )
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "string_value" in read_schemas
    assert not re.search("double_value|operating_system|[<,]source:", read_schemas)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_cube_partition_count_scales_with_view_count(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    views = [
        make_event(f"u{n}", VIEW, A, device={"category": category})
        for n in range(num_tasks)
        for category in ("tv", None)
    ]
    cube_df = segments.conversion_cube(
        make_dataframe(spark, "web_events", [*views, make_event("u0", CLICK, B)]),
        rows_per_task=32,
    )
    pre_explode_plan = get_executed_plan(cube_df).split("Generate", 1)[1]
    assert re.search(r"Exchange hashpartitioning\(.*?(\d+)\)", pre_explode_plan)[
        1
    ] == str(num_tasks)
    assert_rows(
        cube_df.select("visitors", "conversions"), [(num_tasks, 1)] * (8 * 2 + 8)
    )


def test_keyed_table_filters_rows_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])
    for batch_id in range(2):
        table.write(spark.range(1000).withColumn("value", lit(batch_id)), batch_id)
    matched_df = table.read(matching=spark.range(7, 8))
    plan = get_executed_plan(matched_df)
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("BroadcastHashJoin")
        < plan.index("FileScan")
    )
    assert_rows(matched_df, [(7, 1)])


def test_size_estimates_stay_bounded_across_iterative_joins(spark, tmp_path):
    df = spark.range(10)
    for _ in range(4):
        df = storage.stored(df.join(df, "id"), str(tmp_path))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_each_json_line_is_parsed_once(spark, data_root):
    assert (
        get_executed_plan(
            get_all_queries()["feedback_ratings"](spark, str(data_root / "sf0.001"))
        ).count("parseJson")
        == 1
    )


def test_sliced_running_aggregates_match_window_functions(lopsided):
    value_col = col("value")
    sort_order = [desc(col("id") % 5), asc("id")]
    ordered_groups = OrderedGroups.sorted(lopsided, ["key"], sort_order)
    assert (
        ordered_groups.rows.where("key = 'hot'").select("_slice").distinct().count() > 1
    )
    with_sums = ordered_groups.row_number("n").running_sum("sum", value_col, "total")
    with_aggregates = with_sums.running_max("max", value_col).min_from_here_on(
        "min", value_col
    )
    window = Window.partitionBy("key").orderBy(*sort_order)
    expected_df = lopsided.withColumns(
        {
            "n": row_number().over(window),
            "sum": F.sum(value_col).over(window),
            "total": F.sum(value_col).over(Window.partitionBy("key")),
            "max": F.max(value_col).over(window),
            "min": F.min(value_col).over(
                window.rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    assert_rows(
        with_aggregates.to_frame().select(expected_df.columns),
        collect_rows(expected_df),
    )


def test_salted_totals_match_window_functions(lopsided):
    actual_df = skew.with_group_totals(
        lopsided, ["key"], "id", total=(F.sum, col("value"))
    )
    assert_rows(
        actual_df,
        collect_rows(
            lopsided.withColumn("total", F.sum("value").over(Window.partitionBy("key")))
        ),
    )


def test_join_with_aggregate_splits_skewed_partition(spark, lopsided):
    aggressive_skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with session_settings(spark, aggressive_skew_conf):
        assert "skew=true" in get_executed_plan(
            lopsided.join(
                skew.prepare_for_skew_join(lopsided.groupBy("key").count()),
                "key",
                "left",
            )
        )


def test_broadcasts_only_when_row_count_is_within_limit(spark, lopsided):
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_executed_plan(
        lopsided.join(skew.broadcast_if_small(lookup_df, limit=10), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        lopsided.join(skew.broadcast_if_small(lookup_df, limit=9), "id")
    )


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_prefilter_keeps_all_matches_with_or_without_broadcast(
    spark, lopsided, limit, join
):
    filtered_df = skew.prefilter_by_keys(
        lopsided,
        spark.createDataFrame([("hot",), ("hot",), (None,)], "key string"),
        limit,
    )
    assert join in get_executed_plan(filtered_df)
    assert_rows(filtered_df, collect_rows(lopsided.where("key = 'hot' OR key IS NULL")))


def test_working_directory_on_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert storage.generate_folder_path(configured_session, "x").startswith(
        "hdfs:///shared/liftline/x_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.generate_folder_path(make_cluster_session({}), "x")


def test_temporary_folder_cleanup_preserves_sibling_folders(spark):
    with storage.temporary_folder(spark, "outer") as outer_dir:
        with storage.temporary_folder(spark, "inner") as inner_dir:
            storage.touch(spark, f"{inner_dir}/file")
        assert Path(inner_dir).parent == Path(outer_dir).parent
        assert storage.exists(spark, outer_dir) and not storage.exists(spark, inner_dir)
