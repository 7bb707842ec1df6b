"""Check that query plans scale: no Python UDFs, cross joins or single-task bottlenecks."""

import re
from itertools import accumulate

import pytest
from py4j.protocol import CALL_COMMAND_NAME
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from tests.building import to_multiset
from tests.comparing import assert_matches_sql
from tillhouse.cli import REPORTS
from tillhouse.operators.copies import repeat_rows
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ranking import compute_running_totals
from tillhouse.reports.sql import SALES_CUBE_SQL
from tillhouse.sources import scratch
from tillhouse.sources.files import FileSystem

FORBIDDEN_OPERATORS = r"EvalPython|InPandas|CartesianProduct|BroadcastNestedLoopJoin"
SINGLE_PARTITION_WINDOW = r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_all_report_steps_have_scalable_plans(spark, dataset, monkeypatch, name):
    step_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        step_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    step_dfs.append(REPORTS[name](spark, dataset))
    for df in step_dfs:
        assert not re.search(
            f"{FORBIDDEN_OPERATORS}|{SINGLE_PARTITION_WINDOW}", get_executed_plan(df)
        )
        assert (
            "strategy=broadcast" not in df._jdf.queryExecution().analyzed().toString()
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, dataset):
    expected_schema = (
        "ReadSchema: struct<store_id:string,quantity_sold:int,total_amount:double>"
    )
    assert expected_schema in get_executed_plan(
        REPORTS["revenue_by_store"](spark, dataset)
    )
    error_filter_plan = get_executed_plan(REPORTS["error_log_filter"](spark, dataset))
    assert re.search("PushedFilters.*StringContains", error_filter_plan)


@pytest.mark.parametrize(
    "limit", ["-1", "3k"], ids=["no small dimension", "small stores"]
)
def test_cube_matches_sql_with_non_broadcast_dimensions(
    spark, dataset, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    cube_df = REPORTS["sales_cube"](spark, dataset)
    assert "SortMergeJoin" in get_executed_plan(cube_df)
    assert_matches_sql(cube_df, SALES_CUBE_SQL, dataset)


def test_top_n_limit_is_applied_before_shuffle(spark, dataset):
    plan = get_executed_plan(REPORTS["top_customers_per_store"](spark, dataset))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_join_aggregate_splits_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key").selectExpr(
        "sum(id * count)"
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = (
        spark.range(3)
        .withColumn("times", col("id") ** 12)
        .selectExpr("id", "int(times)")
    )
    copies_df = repeat_rows(df, "times", slice_size=50).withColumn(
        "task", spark_partition_id()
    )
    assert to_multiset(copies_df, "id", "copy_no") == {
        (1, 1): 1,
        **{(2, n): 1 for n in range(1, 4097)},
    }
    assert max(to_multiset(copies_df, "task").values()) < 4096 / 4


def test_running_totals_continue_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).withColumn(
        "value", greatest(col("id") * 7 % 100 - 50, lit(-10))
    )
    weights = {"place": lit(1), "so_far": col("value")}
    ranked_df, totals = compute_running_totals(df, [desc("value"), "id"], weights)

    rows = ranked_df.orderBy(desc("value"), "id").collect()
    assert [row.place for row in rows] == list(range(1, 1001))
    assert [row.so_far for row in rows] == list(accumulate(row.value for row in rows))
    assert totals == {"place": 1000, "so_far": rows[-1].so_far}


def test_glob_avoids_per_path_py4j_calls(spark, tmp_path, monkeypatch):
    base_dir = tmp_path / "odd [1] %20"
    names = {
        f"day={n % 3}/{name}{n}" for n in range(100) for name in ("part-", "é ,%41\n")
    }
    for name in names:
        (base_dir / name).mkdir(parents=True)
    fs = FileSystem(spark, str(base_dir))
    client = spark.sparkContext._gateway._gateway_client
    original_send, calls = client.send_command, []

    def record_command(command, *args, **kwargs):
        calls.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_command)
    assert sorted(fs.glob(str(base_dir), "day=*/*")) == sorted(names)
    assert 0 < sum(command.startswith(CALL_COMMAND_NAME) for command in calls) < 10
    assert fs.glob(str(base_dir), "absent") == fs.glob(str(base_dir), "absent/*") == []


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    paths = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert paths and all(checkpoint_dir in path for path in paths)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_dir(spark)


def test_cleanup_removes_only_temporary_results(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_steps(spark):
        path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert not FileSystem(spark, path).exists(path)
    assert retained_df.count() == 3
