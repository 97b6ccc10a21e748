"""Test the physical plan properties that the library relies on at scale."""

import contextlib
import io

import pytest
from pyspark.sql.functions import col, when, xxhash64

from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.joins import lookup
from orderloom.operators.outputs import filter_by_currency, to_stored_payments
from orderloom.operators.ranking import top_n_per_group
from orderloom.plans.orders.enrichment import split_customer_name
from orderloom.plans.orders.records import payment_records
from orderloom.plans.risk.activity import double_charge_suspects
from orderloom.session import configured, materialize, scratch_scope, new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.filesystem import FileSystem

# Disable broadcast joins and lower the AQE size thresholds so a few thousand rows count as skewed.
SCALED_DOWN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


def explain_plan(df, mode="simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_payment_plan_parses_json_once_without_shuffle_or_python_udfs(
    spark, data_root, size
):
    orders_df = filter_accepted(
        validate_messages(read_dataset(spark, data_root / size, "order_messages"))
    )
    plan = explain_plan(to_stored_payments(filter_by_currency(orders_df)))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    assert "In(order_currency" in explain_plan(
        payment_records(spark, small_data), "formatted"
    )
    plan = explain_plan(split_customer_name(spark, small_data), "formatted")
    assert "ReadSchema: struct<archive_id:bigint,customer_name:string>" in plan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    with configured(spark, SCALED_DOWN_SETTINGS):
        df = spark.range(60_000, numPartitions=8).select(
            key, xxhash64("id").alias("value")
        )
        joined_df = lookup(df, df.groupBy("key").count(), ["key"], how)
        result_df = joined_df.groupBy("key").max()
        assert len(result_df.collect()) == 40_001
        assert "skew=true" in explain_plan(result_df)


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    pre_shuffle_plan = explain_plan(top_n_per_group(df, ["key"], ["id"], 5)).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_windows_over_raw_rows_are_partitioned_by_chunk(
    spark, many_partitions, small_data
):
    plan = explain_plan(double_charge_suspects(spark, small_data))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(_chunk" in line for line in windows)


def test_materialize_writes_to_shared_scratch_directory(spark):
    scratch_dir = new_scratch_path(spark, "any").rsplit("/", 1)[0].removeprefix("file:")
    assert all(scratch_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    with scratch_scope():
        scoped_file = materialize(spark.range(3)).inputFiles()[0]
    unscoped_file = materialize(spark.range(3)).inputFiles()[0]
    with scratch_scope():
        fs = FileSystem(spark, unscoped_file)
    assert fs.exists(unscoped_file) and not fs.exists(scoped_file)
