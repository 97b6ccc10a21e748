"""Approximate distinct payer counts over any period, using compact daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_date,
    unix_date,
    xxhash64,
)

from orderloom.schemas import NAME_FIELDS
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.table import Table

PAYER_SKETCH_SCHEMA = "currency string, day date, payments bigint, payers binary"

# 2^14 registers: a sketch of at most 16 KB with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def sketch_payers(payments: DataFrame) -> DataFrame:
    """Build one ``PAYER_SKETCH_SCHEMA`` row per currency and day.

    Payers are identified by first and last name.
    """
    return (
        payments.dropna(subset=list(NAME_FIELDS))
        .groupBy("currency", to_date("written_at").alias("day"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(xxhash64(*NAME_FIELDS), _HLL_LG_CONFIG_K).alias("payers"),
        )
    )


def estimate_payers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct payers using only the sketches.

    A day may have multiple sketches, e.g. when late-arriving payments were sketched separately.
    """
    daily = sketches.groupBy("currency", "day").agg(
        F.sum("payments").alias("payments"), hll_union_agg("payers").alias("payers")
    )
    window = Window.partitionBy("currency").orderBy(unix_date("day"))
    merged_sketch = hll_union_agg("payers")
    return daily.select(
        "currency",
        "day",
        "payments",
        hll_sketch_estimate("payers").alias("payers_day"),
        hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "payers_7d"
        ),
        hll_sketch_estimate(merged_sketch.over(window)).alias("payers_to_date"),
    )


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily payer sketches to a table, and estimate distinct payers from that table."""
    sketch_table = Table(
        spark, new_scratch_path(spark, "payer-sketches"), PAYER_SKETCH_SCHEMA
    )
    sketch_table.append(sketch_payers(read_dataset(spark, data_dir, "payment_history")))
    return estimate_payers(sketch_table.read())
