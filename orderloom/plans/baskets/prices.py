"""Infer list prices from the prices charged in carts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnull,
    lag,
    min_by,
    struct,
    to_date,
    when,
)

from orderloom.functions.money import reported, to_money
from orderloom.operators.outputs import filter_by_currency
from orderloom.sources.datasets import read_dataset

_LISTING_KEYS = ("item_id", "order_currency")


def compute_daily_prices(archive: DataFrame) -> DataFrame:
    """Compute the modal price (lowest if tied) and total units per item, currency and day."""
    modal_price = F.min(struct(-col("count"), isnull("price"), "price"))["price"]
    return (
        filter_by_currency(archive)
        .select("order_currency", "received_at", inline("order_items"))
        .filter(col("id").isNotNull() & (col("price") > 0))
        .groupBy(
            col("id").alias("item_id"),
            "order_currency",
            to_date("received_at").alias("day"),
            to_money("price").alias("price"),
        )
        .count()
        .groupBy(*_LISTING_KEYS, "day")
        .agg(modal_price.alias("price"), F.sum("count").alias("units"))
    )


def build_price_periods(archive: DataFrame) -> DataFrame:
    """Group consecutive selling days with the same price into periods.

    Sales are aggregated first, so the windows process one row per day rather than per sale.
    """
    listing_window = Window.partitionBy(*_LISTING_KEYS).orderBy("day")
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    return (
        compute_daily_prices(archive)
        .withColumn("price_before", lag("price").over(listing_window))
        .withColumn(
            "first_day", F.max(when(price_changed, col("day"))).over(listing_window)
        )
        .groupBy(*_LISTING_KEYS, "first_day")
        .agg(
            F.max("day").alias("last_day"),
            reported(F.max("price")).alias("price"),
            F.sum("units").alias("units"),
            reported(min_by("price_before", "day")).alias("previous_price"),
        )
    )


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's price history per currency."""
    return build_price_periods(read_dataset(spark, data_dir, "order_archive"))
