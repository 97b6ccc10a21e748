"""Item demand: daily units sold, weekly top sellers, and demand rolled up to current item ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    lit,
    to_date,
    unix_date,
)

from orderloom.functions.times import week_start
from orderloom.operators.graph import resolve_chains
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.operators.stock import get_sold_units
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def count_daily_demand(sold_units: DataFrame) -> DataFrame:
    """Count units sold and distinct messages per item and day."""
    return (
        sold_units.groupBy("message_id", "item_id", to_date("sold_at").alias("day"))
        .count()
        .groupBy("item_id", "day")
        .agg(F.sum("count").alias("units"), count("*").alias("messages"))
    )


def count_weekly_demand(sold_units: DataFrame) -> DataFrame:
    """Count units sold per item and week. Weeks start on Monday."""
    week = week_start("sold_at").alias("week_start")
    return sold_units.groupBy("item_id", week).agg(count("*").alias("units"))


def rank_weekly_items(
    sold_units: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank the top sellers per week and category, with category share and previous-week units."""
    group_keys = ["week_start", "category"]
    item_window = Window.partitionBy("item_id").orderBy(unix_date("week_start"))
    weekly_demand = materialize(
        count_weekly_demand(sold_units)
        .withColumn(
            "previous_units", F.sum("units").over(item_window.rangeBetween(-7, -7))
        )
        .join(products.select("item_id", "category"), "item_id", "left")
        .fillna({"category": "unknown", "previous_units": 0})
    )
    category_totals = weekly_demand.groupBy(*group_keys).agg(
        F.sum("units").alias("all_units")
    )
    share = (col("units") / col("all_units")).alias("share")
    return (
        top_n_per_group(weekly_demand, group_keys, [desc("units"), "item_id"], top_n)
        .join(category_totals, group_keys)
        .select(*group_keys, "place", "item_id", "units", share, "previous_units")
    )


def estimate_hot_items(sold_units: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find items with at least ``min_share`` of a week's units, using a frequent-items sketch.

    The sketch is sized for an error below 5% of ``min_share``, and the reporting threshold is 90%
    of ``min_share``. As a result, no hot item is missed and no item below 80% of it is reported.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = int(100 / min_share)
    top_items = call_function(
        "approx_top_k", col("item_id"), lit(top_k), lit(max_tracked)
    )
    return (
        sold_units.groupBy(week_start("sold_at").alias("week_start"))
        .agg(top_items.alias("heavy"), count("*").alias("week_units"))
        .select(
            "week_start",
            inline("heavy").alias("item_id", "estimated_units"),
            "week_units",
        )
        .filter(col("estimated_units") >= col("week_units") * threshold)
    )


def resolve_successors(products: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Return each item's current successor, its units sold, and the total for that successor."""
    chains = resolve_chains(
        products.select("item_id", "replaced_by").toDF("node", "target")
    )
    demand = sold_units.groupBy("item_id").agg(count("*").alias("units"))
    items = materialize(
        chains.select("node", "status", "target", col("hops").cast("int"))
        .toDF("item_id", "status", "current_item_id", "hops")
        .join(demand, "item_id", "left")
        .fillna({"units": 0})
    )
    family_totals = (
        items.filter(col("status") == "resolved")
        .groupBy("current_item_id")
        .agg(F.sum("units").alias("family_units"))
    )
    return lookup(items, family_totals, ["current_item_id"])


def read_sold_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_sold_units(read_dataset(spark, data_dir, "stock_messages"))


def daily_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the units sold of each item per day, from the stored stock updates."""
    return count_daily_demand(read_sold_units(spark, data_dir))


def weekly_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five best-selling items of each category and week."""
    products = read_dataset(spark, data_dir, "products")
    return rank_weekly_items(read_sold_units(spark, data_dir), products)


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that make up at least one percent of a week's units."""
    return estimate_hot_items(read_sold_units(spark, data_dir))


def stock_item_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve replaced items to their current successor, so restocking uses the current id."""
    products = read_dataset(spark, data_dir, "products")
    return resolve_successors(products, read_sold_units(spark, data_dir))
