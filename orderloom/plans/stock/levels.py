"""Stock levels. A stocktake resets an item's level; later deliveries and sales adjust it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, when, zeroifnull

from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.sequences import Sequences
from orderloom.operators.stock import (
    get_latest_stock_counts,
    filter_movements_by_kind,
    stock_changes,
)
from orderloom.plans.stock.demand import read_sold_units
from orderloom.sources.datasets import read_dataset


def compute_stock_levels(movements: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Compute stock on hand from each item's latest count and the changes strictly after it."""
    latest_counts = get_latest_stock_counts(movements)
    changes_since_count = (
        lookup(stock_changes(movements, sold_units), latest_counts, ["item_id"])
        .filter(isnull("counted_at") | (col("at") > col("counted_at")))
        .select("item_id", "delivered", "sold")
    )
    return (
        union_by_name([latest_counts, changes_since_count])
        .groupBy("item_id")
        .agg(
            F.max("counted_at").alias("counted_at"),
            F.max("counted").alias("counted"),
            zeroifnull(F.sum("delivered")).alias("delivered"),
            zeroifnull(F.sum("sold")).alias("sold"),
        )
        .withColumn("on_hand", zeroifnull("counted") + col("delivered") - col("sold"))
    )


def find_stockouts(movements: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Find the periods when an item's stock was at or below zero, with the units sold in each."""
    level = col("flow") + zeroifnull("correction")
    in_stock = (level > 0).cast("int")
    timeline = (
        _build_timeline(movements, sold_units)
        .running_sum(moments_in_stock=in_stock)
        .rows
    )
    # Gaps and islands: a stockout and the event that ends it share a count of prior in-stock rows.
    out_of_stock = level <= 0
    return (
        timeline.groupBy(
            "item_id", (col("moments_in_stock") - in_stock).alias("period")
        )
        .agg(
            F.min(when(out_of_stock, col("at"))).alias("out_from"),
            F.min(when(~out_of_stock, col("at"))).alias("back_at"),
            F.min(level).alias("lowest_level"),
            F.sum(when(out_of_stock, col("sold"))).alias("units_sold"),
        )
        .dropna(subset="out_from")
        .drop("period")
    )


def compare_stocktakes(movements: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Compare each stocktake after an item's first with the level expected from the previous one.

    ``shrinkage`` is the number of units lost between the two; a negative value means a surplus.
    """
    expected = col("flow") + col("correction_before")
    return (
        _build_timeline(movements, sold_units)
        .previous(correction_before=col("correction"))
        .rows.dropna(subset=["counted", "correction_before"])
        .select(
            "item_id",
            col("at").alias("counted_at"),
            expected.alias("expected"),
            "counted",
            (expected - col("counted")).alias("shrinkage"),
        )
    )


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's current stock level."""
    movements = read_dataset(spark, data_dir, "stock_movements")
    return compute_stock_levels(movements, read_sold_units(spark, data_dir))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each item was out of stock."""
    movements = read_dataset(spark, data_dir, "stock_movements")
    return find_stockouts(movements, read_sold_units(spark, data_dir))


def stocktake_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stocktake against recorded sales and deliveries."""
    movements = read_dataset(spark, data_dir, "stock_movements")
    return compare_stocktakes(movements, read_sold_units(spark, data_dir))


def _build_timeline(movements: DataFrame, sold_units: DataFrame) -> Sequences:
    """Order each item's events. Stock is cumulative ``flow`` plus the latest ``correction``."""
    return (
        Sequences.of(
            _aggregate_stock_events(movements, sold_units), ["item_id"], ["at"]
        )
        .running_sum(flow=col("delivered") - col("sold"))
        .last_known(correction=col("counted") - col("flow"))
    )


def _aggregate_stock_events(movements: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Aggregate deliveries, sales and stocktakes into one row per item and timestamp."""
    stocktakes = filter_movements_by_kind(movements, "count").select(
        "item_id", col("moved_at").alias("at"), "movement_id", "quantity"
    )
    return (
        union_by_name([stock_changes(movements, sold_units), stocktakes])
        .groupBy("item_id", "at")
        .agg(
            zeroifnull(F.sum("delivered")).alias("delivered"),
            zeroifnull(F.sum("sold")).alias("sold"),
            max_by("quantity", "movement_id").alias("counted"),
        )
    )
