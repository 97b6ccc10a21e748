"""Reorder suggestions based on stock levels and recent demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    datediff,
    greatest,
    lit,
    to_date,
    try_divide,
    zeroifnull,
)

from orderloom.plans.stock.demand import read_sold_units
from orderloom.plans.stock.levels import compute_stock_levels
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def suggest_reorders(
    movements: DataFrame,
    sold_units: DataFrame,
    cover_days: int = 14,
    lookback_days: int = 28,
) -> DataFrame:
    """Return items with less than ``cover_days`` of stock, and the quantity to reorder.

    Demand is projected from the ``lookback_days`` up to and including the shop's latest sale date.
    Negative stock represents backorders and is added to the reorder quantity.
    """
    sold_units = materialize(sold_units.select("item_id", "sold_at"))
    last_sale_date = sold_units.agg(to_date(F.max("sold_at"))).scalar()
    recent_demand = (
        sold_units.filter(datediff(last_sale_date, to_date("sold_at")) < lookback_days)
        .groupBy("item_id")
        .agg(count("*").alias("recent_units"))
    )
    on_hand = col("on_hand")
    recent_units = zeroifnull("recent_units")
    days_left = try_divide(greatest(on_hand, lit(0)) * lookback_days, recent_units)
    shortfall = ceil(recent_units * cover_days / lookback_days) - on_hand
    return (
        compute_stock_levels(movements, sold_units)
        .join(recent_demand, "item_id", "left")
        .filter(shortfall > 0)
        .select(
            "item_id",
            on_hand,
            recent_units.alias("recent_units"),
            days_left.alias("days_left"),
            shortfall.alias("reorder_units"),
        )
    )


def reorder_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items that will run out within two weeks, and how many units to order."""
    movements = read_dataset(spark, data_dir, "stock_movements")
    return suggest_reorders(movements, read_sold_units(spark, data_dir))
