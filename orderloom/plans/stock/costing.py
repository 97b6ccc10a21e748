"""Cost of goods sold using first-in, first-out (FIFO) costing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    least,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from orderloom.functions.money import reported, sum_subtotals, to_money
from orderloom.functions.times import month_start
from orderloom.operators.joins import union_by_name
from orderloom.operators.sequences import Sequences
from orderloom.operators.stock import filter_movements_by_kind
from orderloom.plans.stock.demand import read_sold_units
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def compute_fifo_cost(movements: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Compute FIFO cost per item and month, matching the nth unit sold to the nth unit supplied.

    Instead of numbering individual units, each month's sales and each delivery are represented as
    intervals of the item's cumulative quantity. Their overlap is the number of units allocated from
    the delivery to the month. Every overlap begins at the start of one of its two intervals, so a
    single pass over the interval starts finds them all.
    """
    item_window = Window.partitionBy("item_id").orderBy("month")
    monthly_sales = materialize(
        sold_units.groupBy("item_id", month_start("sold_at").alias("month"))
        .agg(count("*").alias("units"))
        .withColumn("sold_through", F.sum("units").over(item_window))
    )
    deliveries = (
        filter_movements_by_kind(movements, "delivery")
        .filter(col("quantity") > 0)
        .select("item_id", "moved_at", "movement_id", "quantity", "unit_cost")
    )
    delivery_sequences = Sequences.of(
        deliveries, ["item_id"], ["moved_at", "movement_id"]
    )
    intervals = [
        monthly_sales.select(
            "item_id",
            (col("sold_through") - col("units")).alias("start"),
            struct("month", "sold_through").alias("sales"),
        ),
        delivery_sequences.running_sum(supplied_through=col("quantity")).rows.select(
            "item_id",
            (col("supplied_through") - col("quantity")).alias("start"),
            struct("unit_cost", "supplied_through").alias("lot"),
        ),
    ]
    interval_starts = materialize(
        union_by_name(intervals).withColumn("is_lot", isnotnull("lot"))
    )
    interval_sequences = Sequences.of(interval_starts, ["item_id"], ["start", "is_lot"])
    overlap = least("sales.sold_through", "lot.supplied_through") - col("start")
    allocations = (
        interval_sequences.last_known(sales=col("sales"), lot=col("lot"))
        .rows.dropna(subset=["sales", "lot"])
        .filter(overlap > 0)
        .select("item_id", "sales.month", overlap.alias("taken"), "lot.unit_cost")
    )
    allocated_qty = zeroifnull("taken")
    cost = try_multiply(allocated_qty, to_money(zeroifnull("unit_cost")))
    return (
        union_by_name([monthly_sales, allocations])
        .groupBy("item_id", "month")
        .agg(
            F.sum("units").alias("units"),
            (F.sum("units") - F.sum(allocated_qty)).alias("unsupplied_units"),
            F.sum(when(isnull("unit_cost"), allocated_qty).otherwise(0)).alias(
                "unpriced_units"
            ),
            reported(sum_subtotals(cost)).alias("cost_usd"),
        )
    )


def fifo_cost_of_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cost of goods sold by allocating deliveries to sales in FIFO order."""
    movements = read_dataset(spark, data_dir, "stock_movements")
    return compute_fifo_cost(movements, read_sold_units(spark, data_dir))
