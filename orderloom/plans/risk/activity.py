"""Double charge detection and order velocity checks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    forall,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
)

from orderloom.functions.times import seconds_between
from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.sequences import Sequences
from orderloom.sources.datasets import read_dataset


def find_double_charges(
    archive: DataFrame, within: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find orders received at most ``within`` after one with the same name, currency and items."""
    item_ids = col("order_items.id")
    has_valid_cart = (size(item_ids) > 0) & forall(
        item_ids, lambda item: item.isNotNull()
    )
    orders = (
        archive.filter(
            isnotnull("customer_name") & isnotnull("order_currency") & has_valid_cart
        )
        .withColumn("cart", to_json(sort_array(item_ids)))
        .select(
            "customer_name",
            "order_currency",
            "cart",
            "received_at",
            "archive_id",
            "order_id",
        )
    )
    order_sequences = Sequences.of(
        orders,
        ["customer_name", "order_currency", "cart"],
        ["received_at", "archive_id"],
    )
    gap_seconds = seconds_between(col("before.received_at"), col("received_at"))
    has_same_id = coalesce(col("order_id") == col("before.order_id"), lit(False))
    return (
        order_sequences.previous(before=struct("archive_id", "received_at", "order_id"))
        .rows.filter(gap_seconds <= within.total_seconds())
        .select(
            "archive_id",
            col("before.archive_id").alias("previous_archive_id"),
            "customer_name",
            gap_seconds.cast("double").alias("gap_seconds"),
            has_same_id.alias("same_order_id"),
        )
    )


def measure_ip_velocity(archive: DataFrame, burst_threshold: int = 5) -> DataFrame:
    """For each order, count its IP's orders in the last hour and distinct names in the last 24h.

    A sliding window frame would be quadratic in the number of orders for a high-volume IP. Instead,
    each order or name emits a +1 delta on entering the window and a -1 delta on expiry, and running
    sums of the deltas give both counts.
    """
    key_cols = ["customer_ip", "received_at"]
    orders = archive.filter(col("customer_ip") != "")
    received_at = col("received_at")
    order_deltas = _build_counter_deltas(
        orders, "orders", received_at, received_at + lit(timedelta(hours=1))
    )
    net_deltas = (
        union_by_name([order_deltas, _build_name_deltas(orders)])
        .groupBy(*key_cols)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("names").alias("names"),
            bool_or(col("orders") > 0).alias("has_order"),
        )
    )
    rolling_counts = (
        Sequences.of(net_deltas, ["customer_ip"], ["received_at"])
        .running_sum(orders_1h=col("orders"), names_24h=col("names"))
        .rows.filter("has_order")
    )
    is_burst = (col("orders_1h") >= burst_threshold).alias("burst")
    return lookup(
        orders.select("archive_id", *key_cols), rolling_counts, key_cols
    ).select("archive_id", "customer_ip", "orders_1h", "names_24h", is_burst)


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that repeat the same customer and cart within ten minutes."""
    return find_double_charges(read_dataset(spark, data_dir, "order_archive"))


def ip_order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IP velocity metrics for each order to detect bursts and shared IPs."""
    return measure_ip_velocity(read_dataset(spark, data_dir, "order_archive"))


def _build_counter_deltas(
    df: DataFrame, counter: str, start: Column, end: Column
) -> DataFrame:
    """Emit two ``counter`` deltas per input row: +1 at ``start`` and -1 at ``end``."""
    increment, decrement = (
        struct(timestamp.alias("received_at"), lit(delta).alias(counter))
        for timestamp, delta in ((start, 1), (end, -1))
    )
    return df.select("customer_ip", inline(array(increment, decrement)))


def _build_name_deltas(orders: DataFrame) -> DataFrame:
    """Build the deltas for a rolling 24-hour count of distinct customer names per IP.

    A name's orders on one day form a single continuous interval. It ends 24 hours after the last of
    them or when the name's next interval starts, whichever is earlier, so no name is counted twice.
    """
    daily_ranges = (
        orders.filter(isnotnull("customer_name"))
        .groupBy("customer_ip", "customer_name", to_date("received_at"))
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    window = Window.partitionBy("customer_ip", "customer_name").orderBy("first")
    interval_end = least(
        col("last") + lit(timedelta(hours=24)), lead("first").over(window)
    )
    return _build_counter_deltas(
        daily_ranges.withColumn("until", interval_end),
        "names",
        col("first"),
        col("until"),
    )
