"""Reconciliation of stock updates, which are not atomic with payments and may be duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, struct, when

from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.stock import extract_item_ids, extract_order_ids
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def reconcile(stock_messages: DataFrame, payments: DataFrame) -> DataFrame:
    """Count stock updates and payments per order id, and report whether the counts match.

    The inputs are unioned and aggregated rather than joined, so duplicate ids cause no fan-out.
    """
    updates = (
        extract_order_ids(stock_messages).distinct().select("order_id", "publish_time")
    )
    payment_events = payments.filter(col("order_id").isNotNull()).select(
        "order_id", "written_at"
    )
    update_count = count("publish_time")
    payment_count = count("written_at")
    status = (
        when(payment_count == 0, "no_payment")
        .when(update_count == 0, "no_stock_update")
        .when(update_count == payment_count, "matched")
        .otherwise("count_differs")
    )
    return (
        union_by_name([updates, payment_events])
        .groupBy("order_id")
        .agg(
            update_count.alias("stock_updates"),
            payment_count.alias("payments"),
            status.alias("status"),
            F.min(coalesce("publish_time", "written_at")).alias("first_seen"),
        )
    )


def find_resent_updates(stock_messages: DataFrame) -> DataFrame:
    """Find messages that duplicate an earlier message's order id and items under a new message id.

    Consumers that deduplicate by message id miss these, and deduct their ``units`` twice.
    """
    dedup_keys = ["order_id", "item_ids"]
    updates = materialize(
        extract_item_ids(
            extract_order_ids(stock_messages, "value"), "order_id"
        ).distinct()
    )
    originals = (
        updates.groupBy(*dedup_keys)
        .agg(
            F.min(struct("publish_time", "message_id")).alias("first"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    return (
        lookup(updates, originals, dedup_keys, "inner")
        .filter(col("message_id") != col("first.message_id"))
        .select(
            "message_id",
            "publish_time",
            "order_id",
            array_size("item_ids").alias("units"),
            col("first.message_id").alias("first_message_id"),
            col("first.publish_time").alias("first_publish_time"),
        )
    )


def stock_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored stock updates with the payment history, by order id."""
    return reconcile(
        read_dataset(spark, data_dir, "stock_messages"),
        read_dataset(spark, data_dir, "payment_history"),
    )


def resent_stock_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock updates that were resent under a new message id and decremented stock twice."""
    return find_resent_updates(read_dataset(spark, data_dir, "stock_messages"))
