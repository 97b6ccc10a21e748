"""Derive payment records and stock updates from orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col

from orderloom.operators import outputs
from orderloom.operators.enrich import filter_accepted, validate_orders
from orderloom.plans.orders.enrichment import enriched_orders
from orderloom.session import materialize, new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import Sink, open_message_sink


def filter_routable_orders(orders: DataFrame) -> DataFrame:
    """Enrich decoded orders and keep the valid ones whose currency has a payment table."""
    return filter_accepted(validate_orders(outputs.filter_by_currency(orders)))


def publish_item_updates(orders: DataFrame, destination: Sink) -> DataFrame:
    """Publish and return one stock update per line item of the enriched orders.

    Only the ids are materialized, which is enough to avoid parsing any payload twice.
    """
    item_ids = arrays_zip("order_items.id").alias("order_items")
    order_item_ids = materialize(orders.select("message_id", "order_id", item_ids))
    updates = outputs.to_item_updates(order_item_ids, "message_id")
    destination.append(updates.select(col("message").alias("value")))
    return updates


def payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived USD, EUR and GBP orders to nested payment records with string ids."""
    orders = filter_routable_orders(read_dataset(spark, data_dir, "order_archive"))
    return outputs.to_payments(orders, "archive_id", "order_currency")


def typed_payment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived USD, EUR and GBP orders to the payment table schema, with integer ids."""
    orders = filter_routable_orders(read_dataset(spark, data_dir, "order_archive"))
    return outputs.to_stored_payments(orders, "archive_id", "order_currency")


def stock_update_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON stock update for each accepted message without publishing it."""
    return outputs.to_stock_updates(enriched_orders(spark, data_dir), "message_id")


def stock_update_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stock updates for the stored messages in one batch and read them back."""
    destination = open_message_sink(spark, new_scratch_path(spark, "stock-updates"))
    destination.append(stock_update_messages(spark, data_dir))
    return outputs.parse_stock_updates(destination.read())


def stock_updates_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one stock update with numeric ids per line item of each accepted message."""
    destination = open_message_sink(spark, new_scratch_path(spark, "item-updates"))
    return publish_item_updates(enriched_orders(spark, data_dir), destination)
