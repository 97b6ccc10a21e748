"""Convert accepted orders into stock updates and payment records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode, struct

from orderloom.functions.payloads import to_json_object, parse_json_object
from orderloom.functions.text import digits_to_long
from orderloom.schemas import (
    ADDRESS_FIELDS,
    NAME_FIELDS,
    PAYMENT_ROUTES,
    STOCK_UPDATE_SCHEMA,
    INTEGER_FIELDS,
)


def filter_by_currency(
    orders: DataFrame, currencies: Iterable[str] = PAYMENT_ROUTES
) -> DataFrame:
    """Filter orders to the given currencies. Matching is case- and whitespace-sensitive."""
    return orders.filter(col("order_currency").isin(*currencies))


def stock_update_json() -> Column:
    """Build a JSON stock update with the order id and item ids in cart order, with duplicates."""
    return to_json_object("order_id", col("order_items.id").alias("item_list"))


def to_stock_updates(orders: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one stock update message ``value`` per order, regardless of currency."""
    return orders.select(*keep_cols, stock_update_json().alias("value"))


def to_item_updates(orders: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one JSON ``message`` per line item, for consumers that require numeric ids."""
    line_items = orders.select(
        *keep_cols,
        "order_id",
        posexplode("order_items.id").alias("item_position", "item_id"),
    )
    numeric_ids = [
        digits_to_long(col(name)).alias(name) for name in ("order_id", "item_id")
    ]
    message = to_json_object("order_id", array("item_id").alias("item_list"))
    return line_items.select(*keep_cols, "item_position", *numeric_ids).withColumn(
        "message", message
    )


def parse_stock_updates(messages: DataFrame) -> DataFrame:
    """Parse published stock updates, replacing ``value`` with ``order_id`` and ``item_list``."""
    parsed = messages.withColumn(
        "_update", parse_json_object(col("value"), f"struct<{STOCK_UPDATE_SCHEMA}>")
    )
    return parsed.select("*", "_update.*").drop("value", "_update")


def to_payments(orders: DataFrame, *keep_cols: str) -> DataFrame:
    """Build payment records with a nested address; id, building number and ZIP remain strings."""
    address = struct(*ADDRESS_FIELDS).alias("order_address")
    return orders.select(
        *keep_cols, "order_id", address, *NAME_FIELDS, "customer_ip", "cost_total"
    )


def to_stored_payments(orders: DataFrame, *keep_cols: str) -> DataFrame:
    """Build payment records in the table schema, with integer id, building number and ZIP."""
    typed_orders = orders.withColumns(
        {name: digits_to_long(col(name)) for name in INTEGER_FIELDS}
    )
    return to_payments(typed_orders, *keep_cols)


def flatten_address(payments: DataFrame) -> DataFrame:
    """Flatten the ``order_address`` struct into its five fields, preserving column order."""
    return payments.select(
        *(
            "order_address.*" if name == "order_address" else name
            for name in payments.columns
        )
    )
