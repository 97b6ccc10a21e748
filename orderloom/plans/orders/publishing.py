"""Convert the shop's relational order history into order messages for backfill or replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    sort_array,
    struct,
    transform,
)

from orderloom.functions.addresses import to_single_line_address
from orderloom.functions.payloads import to_json_object
from orderloom.functions.times import format_customer_time
from orderloom.operators.enrich import decode
from orderloom.operators.joins import lookup
from orderloom.schemas import ORDER_FIELDS
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import Sink, open_message_sink

_SHOP_DATASETS = ("checkouts", "cart_lines", "shoppers", "products")


def build_carts(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Collect each checkout's lines, sorted by line number, item id and price (nulls last)."""
    sort_key = [
        sort_col
        for name in ("line_no", "item_id", "price")
        for sort_col in (isnull(name).alias(f"no_{name}"), name)
    ]
    sorted_lines = sort_array(collect_list(struct(*sort_key, "item_name")))
    items = transform(
        sorted_lines,
        lambda line: struct(
            line["item_id"].alias("id"),
            line["item_name"].alias("name"),
            line["price"].alias("price"),
        ),
    )
    return (
        lookup(cart_lines, products.select("item_id", "item_name"), ["item_id"])
        .groupBy("checkout_id")
        .agg(items.alias("order_items"), count("*").cast("int").alias("item_count"))
    )


def build_orders(
    checkouts: DataFrame,
    cart_lines: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build the nine order fields for each checkout with a matching shopper, without validation."""
    accounts = shoppers.select(
        "shopper_id",
        "customer_name",
        to_single_line_address(col("postal_address")).alias("order_address"),
    )
    return (
        lookup(checkouts.dropna(subset="shopper_id"), accounts, ["shopper_id"], "inner")
        .join(build_carts(cart_lines, products), "checkout_id", "left")
        .withColumn("customer_time", format_customer_time(col("placed_at")))
        .withColumn("order_items", coalesce("order_items", array()))
        .select("checkout_id", *ORDER_FIELDS)
    )


def encode_orders(orders: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Serialise each order to a single-line JSON ``value`` with exactly the nine order fields."""
    return orders.select(
        *passthrough_cols, to_json_object(*ORDER_FIELDS).alias("value")
    )


def publish_orders(
    checkouts: DataFrame,
    cart_lines: DataFrame,
    shoppers: DataFrame,
    products: DataFrame,
    destination: Sink,
    label: str | None = None,
) -> None:
    """Publish one message per checkout. Blocks until all are written and raises on failure."""
    orders = build_orders(checkouts, cart_lines, shoppers, products)
    destination.append(encode_orders(orders), label)


def read_shop(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four source datasets, keyed by their ``build_orders`` parameter names."""
    return {name: read_dataset(spark, data_dir, name) for name in _SHOP_DATASETS}


def assemble_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted cart for each checkout that has cart lines."""
    return build_carts(
        read_dataset(spark, data_dir, "cart_lines"),
        read_dataset(spark, data_dir, "products"),
    )


def assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order for each checkout with a matching shopper."""
    return build_orders(**read_shop(spark, data_dir))


def encode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each assembled order as a JSON message without publishing it."""
    return encode_orders(assemble_orders(spark, data_dir), "checkout_id")


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history as message files and read them back as orders."""
    destination = open_message_sink(spark, new_scratch_path(spark, "order-messages"))
    publish_orders(**read_shop(spark, data_dir), destination=destination)
    return decode(destination.read()).select(*ORDER_FIELDS)
