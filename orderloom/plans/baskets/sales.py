"""Sales fact table with one row per item sold. Revenue reconciles with payments to the cent."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    every,
    floor,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    to_date,
    try_add,
    try_divide,
    try_multiply,
    try_sum,
    when,
    zeroifnull,
)

from orderloom.functions.money import reported, to_money
from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.joins import lookup
from orderloom.operators.outputs import filter_by_currency
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.table import Table

SALES_LINE_SCHEMA = """
    message_id bigint, item_position int, day date, order_currency string,
    item_id string, category string,
    price decimal(18,2), charges decimal(18,2), line_total decimal(18,2)"""


def to_sales_lines(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Build one ``SALES_LINE_SCHEMA`` row per line item of each paid order message.

    An empty cart produces one row with a null item. The order total minus the item prices is
    allocated as ``charges`` in proportion to the absolute prices, or equally if all are 0. Shares
    are rounded down and the remaining cents are assigned by the largest remainder method. Each
    window partition contains a single cart.
    """
    cart_window = Window.partitionBy("message_id")
    weight = when(every(col("price") == 0).over(cart_window), 1).otherwise(
        F.abs("price")
    )
    numerator = try_multiply("to_share", "weight")
    remainder_window = cart_window.orderBy(desc("remainder"), "item_position")
    unallocated_cents = col("to_share") - try_sum("share").over(cart_window)
    charges = col("share") + (
        row_number().over(remainder_window) <= unallocated_cents
    ).cast("int")
    lines = (
        filter_by_currency(filter_accepted(validate_messages(messages)))
        .dropDuplicates(["message_id"])
        .select(
            "message_id",
            to_date("publish_time").alias("day"),
            "order_currency",
            _to_cents(col("cost_total")).alias("total"),
            posexplode_outer("order_items").alias("item_position", "item"),
        )
        .fillna({"item_position": 0})
        .withColumns(
            {"item_id": col("item.id"), "price": _to_cents(zeroifnull("item.price"))}
        )
        .withColumns(
            {
                "weight": weight,
                "to_share": col("total") - try_sum("price").over(cart_window),
            }
        )
        .withColumn("weights", try_sum("weight").over(cart_window))
        .withColumn("remainder", pmod(numerator, col("weights")))
        .withColumn(
            "share", floor(try_divide(numerator - col("remainder"), col("weights")))
        )
        .withColumn("charges", charges)
        .withColumn("line_total", try_add("price", "charges"))
    )
    amount_cols = "price", "charges", "line_total"
    amounts = {name: reported(try_divide(name, lit(100))) for name in amount_cols}
    return lookup(
        lines.withColumns(amounts), products.select("item_id", "category"), ["item_id"]
    )


def sales_line_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table with shipping and tax allocated to line items, and read it back."""
    sales_table = Table(spark, new_scratch_path(spark, "sales"), SALES_LINE_SCHEMA)
    messages = read_dataset(spark, data_dir, "order_messages")
    sales_table.append(
        to_sales_lines(messages, read_dataset(spark, data_dir, "products"))
    )
    return sales_table.read()


def _to_cents(amount: Column) -> Column:
    return try_multiply(to_money(amount), lit(100)).cast("decimal(36,0)")
