"""Jobs for the individual order enrichment steps and for the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from orderloom.operators import enrich
from orderloom.operators.outputs import filter_by_currency
from orderloom.schemas import ADDRESS_FIELDS, ENRICHED_FIELDS, NAME_FIELDS, ORDER_FIELDS
from orderloom.sources.datasets import read_dataset


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed order, flagging payloads that cannot be parsed."""
    messages = read_dataset(spark, data_dir, "order_messages")
    return enrich.decode(messages).select("message_id", "readable", *ORDER_FIELDS)


def split_customer_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each archived order's customer name into first and last name."""
    archive = read_dataset(spark, data_dir, "order_archive")
    return enrich.split_names(archive).select("archive_id", *NAME_FIELDS, "name_ok")


def split_order_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived order's address with the same rules as the order stream."""
    archive = read_dataset(spark, data_dir, "order_archive")
    return enrich.split_addresses(archive).select(
        "archive_id", "address_kind", *ADDRESS_FIELDS
    )


def civilian_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived addresses in the format ``number street, city, ST 12345``."""
    return split_order_address(spark, data_dir).filter(
        col("address_kind") == "civilian"
    )


def military_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived addresses in the format ``unit, APO AE 12345``."""
    return split_order_address(spark, data_dir).filter(
        col("address_kind") == "military"
    )


def split_order_address_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived address from the end, so unit numbers stay in the street field."""
    parsed = enrich.split_addresses_anchored(
        read_dataset(spark, data_dir, "order_archive")
    )
    return parsed.select("archive_id", "address_ok", *ADDRESS_FIELDS)


def order_cost_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item count and total cost of each archived order."""
    with_totals = enrich.total_costs(read_dataset(spark, data_dir, "order_archive"))
    item_count = array_size("order_items").alias("item_count")
    return with_totals.select("archive_id", item_count, "cost_total")


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted orders with parsed name, parsed address and total, as input to all sinks."""
    validated = enrich.validate_messages(
        read_dataset(spark, data_dir, "order_messages")
    )
    return enrich.filter_accepted(validated).select("message_id", *ENRICHED_FIELDS)


def usd_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched orders paid in US dollars."""
    return filter_by_currency(enriched_orders(spark, data_dir), ["USD"])


def eur_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched orders paid in euros."""
    return filter_by_currency(enriched_orders(spark, data_dir), ["EUR"])


def gbp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched orders paid in pounds sterling."""
    return filter_by_currency(enriched_orders(spark, data_dir), ["GBP"])
