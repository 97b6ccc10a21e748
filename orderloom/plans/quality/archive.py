"""Audits of archived orders: duplicate ids, lossy integer casts and address parsing differences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from orderloom.functions.payloads import to_json_object
from orderloom.functions.text import digits_to_long, is_digits
from orderloom.operators.enrich import split_addresses, split_addresses_anchored
from orderloom.plans.orders.records import filter_routable_orders
from orderloom.schemas import ADDRESS_FIELDS, ORDER_FIELDS, INTEGER_FIELDS
from orderloom.sources.datasets import read_dataset


def find_duplicate_order_ids(archive: DataFrame) -> DataFrame:
    """Classify duplicate order ids as a ``repeat`` (same order) or ``collision`` (different ones).

    Orders are compared by SHA-256 hash to avoid shuffling carts and addresses.
    """
    versions = (
        archive.filter(col("order_id").isNotNull())
        .groupBy("order_id", "customer_name", _content_digest().alias("content"))
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    id_stats = versions.groupBy("order_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        count_distinct("customer_name").alias("customers"),
        when(count("*") == 1, "repeat").otherwise("collision").alias("verdict"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return id_stats.filter(col("copies") > 1)


def measure_integer_cast_loss(archive: DataFrame) -> DataFrame:
    """Count payments by string-to-integer cast outcome, per currency and integer field."""
    text = col("text")
    outcome = (
        when(text.isNull() | (text == ""), "absent")
        .when(~is_digits(text), "not_digits")
        .when(digits_to_long(text).isNull(), "overflow")
        .when(text.startswith("0") & (text != "0"), "zeros_lost")
        .otherwise("kept")
    )
    return (
        filter_routable_orders(archive)
        .unpivot("order_currency", list(INTEGER_FIELDS), "field_name", "text")
        .groupBy("order_currency", "field_name", "text")
        .count()
        .groupBy("order_currency", "field_name", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("payments"),
            count("text").alias("distinct_values"),
            F.min("text").alias("example"),
        )
    )


def compare_address_rules(archive: DataFrame) -> DataFrame:
    """Return the distinct addresses for which anchored and positional parsing differ."""
    parsed_addresses = (
        archive.filter(col("order_address").isNotNull())
        .groupBy("order_address")
        .agg(count("*").alias("orders"))
        .transform(split_addresses)
        .withColumn("positional", struct(*ADDRESS_FIELDS))
        .transform(split_addresses_anchored)
    )
    field_diffs = (
        when(col(f"positional.{name}") != col(name), name.removeprefix("order_"))
        for name in ADDRESS_FIELDS
    )
    positional_valid = col("address_kind") != "invalid"
    anchored_valid = col("address_ok")
    change_type = (
        when(positional_valid & ~anchored_valid, "newly_rejected")
        .when(anchored_valid & ~positional_valid, "newly_accepted")
        .when(size("changed_fields") > 0, "fields_differ")
    )
    # Drop unchanged rows with explode: a filter would be pushed down below the aggregation and
    # parse every order's address.
    exploded_change = explode(array_compact(array(change_type))).alias("change")
    compared = parsed_addresses.withColumn(
        "changed_fields", array_compact(array(*field_diffs))
    )
    return compared.select("order_address", exploded_change, "changed_fields", "orders")


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish duplicates of the same order from different orders that share an id."""
    return find_duplicate_order_ids(read_dataset(spark, data_dir, "order_archive"))


def integer_storage_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data loss from storing order ids, building numbers and ZIPs as integers."""
    return measure_integer_cast_loss(read_dataset(spark, data_dir, "order_archive"))


def address_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the addresses whose stored fields would change under the anchored parsing rule."""
    return compare_address_rules(read_dataset(spark, data_dir, "order_archive"))


def _content_digest() -> Column:
    # Add zero to normalize -0.0 to 0.0, since the two serialize differently in JSON.
    fields = {name: col(name) for name in ORDER_FIELDS}
    fields["cost_shipping"] += 0.0
    fields["cost_tax"] += 0.0
    fields["order_items"] = transform(
        "order_items", lambda item: item.withField("price", item["price"] + 0.0)
    )
    return unhex(sha2(to_json_object(*fields.values()), 256))
