"""Decode raw messages into validated, enriched orders.

Every step is a projection that preserves the other columns. The pipeline parses each payload once,
needs no shuffle and runs unchanged on batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from orderloom.functions.addresses import (
    address_kind,
    split_address_anchored,
    parse_anchored_parts,
    matches_anchored_pattern,
    split_address_positional,
    parse_positional_parts,
)
from orderloom.functions.money import order_total
from orderloom.functions.names import name_ok, split_full_name
from orderloom.functions.payloads import parse_json_object
from orderloom.schemas import ORDER_SCHEMA

# The address is split in a separate projection so that all five address fields reuse the result.
_ADDRESS_SPLIT_COL = "_address_cut"


def decode(messages: DataFrame, schema: str = ORDER_SCHEMA) -> DataFrame:
    """Add ``readable`` and the order fields parsed from ``value``, all null if parsing fails."""
    parsed = messages.withColumn(
        "_order", parse_json_object(col("value"), f"struct<{schema}>")
    )
    readable = col("_order").isNotNull().alias("readable")
    return parsed.select(*messages.columns, readable, "_order.*")


def split_names(orders: DataFrame) -> DataFrame:
    """Add the first name, last name and ``name_ok`` columns."""
    name = col("customer_name")
    return orders.withColumns({**split_full_name(name), "name_ok": name_ok(name)})


def split_addresses(orders: DataFrame) -> DataFrame:
    """Add ``address_kind`` and the five address fields using positional parsing."""
    address = col("order_address")
    split_df = orders.withColumns(
        {
            "address_kind": address_kind(address),
            _ADDRESS_SPLIT_COL: split_address_positional(address),
        }
    )
    return split_df.withColumns(
        parse_positional_parts(col(_ADDRESS_SPLIT_COL), col("address_kind"))
    ).drop(_ADDRESS_SPLIT_COL)


def split_addresses_anchored(orders: DataFrame) -> DataFrame:
    """Add ``address_ok`` and the five address fields using anchored parsing."""
    split_df = orders.withColumn(
        _ADDRESS_SPLIT_COL, split_address_anchored(col("order_address"))
    )
    address_cols = {
        "address_ok": matches_anchored_pattern(col(_ADDRESS_SPLIT_COL)),
        **parse_anchored_parts(col(_ADDRESS_SPLIT_COL)),
    }
    return split_df.withColumns(address_cols).drop(_ADDRESS_SPLIT_COL)


def total_costs(orders: DataFrame) -> DataFrame:
    """Add ``cost_total`` per row. Orders with the same id are not aggregated."""
    total = order_total(col("cost_shipping"), col("cost_tax"), col("order_items"))
    return orders.withColumn("cost_total", total)


def first_reject_reason(readable: Column, address_ok: Column) -> Column:
    """Return the first applicable reject reason. Requires ``name_ok`` and ``cost_total``."""
    return (
        when(~readable, "bad_json")
        .when(~col("name_ok"), "bad_name")
        .when(~address_ok, "bad_address")
        .when(col("cost_total").isNull(), "bad_cost")
    )


def validate_orders(orders: DataFrame, anchored_addresses: bool = False) -> DataFrame:
    """Enrich decoded orders and add ``reject_reason``, which is null for valid orders."""
    address_ok = (
        col("address_ok") if anchored_addresses else col("address_kind") != "invalid"
    )
    readable = col("readable") if "readable" in orders.columns else lit(True)
    return (
        orders.transform(split_names)
        .transform(split_addresses_anchored if anchored_addresses else split_addresses)
        .transform(total_costs)
        .withColumn("reject_reason", first_reject_reason(readable, address_ok))
    )


def validate_messages(
    messages: DataFrame, anchored_addresses: bool = False
) -> DataFrame:
    """Decode, enrich and validate every message. Malformed payloads never fail the job."""
    return validate_orders(decode(messages), anchored_addresses)


def filter_accepted(validated_orders: DataFrame) -> DataFrame:
    return validated_orders.filter(col("reject_reason").isNull())


def filter_rejected(validated_orders: DataFrame) -> DataFrame:
    return validated_orders.filter(col("reject_reason").isNotNull())
