"""Parse consumed stock update messages and query the warehouse movement log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    from_json,
    lit,
    max_by,
    schema_of_variant,
    size,
    struct,
    when,
    zip_with,
)

from orderloom.functions.payloads import parse_json_object
from orderloom.functions.text import digits_to_long, is_digits, zero_pad

_ITEM_ID_WIDTH = 5


def extract_item_ids(stock_messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract ``item_ids``, one id per unit, from each message that has items. Supports streaming.

    String ids are used as is. Integer ids are padded to restore their leading zeros.
    Other entries, and messages that are not a single JSON object with an item list, are skipped.
    """
    update = parse_json_object(col("value"), "struct<item_list: array<string>>")
    raw_ids = col("update.item_list")

    def normalize_item_id(text: Column, variant: Column) -> Column:
        is_string = schema_of_variant(variant) == "STRING"
        return when(is_string, text).when(
            is_digits(text), zero_pad(text, _ITEM_ID_WIDTH)
        )

    # Full-length numeric ids parse the same quoted or not, so few messages need a JSON type check.
    needs_type_check = exists(
        raw_ids, lambda text: ~text.rlike(rf"\A[0-9]{{{_ITEM_ID_WIDTH},}}\z")
    )
    variant_ids = from_json(col("value").cast("string"), "item_list array<variant>")[
        "item_list"
    ]
    ids = when(
        needs_type_check, zip_with(raw_ids, variant_ids, normalize_item_id)
    ).otherwise(raw_ids)
    # Exploding an array of zero or one lists drops empty lists without evaluating the ids twice.
    non_empty_lists = F.filter(
        array(array_compact(ids)), lambda id_list: size(id_list) > 0
    )
    return stock_messages.withColumn("update", update).select(
        "message_id",
        "publish_time",
        *keep_cols,
        explode(non_empty_lists).alias("item_ids"),
    )


def extract_order_ids(stock_messages: DataFrame, *keep_cols: str) -> DataFrame:
    """Extract the numeric ``order_id`` from each message that has one. Supports streaming."""
    update = parse_json_object(col("value"), "struct<order_id: string>")
    order_id = digits_to_long(col("update.order_id")).alias("order_id")
    parsed = stock_messages.withColumn("update", update)
    return parsed.select("message_id", "publish_time", *keep_cols, order_id).dropna(
        subset="order_id"
    )


def explode_units(messages: DataFrame) -> DataFrame:
    """Explode the output of ``extract_item_ids`` into one row per unit.

    The result has ``message_id``, ``sold_at`` and ``item_id`` columns.
    """
    sold_at = col("publish_time").alias("sold_at")
    return messages.select("message_id", sold_at, explode("item_ids").alias("item_id"))


def get_sold_units(stock_messages: DataFrame) -> DataFrame:
    """Return one row per unit sold, deduplicating redelivered messages."""
    return explode_units(
        extract_item_ids(stock_messages).dropDuplicates(["message_id"])
    )


def filter_movements_by_kind(movements: DataFrame, kind: str) -> DataFrame:
    """Return stock counts (``count``) or deliveries (``delivery``) with a non-null quantity."""
    filtered = movements.filter((col("kind") == kind) & col("quantity").isNotNull())
    return filtered.withColumn("quantity", col("quantity").cast("bigint"))


def get_latest_stock_counts(movements: DataFrame) -> DataFrame:
    """Return the time (``counted_at``) and quantity (``counted``) of each item's latest count."""
    latest_quantity = max_by("quantity", struct("moved_at", "movement_id"))
    return (
        filter_movements_by_kind(movements, "count")
        .groupBy("item_id")
        .agg(F.max("moved_at").alias("counted_at"), latest_quantity.alias("counted"))
    )


def stock_changes(movements: DataFrame, sold_units: DataFrame) -> DataFrame:
    """Union deliveries and sold units as ``item_id``, ``at``, ``delivered`` and ``sold``."""
    output_cols = ("item_id", "at", "delivered", "sold")
    deliveries = filter_movements_by_kind(movements, "delivery")
    inbound = deliveries.select("item_id", "moved_at", "quantity", lit(0)).toDF(
        *output_cols
    )
    return inbound.union(sold_units.select("item_id", "sold_at", lit(0), lit(1)))
