"""Raise an alert when an item's sales reach the quantity counted in its latest stocktake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import time_slot
from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.sequences import Sequences
from orderloom.operators.stock import (
    explode_units,
    get_latest_stock_counts,
    extract_item_ids,
)
from orderloom.session import materialize, new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import Table
from orderloom.streaming.merging import (
    HOUR,
    LedgerBatch,
    Ledger,
    IncrementalAggregate,
    build_bucket_filter,
    key_bucket,
    start_deduplicated,
)
from orderloom.streaming.runner import StreamSettings

# ``sold_since`` counts units sold since the stocktake; ``alert`` is null until the item sells out.
SELLOUT_SCHEMA = """
    bucket int, item_id string, counted bigint, sold_since bigint,
    alert struct<place: struct<sold_at: timestamp_ntz, message_id: bigint>, sold: bigint>"""

_ITEM_KEY = ["bucket", "item_id", "counted"]


def start_sellout_alerts(
    stock_messages: DataFrame,
    movements: DataFrame,
    sellouts: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain at most one current alert per counted item in a ``SELLOUT_SCHEMA`` table.

    Stocktakes are snapshotted from ``movements`` on the first start. All state is clustered by
    item, and each batch looks up only its own items. Past sales are rescanned only for items whose
    alert is created or updated, starting from the batch's earliest sale of any such item.
    """
    messages = extract_item_ids(stock_messages)
    stock_counts = get_latest_stock_counts(movements).select("*", key_bucket("item_id"))
    stocktakes = settings.state_table("stocktakes", stock_counts)
    stocktakes.append(stock_counts, "first-start", order=["bucket"])
    sales_template = _filter_sales_after_stocktake(
        _extract_bucketed_units(messages), stock_counts
    )
    sales_ledger = Ledger(
        settings.state_table("sales", sales_template), "sold_at", ["bucket"]
    )
    aggregate = IncrementalAggregate(sellouts, _merge_item_state, ["bucket"])

    def process_batch(batch: LedgerBatch) -> None:
        units = _extract_bucketed_units(batch.rows)
        bucket_filter = build_bucket_filter(units)
        new_sales = sales_ledger.add(
            _filter_sales_after_stocktake(
                units, stocktakes.read().filter(bucket_filter)
            ),
            batch.label,
        )
        deltas = new_sales.rows.select(
            *_ITEM_KEY, lit(1).alias("sold_since"), _place().alias("first_new")
        )
        if not sellouts.has(batch.label):
            items_to_alert = materialize(
                _find_items_to_alert(
                    union_by_name([sellouts.read().filter(bucket_filter), deltas])
                )
            )
            aggregate.add(
                union_by_name(
                    [deltas, _recompute_alerts(items_to_alert, sales_ledger)]
                ),
                batch.label,
            )

    return start_deduplicated(messages, process_batch, settings)


def current_alerts(sellouts: Table) -> DataFrame:
    """Return the message that sold out each item, with the cumulative units sold at that point."""
    return (
        _merge_item_state(sellouts.read().filter(isnotnull("alert")))
        .select(
            "item_id",
            "counted",
            "alert.place.message_id",
            "alert.place.sold_at",
            "alert.sold",
        )
        .withColumnRenamed("sold_at", "sold_out_at")
    )


def stream_sellout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored stock updates against the latest stocktakes and return the alerts."""
    sellouts = Table(
        spark, new_scratch_path(spark, "sellouts"), SELLOUT_SCHEMA, sole_writer=True
    )
    start_sellout_alerts(
        replay_dataset(spark, data_dir, "stock_messages"),
        read_dataset(spark, data_dir, "stock_movements"),
        sellouts,
        StreamSettings.for_one_run(spark),
    ).awaitTermination()
    return current_alerts(sellouts)


def _place() -> Column:
    return struct("sold_at", "message_id")


def _extract_bucketed_units(messages: DataFrame) -> DataFrame:
    return explode_units(messages).select("*", key_bucket("item_id"))


def _filter_sales_after_stocktake(units: DataFrame, stocktakes: DataFrame) -> DataFrame:
    joined = lookup(units, stocktakes, ["bucket", "item_id"], "inner")
    return joined.filter(col("sold_at") > col("counted_at")).drop("counted_at")


def _merge_item_state(rows: DataFrame, *also: Column) -> DataFrame:
    """Sum each item's sales and keep its earliest alert, breaking ties by most units sold.

    That alert is the current one: a late sale can only move it earlier or increase its units sold.
    """
    alert_sort_key = when(isnotnull("alert"), struct("alert.place", -col("alert.sold")))
    return rows.groupBy(*_ITEM_KEY).agg(
        F.sum("sold_since").alias("sold_since"),
        min_by("alert", alert_sort_key).alias("alert"),
        *also
    )


def _find_items_to_alert(rows: DataFrame) -> DataFrame:
    """Given stored state and new sales, return the items whose alert must be created or updated."""
    affects_alert = isnull("alert") | (col("first_new") < col("alert.place"))
    return _merge_item_state(rows, F.min("first_new").alias("first_new")).filter(
        (col("sold_since") >= col("counted")) & isnotnull("first_new") & affects_alert
    )


def _recompute_alerts(items_to_alert: DataFrame, sales_ledger: Ledger) -> DataFrame:
    first_hour = items_to_alert.agg(
        F.min(time_slot(col("first_new.sold_at"), HOUR))
    ).first()[0]
    if first_hour is None:
        return items_to_alert.select(*_ITEM_KEY, "alert")
    recent_sales = (
        sales_ledger.since(first_hour)
        .filter(build_bucket_filter(items_to_alert))
        .withColumn("place", _place())
    )
    units_by_message = Sequences.of(
        lookup(recent_sales, items_to_alert, _ITEM_KEY, "inner")
        .filter(col("place") >= col("first_new"))
        .groupBy(*_ITEM_KEY, "place", "sold_since")
        .agg(count("*").alias("units")),
        ["item_id"],
        ["place"],
    )
    rescanned_totals = units_by_message.rows.groupBy("item_id").agg(
        F.sum("units").alias("reread")
    )
    return (
        lookup(
            units_by_message.running_sum(so_far=col("units")).rows,
            rescanned_totals,
            ["item_id"],
        )
        .withColumn("sold", col("sold_since") - col("reread") + col("so_far"))
        .filter(col("sold") >= col("counted"))
        .groupBy(*_ITEM_KEY)
        .agg(F.min(struct("place", "sold")).alias("alert"))
    )
