"""Maintain per-item sales and delivery totals from two streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.joins import union_by_name
from orderloom.operators.stock import explode_units, extract_item_ids, stock_changes
from orderloom.session import cached, new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import Table
from orderloom.streaming.merging import IncrementalAggregate, open_message_ledger
from orderloom.streaming.runner import StreamSettings, start_foreach_batch

STOCK_CHANGE_SCHEMA = (
    "item_id string, sold bigint, delivered bigint, last_change_at timestamp_ntz"
)


def start_stock_counts(
    stock_messages: DataFrame,
    movements: DataFrame,
    changes: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert totals into a ``STOCK_CHANGE_SCHEMA`` table; read it with ``current_stock_changes``.

    Each batch writes rows only for its own items. A redelivered message decrements stock only once.
    """
    sales = extract_item_ids(stock_messages)
    ledger = open_message_ledger(sales, settings)
    aggregate = IncrementalAggregate(changes, _aggregate_stock_changes)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            new_sales = ledger.add_unseen(batch_df.dropna(subset="message_id"), label)
            deltas = stock_changes(batch_df, explode_units(new_sales.rows))
            aggregate.add(deltas.withColumnRenamed("at", "last_change_at"), label)

    return start_foreach_batch(
        union_by_name([sales, movements]), process_batch, settings
    )


def current_stock_changes(changes: Table) -> DataFrame:
    """Return one row per item with its current totals and ``net_change``."""
    net_change = (col("delivered") - col("sold")).alias("net_change")
    totals = IncrementalAggregate(changes, _aggregate_stock_changes).read()
    return totals.select("item_id", "sold", "delivered", net_change, "last_change_at")


def stream_stock_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stock updates and the delivery log into a table and return the per-item totals."""
    changes = Table(
        spark,
        new_scratch_path(spark, "stock-changes"),
        STOCK_CHANGE_SCHEMA,
        sole_writer=True,
    )
    start_stock_counts(
        replay_dataset(spark, data_dir, "stock_messages"),
        replay_dataset(spark, data_dir, "stock_movements"),
        changes,
        StreamSettings.for_one_run(spark),
    ).awaitTermination()
    return current_stock_changes(changes)


def _aggregate_stock_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("item_id").agg(
        F.sum("sold").alias("sold"),
        F.sum("delivered").alias("delivered"),
        F.max("last_change_at").alias("last_change_at"),
    )
