"""Fan out streaming order feeds to stock update, payment and reject sinks.

The stream is stateless and has no shuffle. It does not deduplicate messages or drop late data.
"""

from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import base64, get
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.delivery import (
    OrderRules,
    make_append_writer,
    route_orders,
    read_sink_records,
    compute_sink_totals,
)
from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.outputs import parse_stock_updates, to_stock_updates
from orderloom.plans.orders.publishing import publish_orders, read_shop
from orderloom.schemas import OUTGOING_MESSAGE_SCHEMA, PAYMENT_ROUTES
from orderloom.session import cached, configured, run_concurrently, new_scratch_path
from orderloom.sources.connectors import ConnectorSink, MessageSource
from orderloom.sources.datasets import SCHEMAS, read_dataset
from orderloom.sources.replay import replay_dataset, stream_dataset
from orderloom.sources.sinks import OrderSinks, PaymentTables, Sink, open_message_sink
from orderloom.sources.table import Table
from orderloom.streaming.runner import StreamSettings, start_foreach_batch

# Each task keeps one file open per payment table to avoid sorting its rows by table first.
# At this many tables Spark falls back to sorting, which limits memory used by write buffers.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def start_fanout(
    messages: DataFrame,
    sinks: OrderSinks,
    settings: StreamSettings,
    rules: OrderRules = OrderRules(),
) -> StreamingQuery:
    """Start the order stream, with crash recovery and exactly-once writes to table sinks."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Validate per batch: Spark prunes unused columns here, but not in the streaming plan.
        validated = validate_messages(batch_df, rules.anchored_addresses)
        # If a replayed batch has only one sink left, caching would redo the work for the others.
        cache_context = cached if len(sinks.lacking(label)) > 1 else nullcontext
        with configured(batch_df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            route_orders(
                validated,
                sinks,
                make_append_writer(label),
                rules,
                cache_context,
                append_only=True,
            )

    return start_foreach_batch(messages, write_batch, settings)


def start_feeds(
    spark: SparkSession,
    feeds: Mapping[str, MessageSource],
    sinks: OrderSinks,
    settings: StreamSettings,
    rules: OrderRules = OrderRules(),
) -> list[StreamingQuery]:
    """Start one order stream per feed into shared sinks, checkpointed under the feed's name."""
    streams = {name: feed.read_stream(spark) for name, feed in feeds.items()}
    feed_settings = {
        name: replace(settings, checkpoint=f"{settings.checkpoint}/{name}")
        for name in feeds
    }
    return [
        start_fanout(streams[name], sinks, feed_settings[name], rules) for name in feeds
    ]


def start_stock_updates(
    messages: DataFrame, sink: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Start only the stock update branch, which emits one JSON message per accepted order."""
    updates = to_stock_updates(filter_accepted(validate_messages(messages)))
    return start_foreach_batch(updates, sink.append, settings)


def start_capture(
    messages: DataFrame, sink: Sink, settings: StreamSettings
) -> StreamingQuery:
    """Start archiving the raw feed byte for byte for later backfills."""
    return start_foreach_batch(messages, sink.append, settings)


def streaming_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order stream over the stored messages, and return every record in its sinks."""
    messages = stream_dataset(spark, data_dir, "order_messages")
    sinks = OrderSinks.under(spark, new_scratch_path(spark, "fanout"))
    start_fanout(messages, sinks, StreamSettings.for_one_run(spark)).awaitTermination()
    return read_sink_records(sinks)


def streaming_fanout_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order stream with anchored addresses, stock updates per item, and USA read as USD."""
    root = new_scratch_path(spark, "fanout")
    routes = {**PAYMENT_ROUTES, "USA": PAYMENT_ROUTES["USD"]}
    sinks = OrderSinks.under(spark, root, PaymentTables.under(spark, root, routes))
    messages = replay_dataset(spark, data_dir, "order_messages")
    rules = OrderRules(anchored_addresses=True, stock_per_item=True)
    start_fanout(
        messages, sinks, StreamSettings.for_one_run(spark), rules
    ).awaitTermination()
    id_columns = {"order_id": F.col("order_id"), "item_id": get("item_id", 0)}
    records = read_sink_records(sinks).withColumnRenamed("item_list", "item_id")
    return records.withColumns(
        {name: col.cast("bigint") for name, col in id_columns.items()}
    )


def multi_feed_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders from a JSON subscription and a topic without timestamps into shared sinks.

    Both sources are simulated with directories. One contains the stored messages wrapped in a
    managed subscription's envelope; the other contains the newly published order history.
    """
    root = new_scratch_path(spark, "feeds")
    subscription = {"path": f"{root}/subscription"}
    topic = {"path": f"{root}/topic"}
    topic_sink = ConnectorSink(spark, "text", OUTGOING_MESSAGE_SCHEMA, topic)
    publish_orders(**read_shop(spark, data_dir), destination=topic_sink)
    read_dataset(spark, data_dir, "order_messages").select(
        F.col("message_id").alias("messageId"),
        F.col("publish_time").cast("string").alias("publishTime"),
        base64("value").alias("data"),
    ).write.json(**subscription)

    columns = {
        "message_id": "messageId",
        "publish_time": "publishTime",
        "value": "unbase64(data)",
    }
    envelope_schema = "messageId bigint, publishTime string, data string"
    feeds = {
        "subscription": MessageSource("json", subscription, columns, envelope_schema),
        "topic": MessageSource("text", topic, load_day=date(2024, 7, 15)),
    }
    sinks = OrderSinks.under(spark, f"{root}/sinks")
    queries = start_feeds(spark, feeds, sinks, StreamSettings(f"{root}/progress"))
    run_concurrently(spark, [query.awaitTermination for query in queries])
    output_columns = "sink", "order_id", "item_list", "cost_total", "reject_reason"
    reject_columns = "message_id", "publish_time"
    return read_sink_records(sinks, *reject_columns).select(
        *output_columns, *reject_columns
    )


def stock_update_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages into stock updates and return the parsed output."""
    messages = stream_dataset(spark, data_dir, "order_messages")
    sink = open_message_sink(spark, new_scratch_path(spark, "stock-updates"))
    start_stock_updates(
        messages, sink, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    return parse_stock_updates(sink.read())


def order_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages, including their keys, into a raw table and return its rows."""
    messages = stream_dataset(spark, data_dir, "order_messages")
    raw_table = Table(
        spark, new_scratch_path(spark, "raw-feed"), SCHEMAS["order_messages"]
    )
    start_capture(
        messages, raw_table, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    return raw_table.read()


def checkout_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order history as message files, stream them to all sinks and return totals."""
    feed = open_message_sink(spark, new_scratch_path(spark, "order-messages"))
    publish_orders(**read_shop(spark, data_dir), destination=feed)

    source = MessageSource("text", {"path": feed.path, "recursiveFileLookup": "true"})
    sinks = OrderSinks.under(spark, new_scratch_path(spark, "replayed-orders"))
    settings = StreamSettings.for_one_run(spark)
    start_fanout(source.read_stream(spark), sinks, settings).awaitTermination()
    return compute_sink_totals(sinks, "reject_reason")
