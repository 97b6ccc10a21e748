"""Sessionize each shopper's orders by inactivity gap, so they can ship together.

An active shopper's session can be unbounded, so sessions are not built in one task per shopper.
Orders are pre-aggregated into gap-sized time slots, which cannot contain a break between sessions.
"""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import time_slot
from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.joins import lookup, union_by_name
from orderloom.session import materialize, new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import Table
from orderloom.streaming.merging import (
    HOUR,
    LedgerBatch,
    Ledger,
    build_bucket_filter,
    key_bucket,
    start_deduplicated,
)
from orderloom.streaming.runner import StreamSettings

SESSION_SCHEMA = """
    shopper_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,
    orders bigint, units bigint, addresses bigint, bucket int"""

_SESSION_KEY = ("shopper_id", "session_start", "session_end", "bucket")


def start_sessions(
    messages: DataFrame,
    sessions: Table,
    settings: StreamSettings,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain one ``SESSION_SCHEMA`` row per sequence of a shopper's orders at most ``gap`` apart.

    Sessions are partitioned by end hour. Each batch recomputes only the sessions within ``gap`` of
    its orders' time range and rewrites only their partitions. A late order may merge two sessions.
    """
    orders = filter_accepted(
        validate_messages(messages.dropna(subset="shopper_id"))
    ).select(
        "message_id",
        "publish_time",
        "shopper_id",
        "order_address",
        array_size("order_items").cast("bigint").alias("units"),
    )
    # A shipment aggregates the orders in a session that share an address.
    shipments = settings.state_table("shipments", _to_shipment_rows(orders))
    shipment_ledger, session_ledger = (
        Ledger(table, "session_end", ["bucket"]) for table in (shipments, sessions)
    )

    def process_batch(batch: LedgerBatch) -> None:
        new_shipments = _to_shipment_rows(batch.rows)
        bucket_filter = build_bucket_filter(new_shipments)
        first_hour = batch.hours[0] - math.ceil(gap / HOUR)
        affected_ranges = new_shipments.groupBy("shopper_id").agg(
            (F.min("session_start") - lit(gap)).alias("earliest"),
            (F.max("session_end") + lit(gap)).alias("latest"),
        )
        filter_affected = partial(
            _filter_by_session_range, reach=materialize(affected_ranges), within=True
        )
        filter_unaffected = partial(filter_affected, within=False)

        def read_stale_rows(ledger: Ledger) -> DataFrame:
            return filter_affected(ledger.since(first_hour).filter(bucket_filter))

        stale_shipments = materialize(read_stale_rows(shipment_ledger))
        merged_shipments = materialize(
            _merge_sessions(union_by_name([stale_shipments, new_shipments]), gap)
        )
        shipment_ledger.revise(
            stale_shipments, filter_unaffected, merged_shipments, batch.label
        )
        updated_sessions = materialize(
            _aggregate_sessions(filter_affected(shipments.read(label=batch.label)))
        )
        session_ledger.revise(
            read_stale_rows(session_ledger),
            filter_unaffected,
            updated_sessions,
            batch.label,
        )

    return start_deduplicated(orders, process_batch, settings)


def stream_shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages into a session table with a 30-minute gap and return its rows."""
    sessions = Table(
        spark, new_scratch_path(spark, "sessions"), SESSION_SCHEMA, sole_writer=True
    )
    messages = replay_dataset(spark, data_dir, "order_messages")
    start_sessions(
        messages, sessions, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    return sessions.read().drop("bucket")


def _filter_by_session_range(
    rows: DataFrame, reach: DataFrame, within: bool
) -> DataFrame:
    """Return the rows whose session overlaps its shopper's time range in ``reach``.

    If ``within`` is false, return all other rows instead.
    """
    overlaps = (col("session_end") >= col("earliest")) & (
        col("session_start") <= col("latest")
    )
    joined = lookup(rows, reach, ["shopper_id"])
    return joined.filter(coalesce(overlaps, lit(False)) == within).select(*rows.columns)


def _to_shipment_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        "shopper_id",
        col("publish_time").alias("session_start"),
        col("publish_time").alias("session_end"),
        "order_address",
        lit(1).cast("bigint").alias("orders"),
        "units",
        key_bucket("shopper_id"),
    )


def _merge_sessions(shipments: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions that are at most ``gap`` apart and re-aggregate their shipments."""
    slot_key = ["shopper_id", "slot"]
    slotted = shipments.withColumn("slot", time_slot(col("session_start"), gap))
    shopper_window = Window.partitionBy("shopper_id").orderBy("slot")
    previous_max_end = F.max("end").over(
        shopper_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = col("start") <= col("busy_until") + lit(gap)
    new_session_start = when(continues_session, None).otherwise(col("start"))
    session_bounds = (
        slotted.groupBy(*slot_key)
        .agg(F.min("session_start").alias("start"), F.max("session_end").alias("end"))
        .withColumn("busy_until", previous_max_end)
        .withColumn("session_start", F.max(new_session_start).over(shopper_window))
        .withColumn(
            "session_end", F.max("end").over(Window.partitionBy(*_SESSION_KEY[:2]))
        )
    )
    return (
        lookup(slotted.drop("session_start", "session_end"), session_bounds, slot_key)
        .groupBy(*_SESSION_KEY, "order_address")
        .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units"))
    )


def _aggregate_sessions(shipments: DataFrame) -> DataFrame:
    return shipments.groupBy(*_SESSION_KEY).agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        count("*").alias("addresses"),
    )
