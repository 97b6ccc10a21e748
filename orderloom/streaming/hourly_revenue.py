"""Aggregate revenue by hour and currency, using the customer's order time as event time.

One job updates hourly totals whenever late orders arrive. The other finalizes each hour after a
grace period.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nvl2, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.money import MONEY_TYPE, reported, sum_subtotals, to_money
from orderloom.functions.times import (
    epoch_seconds,
    hour_start,
    month_start,
    parse_customer_time,
)
from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.joins import union_by_name
from orderloom.operators.outputs import filter_by_currency
from orderloom.session import new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import PARTITION_COLUMN, Table
from orderloom.streaming.merging import LedgerBatch, start_deduplicated, upsert
from orderloom.streaming.runner import StreamSettings

HOURLY_REVENUE_SCHEMA = f"""
    order_currency string, hour_start timestamp_ntz,
    orders bigint, revenue {MONEY_TYPE}, late_orders bigint, retimed_orders bigint"""
TIMESTAMPED_ORDER_SCHEMA = """
    message_id bigint, publish_time timestamp_ntz, order_id string, order_currency string,
    cost_total double, hour_start timestamp_ntz, retimed boolean"""

_HOURLY_KEY = ["order_currency", "hour_start"]
_CLOCK_TOLERANCE = timedelta(hours=24)
_LATENESS_THRESHOLD = timedelta(hours=2)
_OPEN_PARTITION = "open"
_CLOSED_PREFIX = "closed-at-"


def extract_timestamped_orders(messages: DataFrame) -> DataFrame:
    """Return accepted orders in routed currencies as ``TIMESTAMPED_ORDER_SCHEMA`` rows.

    The customer's timestamp is used if it is within 24 hours of ``publish_time``. Otherwise the
    order falls back to ``publish_time`` and is flagged as ``retimed``.
    """
    publish_time = col("publish_time")
    customer_time = col("claimed")
    trusted_time = when(
        F.abs(publish_time - customer_time) <= lit(_CLOCK_TOLERANCE), customer_time
    )
    return (
        filter_by_currency(filter_accepted(validate_messages(messages)))
        .withColumn("claimed", parse_customer_time(col("customer_time")))
        .select(
            "message_id",
            "publish_time",
            "order_id",
            "order_currency",
            "cost_total",
            hour_start(coalesce(trusted_time, publish_time)).alias("hour_start"),
            trusted_time.isNull().alias("retimed"),
        )
    )


def start_hourly_revenue(
    messages: DataFrame, revenue_table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate messages and upsert one ``HOURLY_REVENUE_SCHEMA`` row per hour and currency."""

    def upsert_batch(batch: LedgerBatch) -> None:
        upsert(
            revenue_table,
            _to_hourly_rows(batch.rows),
            _aggregate_hourly_revenue,
            month_start("hour_start"),
            batch.label,
        )

    return start_deduplicated(
        extract_timestamped_orders(messages), upsert_batch, settings
    )


def start_hourly_finalization(
    messages: DataFrame,
    revenue_table: Table,
    diverted_table: Table,
    settings: StreamSettings,
    grace_period: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain ``HOURLY_REVENUE_SCHEMA`` rows, finalizing each hour ``grace_period`` after it ends.

    Finalization is driven by the maximum ``publish_time`` seen, so customer clock skew cannot close
    an hour early. Orders published after their hour's deadline, or arriving after it was finalized,
    are appended to ``diverted_table`` as ``TIMESTAMPED_ORDER_SCHEMA`` rows. A Spark watermark would
    silently drop them.
    """
    deadline = epoch_seconds(col("hour_start") + lit(timedelta(hours=1) + grace_period))
    publish_time = epoch_seconds(col("publish_time"))

    def process_batch(batch: LedgerBatch) -> None:
        last_finalized_at = _get_last_finalization_time(revenue_table)
        stream_time = max(
            last_finalized_at, batch.rows.agg(F.max(publish_time)).first()[0]
        )
        is_past_deadline = deadline <= greatest(publish_time, lit(last_finalized_at))
        on_time_rows = _to_hourly_rows(batch.rows.filter(~is_past_deadline))
        diverted_table.append(batch.rows.filter(is_past_deadline), batch.label)
        revenue_table.rewrite(
            lambda open_hours: _aggregate_hourly_revenue(
                union_by_name([open_hours, on_time_rows])
            ),
            [_OPEN_PARTITION],
            batch.label,
            when(deadline <= stream_time, f"{_CLOSED_PREFIX}{stream_time}").otherwise(
                _OPEN_PARTITION
            ),
        )

    return start_deduplicated(
        extract_timestamped_orders(messages), process_batch, settings
    )


def build_finalization_report(revenue_table: Table, diverted_table: Table) -> DataFrame:
    """Report booked totals, finalization status and diverted totals per hour and currency."""
    booked_totals = revenue_table.read(with_partition=True)
    diverted_totals = (
        _aggregate_hourly_revenue(_to_hourly_rows(diverted_table.read()))
        .select(*_HOURLY_KEY, "orders", "revenue")
        .toDF(*_HOURLY_KEY, "diverted_orders", "diverted_revenue")
    )

    def build_revenue_column(prefix: str) -> Column:
        revenue = nvl2(f"{prefix}orders", f"{prefix}revenue", lit(0))
        return reported(revenue).alias(f"{prefix}revenue")

    return booked_totals.join(diverted_totals, _HOURLY_KEY, "full").select(
        *_HOURLY_KEY,
        (~col(PARTITION_COLUMN).eqNullSafe(_OPEN_PARTITION)).alias("closed"),
        zeroifnull("orders").alias("orders"),
        build_revenue_column(""),
        zeroifnull("diverted_orders").alias("diverted_orders"),
        build_revenue_column("diverted_"),
    )


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages into an hourly revenue table and return its rows."""
    revenue_table = Table(
        spark,
        new_scratch_path(spark, "hourly-revenue"),
        HOURLY_REVENUE_SCHEMA,
        sole_writer=True,
    )
    messages = replay_dataset(spark, data_dir, "order_messages")
    start_hourly_revenue(
        messages, revenue_table, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    return revenue_table.read().withColumn("revenue", reported("revenue"))


def stream_late_order_diversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages with a one-hour grace period and return the finalization report.

    Hours are finalized between micro-batches, so the result depends on message order, but not on
    how the messages are split across files.
    """
    revenue_table = Table(
        spark,
        new_scratch_path(spark, "closed-hours"),
        HOURLY_REVENUE_SCHEMA,
        sole_writer=True,
    )
    diverted_table = Table(
        spark, new_scratch_path(spark, "late-orders"), TIMESTAMPED_ORDER_SCHEMA
    )
    messages = replay_dataset(spark, data_dir, "order_messages")
    settings = StreamSettings.for_one_run(spark)
    start_hourly_finalization(
        messages, revenue_table, diverted_table, settings
    ).awaitTermination()
    return build_finalization_report(revenue_table, diverted_table)


def _to_hourly_rows(orders: DataFrame) -> DataFrame:
    """Convert each order to a single-order hourly revenue row, ready for aggregation."""
    is_late = col("publish_time") >= col("hour_start") + lit(_LATENESS_THRESHOLD)
    return orders.select(
        *_HOURLY_KEY,
        lit(1).alias("orders"),
        to_money("cost_total").alias("revenue"),
        is_late.cast("int").alias("late_orders"),
        col("retimed").cast("int").alias("retimed_orders"),
    )


def _aggregate_hourly_revenue(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_HOURLY_KEY).agg(
        sum_subtotals("revenue").alias("revenue"),
        *(
            F.sum(name).alias(name)
            for name in ("orders", "late_orders", "retimed_orders")
        ),
    )


def _get_last_finalization_time(revenue_table: Table) -> int:
    """Return the last finalization time in epoch seconds, parsed from closed partition names."""
    closed_partitions = (
        name for name in revenue_table.partitions() if name != _OPEN_PARTITION
    )
    return max(
        (int(name.removeprefix(_CLOSED_PREFIX)) for name in closed_partitions),
        default=0,
    )
