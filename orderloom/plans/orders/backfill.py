"""Idempotent backfill of stored order messages, partitioned by day."""

from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, substr, to_date, when

from orderloom.functions.money import reported, sum_money
from orderloom.functions.times import day_start_literal
from orderloom.operators.delivery import OrderRules, WriteFn, route_orders
from orderloom.operators.enrich import validate_messages
from orderloom.operators.joins import union_by_name
from orderloom.plans.payments.history import import_history
from orderloom.schemas import TIMESTAMPED_PAYMENT_SCHEMA
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import REJECTS, STOCK_UPDATES, OrderSinks, PaymentTables
from orderloom.sources.table import PARTITION_COLUMN, Table, partition_sizes

_BACKFILL_PREFIX = "backfill-"


def backfill(
    messages: DataFrame,
    sinks: OrderSinks,
    first_day: date | None = None,
    last_day: date | None = None,
    rules: OrderRules = OrderRules(),
    step_rows: int = 500_000_000,
) -> list[date]:
    """Load a date range (default: all) with the order stream's logic and return the days loaded.

    Each ``publish_time`` date has its own partition in every sink, and reloading a day overwrites
    only that partition. Days are loaded in batches of about ``step_rows`` messages, which limits
    both the work lost on failure and scratch space usage to one batch.
    """
    daily_counts = partition_sizes(
        _filter_by_publish_date(messages, first_day, last_day), to_date("publish_time")
    )
    batches: dict[int, list[date]] = {}
    for day, row_offset in zip(
        daily_counts, accumulate(daily_counts.values(), initial=0)
    ):
        batches.setdefault(row_offset // step_rows, []).append(day)
    for days in batches.values():
        validated = validate_messages(
            _filter_by_publish_date(messages, days[0], days[-1]),
            rules.anchored_addresses,
        )
        route_orders(validated, sinks, _make_overwrite_writer(days), rules)
    return list(daily_counts)


def summarise_sinks_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate record counts and cost totals under ``root`` by sink, origin and day."""
    sinks = OrderSinks.under(
        spark, root, PaymentTables.under(spark, root, schema=TIMESTAMPED_PAYMENT_SCHEMA)
    )
    records = union_by_name(
        [
            sinks.payments.read(with_partition=True).withColumnRenamed(
                "table_name", "sink"
            ),
            sinks.stock_updates.read(with_partition=True).select(
                lit(STOCK_UPDATES).alias("sink"), PARTITION_COLUMN
            ),
            sinks.rejects.read(with_partition=True).select(
                lit(REJECTS).alias("sink"), PARTITION_COLUMN
            ),
        ]
    )
    is_backfill = col(PARTITION_COLUMN).startswith(_BACKFILL_PREFIX)
    partition_date = substr(PARTITION_COLUMN, lit(len(_BACKFILL_PREFIX) + 1)).try_cast(
        "date"
    )
    return records.groupBy(
        "sink",
        when(is_backfill, "backfill").otherwise("existing").alias("origin"),
        when(is_backfill, partition_date).otherwise(to_date("written_at")).alias("day"),
    ).agg(
        count("*").alias("records"),
        reported(sum_money("cost_total")).alias("cost_total"),
    )


def order_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill into tables with existing history, reload the last day and summarise the sinks."""
    root = new_scratch_path(spark, "backfill")
    history = read_dataset(spark, data_dir, "payment_history")
    import_history(
        history, PaymentTables.under(spark, root, schema=TIMESTAMPED_PAYMENT_SCHEMA)
    )

    messages = read_dataset(spark, data_dir, "order_messages")
    sinks = OrderSinks.under(spark, root)
    days = backfill(messages, sinks)
    if days:
        backfill(messages, sinks, first_day=days[-1], last_day=days[-1])
    return summarise_sinks_by_day(spark, root)


def _filter_by_publish_date(
    messages: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    if first_day:
        messages = messages.filter(col("publish_time") >= day_start_literal(first_day))
    if last_day:
        messages = messages.filter(
            col("publish_time") < day_start_literal(last_day + timedelta(days=1))
        )
    return messages


def _make_overwrite_writer(days: list[date]) -> WriteFn:
    def overwrite_partitions(table: Table, df: DataFrame) -> None:
        day_partition = concat(lit(_BACKFILL_PREFIX), to_date("publish_time"))
        table.rewrite(
            lambda _: df,
            [f"{_BACKFILL_PREFIX}{day}" for day in days],
            partition=day_partition,
        )

    return overwrite_partitions
