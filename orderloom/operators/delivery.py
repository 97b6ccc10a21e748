"""Route validated orders to their sinks and read back the stored records."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    when,
)

from orderloom.functions.money import reported, sum_money
from orderloom.operators.enrich import filter_accepted, filter_rejected
from orderloom.operators.joins import union_by_name
from orderloom.operators.outputs import (
    flatten_address,
    parse_stock_updates,
    to_item_updates,
    to_stock_updates,
    to_stored_payments,
)
from orderloom.session import cached, run_concurrently, stored
from orderloom.sources.sinks import (
    REJECTS,
    STOCK_UPDATES,
    OrderSinks,
    PaymentTables,
    Sink,
)

WriteFn = Callable[[Sink, DataFrame], None]


@dataclass(frozen=True)
class OrderRules:
    """Order processing options. The defaults match how existing data was written.

    ``anchored_addresses`` keeps the unit in the street field and parses state and ZIP from the end.
    ``stock_per_item`` emits one message with numeric ids per line item instead of one per order.
    """

    anchored_addresses: bool = False
    stock_per_item: bool = False


def make_append_writer(label: str | None = None) -> WriteFn:
    """Return a write function that appends, idempotently per ``label`` if one is given."""
    return lambda sink, df: sink.append(df, label)


def route_orders(
    validated_orders: DataFrame,
    sinks: OrderSinks,
    write_fn: WriteFn,
    rules: OrderRules = OrderRules(),
    persist_fn: Callable[[DataFrame], AbstractContextManager[DataFrame]] = stored,
    append_only: bool = False,
) -> None:
    """Quarantine rejected orders and write the rest to the stock sink and their payment table.

    ``persist_fn`` persists the columns the sinks need, so each payload is parsed only once. It
    defaults to shared storage; pass ``cached`` if the batch is known to be small enough. Set
    ``append_only`` if ``write_fn`` only appends, so folder-based payment tables share one pass.
    """
    records = to_stored_payments(
        validated_orders.withColumns(
            {
                "value": when(isnotnull("reject_reason"), col("value")),
                "sale": struct(
                    "order_id", arrays_zip("order_items.id").alias("order_items")
                ),
            }
        ),
        "message_id",
        "publish_time",
        "value",
        "sale",
        "reject_reason",
        "order_currency",
    )
    with persist_fn(records) as persisted:
        sales = filter_accepted(persisted).select("publish_time", "sale.*")
        if rules.stock_per_item:
            updates = to_item_updates(sales, "publish_time").withColumnRenamed(
                "message", "value"
            )
        else:
            updates = to_stock_updates(sales, "publish_time")
        payments = sinks.payments.route(filter_accepted(persisted), append_only)
        outputs = [(sinks.stock_updates, updates), *payments]
        _write_all([*outputs, (sinks.rejects, filter_rejected(persisted))], write_fn)


def route_payments(
    batch: DataFrame,
    tables: PaymentTables,
    write_fn: Callable[[Sink, DataFrame, dict], None],
    partition_col: Column,
) -> None:
    """Route a micro-batch of stored payment records to tables by ``order_currency``.

    ``write_fn`` receives a table, its payments, and their row counts per ``partition_col`` value.
    """
    with cached(batch):
        routes = zip(tables.route(batch), tables.sizes(batch, partition_col))
        _write_all(
            [(table, df, row_counts) for (table, df), row_counts in routes], write_fn
        )


def read_sink_records(sinks: OrderSinks, *reject_cols: str) -> DataFrame:
    """Union the records of all sinks, adding the ``sink`` name and nulls for missing columns."""
    stock_updates = parse_stock_updates(sinks.stock_updates.read())
    payments = flatten_address(sinks.payments.read()).withColumnRenamed(
        "table_name", "sink"
    )
    return union_by_name(
        [
            stock_updates.select(lit(STOCK_UPDATES).alias("sink"), "*"),
            payments.withColumn("order_id", col("order_id").cast("string")),
            sinks.rejects.read().select(
                lit(REJECTS).alias("sink"), "reject_reason", *reject_cols
            ),
        ]
    )


def compute_sink_totals(sinks: OrderSinks, *extra_group_cols: str) -> DataFrame:
    """Compute control totals per sink: records, distinct order ids, items and total cost."""
    return (
        read_sink_records(sinks)
        .groupBy("sink", *extra_group_cols)
        .agg(
            count("*").alias("records"),
            count_distinct("order_id").alias("order_ids"),
            F.sum(array_size("item_list")).alias("items"),
            reported(sum_money("cost_total")).alias("cost_total"),
        )
    )


def _write_all(outputs: list[tuple], write_fn: Callable[..., None]) -> None:
    """Run the first write alone, since it may populate a cache, then the rest concurrently."""
    (sink, df, *extra_args), *remaining = outputs
    write_fn(sink, df, *extra_args)
    run_concurrently(
        df.sparkSession, [partial(write_fn, *output) for output in remaining]
    )
