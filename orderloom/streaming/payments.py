"""Payment tables keyed by message id, so that a redelivered message is never charged twice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import time_slot
from orderloom.operators.delivery import route_payments
from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.joins import can_broadcast_ids
from orderloom.operators.outputs import flatten_address, to_stored_payments
from orderloom.schemas import TIMESTAMPED_PAYMENT_SCHEMA
from orderloom.session import new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.sinks import PaymentTables
from orderloom.sources.table import Table
from orderloom.streaming.merging import HOUR, Ledger
from orderloom.streaming.runner import StreamSettings, start_foreach_batch

KEYED_PAYMENT_SCHEMA = f"message_id bigint, {TIMESTAMPED_PAYMENT_SCHEMA}"


def start_payment_merge(
    messages: DataFrame, tables: PaymentTables, settings: StreamSettings
) -> StreamingQuery:
    """Insert each accepted message exactly once into tables with ``KEYED_PAYMENT_SCHEMA``.

    Messages are deduplicated against the target tables, so this holds for arbitrarily late
    redeliveries and with a new checkpoint. The tables may also contain other rows. A payment's
    ``written_at`` is its message's publish time.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        def insert_new_payments(
            table: Table, df: DataFrame, hourly_counts: dict[int, int]
        ) -> None:
            # Without a broadcast the stored ids are shuffled anyway, so prefiltering saves nothing.
            prefilter = can_broadcast_ids(df.sparkSession, sum(hourly_counts.values()))
            Ledger(table, "written_at", ["written_at"]).add_unseen(
                df, label, hourly_counts, prefilter
            )

        route_payments(
            batch_df, tables, insert_new_payments, time_slot(col("written_at"), HOUR)
        )

    orders = filter_accepted(validate_messages(messages)).withColumn(
        "written_at", col("publish_time")
    )
    payments = to_stored_payments(orders, "message_id", "written_at", "order_currency")
    return start_foreach_batch(payments, process_batch, settings)


def stream_payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages into payment tables keyed by message id and return their rows."""
    tables = PaymentTables.under(
        spark, new_scratch_path(spark, "keyed-payments"), schema=KEYED_PAYMENT_SCHEMA
    )
    messages = replay_dataset(spark, data_dir, "order_messages")
    start_payment_merge(
        messages, tables, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    payments = flatten_address(tables.read())
    return payments.select(
        "message_id", *payments.drop("message_id", "written_at").columns
    )
