"""Run every job that writes to the payment tables in sequence, against the same root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from orderloom.plans.payments.history import (
    PAYMENT_HISTORY_SCHEMA,
    import_history,
    read_history,
)
from orderloom.plans.payments.upkeep import compact, erase
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.replay import replay_dataset, stream_dataset
from orderloom.sources.sinks import PaymentTables
from orderloom.sources.table import RunContext
from orderloom.streaming.payments import KEYED_PAYMENT_SCHEMA, start_payment_merge
from orderloom.streaming.runner import StreamSettings


def payment_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, merge, compact, erase and replay without duplicating payments or undoing erasures.

    Each step reopens the tables with its own schema. The steps share only the ``RunContext``,
    which tracks the directories this run created and may therefore delete.
    """
    root = new_scratch_path(spark, "payments")
    run = RunContext()

    def open_tables(schema: str) -> PaymentTables:
        return PaymentTables.under(spark, root, schema=schema, run=run)

    def merge_payments(messages: DataFrame) -> None:
        settings = StreamSettings.for_one_run(spark)
        start_payment_merge(
            messages, open_tables(KEYED_PAYMENT_SCHEMA), settings
        ).awaitTermination()

    history = read_dataset(spark, data_dir, "payment_history")
    import_history(history, open_tables(PAYMENT_HISTORY_SCHEMA))
    merge_payments(replay_dataset(spark, data_dir, "order_messages"))
    compact(open_tables(PAYMENT_HISTORY_SCHEMA))
    erase(
        open_tables(PAYMENT_HISTORY_SCHEMA), read_dataset(spark, data_dir, "shoppers")
    )
    merge_payments(stream_dataset(spark, data_dir, "order_messages"))
    is_erased = coalesce("erased", lit(False)).alias("erased")
    payments = read_history(open_tables(f"message_id bigint, {PAYMENT_HISTORY_SCHEMA}"))
    return payments.select("message_id", *history.columns, is_erased)
