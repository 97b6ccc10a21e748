"""Monitor the order reject rate over a one-hour sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.times import month_start
from orderloom.operators.enrich import validate_messages
from orderloom.schemas import REJECT_REASONS
from orderloom.session import cached, configured, new_scratch_path
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import Table
from orderloom.streaming.merging import upsert
from orderloom.streaming.runner import StreamSettings, start_foreach_batch

REJECT_WINDOW_SCHEMA = """
    window_start timestamp_ntz, deliveries bigint, rejects bigint,
    reject_rate double, top_reason string, alert boolean"""


def aggregate_reject_windows(
    messages: DataFrame, min_deliveries: int = 10, max_rate: float = 0.2
) -> DataFrame:
    """Compute reject metrics over one-hour ``publish_time`` windows sliding every 15 minutes."""
    reason = col("reject_reason")
    reason_sort_keys = (
        struct((-count_if(reason == name)).alias("rarity"), lit(name).alias("reason"))
        for name in REJECT_REASONS
    )
    deliveries = count("*")
    rejects = count(reason)
    return (
        validate_messages(messages)
        .groupBy(
            window("publish_time", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            )
        )
        .agg(
            deliveries.alias("deliveries"),
            rejects.alias("rejects"),
            (rejects / deliveries).alias("reject_rate"),
            when(rejects > 0, least(*reason_sort_keys)["reason"]).alias("top_reason"),
            ((deliveries >= min_deliveries) & (rejects / deliveries > max_rate)).alias(
                "alert"
            ),
        )
    )


def start_reject_monitor(
    messages: DataFrame, metrics_table: Table, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that upserts one row per window into a ``REJECT_WINDOW_SCHEMA`` table.

    There is no watermark, so late data is never dropped. State grows by 96 small rows per day,
    regardless of message volume.
    """

    def get_latest_per_window(versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*metrics_table.columns), "deliveries")
        return (
            versions.groupBy("window_start")
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            upsert(
                metrics_table,
                batch_df,
                get_latest_per_window,
                month_start("window_start"),
                label,
            )

    # The number of state store partitions is fixed at query start, and this state needs very few.
    with configured(messages.sparkSession, {"spark.sql.shuffle.partitions": "2"}):
        return start_foreach_batch(
            aggregate_reject_windows(messages),
            upsert_batch,
            settings,
            output_mode="update",
        )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored messages and return the reject rate and alert flag for each window."""
    metrics_table = Table(
        spark,
        new_scratch_path(spark, "reject-rates"),
        REJECT_WINDOW_SCHEMA,
        sole_writer=True,
    )
    messages = replay_dataset(spark, data_dir, "order_messages")
    start_reject_monitor(
        messages, metrics_table, StreamSettings.for_one_run(spark)
    ).awaitTermination()
    return metrics_table.read()
