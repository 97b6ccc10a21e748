"""Maintain each shopper's latest name, address and IP from the order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.addresses import to_single_line_address
from orderloom.operators.enrich import filter_accepted, validate_messages
from orderloom.operators.joins import lookup
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.replay import replay_dataset
from orderloom.sources.table import Table
from orderloom.streaming.merging import (
    LedgerBatch,
    IncrementalAggregate,
    start_deduplicated,
)
from orderloom.streaming.runner import StreamSettings

PROFILE_SCHEMA = """
    shopper_id bigint, orders bigint, first_order_at timestamp_ntz, last_order_at timestamp_ntz,
    customer_name string, order_address string, customer_ip string, address_on_file boolean,
    last_message_id bigint"""

_PROFILE_DETAIL_FIELDS = ("customer_name", "order_address", "customer_ip")


def start_profiles(
    messages: DataFrame, shoppers: DataFrame, profiles: Table, settings: StreamSettings
) -> StreamingQuery:
    """Upsert shopper profiles into a ``PROFILE_SCHEMA`` table; read it with ``current_profiles``.

    Messages are ordered by publish time and message id, so a late one never overwrites a newer one.
    Each batch writes rows and compares addresses only for the shoppers it contains.
    """
    aggregate = IncrementalAggregate(profiles, _merge_profiles)
    addresses_on_file = shoppers.select(
        "shopper_id", to_single_line_address(col("postal_address")).alias("on_file")
    )

    def process_batch(batch: LedgerBatch) -> None:
        shopper_ids = batch.rows.select("shopper_id").distinct()
        addresses = addresses_on_file.join(shopper_ids, "shopper_id", "left_semi")
        aggregate.add(
            _to_profile_rows(lookup(batch.rows, addresses, ["shopper_id"])), batch.label
        )

    orders = filter_accepted(validate_messages(messages.dropna(subset="shopper_id")))
    details = orders.select(
        "message_id", "publish_time", "shopper_id", *_PROFILE_DETAIL_FIELDS
    )
    return start_deduplicated(details, process_batch, settings)


def current_profiles(profiles: Table) -> DataFrame:
    """Return one row per shopper, flagging whether their latest address matches the one on file."""
    return (
        IncrementalAggregate(profiles, _merge_profiles).read().drop("last_message_id")
    )


def stream_shopper_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored messages into a shopper profile table and return the current profiles."""
    profiles = Table(
        spark, new_scratch_path(spark, "profiles"), PROFILE_SCHEMA, sole_writer=True
    )
    start_profiles(
        replay_dataset(spark, data_dir, "order_messages"),
        read_dataset(spark, data_dir, "shoppers"),
        profiles,
        StreamSettings.for_one_run(spark),
    ).awaitTermination()
    return current_profiles(profiles)


def _to_profile_rows(orders: DataFrame) -> DataFrame:
    """Convert each order to a single-order profile row."""
    return orders.select(
        "shopper_id",
        lit(1).alias("orders"),
        col("publish_time").alias("first_order_at"),
        col("publish_time").alias("last_order_at"),
        col("message_id").alias("last_message_id"),
        *_PROFILE_DETAIL_FIELDS,
        (col("order_address") == col("on_file")).alias("address_on_file"),
    )


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    latest = F.max(
        struct(
            "last_order_at",
            "last_message_id",
            *_PROFILE_DETAIL_FIELDS,
            "address_on_file",
        )
    )
    merged = profiles.groupBy("shopper_id").agg(
        F.sum("orders").alias("orders"),
        F.min("first_order_at").alias("first_order_at"),
        latest.alias("latest"),
    )
    return merged.select("shopper_id", "orders", "first_order_at", "latest.*")
