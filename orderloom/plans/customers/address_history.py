"""Customer address history as a type 2 slowly changing dimension (SCD)."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from orderloom.functions.times import day_start_literal
from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.sequences import Sequences
from orderloom.session import materialize, new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.table import PARTITION_COLUMN, Table, partition_values

# ``last_order`` is the global sort key of a version's latest order.
ADDRESS_VERSION_SCHEMA = """
    customer_name string, version bigint, order_address string,
    valid_from timestamp_ntz, valid_to timestamp_ntz, orders bigint,
    last_order struct<received_at: timestamp_ntz, archive_id: bigint>"""

_CURRENT = "current"
_FIRST_MERGE_DAY = date(2024, 3, 1)


def merge_orders(history: Table, orders: DataFrame, archive: DataFrame) -> None:
    """Merge ``orders`` into an ``ADDRESS_VERSION_SCHEMA`` table: extend, close and add versions.

    Orders newer than the customer's last merged order affect only current versions. Customers with
    late or duplicate orders are rebuilt from ``archive``, which contains all orders to date and is
    not read otherwise. The merge is therefore idempotent and equivalent to a full rebuild.
    """
    customers_to_rebuild = _find_customers_with_late_orders(
        orders, history.read([_CURRENT])
    )
    filter_rebuild = partial(
        lookup, dimension=customers_to_rebuild, keys=["customer_name"], how="left_semi"
    )
    filter_incremental = partial(filter_rebuild, how="left_anti")
    pending = _to_address_versions(
        union_by_name([filter_incremental(orders), filter_rebuild(archive)])
    )

    def merge_versions(existing: DataFrame) -> DataFrame:
        retained = filter_incremental(existing.select(*history.columns))
        current = retained.filter(isnull("valid_to"))
        closed = retained.filter(isnotnull("valid_to"))
        return union_by_name(
            [closed, _merge_consecutive_versions(union_by_name([current, pending]))]
        )

    stale_partitions = partition_values(
        filter_rebuild(history.read(with_partition=True)), col(PARTITION_COLUMN)
    )
    target_partition = when(isnull("valid_to"), _CURRENT).otherwise(
        f"closed-{uuid.uuid4().hex}"
    )
    history.rewrite(
        merge_versions, [_CURRENT, *stale_partitions], partition=target_partition
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address history from the orders before March 2024, then merge in the rest."""
    archive = read_dataset(spark, data_dir, "order_archive")
    is_before_cutoff = col("received_at") < day_start_literal(_FIRST_MERGE_DAY)
    history = Table(
        spark, new_scratch_path(spark, "address-history"), ADDRESS_VERSION_SCHEMA
    )
    merge_orders(
        history, archive.filter(is_before_cutoff), archive.filter(is_before_cutoff)
    )
    merge_orders(history, archive.filter(~is_before_cutoff), archive)
    return history.read().drop("last_order")


def _to_address_versions(orders: DataFrame) -> DataFrame:
    """Convert each order with a customer name and address into an unnumbered version row."""
    return orders.filter(
        (col("customer_name") != "") & (col("order_address") != "")
    ).select(
        "customer_name",
        "order_address",
        col("received_at").alias("valid_from"),
        lit(1).alias("orders"),
        struct("received_at", "archive_id").alias("last_order"),
    )


def _find_customers_with_late_orders(
    orders: DataFrame, current: DataFrame
) -> DataFrame:
    high_watermarks = current.select("customer_name", col("last_order").alias("merged"))
    late_customers = materialize(
        lookup(
            _to_address_versions(orders), high_watermarks, ["customer_name"], "inner"
        )
        .filter(col("last_order") <= col("merged"))
        .select("customer_name")
        .distinct()
    )
    # limit(0) lets the optimizer eliminate the downstream joins and, with them, the archive scan.
    return late_customers.limit(0) if late_customers.isEmpty() else late_customers


def _merge_consecutive_versions(pending: DataFrame) -> DataFrame:
    """Collapse consecutive same-address rows into numbered versions, each closed by the next."""
    # A customer's current version sorts first, so numbering continues from it.
    address_changed = ~col("order_address").eqNullSafe(col("address_before"))
    numbered = (
        Sequences.of(pending, ["customer_name"], ["last_order"])
        .previous(address_before=col("order_address"))
        .running_sum(number=coalesce("version", address_changed.cast("bigint")))
        .rows
    )
    versions = materialize(
        numbered.groupBy(
            "customer_name", col("number").alias("version"), "order_address"
        ).agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("orders").alias("orders"),
            F.max("last_order").alias("last_order"),
        )
    )
    end_times = versions.select(
        "customer_name",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["customer_name", "version"], "left")
