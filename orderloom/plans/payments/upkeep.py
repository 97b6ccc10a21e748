"""Payment table maintenance: deduplicating retried writes and erasing PII on request."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    when,
)

from orderloom.functions.names import split_full_name
from orderloom.operators.joins import lookup
from orderloom.plans.payments.history import (
    HISTORY_PREFIX,
    open_history_tables,
    import_history,
    read_history,
)
from orderloom.schemas import NAME_FIELDS
from orderloom.session import materialize, run_concurrently, new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import PaymentTables
from orderloom.sources.table import (
    DEFAULT_PARTITION,
    PARTITION_COLUMN,
    Table,
    partition_values,
)
from orderloom.streaming.merging import Ledger

_PII_FIELDS = ("order_address", *NAME_FIELDS, "customer_ip")
_NAME_KEYS = {f"lower_{name}": name for name in NAME_FIELDS}


def compact(tables: PaymentTables) -> None:
    """Deduplicate imported rows and compact small files.

    Expects tables from ``open_history_tables``. Among imported rows that differ only in
    ``written_at``, the earliest is kept and the row count is recorded in ``copies``. Writes from
    the order stream were never retried, so those rows are all kept; their small files, one set per
    micro-batch, are merged into larger ones.
    """

    def compact_table(table: Table) -> None:
        _deduplicate_table(table)
        _compact_small_files(table)

    _for_each_table(tables, compact_table)


def erase(tables: PaymentTables, shoppers: DataFrame) -> list[str]:
    """Null out PII in payments written at or before the shopper's erasure request.

    Payments have no account id, so they are matched on lowercased name, which also affects other
    customers with the same name. Only partitions with a match are rewritten. Returns superseded or
    unpublished directories from other runs: the erasure is not complete on disk until those are
    deleted.
    """
    _for_each_table(
        tables,
        partial(
            _erase_pii, requests=materialize(_get_latest_erasure_requests(shoppers))
        ),
    )
    unreferenced_paths = (
        table.superseded() + table.unpublished() for table in tables.tables.values()
    )
    return [path for paths in unreferenced_paths for path in paths]


def payment_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment history into per-currency tables, deduplicate it, and read it back."""
    history = read_dataset(spark, data_dir, "payment_history")
    tables = open_history_tables(spark, new_scratch_path(spark, "payments"))
    import_history(history, tables)
    compact(tables)
    return read_history(tables).select(*history.columns, "copies")


def payment_history_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment history into per-currency tables, apply erasures, and read it back."""
    history = read_dataset(spark, data_dir, "payment_history")
    tables = open_history_tables(spark, new_scratch_path(spark, "payments"))
    import_history(history, tables)
    erase(tables, read_dataset(spark, data_dir, "shoppers"))
    return read_history(tables).select(*history.columns, "erased")


def _for_each_table(tables: PaymentTables, action: Callable[[Table], None]) -> None:
    """Run ``action`` on every table concurrently.

    Maintenance rewrites rows from any writer, so each table is opened with all its stored columns.
    """
    all_tables = [table.with_stored_columns() for table in tables.tables.values()]
    run_concurrently(
        all_tables[0].spark, [partial(action, table) for table in all_tables]
    )


def _deduplicate_table(table: Table) -> None:
    dedup_keys = [
        name for name in table.columns if name not in ("written_at", "copies", "erased")
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        # Distinct payments can look identical after erasure, so give each erased row a unique key.
        erased_row_id = when(col("erased"), monotonically_increasing_id())
        # Partition names sort by month, so the minimum is the earliest row's partition.
        return (
            df.fillna({"copies": 1})
            .withColumn("_erased_row", erased_row_id)
            .groupBy(*dedup_keys, "_erased_row")
            .agg(
                F.min("written_at").alias("written_at"),
                F.sum("copies").alias("copies"),
                F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN),
            )
            .withColumn("erased", isnotnull("_erased_row"))
        )

    history_partitions = [
        name for name in table.partitions() if name.startswith(HISTORY_PREFIX)
    ]
    if history_partitions:
        table.rewrite(deduplicate, history_partitions, partition=col(PARTITION_COLUMN))


def _compact_small_files(table: Table) -> None:
    """Compact streaming appends into new partitions that later runs can skip."""
    if DEFAULT_PARTITION in table.partitions():
        target_partition = lit(f"merged-{uuid.uuid4().hex}")
        table.rewrite(lambda df: df, [DEFAULT_PARTITION], partition=target_partition)
    Ledger(table, "written_at", ["written_at"]).merge_small_files()


def _get_latest_erasure_requests(shoppers: DataFrame) -> DataFrame:
    """Return the latest erasure request timestamp for each lowercased first and last name."""
    first_name, last_name = map(col, NAME_FIELDS)
    return (
        shoppers.filter(col("erase_requested_at").isNotNull())
        .withColumns(split_full_name(col("customer_name")))
        .filter((first_name != "") & (last_name != ""))
        .groupBy(*(lower(name).alias(key) for key, name in _NAME_KEYS.items()))
        .agg(F.max("erase_requested_at").alias("requested_at"))
    )


def _erase_pii(table: Table, requests: DataFrame) -> None:
    def join_requests(df: DataFrame) -> DataFrame:
        keyed = df.withColumns({key: lower(name) for key, name in _NAME_KEYS.items()})
        return lookup(keyed, requests, list(_NAME_KEYS))

    # Treat payments without a timestamp as older than any request.
    written_at = col("written_at") if "written_at" in table.columns else lit(None)
    should_erase = col("requested_at") >= coalesce(written_at, "requested_at")
    updates = {
        name: when(should_erase, None).otherwise(col(name)) for name in _PII_FIELDS
    }
    if "erased" in table.columns:
        updates["erased"] = when(should_erase, True).otherwise(
            coalesce("erased", lit(False))
        )

    matches = join_requests(table.read(with_partition=True)).filter(should_erase)
    affected_partitions = partition_values(matches, col(PARTITION_COLUMN))
    if affected_partitions:
        table.rewrite(
            lambda df: join_requests(df).withColumns(updates),
            affected_partitions,
            partition=col(PARTITION_COLUMN),
        )
