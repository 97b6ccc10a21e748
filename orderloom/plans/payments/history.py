"""Payment tables backfilled with timestamped rows from a legacy system."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, date_format, lit, to_date, when

from orderloom.schemas import TIMESTAMPED_PAYMENT_SCHEMA, PAYMENT_ROUTES
from orderloom.sources.sinks import UNROUTED, PaymentTables

HISTORY_PREFIX = "history-"

# A payment plus maintenance metadata: the number of source rows deduplicated into it, and whether
# its PII was erased. Rows written by the order stream lack the last three columns, which are read
# as null.
PAYMENT_HISTORY_SCHEMA = f"{TIMESTAMPED_PAYMENT_SCHEMA}, copies bigint, erased boolean"


def open_history_tables(
    spark: SparkSession, root: str, routes: Mapping[str, str] = PAYMENT_ROUTES
) -> PaymentTables:
    """Open the payment tables under ``root``, including the maintenance metadata columns."""
    return PaymentTables.under(
        spark, root, routes, PAYMENT_HISTORY_SCHEMA, keep_unrouted=True
    )


def import_history(
    history: DataFrame, tables: PaymentTables, label: str = "history"
) -> None:
    """Append historical payments to the table for their ``currency``, partitioned by month.

    The import is idempotent per ``label``.
    """
    payments = history.withColumnRenamed("currency", "order_currency").withColumns(
        {"copies": lit(1).cast("bigint"), "erased": lit(False)}
    )
    partition = concat(
        lit(HISTORY_PREFIX), date_format(to_date("written_at"), "yyyy-MM")
    )
    tables.append(payments, label, partition)


def read_history(tables: PaymentTables) -> DataFrame:
    """Read the tables from ``open_history_tables``, deriving ``currency`` from each row's table."""
    currency = col("order_currency") if UNROUTED in tables.tables else lit(None)
    for code, table_name in tables.routes.items():
        currency = coalesce(currency, when(col("table_name") == table_name, code))
    return (
        tables.read()
        .withColumn("currency", currency)
        .drop("table_name", "order_currency")
    )
