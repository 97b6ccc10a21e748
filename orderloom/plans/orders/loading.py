"""Load a batch of order messages into the payment and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.operators.enrich import (
    filter_accepted,
    validate_messages,
    filter_rejected,
)
from orderloom.operators.outputs import flatten_address, to_stored_payments
from orderloom.schemas import PAYMENT_ROUTES, REJECT_SCHEMA
from orderloom.session import new_scratch_path
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import PaymentTables, Sink
from orderloom.sources.table import Table

# The standard routes, plus a common misspelling of USD and a table for Canadian dollars.
EXTENDED_ROUTES = {
    **PAYMENT_ROUTES,
    "USA": PAYMENT_ROUTES["USD"],
    "CAD": "cad_order_payment_history",
}


def load_payments(
    messages: DataFrame, tables: PaymentTables, label: str | None = None
) -> None:
    """Append each accepted message to its currency's table. Idempotent per ``label``.

    All tables are created with their declared schema, even if they receive no rows.
    """
    orders = filter_accepted(validate_messages(messages))
    tables.append(to_stored_payments(orders, "order_currency"), label)


def quarantine_rejects(
    messages: DataFrame, quarantine: Sink, label: str | None = None
) -> None:
    """Append invalid messages to the quarantine with their raw payload and reject reason."""
    quarantine.append(filter_rejected(validate_messages(messages)), label)


def payment_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stored messages into the USD, EUR and GBP payment tables and read them back."""
    tables = PaymentTables.under(spark, new_scratch_path(spark, "payments"))
    load_payments(read_dataset(spark, data_dir, "order_messages"), tables)
    return flatten_address(tables.read())


def usd_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the USD payment table and return its nested rows."""
    return _load_one_currency(spark, data_dir, "USD")


def eur_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the EUR payment table and return its nested rows."""
    return _load_one_currency(spark, data_dir, "EUR")


def gbp_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the GBP payment table and return its nested rows."""
    return _load_one_currency(spark, data_dir, "GBP")


def currency_route_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments using the extended routes, writing unrouted currencies to a separate table."""
    root = new_scratch_path(spark, "routed-payments")
    tables = PaymentTables.under(spark, root, EXTENDED_ROUTES, keep_unrouted=True)
    load_payments(read_dataset(spark, data_dir, "order_messages"), tables)
    currency = col("order_currency").alias("unrouted_currency")
    return tables.read().select("table_name", "order_id", "cost_total", currency)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored messages that fail validation and return the quarantined rows."""
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"), REJECT_SCHEMA)
    quarantine_rejects(read_dataset(spark, data_dir, "order_messages"), quarantine)
    return quarantine.read()


def _load_one_currency(spark: SparkSession, data_dir: str, currency: str) -> DataFrame:
    routes = {currency: PAYMENT_ROUTES[currency]}
    tables = PaymentTables.under(spark, new_scratch_path(spark, "payments"), routes)
    load_payments(read_dataset(spark, data_dir, "order_messages"), tables)
    return tables.read().drop("table_name")
