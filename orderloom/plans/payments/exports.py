"""Payment exports: a masked dataset for analysts and a stratified sample for auditors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_distinct,
    least,
    lit,
    sha2,
    substring,
    to_date,
    when,
)

from orderloom.functions.addresses import format_zip
from orderloom.functions.ips import ipv4_network
from orderloom.functions.times import month_start
from orderloom.operators.ranking import top_n_per_group
from orderloom.plans.orders.records import filter_routable_orders
from orderloom.session import materialize, new_scratch_path
from orderloom.sources.datasets import read_dataset


def mask_payments(payments: DataFrame, salt: str, min_customers: int = 5) -> DataFrame:
    """Replace customer names with a salted hash, and generalize the IP, ZIP and timestamp.

    ZIP prefixes with fewer than ``min_customers`` customers are set to null, since they could be
    used to re-identify those customers.
    """
    salted = concat(
        lit(f"{salt}|"), "customer_first_name", lit("|"), "customer_last_name"
    )
    masked = payments.select(
        "currency",
        to_date("written_at").alias("day"),
        sha2(salted, 256).alias("customer_token"),
        ipv4_network(col("customer_ip")).alias("ip_prefix"),
        substring(format_zip(col("order_address.order_zip_code")), 1, 3).alias(
            "zip_prefix"
        ),
        "cost_total",
    )
    # Safe to broadcast: a prefix is three digits or null, so there are at most 1,001 rows.
    zip_counts = masked.groupBy("zip_prefix").agg(
        count_distinct("customer_token").alias("customers")
    )
    return (
        masked.join(broadcast(zip_counts), "zip_prefix", "left")
        .withColumn(
            "zip_prefix", when(col("customers") >= min_customers, col("zip_prefix"))
        )
        .select(*masked.columns)
    )


def export_masked(payments: DataFrame, output_path: str, salt: str) -> DataFrame:
    """Write masked payments to ``output_path``, which must not exist, and read them back."""
    masked = mask_payments(payments, salt)
    masked.write.parquet(output_path)
    return payments.sparkSession.read.schema(masked.schema).parquet(output_path)


def draw_audit_sample(
    archive: DataFrame, seed: str, sample_size: int = 25
) -> DataFrame:
    """Sample up to ``sample_size`` payments per currency and month.

    ``weight`` is the number of payments each sampled row represents. Rows are ranked by a hash of
    the seed and the row id, so the sample is reproducible.
    """
    strata_cols = ["order_currency", "month"]
    orders = filter_routable_orders(archive).withColumn(
        "month", month_start("received_at")
    )
    payments = materialize(
        orders.select("archive_id", *strata_cols, "order_id", "cost_total")
    )
    sample_hash = sha2(concat(lit(f"{seed}:"), col("archive_id").cast("string")), 256)
    sampled = top_n_per_group(
        payments.withColumn("draw", sample_hash), strata_cols, ["draw"], sample_size
    )
    weight = col("count") / least("count", lit(sample_size))
    with_counts = sampled.join(payments.groupBy(*strata_cols).count(), strata_cols)
    return with_counts.select(*payments.columns, weight.alias("weight"))


def payment_history_masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payment history with pseudonymized names and truncated IPs and ZIPs."""
    history = read_dataset(spark, data_dir, "payment_history")
    return export_masked(
        history, new_scratch_path(spark, "masked-export"), salt="export"
    )


def payment_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of archived payments, stratified by currency and month."""
    return draw_audit_sample(
        read_dataset(spark, data_dir, "order_archive"), seed="audit"
    )
