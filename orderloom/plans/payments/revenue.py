"""Revenue reports on the payment history. Currencies are never combined without conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    explode,
    grouping,
    isnotnull,
    isnull,
    last,
    lit,
    sequence,
    signum,
    struct,
    to_date,
    when,
    zeroifnull,
)

from orderloom.functions.money import reported, sum_money, sum_subtotals
from orderloom.operators.ip_location import geolocate_ips
from orderloom.operators.ranking import top_n_per_group
from orderloom.schemas import NAME_FIELDS
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def convert_daily_revenue(payments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert daily revenue per currency to USD at the as-of rate, and add a rolling 7-day total.

    Payments are pre-aggregated, so the window functions process one row per currency and day.
    """
    join_keys = ["currency", "day"]
    daily = materialize(
        payments.groupBy("currency", to_date("written_at").alias("day")).agg(
            count("cost_total").alias("payments"),
            sum_money("cost_total").alias("revenue"),
        )
    )
    date_spine = (
        daily.select("currency")
        .distinct()
        .withColumn("days", daily.select(sequence(F.min("day"), F.max("day"))).scalar())
        .select("currency", explode("days").alias("day"), lit(True).alias("reported"))
    )
    daily_rates = (
        fx_rates.filter(col("usd_per_unit") > 0)
        .groupBy("currency", col("rate_date").alias("day"))
        .agg(
            F.max(struct("published_at", "usd_per_unit"))["usd_per_unit"].alias("rate")
        )
    )
    currency_window = Window.partitionBy("currency").orderBy("day")
    window_7d = currency_window.rowsBetween(-6, 0)
    all_non_null = every(isnotnull("revenue")).over(window_7d)
    as_of_rate = last("rate", ignorenulls=True).over(currency_window)
    return (
        date_spine.join(daily, join_keys, "left")
        .join(daily_rates, join_keys, "full")
        .withColumn(
            "usd_per_unit", when(col("currency") == "USD", 1.0).otherwise(as_of_rate)
        )
        .filter("reported")
        .select(
            *join_keys,
            zeroifnull("payments").alias("payments"),
            when(col("payments") > 0, col("revenue")).otherwise(0).alias("revenue"),
            "usd_per_unit",
        )
        .withColumn("revenue_usd", col("revenue") * col("usd_per_unit"))
        .withColumn(
            "revenue_usd_7d", when(all_non_null, F.sum("revenue_usd").over(window_7d))
        )
        .withColumn("revenue", reported("revenue"))
    )


def roll_up_regions(payments: DataFrame) -> DataFrame:
    """Roll up payments, distinct customers and revenue from city to state and currency level."""
    region_cols = ["currency", "order_state_code", "order_city"]
    first_name, last_name = map(col, NAME_FIELDS)
    customer_totals = (
        _filter_priced_payments(payments)
        .groupBy(*region_cols, *NAME_FIELDS)
        .agg(count("*").alias("payments"), sum_money("cost_total").alias("revenue"))
    )
    level = (
        when(grouping("order_state_code") == 1, "currency")
        .when(grouping("order_city") == 1, "state")
        .otherwise("city")
    )
    return (
        customer_totals.groupingSets(
            [region_cols, region_cols[:2], region_cols[:1]], *region_cols
        )
        .agg(
            level.alias("level"),
            F.sum("payments").alias("payments"),
            count_distinct(first_name, last_name).alias("customers"),
            reported(sum_subtotals("revenue")).alias("revenue"),
        )
        .select("level", *region_cols, "payments", "customers", "revenue")
    )


def rank_customers(payments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` customers by total spend for each currency and state."""
    group_cols = ["currency", "order_state_code"]
    customer_spend = (
        _filter_priced_payments(payments)
        .dropna(subset=["order_state_code", *NAME_FIELDS])
        .groupBy(*group_cols, *NAME_FIELDS)
        .agg(
            count("*").alias("payments"),
            sum_money("cost_total").alias("spend"),
            signum(F.sum("cost_total")).alias("sign"),
        )
    )
    # Spend is null on overflow. Rank it first if positive and last if negative.
    overflow_sign = when(isnull("spend"), col("sign")).otherwise(0)
    order_by = [overflow_sign.desc(), desc("spend"), *reversed(NAME_FIELDS)]
    ranked = top_n_per_group(customer_spend, group_cols, order_by, top_n)
    return ranked.select(
        *group_cols, "place", *NAME_FIELDS, "payments", reported("spend").alias("spend")
    )


def summarise_ip_origins(payments: DataFrame, ip_blocks: DataFrame) -> DataFrame:
    """Aggregate payments by IP country and network type, counting foreign-currency payments."""
    lookup_status = (
        when(isnull("ip_number"), "invalid")
        .when(isnull("block_id"), "unlisted")
        .otherwise("found")
    )
    return (
        geolocate_ips(payments, ip_blocks)
        .groupBy(lookup_status.alias("lookup"), "country", "network_kind", "currency")
        .agg(
            count("*").alias("payments"),
            count_if(col("local_currency") != col("currency")).alias(
                "foreign_payments"
            ),
            reported(sum_money(zeroifnull("cost_total"))).alias("revenue"),
        )
    )


def daily_revenue_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue in USD across the payment tables."""
    return convert_daily_revenue(
        read_dataset(spark, data_dir, "payment_history"),
        read_dataset(spark, data_dir, "fx_rates"),
    )


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment history by city, state and currency."""
    return roll_up_regions(read_dataset(spark, data_dir, "payment_history"))


def top_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five customers by spend in each state and currency."""
    return rank_customers(read_dataset(spark, data_dir, "payment_history"))


def payments_by_ip_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each payment's IP address, and compare the payment and local currencies."""
    return summarise_ip_origins(
        read_dataset(spark, data_dir, "payment_history"),
        read_dataset(spark, data_dir, "ip_blocks"),
    )


def _filter_priced_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(col("cost_total").isNotNull()).select("*", "order_address.*")
