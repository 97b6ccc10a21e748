"""Audits of the order feed: delivery outcomes, schema drift and clock skew."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    inline,
    map_entries,
    to_date,
    transform_values,
    when,
)

from orderloom.functions.money import reported, sum_money
from orderloom.functions.payloads import json_type, parse_json_object
from orderloom.functions.times import epoch_seconds, parse_customer_time
from orderloom.operators.enrich import filter_accepted, validate_messages, decode
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import exact_percentiles
from orderloom.schemas import ORDER_FIELDS, PAYMENT_ROUTES, REJECT_REASONS
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset
from orderloom.sources.sinks import UNROUTED

# Likely aliases of each routed currency, matched case-insensitively.
_CURRENCY_ALIAS_PATTERNS = {"USD": "USD|USA", "EUR": "EUR", "GBP": "GBP"}


def count_delivery_outcomes(messages: DataFrame) -> DataFrame:
    """Count daily deliveries by outcome: rejected (by reason), paid (by currency) or unrouted."""
    currency = col("order_currency")
    route = when(currency.isin(*PAYMENT_ROUTES), currency).otherwise(UNROUTED)
    outcomes = (*REJECT_REASONS, *PAYMENT_ROUTES, UNROUTED)

    def count_deliveries(*target_outcomes: str) -> Column:
        return F.sum(
            when(col("outcome").isin(*target_outcomes), col("count")).otherwise(0)
        )

    return (
        validate_messages(messages)
        .groupBy(
            _publish_day(),
            "message_id",
            coalesce("reject_reason", route).alias("outcome"),
        )
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("deliveries"),
            F.sum(col("count") - 1).alias("redeliveries"),
            *(count_deliveries(outcome).alias(outcome.lower()) for outcome in outcomes),
            count_deliveries(*PAYMENT_ROUTES, UNROUTED).alias("stock_updates"),
        )
    )


def summarise_unrouted(messages: DataFrame) -> DataFrame:
    """Aggregate accepted but unrouted messages by raw currency, and infer the likely currency."""
    currency = col("order_currency")
    alias_matches = (
        when(currency.rlike(rf"(?i)\A *(?:{pattern}) *\z"), code)
        for code, pattern in _CURRENCY_ALIAS_PATTERNS.items()
    )
    units = array_size("order_items").alias("units")
    return (
        filter_accepted(validate_messages(messages))
        .filter(currency.isNull() | ~currency.isin(*PAYMENT_ROUTES))
        .select("message_id", "publish_time", "order_currency", "cost_total", units)
        .distinct()
        .groupBy("order_currency", coalesce(*alias_matches).alias("likely_currency"))
        .agg(
            count("*").alias("orders"),
            F.sum("units").alias("units"),
            reported(sum_money("cost_total")).alias("cost_total"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields of JSON object messages by day and JSON type."""
    fields = map_entries(transform_values("object", lambda _, value: json_type(value)))
    schema_counts = materialize(
        messages.withColumn(
            "object", parse_json_object(col("value"), "map<string, variant>")
        )
        .filter(col("object").isNotNull())
        .select("message_id", _publish_day(), fields.alias("fields"))
        .distinct()
        .groupBy("day", "fields")
        .count()
    )
    daily_totals = schema_counts.groupBy("day").agg(F.sum("count").alias("objects"))
    field_counts = (
        schema_counts.select("day", "count", inline(array_distinct("fields")))
        .groupBy("day", col("key").alias("field_name"), col("value").alias("json_type"))
        .agg(F.sum("count").alias("messages"))
    )
    return lookup(field_counts, daily_totals, ["day"]).select(
        *field_counts.columns,
        (col("messages") / col("objects")).alias("share"),
        col("field_name").isin(*ORDER_FIELDS).alias("expected"),
    )


def measure_clock_lag(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Measure the daily lag from customer timestamp to publish time, with exact percentiles."""
    ordered_at = parse_customer_time(col("customer_time"))
    lag_seconds = epoch_seconds(col("publish_time")) - epoch_seconds(ordered_at)
    histogram = materialize(
        decode(messages)
        .filter("readable")
        .select("message_id", _publish_day(), lag_seconds.alias("lag"))
        .distinct()
        .groupBy("day", "lag")
        .count()
    )

    def count_messages(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    lag = col("lag")
    daily_counts = histogram.groupBy("day").agg(
        F.sum("count").alias("messages"),
        count_messages(lag.isNull()).alias("unusable"),
        count_messages(lag < 0).alias("ahead"),
        count_messages(lag > late_after_seconds).alias("late"),
    )
    percentiles = exact_percentiles(
        histogram.dropna(),
        ["day"],
        "lag",
        lag_p50=50,
        lag_p95=95,
        lag_p99=99,
        lag_max=100,
    )
    return daily_counts.join(percentiles, "day", "left")


def feed_conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily outcome counts that account for every delivered order message."""
    return count_delivery_outcomes(read_dataset(spark, data_dir, "order_messages"))


def unrouted_currency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that decremented stock but were not routed to a payment table."""
    return summarise_unrouted(read_dataset(spark, data_dir, "order_messages"))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: which fields arrive each day, and with which JSON types."""
    return profile_fields(read_dataset(spark, data_dir, "order_messages"))


def customer_clock_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure customer clock lag to help choose the watermark delay for late orders."""
    return measure_clock_lag(read_dataset(spark, data_dir, "order_messages"))


def _publish_day() -> Column:
    return to_date("publish_time").alias("day")
