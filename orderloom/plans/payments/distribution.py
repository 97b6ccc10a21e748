"""Approximate percentiles and exact outlier detection for payment totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    try_multiply,
    when,
)

from orderloom.functions.money import reported, to_money
from orderloom.functions.times import month_start
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import exact_percentiles
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Totals are clamped to this magnitude so that ten times a deviation does not overflow.
_MAX_DEVIATION = 1e33


def estimate_quantiles(payments: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate percentiles of totals per currency, by month and overall (null ``month``).

    Each estimate is an observed total with a relative rank error of at most 1 / ``accuracy``.
    """
    estimates = percentile_approx("cost_total", list(_QUANTILES.values()), accuracy)
    return (
        payments.filter(col("cost_total").isNotNull())
        .withColumn("month", month_start("written_at"))
        .groupingSets([["currency", "month"], ["currency"]], "currency", "month")
        .agg(
            count("*").alias("payments"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def flag_outliers(payments: DataFrame, mad_threshold: int = 10) -> DataFrame:
    """Return non-positive payments and those over ``mad_threshold`` MADs above the currency median.

    The median absolute deviation (MAD) is used because it is robust to outliers. Both medians are
    exact and are computed from a histogram of totals at cent precision.
    """
    keys = ["currency"]
    total = col("cost_total")
    median = col("median_total")
    clamped_total = to_money(
        greatest(least(total, lit(_MAX_DEVIATION)), lit(-_MAX_DEVIATION))
    )
    payment_totals = payments.filter(total.isNotNull()).select(
        "currency", "order_id", "written_at", clamped_total.alias("cost_total")
    )
    histogram = materialize(payment_totals.groupBy("currency", "cost_total").count())
    medians = materialize(
        exact_percentiles(histogram, keys, "cost_total", median_total=50)
    )
    deviations = (
        lookup(histogram, medians, keys)
        .groupBy("currency", "median_total", F.abs(total - median).alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    mad_stats = exact_percentiles(
        deviations, [*keys, "median_total"], "distance", median_deviation=50
    )
    is_too_high = total - median > try_multiply("median_deviation", lit(mad_threshold))
    reason = when(total <= 0, "not_positive").when(is_too_high, "too_high")
    flagged = lookup(payment_totals, materialize(mad_stats), keys).withColumn(
        "reason", reason
    )
    amount_cols = "cost_total", "median_total", "median_deviation"
    return flagged.dropna(subset="reason").withColumns(
        {name: reported(name) for name in amount_cols}
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment totals, by month and overall."""
    return estimate_quantiles(read_dataset(spark, data_dir, "payment_history"))


def payment_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored payments whose total is non-positive or far above the currency median."""
    return flag_outliers(read_dataset(spark, data_dir, "payment_history"))
