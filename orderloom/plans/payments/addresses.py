"""Validate payment addresses against the postal directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, levenshtein, lower, struct, when

from orderloom.functions.addresses import format_zip
from orderloom.operators.joins import lookup
from orderloom.sources.datasets import read_dataset

_LOCATION_FIELDS = ("order_zip_code", "order_city", "order_state_code")


def validate_locations(
    payments: DataFrame, postal_codes: DataFrame, max_edit_distance: int = 2
) -> DataFrame:
    """Validate each ZIP, city and state against the best-matching directory city for that ZIP.

    The ``verdict`` is confirmed, corrected, mismatch, unknown_zip or no_zip. Payments are
    aggregated by location first, so each distinct location is fuzzy-matched only once.
    """
    locations = (
        payments.select("order_address.*")
        .groupBy(*_LOCATION_FIELDS)
        .agg(count("*").alias("payments"))
        .withColumn("zip_code", format_zip(col("order_zip_code")))
    )
    directory = (
        postal_codes.select("zip_code", "city", "state_code").dropna().distinct()
    )
    edit_distance = levenshtein(lower("order_city"), lower("city"), max_edit_distance)
    candidate = when(
        edit_distance >= 0, struct(edit_distance.alias("typos"), "city", "state_code")
    )
    matched = (
        lookup(locations, directory, ["zip_code"])
        .groupBy(*locations.columns)
        .agg(count("city").alias("entries"), F.min(candidate).alias("best"))
    )
    city = col("best.city")
    state = col("best.state_code")
    verdict = (
        when(isnull("zip_code"), "no_zip")
        .when(col("entries") == 0, "unknown_zip")
        .when(isnull("best"), "mismatch")
        .when(
            (city == col("order_city")) & (state == col("order_state_code")),
            "confirmed",
        )
        .otherwise("corrected")
    )
    return matched.select(
        *locations.columns,
        verdict.alias("verdict"),
        city.alias("directory_city"),
        state.alias("directory_state"),
    )


def payment_address_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading ZIP zeros and correct the cities and states of stored payment addresses."""
    return validate_locations(
        read_dataset(spark, data_dir, "payment_history"),
        read_dataset(spark, data_dir, "postal_codes"),
    )
