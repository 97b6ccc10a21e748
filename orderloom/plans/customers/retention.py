"""Customer cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trim, year

from orderloom.functions.names import normalize_name
from orderloom.functions.times import month_start
from orderloom.sources.datasets import read_dataset


def compute_cohort_retention(archive: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-order month.

    Orders are aggregated by customer and month first, so a window partition has one row per month.
    """
    customer = normalize_name(col("customer_name")).alias("customer")
    month = col("month")
    cohort = col("cohort_month")
    months_later = (year(month) - year(cohort)) * 12 + F.month(month) - F.month(cohort)
    return (
        archive.filter(trim("customer_name") != "")
        .groupBy(customer, month_start("received_at").alias("month"))
        .count()
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("customer")))
        .groupBy(cohort, months_later.alias("months_later"))
        .agg(count("*").alias("customers"), F.sum("count").alias("orders"))
        .withColumn("cohort_size", F.max("customers").over(Window.partitionBy(cohort)))
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers in each monthly cohort order again in later months."""
    return compute_cohort_retention(read_dataset(spark, data_dir, "order_archive"))
