"""Customers connected through shared IP or postal addresses: households and fraud rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
)

from orderloom.operators.graph import connected_components, hop_distances
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset

# Addresses with more customers than this are treated as gateways or depots and create no edges.
MAX_CUSTOMERS_PER_ADDRESS = 20


def find_shared_address_groups(
    archive: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_ADDRESS
) -> DataFrame:
    """Return the sorted ``members`` for each address shared by 2 to ``max_customers`` customers."""
    address_cols = ["kind", "address"]
    customer_addresses = (
        _filter_named_orders(archive)
        .unpivot("customer_name", ["customer_ip", "order_address"], *address_cols)
        .filter(col("address") != "")
        .distinct()
    )
    # Keeping one extra customer is enough to detect addresses that exceed the limit.
    return (
        top_n_per_group(
            customer_addresses, address_cols, ["customer_name"], max_customers + 1
        )
        .groupBy(*address_cols)
        .agg(sort_array(collect_list("customer_name")).alias("members"))
        .filter(size("members").between(2, max_customers))
        .select("members")
    )


def group_customers(
    archive: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_ADDRESS
) -> DataFrame:
    """Label each customer with the minimum name and the size of their connected component."""
    edges = find_shared_address_groups(archive, max_customers).select(
        get("members", 0).alias("node"), explode("members").alias("other")
    )
    components = materialize(connected_components(edges))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    linked = lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "customer_name"
    )
    return (
        _get_distinct_customers(archive)
        .join(linked, "customer_name", "left")
        .select(
            "customer_name",
            coalesce("group_name", "customer_name").alias("group_name"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def distance_to_chargebacks(
    archive: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_ADDRESS
) -> DataFrame:
    """Compute each customer's hop distance to the nearest customer with a chargeback."""
    adjacency = find_shared_address_groups(archive, max_customers).select(
        explode("members").alias("node"), col("members").alias("neighbours")
    )
    sources = (
        _filter_named_orders(archive)
        .filter("charged_back")
        .select(col("customer_name").alias("node"))
    )
    distances = hop_distances(adjacency, sources).toDF(
        "customer_name", "hops", "nearest_source"
    )
    return _get_distinct_customers(archive).join(distances, "customer_name", "left")


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers who are connected through shared IP or postal addresses."""
    return group_customers(read_dataset(spark, data_dir, "order_archive"))


def chargeback_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each customer's distance to the nearest chargeback in the shared-address graph."""
    return distance_to_chargebacks(read_dataset(spark, data_dir, "order_archive"))


def _filter_named_orders(archive: DataFrame) -> DataFrame:
    return archive.filter(col("customer_name") != "")


def _get_distinct_customers(archive: DataFrame) -> DataFrame:
    return _filter_named_orders(archive).select("customer_name").distinct()
