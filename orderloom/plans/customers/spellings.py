"""Map address variants (typos, casing, abbreviations) to their most frequent spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, regexp_replace, struct

from orderloom.operators.joins import lookup, hint_shuffle_if_large
from orderloom.operators.similarity import best_near_copies
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def find_preferred_spellings(archive: DataFrame, max_distance: int = 4) -> DataFrame:
    """Map addresses to their most frequent variant, breaking ties alphabetically.

    Variants have the same digits and an edit distance of at most ``max_distance``, ignoring case,
    whitespace and punctuation. Addresses that already use the preferred spelling are omitted.
    """
    address = col("order_address")
    spellings = materialize(
        archive.filter(address.rlike("[0-9]"))
        .groupBy(address)
        .agg(count("*").alias("orders"))
        .withColumn("block", regexp_replace(address, "[^0-9]+", ""))
        .withColumn("text", regexp_replace(lower(address), r"[^\p{L}0-9]+", ""))
    )
    rank = struct((-col("orders")).alias("rarity"), address)
    normalized_addresses = spellings.groupBy("block", "text").agg(
        F.min(rank).alias("rank")
    )
    best_matches = hint_shuffle_if_large(
        best_near_copies(normalized_addresses, max_distance)
    )
    preferred = col("best_rank.order_address")
    return (
        lookup(spellings, best_matches, ["block", "text"], "inner")
        .filter(preferred != address)
        .select(address, "orders", preferred.alias("preferred_address"), "distance")
    )


def address_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of an archived address to its most frequent spelling."""
    return find_preferred_spellings(read_dataset(spark, data_dir, "order_archive"))
