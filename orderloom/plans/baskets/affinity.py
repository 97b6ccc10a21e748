"""Find items that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    col,
    explode,
    lit,
    sort_array,
    transform,
)

from orderloom.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    item_counts,
)
from orderloom.operators.joins import lookup
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset


def to_baskets(archive: DataFrame) -> DataFrame:
    """Return the sorted, distinct item ids of each archived order that has at least one."""
    items = sort_array(array_distinct(array_compact("order_items.id")))
    has_items = array_max("order_items.id").isNotNull()
    return (
        archive.filter(has_items).select("archive_id", items).toDF("basket_id", "items")
    )


def score_pairs(baskets: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute lift and both confidences for item pairs in at least ``min_baskets`` baskets."""
    baskets = materialize(baskets)
    counts = item_counts(baskets)
    pairs = find_frequent_pairs(baskets, min_baskets)
    pairs = lookup(pairs, counts.toDF("item_a", "with_a"), ["item_a"])
    pairs = lookup(pairs, counts.toDF("item_b", "with_b"), ["item_b"])
    confidence_a = col("baskets") / col("with_a")
    return pairs.select(
        "item_a",
        "item_b",
        "baskets",
        confidence_a.alias("confidence_a"),
        (col("baskets") / col("with_b")).alias("confidence_b"),
        (confidence_a * baskets.count() / col("with_b")).alias("lift"),
    )


def find_bundles(
    baskets: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that meet ``min_baskets`` and ``min_support``.

    An itemset is ``maximal`` if the result contains no proper superset of it.
    """
    baskets = materialize(baskets)
    basket_count = baskets.count()
    bundles = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(basket_count * min_support)), max_size
    )

    # Every non-maximal itemset has a frequent superset with exactly one more item.
    immediate_subsets = transform(
        "item_ids", lambda item: array_remove("item_ids", item)
    )
    non_maximal = bundles.select(
        explode(immediate_subsets).alias("item_ids")
    ).distinct()
    return (
        bundles.withColumn("support", col("baskets") / basket_count)
        .join(non_maximal.withColumn("maximal", lit(False)), "item_ids", "left")
        .fillna({"maximal": True})
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that occur in at least three carts, with confidence and lift."""
    return score_pairs(to_baskets(read_dataset(spark, data_dir, "order_archive")))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four items to offer as bundles."""
    return find_bundles(to_baskets(read_dataset(spark, data_dir, "order_archive")))
