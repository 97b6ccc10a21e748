"""Exact frequent itemset mining, with pruning to limit the cost of large baskets.

``baskets`` has a unique ``basket_id`` and ``items``, a sorted array without duplicates or nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    try_element_at,
    xxhash64,
)

from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.ranking import top_n_per_group
from orderloom.session import materialize

# Pairs are generated directly for baskets up to this size. Larger baskets are pruned first.
_SMALL_BASKET_SIZE = 16
# Maximum number of baskets per item, largest first, to exclude from pair generation.
_MAX_DEFERRED = 4


def item_counts(baskets: DataFrame) -> DataFrame:
    """Count the ``baskets`` that contain each ``item``."""
    return _explode_baskets(baskets).groupBy("item").agg(count("*").alias("baskets"))


def find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a ``baskets`` count of at least ``min_baskets``.

    Large baskets use prefix filtering. A pair that occurs in t baskets must occur in one that is
    not among the t - 1 largest of either item, so each item is excluded from its largest baskets
    during candidate generation. These deferred baskets are only probed for existing candidates.
    """
    is_large = F.size("items") > _SMALL_BASKET_SIZE
    basket_items = _explode_baskets(baskets.filter(is_large))
    frequent_items = item_counts(baskets).filter(col("baskets") >= min_baskets)
    basket_items = materialize(
        lookup(basket_items, frequent_items, ["item"], "left_semi")
    )
    deferred = top_n_per_group(
        basket_items,
        ["item"],
        [desc("size"), "basket_id"],
        min(min_baskets - 1, _MAX_DEFERRED),
    )
    pruned_baskets = _deduplicate_baskets(
        basket_items.join(deferred, ["basket_id", "item"], "anti"), min_size=2
    )
    small_baskets = baskets.filter(~is_large).select("items", lit(1).alias("copies"))
    suffixes = union_by_name(
        [_explode_suffixes(small_baskets), _explode_suffixes_chunked(pruned_baskets)]
    )
    candidates = materialize(
        suffixes.select(
            col("item").alias("item_a"), explode("rest").alias("item_b"), "copies"
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("baskets"))
    )
    return (
        union_by_name(
            [candidates, _find_deferred_matches(candidates, deferred, basket_items)]
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return sorted arrays of 2 to ``max_size`` ``item_ids`` in at least ``min_baskets`` baskets.

    Itemsets are built level by level. Within a basket, only frequent itemsets are extended, and
    only by items that form a frequent pair with every member.
    """
    pairs = materialize(find_frequent_pairs(baskets, min_baskets))
    # Partner lists contain only frequent items, so at most total item occurrences / min_baskets.
    partners = pairs.groupBy(col("item_a").alias("item")).agg(
        collect_list("item_b").alias("partners")
    )

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        """Extend each itemset by one item, with a row per eligible item in the basket's suffix."""
        with_partners = lookup(
            occurrences.filter(F.size("rest") > 0), partners, ["item"], "inner"
        )
        eligible_items = array_intersect("rest", "partners").alias("items")
        extended = _explode_suffixes(
            with_partners.select("item_ids", eligible_items, "copies")
        )
        return extended.withColumn("item_ids", array_append("item_ids", col("item")))

    paired_items = pairs.select(
        explode(array("item_a", "item_b")).alias("item")
    ).distinct()
    basket_items = lookup(
        _explode_baskets(baskets.filter(F.size("items") > 2)),
        paired_items,
        ["item"],
        "left_semi",
    )
    singletons = _explode_suffixes(_deduplicate_baskets(basket_items, min_size=3))
    occurrences = extend_itemsets(singletons.withColumn("item_ids", array("item")))
    levels = [pairs.select(array("item_a", "item_b").alias("item_ids"), "baskets")]
    for _ in range(3, max_size + 1):
        frequent_occurrences = lookup(
            occurrences, levels[-1], ["item_ids"], "left_semi"
        )
        occurrences = materialize(extend_itemsets(frequent_occurrences))
        itemset_counts = occurrences.groupBy("item_ids").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(itemset_counts.filter(col("baskets") >= min_baskets))
    return union_by_name(levels)


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    with_size = baskets.withColumn("size", F.size("items"))
    return with_size.select("basket_id", "size", explode("items").alias("item"))


def _deduplicate_baskets(basket_items: DataFrame, min_size: int) -> DataFrame:
    """Regroup items into baskets and deduplicate them, counting identical baskets in ``copies``."""
    return (
        basket_items.groupBy("basket_id")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(F.size("items") >= min_size)
        .groupBy("items")
        .agg(count("*").alias("copies"))
    )


def _explode_suffixes(df: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per ``item``, with the items that follow it in ``rest``."""
    suffix = F.slice("items", col("position") + 2, F.size("items"))
    exploded = df.select("*", posexplode("items").alias("position", "item"))
    return exploded.withColumn("rest", suffix).drop("items", "position")


def _explode_suffixes_chunked(baskets: DataFrame) -> DataFrame:
    """Like ``_explode_suffixes``, but split large baskets into chunks processed in parallel."""
    size = F.size("items")
    chunk_size = ceil(sqrt(size)).cast("int")
    chunks = baskets.withColumn("start", explode(sequence(lit(1), size, chunk_size)))
    positions = sequence("start", least(col("start") + chunk_size - 1, size))
    return (
        chunks.repartition(xxhash64("items"), "start")
        .withColumn("position", explode(positions))
        .select(
            try_element_at("items", col("position")).alias("item"),
            F.slice("items", col("position") + 1, size).alias("rest"),
            "copies",
        )
    )


def _find_deferred_matches(
    candidates: DataFrame, deferred: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that was deferred for either item."""
    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket_id").alias("skipped")
    )

    def get_deferred_basket_ids(item_col: str) -> Column:
        return coalesce(f"skipped_by_{item_col}", array())

    probes = candidates
    for item_col in ("item_a", "item_b"):
        probes = lookup(
            probes,
            deferred_by_item.toDF(item_col, f"skipped_by_{item_col}"),
            [item_col],
        )
    basket_ids = array_union(
        get_deferred_basket_ids("item_a"), get_deferred_basket_ids("item_b")
    )
    probes = probes.select("item_a", "item_b", explode(basket_ids).alias("basket_id"))
    for item_col in ("item_a", "item_b"):
        memberships = basket_items.withColumnRenamed("item", item_col)
        probes = lookup(probes, memberships, ["basket_id", item_col], "left_semi")
    return probes.select("item_a", "item_b", lit(1).alias("baskets"))
