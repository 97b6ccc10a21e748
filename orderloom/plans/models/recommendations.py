"""Recommend items using item-to-item co-occurrence in customers' baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from orderloom.operators.itemsets import find_frequent_pairs, item_counts
from orderloom.operators.joins import lookup, union_by_name
from orderloom.operators.ranking import top_n_per_group
from orderloom.operators.sequences import Sequences
from orderloom.plans.baskets.affinity import to_baskets
from orderloom.plans.models.features import TRAINING_END, received_before
from orderloom.session import materialize
from orderloom.sources.datasets import read_dataset

# Weight of an item's share of all purchases, relative to its affinity to a customer's items.
_POPULARITY_WEIGHT = 0.15


def get_first_purchases(archive: DataFrame) -> DataFrame:
    """Return each customer's distinct items, numbered (``step``) in order of first purchase."""
    first_purchases = (
        archive.filter(col("customer_name") != "")
        .select(
            "customer_name", "received_at", explode("order_items.id").alias("item_id")
        )
        .dropna(subset="item_id")
        .groupBy("customer_name", "item_id")
        .agg(F.min("received_at").alias("bought_at"))
    )
    histories = Sequences.of(
        first_purchases, ["customer_name"], ["bought_at", "item_id"]
    )
    return histories.running_sum(step=lit(1)).rows.drop("bought_at")


def compute_item_neighbours(
    archive: DataFrame, max_neighbours: int = 10, shrinkage: int = 10
) -> DataFrame:
    """Return up to ``max_neighbours`` nearest neighbours per item, with their ``affinity``.

    Affinity is the fraction of the item's baskets that also contain the neighbour, shrunk towards 0
    for rarely purchased items. Pairs are counted over whole baskets. One co-occurrence per pair is
    treated as noise and subtracted.
    """
    baskets = materialize(to_baskets(archive.filter(col("customer_name") != "")))
    symmetric_pairs = array(array("item_a", "item_b"), array("item_b", "item_a"))
    cooccurrences = (
        find_frequent_pairs(baskets, min_baskets=2)
        .select(
            explode(symmetric_pairs).alias("pair"), (col("baskets") - 1).alias("shared")
        )
        .select(
            col("pair")[0].alias("item"), col("pair")[1].alias("neighbour"), "shared"
        )
    )
    top_neighbours = top_n_per_group(
        cooccurrences, ["item"], [desc("shared"), "neighbour"], max_neighbours
    )
    affinity = (col("shared") / (col("baskets") + shrinkage)).alias("affinity")
    with_counts = top_neighbours.join(item_counts(baskets), "item")
    return with_counts.select(col("item").alias("item_id"), "neighbour", affinity)


def recommend_items(
    archive: DataFrame, top_n: int = 10, max_neighbours: int = 10
) -> DataFrame:
    """Recommend up to ``top_n`` items per customer that only other customers have purchased.

    ``max_neighbours`` limits the model size. It prevents an item that co-occurs with nearly all
    others from making the whole catalogue a candidate for each of its buyers.
    """
    item_neighbours = compute_item_neighbours(archive, max_neighbours)
    purchases = materialize(get_first_purchases(archive))
    popularity = materialize(_rank_items_by_popularity(purchases))
    purchase_counts = purchases.groupBy("customer_name").agg(
        F.max("step").alias("size")
    )
    purchases = lookup(purchases, purchase_counts, ["customer_name"])

    similar_items = lookup(purchases, item_neighbours, ["item_id"], "inner").select(
        "customer_name",
        col("neighbour").alias("item_id"),
        (col("affinity") / col("size")).alias("affinity"),
    )
    owned_items = purchases.select("customer_name", "item_id", lit(True).alias("owned"))
    candidates = (
        union_by_name(
            [
                similar_items,
                _get_popular_candidates(purchases, popularity, top_n),
                owned_items,
            ]
        )
        .groupBy("customer_name", "item_id")
        .agg(
            zeroifnull(F.sum("affinity")).alias("affinity"),
            F.max("owned").alias("owned"),
        )
        .filter(isnull("owned"))
    )
    score = F.round(col("affinity") + _POPULARITY_WEIGHT * col("share"), 12)
    scored = lookup(candidates, popularity, ["item_id"]).withColumn("score", score)
    top_items = top_n_per_group(
        scored, ["customer_name"], [desc("score"), "position"], top_n
    )
    return top_items.select("customer_name", "place", "item_id")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new items to each customer based on purchases before March 2024."""
    archive = read_dataset(spark, data_dir, "order_archive")
    return recommend_items(archive.filter(received_before(TRAINING_END)))


def _rank_items_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each item's rank by buyer count (``position``) and its ``share`` of purchases."""
    share = count("*") / max(purchases.count(), 1)
    items = purchases.groupBy("item_id").agg(
        share.alias("share"), (-share).alias("rarity")
    )
    global_sequence = Sequences.of(
        items.withColumn("shop", lit(0)), ["shop"], ["rarity", "item_id"]
    )
    return global_sequence.running_sum(position=lit(1)).rows.select(
        "item_id", "share", "position"
    )


def _get_popular_candidates(
    purchases: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` most popular items for each customer, plus one more per owned item."""
    last_rank = col("step") + top_n
    first_rank = when(col("step") == 1, 1).otherwise(last_rank)
    candidate_ranks = purchases.drop("item_id").withColumn(
        "position", explode(sequence(first_rank, last_rank))
    )
    return lookup(candidate_ranks, popularity, ["position"], "inner").select(
        "customer_name", "item_id"
    )
