"""Graph algorithms as iterative joins. Each step is written to shared storage to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.joins import lookup, hint_shuffle_if_large, union_by_name
from orderloom.session import discard, materialize

_STEPS_PER_STRIDE = 3
_MIN_ROW_BUDGET = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` with its ``component`` representative.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is merged into the
    node with the lowest hash within two hops, and edges are relabelled to those representatives.
    A star collapses in one iteration; a long chain takes O(log n) progressively cheaper ones.
    """
    reversed_edges = edges.select(
        col("other").alias("node"), col("node").alias("other")
    )
    graph = _clean_edges(edges.select("node", "other").unionByName(reversed_edges))
    components = graph.select("node", col("other").alias("component")).limit(0)
    contractions = []
    while num_edges := graph.count():
        seed = len(contractions)
        two_hop_edges = _relabel(
            graph,
            "other",
            hint_shuffle_if_large(_select_representatives(graph, seed), num_edges),
        )
        representatives = hint_shuffle_if_large(
            materialize(_select_representatives(two_hop_edges, seed)), num_edges
        )
        contractions.append(representatives)
        contracted = _clean_edges(
            _relabel(_relabel(graph, "node", representatives), "other", representatives)
        )
        discard(graph)
        graph = contracted
    for representatives in reversed(contractions):
        components = _relabel(representatives, "component", components)
    return components


def hop_distances(adjacency: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the lowest source id. ``adjacency`` must be symmetric and may spread the
    ``neighbours`` of a ``node`` over multiple rows. Runs a multi-source breadth-first search that
    doubles its stride every few iterations if the remaining graph is sparse enough, so long chains
    need few iterations and dense graphs are never squared.
    """
    edges = adjacency.select("node", explode("neighbours").alias("other"))
    paths = _clean_edges(edges.withColumn("length", lit(1)))
    row_budget = max(paths.count(), _MIN_ROW_BUDGET)
    initial = sources.select("node", lit(0).alias("hops"), col("node").alias("source"))
    layers = [materialize(initial.distinct())]
    depth, stride = 0, 1
    while not (frontier := layers[-1].filter(col("hops") == depth)).isEmpty():
        if len(layers) % _STEPS_PER_STRIDE == 0:
            remaining_paths = lookup(
                paths,
                union_by_name(layers).filter(col("hops") < depth),
                ["node"],
                "left_anti",
            )
            if _estimate_doubling_cost(remaining_paths, stride) <= row_budget:
                doubled_paths = _double_paths(remaining_paths, stride)
                discard(paths)
                paths, stride = doubled_paths, 2 * stride
        # Edges are undirected, so a step can revisit nodes up to one stride back (three layers).
        layers.append(_expand_frontier(frontier, paths, layers[-3:], depth))
        depth += stride
    discard(paths)
    return union_by_name(layers)


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its ``target`` chain by pointer jumping.

    ``status`` is ``resolved`` if the chain ends at a node with no target, which is returned as
    ``target`` with its distance in ``hops``; ``dangling`` if it reaches an unknown node; otherwise
    ``loop``. Each iteration doubles the distance covered and finalizes at least one node while any
    pending chain terminates, so if an iteration finalizes none, all pending nodes lead to a cycle.
    """
    is_terminal = col("target").isNull()
    is_pending = col("status").isNull()
    initial = pointers.select(
        "node",
        coalesce("target", "node").alias("target"),
        when(is_terminal, 0).otherwise(1).cast("bigint").alias("hops"),
        when(is_terminal, "resolved").alias("status"),
    )
    next_status = when(isnull("next"), "dangling").otherwise(col("next.status"))
    finalized = [initial.filter(~is_pending)]
    pending = initial.filter(is_pending)
    while True:
        successors = union_by_name([*finalized, pending]).select(
            col("node").alias("target"),
            struct("target", "hops", "status").alias("next"),
        )
        updated = materialize(
            lookup(pending, successors, ["target"]).select(
                "node",
                "next.target",
                (col("hops") + col("next.hops")).alias("hops"),
                next_status.alias("status"),
            )
        )
        finalized.append(updated.filter(~is_pending))
        pending = updated.filter(is_pending)
        if finalized[-1].isEmpty():
            return union_by_name(
                [*finalized, pending.select("node", lit("loop").alias("status"))]
            )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(col("node") != col("other")).distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(name: str) -> Column:
        return struct(
            xxhash64(name, lit(seed)).alias("draw"), col(name).alias("bidder")
        )

    representative = F.min(least(sort_key("node"), sort_key("other")))["bidder"]
    return edges.groupBy("node").agg(representative.alias("component"))


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmatched nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    relabelled = lookup(df, labels, [column]).withColumn(
        column, coalesce("_label", column)
    )
    return relabelled.drop("_label")


def _expand_frontier(
    frontier: DataFrame, paths: DataFrame, visited: list[DataFrame], depth: int
) -> DataFrame:
    """Return the nodes beyond ``depth`` that are reachable from the frontier via ``paths``."""
    reached = lookup(paths, frontier, ["node"], "inner").select(
        col("other").alias("node"),
        (col("hops") + col("length")).alias("hops"),
        "source",
    )
    nearest = F.min(struct("hops", "source")).alias("nearest")
    distances = (
        union_by_name([reached, *visited])
        .groupBy("node")
        .agg(nearest)
        .select("node", "nearest.*")
    )
    return materialize(distances.filter(col("hops") > depth))


def _estimate_doubling_cost(paths: DataFrame, stride: int) -> int:
    """Return an upper bound on the row count of the join in ``_double_paths``."""
    join_size = count_if(col("length") == stride) * count("*")
    rows_per_node = paths.groupBy("node").agg(join_size.alias("rows"))
    return rows_per_node.agg(F.sum("rows")).first()[0] or 0


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend shortest paths of up to ``stride`` hops to those of up to ``2 * stride`` hops."""
    prefixes = paths.filter(col("length") == stride).toDF("origin", "node", "so_far")
    extended_paths = lookup(prefixes, paths, ["node"], "inner").select(
        "origin", "other", col("so_far") + col("length")
    )
    min_length = F.min("length").alias("length")
    return materialize(
        paths.union(extended_paths).groupBy("node", "other").agg(min_length)
    )
