"""Approximate nearest neighbours by Euclidean distance, merged from one HNSW graph per shard.

Rows have ``vec_id`` and ``embedding``. A row is ignored if its id is null, or if its vector is
null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated, an id with
several vectors is scored by its nearest, and only vectors of the same dimension are compared.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exists,
    forall,
    isnotnull,
    pmod,
    size,
    xxhash64,
)

from orderloom.llm.hnsw import Graph
from orderloom.llm.tasks import concat_ranges
from orderloom.operators.joins import lookup
from orderloom.operators.ranking import top_n_per_group
from orderloom.session import materialize

_NODE_SCHEMA = """
    dimensions int, shard long, node long,
    vec_ids array<long>, vector {vector_type}, layers long, neighbours array<int>"""


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, links: int = 16, beam: int = 64
) -> DataFrame:
    """Index all valid rows, hash-partitioned into shards of about ``shard_rows``.

    Returns one row per graph node, to be stored as Parquet. ``neighbours`` is a flat array with
    ``2 * links`` slots for each of the node's ``layers``. Identical vectors in a shard share a
    node, so that duplicates cannot use up its neighbour slots.
    """
    if links < 2:
        raise ValueError("links must be at least 2")
    shards = _assign_hash_buckets(embeddings, "shard", shard_rows).groupBy(
        "dimensions", "shard"
    )
    schema = _NODE_SCHEMA.format(vector_type=dict(embeddings.dtypes)["embedding"])
    return shards.applyInArrow(lambda rows: _build_shard(rows, links, beam), schema)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 128,
    block_rows: int = 4096,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query, excluding its own id.

    ``index`` is read twice, so it should be materialized. Each task searches one shard for one
    block of queries. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance in double precision. Ties go to the smaller id. Queries without candidates are omitted.
    """
    blocks = materialize(_assign_hash_buckets(queries, "block", block_rows))
    group_keys = ["dimensions", "shard", "block"]
    graphs = lookup(
        index, blocks.select("dimensions", "block").distinct(), ["dimensions"], "inner"
    )
    shard_queries = lookup(
        blocks, index.select("dimensions", "shard").distinct(), ["dimensions"], "inner"
    )
    candidates = (
        graphs.groupBy(*group_keys)
        .cogroup(shard_queries.toDF(*shard_queries.columns).groupBy(*group_keys))
        .applyInArrow(
            lambda nodes, block: _search_shard(nodes, block, k, beam),
            "query_id long, vec_id long, score double",
        )
    )
    scored = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    nearest = top_n_per_group(scored, ["query_id"], ["score", "vec_id"], k)
    return nearest.select("query_id", col("place").alias("rank"), "vec_id", "score")


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Build an index in scratch space and search it; see ``search_index``."""
    return search_index(materialize(build_index(embeddings)), queries, k)


def _assign_hash_buckets(
    embeddings: DataFrame, bucket_col: str, bucket_rows: int
) -> DataFrame:
    """Hash distinct valid rows into buckets of about ``bucket_rows`` per vector dimension."""
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid = embeddings.filter(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    vectors = valid.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )
    bucket = pmod(xxhash64("vec_id", "vector"), ceil(col("count") / bucket_rows))
    with_counts = lookup(
        vectors.distinct(), vectors.groupBy("dimensions").count(), ["dimensions"]
    )
    return with_counts.withColumn(bucket_col, bucket).drop("count")


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    dtype = np.float32 if values.dtype == np.float32 else np.float64
    return values.astype(dtype).reshape(len(vectors), -1)


def _build_shard(rows: pa.Table, links: int, beam: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    unique_vectors, first_indices, inverse = np.unique(
        _to_matrix(rows["vector"]), axis=0, return_index=True, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = Graph.build(unique_vectors[permutation], links, beam)
    ids = rows["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")]
    ids = np.split(ids, np.cumsum(np.bincount(inverse))[:-1])
    nodes = range(len(unique_vectors))
    adjacency = [
        [layer[node] for layer in graph.layers if node < len(layer)] for node in nodes
    ]
    return pa.table(
        {
            "dimensions": rows["dimensions"][: len(nodes)],
            "shard": rows["shard"][: len(nodes)],
            "node": nodes,
            "vec_ids": [ids[i] for i in permutation],
            "vector": rows["vector"].take(first_indices[permutation]),
            "layers": [len(layers) for layers in adjacency],
            "neighbours": [np.concatenate(layers) for layers in adjacency],
        }
    )


def _load_graph(nodes: pa.Table) -> Graph:
    layer_counts = nodes["layers"].to_numpy()
    adjacency = (
        pc.list_flatten(nodes["neighbours"]).to_numpy().reshape(layer_counts.sum(), -1)
    )
    levels = concat_ranges(np.zeros_like(layer_counts), layer_counts)
    return Graph(
        _to_matrix(nodes["vector"]),
        [adjacency[levels == level] for level in range(layer_counts[0])],
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    nodes = nodes.sort_by("node")
    graph = _load_graph(nodes)
    points = _to_matrix(queries["vector"])
    # Keep k + 1 ids per node, since one may be the query's own id.
    ids_by_node = pc.list_slice(nodes["vec_ids"], 0, k + 1).to_pylist()
    beams = graph.search(points, max(beam, k + 1))
    results = []
    for query_id, point, candidates in zip(
        queries["vec_id"].to_pylist(), points, beams
    ):
        candidates = candidates[candidates >= 0]
        diffs = graph.vectors[candidates].astype(np.float64) - point
        scores = np.sqrt(np.cumsum(diffs**2, axis=1)[:, -1])
        scored = [
            (score, match_id)
            for score, node in zip(scores, candidates)
            for match_id in ids_by_node[node]
        ]
        nearest = {}
        for score, vec_id in sorted(scored):
            if vec_id != query_id and len(nearest) < k:
                nearest.setdefault(
                    vec_id, {"query_id": query_id, "vec_id": vec_id, "score": score}
                )
        results += nearest.values()
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.Table.from_pylist(results, schema)
