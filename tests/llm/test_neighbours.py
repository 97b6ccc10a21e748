import math

import numpy as np
import pytest

from orderloom.llm.hnsw import Graph
from orderloom.llm.neighbours import build_index, nearest_neighbours, search_index
from orderloom.session import materialize


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<float>, shard string, vector string"
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], schema)


def test_recall_across_shards_and_blocks_with_heavily_duplicated_vector(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(3000, 24)) + 4 * rng.normal(size=(20, 24)).repeat(150, 0)
    ).astype("f")
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    index_df = materialize(build_index(df, shard_rows=800))
    assert sorted(
        vec_id for row in index_df.collect() for vec_id in row.vec_ids
    ) == list(range(3000))
    assert index_df.agg({"layers": "max"}).first()[0] > 1

    results = search_index(
        index_df, df.filter("vec_id % 50 = 0"), beam=32, block_rows=25
    ).collect()
    hits = 0
    for query_id in range(0, 3000, 50):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        exact_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        query_results = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, scores = zip(*query_results)
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-14)
        assert query_id % 3 or list(ids) == exact_ids
        hits += len(set(ids) & set(exact_ids))
    assert hits / len(results) >= 0.97


def test_handles_invalid_and_duplicate_embeddings(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (1, [1.0, -3.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [
        (None, [1.0, 0.5]),
        (3, [1.0, 0.0, 0.0]),
        (4, [5.0, 3.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = embeddings(spark, rows)
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id in (0, 3) or vec_id >= 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 4, 5.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


@pytest.mark.parametrize(
    ("precision", "offset", "scale"),
    [("f", 0, 1e30), ("f", 0, 1e-30), ("d", 0, 1e120), ("d", 1e9, 1)],
)
def test_graph_search_is_robust_to_scale_and_offset(precision, offset, scale):
    base_vectors = np.random.default_rng(1).normal(size=(600, 8))
    vectors = (offset + scale * base_vectors).astype(precision)
    neighbour_ids = Graph.build(vectors[50:], links=8, beam=32).search(
        vectors[:50], beam=32
    )[:, :5]
    exact_ids = np.linalg.norm(
        base_vectors[:50, None] - base_vectors[50:], axis=2
    ).argsort()[:, :5]
    assert (neighbour_ids == exact_ids).mean() >= 0.97


def test_large_outlier_does_not_degrade_search_accuracy():
    vectors = np.random.default_rng(2).normal(size=(400, 8)).astype("f")
    vectors[200] *= 1e37
    neighbour_ids = Graph.build(vectors, links=8, beam=32).search(
        vectors[:100], beam=32
    )
    assert neighbour_ids[:, 0].tolist() == list(range(100))
