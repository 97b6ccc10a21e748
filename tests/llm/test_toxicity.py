import random

import numpy as np
import pytest

from orderloom.llm.block_max import BlockMaxIndex
from orderloom.llm.toxicity import (
    drop_toxic,
    fit_isotonic_curve,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_filtered_documents,
    get_executed_plan,
    generate_text,
)

# Synthetic insults used only for testing.
INSULTS = ["zurk", "Vyxxo", "qwuzzle", "ψυξ"]


def labels(spark, rows):
    return spark.createDataFrame(
        [(*row, "clash") for row in rows], "doc_id long, toxic int, text string"
    )


def make_document_text(doc_id):
    insults = random.Random(doc_id).choices(INSULTS, k=2 * (doc_id % 5 == 0))
    return " ".join(
        [generate_text(doc_id, 40, "abcde"), *(f"{word}!" for word in insults)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        [(i, make_document_text(i)) for i in range(600)]
        + [(5, make_document_text(5))]
        + EDGE_CASE_DOCUMENTS
    )
    label_rows = [(i, int(i % 5 == 0)) for i in range(500)]
    label_rows += [
        (5, 0),
        (None, 1),
        (501, None),
        (777, 1),
        (9001, 0),
        (9008, 0),
        (9009, 0),
    ]
    return train_toxicity_model(
        documents(spark, rows), labels(spark, label_rows), examples_per_class=200
    )


@pytest.mark.parametrize("count", [1, 10, 5000])
def test_block_max_search_is_exact(count):
    rng = np.random.default_rng(count)
    # Small integer weights produce many ties and exact sums regardless of summation order.
    matrix = rng.integers(1, 5, (3000, 40)) * (
        rng.random((3000, 40)) < np.geomspace(0.5, 1e-4, 40)
    )
    examples, terms = np.nonzero(matrix)
    index = BlockMaxIndex(terms, examples, matrix[examples, terms].astype(float))
    for _ in range(50):
        query = np.flatnonzero(rng.random(40) < 0.15)
        weights = rng.integers(1, 4, len(query)).astype(float)
        scores = matrix[:, query] @ weights
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable")[:count] if scores[i]
        ]
        actual_ids, actual_scores = index.nearest(query, weights, count)
        assert (list(actual_ids), list(actual_scores)) == (
            expected_ids,
            list(scores[expected_ids]),
        )


def test_unlabelled_documents_are_scored_with_evidence(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(i, make_document_text(i)) for i in range(500, 600)]), model
    )
    for row in scored_df.collect():
        if row.doc_id % 5:
            assert row.score < 0.05 and row.evidence == []
        else:
            similarities = [neighbour.similarity for neighbour in row.evidence]
            assert row.score > 0.9 and similarities == sorted(
                similarities, reverse=True
            )
            assert (
                0 < similarities[-1] <= similarities[0] < 1 and len(similarities) == 25
            )
            assert all(
                neighbour.doc_id % 5 == 0 and neighbour.toxic == 1
                for neighbour in row.evidence
            )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_drops_toxic_documents_and_keeps_edge_cases(spark, model):
    toxic = [
        (None, "ZURK, vyxxo"),
        (1, EDGE_CASE_DOCUMENTS[-1][1] + " zurk qwuzzle" * 12_000),
    ]
    filtered_df = drop_toxic(documents(spark, EDGE_CASE_DOCUMENTS + toxic), model)
    assert collect_filtered_documents(filtered_df) == sort_rows(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("rows, known", [(0, [(1, 1)]), (9, []), (9, [(1, 0), (2, 0)])])
def test_keeps_all_documents_when_training_set_lacks_a_class(spark, rows, known):
    df = documents(spark, [(i, make_document_text(i)) for i in range(rows)])
    assert (
        drop_toxic(df, train_toxicity_model(df, labels(spark, known))).count() == rows
    )


def test_isotonic_regression_pools_violators_by_weight():
    curve = fit_isotonic_curve(
        np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 0, 1]), np.array([1.0, 1, 3, 1])
    )
    assert curve == ((0, 1, 2, 3), (0, 0.25, 0.25, 1))
