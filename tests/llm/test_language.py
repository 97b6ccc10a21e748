import numpy as np
import pytest

from orderloom.llm.ftrl import Ftrl, fit_temperature, softmax
from orderloom.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    generate_text,
    collect_rows,
)

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefghijklmnop", "bb": "abcdefghqrstuvwx", "cc": "абвгдеёжзabc"}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(
        [(*row, 1) for row in rows], "lang string, text string, label int"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(i, 1 + i % 20, ALPHABETS[lang]))
        for lang in ALPHABETS
        for i in range(900)
    ]
    rows += [
        (None, "no language"),
        ("aa", None),
        ("zz", "123"),
        *[("bb", "qrs tuv")] * 300,
    ]
    return train_language_model(
        make_labelled_df(spark, rows), examples_per_language=600
    )


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(ALPHABETS) * 30
    rows = [
        (i, generate_text(5000 + i, 8, ALPHABETS[lang]))
        for i, lang in enumerate(languages)
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    assert [
        row.lang_pred for row in predictions_df.orderBy("doc_id").collect()
    ] == languages
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_language_doc = (
        1,
        f"{generate_text(1, 300, ALPHABETS['bb'])} {generate_text(2, 300_000, ALPHABETS['cc'])}",
    )
    rows = identify_languages(
        documents(spark, [*EDGE_CASE_DOCUMENTS, mixed_language_doc]), model
    ).collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [by_id[doc_id][1:] for doc_id in (9001, 9002, 9003)] == [("und", 0.0)] * 3
    assert (by_id[9009].lang_pred, by_id[1].lang_pred) == ("aa", "cc")
    assert model.languages == list(ALPHABETS)


@pytest.mark.parametrize("rows, language", [([], "und"), ([("aa", "abc")], "aa")])
def test_handles_empty_or_single_row_training_set(spark, rows, language):
    model = train_language_model(make_labelled_df(spark, rows))
    predictions_df = identify_languages(documents(spark, [(1, "xyz")]), model)
    assert collect_rows(predictions_df, "lang_pred") == [(language,)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_l1_penalty_zeroes_uninformative_features():
    optimizer = Ftrl(l1=1.0)
    state = np.zeros((2, 3, 2))
    for label in [0, 1] * 50:
        optimizer.learn(state, np.array([label, 2]), np.array([0.7, 0.7]), label)
    weights = optimizer.weights(*state)
    assert weights[0, 0] > 0 and weights[1, 1] > 0 and not weights[2].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
