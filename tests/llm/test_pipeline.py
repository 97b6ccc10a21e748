import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderloom.llm import bpe
from orderloom.llm.reports import TOKENIZER_FILE
from orderloom.llm.tasks import in_slices
from orderloom.llm.tokenizer_files import tokenizer_path
from orderloom.session import configured
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_filtered_documents,
    generate_text,
    collect_rows,
)

_DUPLICATE_ID_DOCUMENTS = [row for row in EDGE_CASE_DOCUMENTS if row[0] == 9007]
_UNIQUE_ID_DOCUMENTS = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 9007]
_BLANK_DUPLICATES = [(9002, ""), (9003, " \t\n"), (None, None)]
_DISTINCT_DOCUMENTS = [
    row for row in _UNIQUE_ID_DOCUMENTS if row not in _BLANK_DUPLICATES
] + _DUPLICATE_ID_DOCUMENTS[:1]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-tables")
    tables = {
        "documents": documents(spark, []),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean = [(i, generate_text(i, 100)) for i in range(60)] + [
        (None, generate_text(99, 100)),
        (60, None),
    ]
    # "zurk" is a synthetic insult used only for testing.
    toxic = [(i, f"{generate_text(i, 100)} zurk") for i in range(100, 125)]
    duplicates = [clean[0], (200, clean[1][1]), (201, clean[2][1].upper()), (202, "")]
    passage = generate_text(300, 90)
    question = generate_text(400, 20)
    overlapping = [
        (301, f"{generate_text(301, 150)}({passage})"),
        (302, f"{generate_text(302, 150)}[{passage}]"),
    ]
    contaminated = [(401, f"{generate_text(401, 50)} {question}")]
    label_rows = [(i, 0) for i in range(50)] + [(i, 1) for i in range(100, 120)]
    tables = {
        "documents": documents(
            spark, clean + toxic + duplicates + overlapping + contaminated
        ),
        "labels": spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, question)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    retained = clean + [
        (doc_id, text.replace(passage, "")) for doc_id, text in overlapping
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path(TOKENIZER_FILE)))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for _, text in retained
    )
    expected = [
        (row[0], np.array(ids, "<u4").tobytes()) for row, ids in zip(retained, encoded)
    ]
    assert collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.without_toxic, EDGE_CASE_DOCUMENTS),
        (corpus_pipeline.without_near_duplicates, _DISTINCT_DOCUMENTS),
        (corpus_pipeline.without_repeats, _UNIQUE_ID_DOCUMENTS),
        (corpus_pipeline.without_benchmarks, EDGE_CASE_DOCUMENTS),
    ],
)
def test_each_filter_handles_edge_cases_in_isolation(spark, empty_tables, stage, kept):
    result_df = stage(spark, documents(spark, EDGE_CASE_DOCUMENTS), empty_tables)
    assert collect_filtered_documents(result_df.drop("n_chars")) == sort_rows(kept)


def test_removes_repeated_fifty_word_passages_regardless_of_byte_length(
    spark, empty_tables
):
    letters = " ".join(generate_text(1, 50).replace(" ", "")[:50])
    removable = [generate_text(2, 51), letters, generate_text(3, 120).replace(" ", "-")]
    too_short = generate_text(4, 49)
    assert (
        len(removable[0]) < 400 and len(removable[1]) == 99 and len(removable[2]) > 400
    )
    rows, expected = [], []
    for i, passage in enumerate([*removable, too_short] * 2):
        separator = " " if i < 4 else "\n"
        prefix = generate_text(10 + i, 20) + separator
        suffix = separator + generate_text(20 + i, 20)
        expected_text = prefix + ("" if passage in removable else passage) + suffix
        rows.append((i, prefix + passage + suffix))
        expected.append((i, expected_text, len(expected_text)))
    result_df = corpus_pipeline.without_repeats(
        spark, documents(spark, rows), empty_tables
    )
    assert collect_rows(result_df, "doc_id", "text", "n_chars") == sort_rows(expected)


def test_encodes_all_edge_case_documents(spark, empty_tables):
    encoded_df = corpus_pipeline.as_token_ids(
        spark, documents(spark, EDGE_CASE_DOCUMENTS), empty_tables
    )
    actual = collect_rows(
        encoded_df.selectExpr("doc_id", "n_tokens > 0 AS worded"), "doc_id", "worded"
    )
    assert actual == sort_rows(
        (doc_id, bool(text and text.strip())) for doc_id, text in EDGE_CASE_DOCUMENTS
    )


def test_empty_input_returns_no_rows(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []


def test_encoding_processes_partitions_in_bounded_batches(
    spark, empty_tables, monkeypatch
):
    def slice_with_size_checks(batches, *args):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            for batch_slice in in_slices([batch], *args):
                if batch_slice.nbytes > 300 << 10:
                    raise MemoryError(f"a slice of {batch_slice.nbytes} bytes")
                yield batch_slice

    monkeypatch.setattr(bpe, "in_slices", slice_with_size_checks)
    docs_df = spark.range(1000, numPartitions=1)
    docs_df = docs_df.selectExpr("id AS doc_id", "repeat('the ', 2000) AS text")
    with configured(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "64m"}):
        encoded_df = corpus_pipeline.as_token_ids(spark, docs_df, empty_tables)
        assert collect_rows(encoded_df, "n_tokens") == [(2000,)] * 1000
