import random
import re

from orderloom.llm import phrase_index
from orderloom.llm.decontamination import (
    drop_contaminated,
    find_benchmark_passages,
    compute_contamination,
)
from orderloom.session import configured
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_filtered_documents,
    generate_text,
    collect_rows,
)

COLUMNS = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"


def benchmark(spark, items):
    rows = [(*item, "clash") for item in items]
    return spark.createDataFrame(rows, "item_id long, text string, words string")


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for i in range(max(len(item_words) - ngram_size + 1, 1) if item_words else 0):
            ngram_index.setdefault(item_words[i : i + ngram_size], set()).add(item_id)
    for doc_id, text in rows:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(doc_words) - length + 1):
                if ids := ngram_index.get(doc_words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words)
        yield doc_id, len(doc_words), len(hit_positions), sorted(
            matched_ids
        ), contaminated


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    question = generate_text(1, 20)
    items = [
        (1, question),
        (1, question),
        (2, question),
        (3, "two words"),
        (4, "ONE"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (None, generate_text(10, 15)),
        (7, "ΟΔΟΣ"),
        (8, "οδος"),
        (9, generate_text(12, 30)),
    ]
    rows = [
        (1, f"{generate_text(2, 30)}: {question.upper().replace(' ', ', ')}."),
        (2, generate_text(1, 12)),
        (3, f"{generate_text(1, 13)} {generate_text(3, 247)}"),
        (4, f"{generate_text(1, 13)} {generate_text(3, 248)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = list(brute_force(rows, items, 13))
    assert [row[-1] for row in expected[:4]] == [True, False, True, False]
    input_dfs = documents(spark, rows), benchmark(spark, items)
    assert collect_rows(compute_contamination(*input_dfs), *COLUMNS) == sort_rows(
        expected
    )
    clean_rows = [row for row, metrics in zip(rows, expected) if not metrics[-1]]
    assert collect_filtered_documents(drop_contaminated(*input_dfs)) == sort_rows(
        clean_rows
    )


def test_frequent_words_with_a_benchmark_too_large_to_broadcast(spark, monkeypatch):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices("aabc", k=rng.randint(0, 60)))) for i in range(80)]
    items = [(i, " ".join(rng.choices("aabc", k=rng.randint(3, 9)))) for i in range(10)]
    monkeypatch.setattr(phrase_index, "_BROADCAST_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        contamination_df = compute_contamination(
            documents(spark, rows), benchmark(spark, items), 5
        )
        assert collect_rows(contamination_df, *COLUMNS) == sort_rows(
            brute_force(rows, items, 5)
        )


def test_saved_full_index_is_reusable_for_new_benchmark(spark, tmp_path):
    rows = [(1, f"{generate_text(1, 30)}, Two words!"), *EDGE_CASE_DOCUMENTS[:-1]]
    phrase_index.PositionalIndex.build(documents(spark, rows)).save(str(tmp_path))
    index = phrase_index.PositionalIndex.load(spark, str(tmp_path))
    items = [
        (1, generate_text(1, 20)),
        (2, "two words"),
        (3, "two unheard words"),
        (4, generate_text(7, 14)),
    ]
    contamination_df = compute_contamination(index, benchmark(spark, items))
    assert collect_rows(contamination_df, *COLUMNS) == sort_rows(
        brute_force(rows, items, 13)
    )


def test_proximity_search_matches_passages_with_inserted_words(spark):
    rows = [(1, "so a b c d"), (2, "a b well c d"), (3, "a b x y z c d"), (4, "a b d")]
    input_dfs = documents(spark, rows), benchmark(spark, [(7, "a b c d")])
    matches_df = find_benchmark_passages(*input_dfs, slop=2)
    assert collect_rows(matches_df, *matches_df.columns) == [
        (1, 7, 1, 5, 0),
        (2, 7, 0, 5, 1),
    ]


def test_handles_empty_inputs(spark):
    contamination_df = compute_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert collect_rows(contamination_df, *COLUMNS) == [(1, 2, 0, [], False)]
    assert compute_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
