import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.repeats import remove_repeated_passages, find_repeated_passages
from orderloom.llm.suffixes import (
    select_minimizer_suffixes,
    compute_repeat_extents,
    sort_strings,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_filtered_documents,
    generate_text,
)

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=80).map(bytes)


def build_duplicate_byte_masks(texts: list[bytes], window: int) -> list[bytearray]:
    """Return a mask per text, set to 1 for each byte in a window that occurs more than once."""
    hashes = [
        [hash(text[i : i + window]) for i in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for text_hashes in hashes for window_hash in text_hashes
    )
    masks = [bytearray(len(text)) for text in texts]
    for mask, text_hashes in zip(masks, hashes):
        for i, window_hash in enumerate(text_hashes):
            if counts[window_hash] > 1:
                mask[i : i + window] = b"\x01" * window
    return masks


def build_duplicate_word_masks(texts: list[bytes], window: int) -> list[bytearray]:
    """Return a mask per text, set to 1 for each word in a repeated n-gram of ``window`` words."""
    return build_duplicate_byte_masks([tuple(text.split()) for text in texts], window)


def mark_duplicate_words(
    masks: list[bytearray], texts: list[bytes], window: int
) -> None:
    """Mark repeated n-grams of ``window`` words, including whitespace, in ``masks`` in place."""
    tokenized_texts = [text.split() for text in texts]
    hashes = [
        [hash(tuple(words[i : i + window])) for i in range(len(words) - window + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(
        window_hash for text_hashes in hashes for window_hash in text_hashes
    )
    for mask, text, text_hashes in zip(masks, texts, hashes):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        word_mask = bytearray(len(word_spans))
        for i, window_hash in enumerate(text_hashes):
            if counts[window_hash] > 1:
                word_mask[i : i + window] = b"\x01" * window
        for run in re.finditer(b"\x01+", word_mask):
            start = word_spans[run.start()][0] if run.start() else 0
            end = (
                word_spans[run.end() - 1][1]
                if run.end() < len(word_spans)
                else len(text)
            )
            mask[start:end] = b"\x01" * (end - start)


def assert_splits_like_brute_force(spark, rows, window, **options):
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    masks = build_duplicate_byte_masks(texts, window)
    if "min_words" in options:
        mark_duplicate_words(masks, texts, options["min_words"])
    for (doc_id, _), text, mask in zip(rows, texts, masks):
        removed_spans = [run.span() for run in re.finditer(b"\x01+", mask)]
        expected.append(
            (
                doc_id,
                removed_spans,
                bytes(
                    byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
                ),
            )
        )
    results = find_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (r.document.doc_id, list(map(tuple, r.removed)), b"".join(r.kept))
        for r in results
    ]
    assert sort_rows(actual) == sort_rows(expected)


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=40))
def test_multikey_quicksort_matches_builtin_sort(strings):
    order, _ = sort_strings(strings)
    assert [strings[i] for i in order] == sorted(strings)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 12), st.integers(0, 12)
)
def test_minimizer_suffixes_find_every_repeated_window(
    texts, prefix_length, extra_length
):
    window = prefix_length + extra_length
    suffixes = [
        (text_index, anchor, text[start:anchor], text[anchor:end])
        for text_index, text in enumerate(texts)
        for batch in select_minimizer_suffixes(text, window, prefix_length)
        for start, anchor, end in batch
    ]
    extents = compute_repeat_extents(
        [suffix[2] for suffix in suffixes], [suffix[3] for suffix in suffixes], window
    )
    masks = [bytearray(len(text)) for text in texts]
    for (text_index, anchor, *_), left_extent, right_extent in zip(suffixes, *extents):
        masks[text_index][anchor - left_extent : anchor + right_extent] = b"\x01" * (
            left_extent + right_extent
        )
    assert masks == build_duplicate_byte_masks(texts, window)


def test_handles_edge_cases_and_passages_at_byte_threshold(spark):
    below_threshold = generate_text(1, 200)[:399]
    at_threshold = generate_text(2, 200)[:400]
    rows = [
        (1, f"<{below_threshold}> ({at_threshold})"),
        (2, f"[{below_threshold}] {at_threshold}"),
        (3, "z" * 401),
        (4, "y" * 400),
        (5, f"{generate_text(3, 100)}|{generate_text(4, 50)}|{generate_text(3, 100)}"),
        (6, "ab" * 300_000),
        (7, generate_text(5, 200)[:200]),
        (8, generate_text(5, 200)[200:400]),
        (9, generate_text(5, 200)),
        (10, EDGE_CASE_DOCUMENTS[-1][1][262_000:262_700]),
    ]
    assert_splits_like_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, 400)


@pytest.mark.parametrize("leads_per_filter", [0, 10_000], ids=["joined", "broadcast"])
def test_handles_bucket_overflow_from_repeated_passage(
    spark, monkeypatch, leads_per_filter
):
    monkeypatch.setattr("orderloom.llm.repeats._LEADS_PER_FILTER", leads_per_filter)
    rng = random.Random(0)
    passage = generate_text(1, 6)

    def generate_padding():
        return "".join(rng.choices("ab", k=rng.randint(0, 12)))

    rows = [
        (i, f"{generate_padding()}{passage[rng.randint(0, 4) :]}{generate_padding()}")
        for i in range(24)
    ]
    assert_splits_like_brute_force(spark, rows, 20, bucket_rows=4)


def test_handles_window_spanning_more_buckets_than_rows_per_bucket(spark):
    assert_splits_like_brute_force(
        spark, [(i, "x") for i in range(8)] + [(8, "y")], 1, bucket_rows=1
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 100)
    # Both accented letters share a UTF-8 lead byte, so that byte is part of the repeated span.
    rows = [
        (1, f"one{passage}é tail"),
        (2, f"two{passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    retained = collect_filtered_documents(
        remove_repeated_passages(documents(spark, rows))
    )
    assert retained == [(1, "one tail"), (2, "two end"), (4, None), (5, "")]


def test_handles_edge_cases_and_passages_at_word_threshold(spark):
    below_threshold = generate_text(1, 49)
    at_threshold = generate_text(2, 50)
    accented = generate_text(3, 50, "abcdefghié")
    hyphenated = generate_text(4, 120).replace(" ", "-")
    rows = [
        (1, f"< {below_threshold} > ( {at_threshold} )"),
        (2, f"[ {below_threshold} ] " + at_threshold.replace(" ", "\r\n\t") + "\n"),
        (3, f" {accented} 東京 {accented} end"),
        (4, "a " * 51),
        (5, "b " * 50),
        (6, f"{at_threshold} ({hyphenated}) | {at_threshold} {hyphenated}]"),
        (6, f"{at_threshold} {hyphenated}>"),
        (None, f"é {at_threshold}"),
        (7, " ".join(at_threshold.split()[:25])),
        (8, " ".join(at_threshold.split()[25:])),
    ]
    assert_splits_like_brute_force(spark, rows + EDGE_CASE_DOCUMENTS, 400, min_words=50)


@pytest.mark.parametrize("leads_per_filter", [0, 10_000], ids=["joined", "broadcast"])
def test_handles_bucket_overflow_from_repeated_word_ngram(
    spark, monkeypatch, leads_per_filter
):
    monkeypatch.setattr("orderloom.llm.repeats._LEADS_PER_FILTER", leads_per_filter)
    rows = [
        (
            i,
            f"{generate_text(i, 3)} {generate_text(999, 6)} {generate_text(i + 100, 3)}",
        )
        for i in range(40)
    ]
    assert_splits_like_brute_force(spark, rows, 400, min_words=6, bucket_rows=16)


def test_drops_documents_containing_only_repeated_words(spark):
    rows = [
        (1, " one two three\n"),
        (2, "say one two  three again"),
        (3, " "),
        (4, None),
    ]
    retained = collect_filtered_documents(
        remove_repeated_passages(documents(spark, rows), min_words=3)
    )
    assert retained == [(2, "say  again"), (3, " "), (4, None)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_filtered_documents(remove_repeated_passages(documents(spark, []))) == []
    )
