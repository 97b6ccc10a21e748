import random
import re

import pytest
from xxhash import xxh64_intdigest

from orderloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_filtered_documents,
    generate_text,
    collect_rows,
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = "".join(
        f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    )
    value = sum(
        (2 * bits[i::64].count("1") > len(shingles)) << (63 - i) for i in range(64)
    )
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def close_groups(fingerprints, max_distance=3):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if distance(a, b) <= max_distance
        ],
    )


@pytest.fixture(scope="module")
def corpus():
    near_duplicates = [
        (i, f"{generate_text(i % 4, 1500)} {generate_text(i, i % 7)}")
        for i in range(40)
    ]
    rows = near_duplicates + [(40, near_duplicates[0][1].upper())] + EDGE_CASE_DOCUMENTS
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = close_groups(fingerprints)

    def get_component_id(fingerprint):
        ids = [
            row[0]
            for row, fp in zip(rows, fingerprints)
            if fp in components[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return rows, [
        (row[0], fp, get_component_id(fp)) for row, fp in zip(rows, fingerprints)
    ]


def test_groups_match_all_pairs_comparison(spark, corpus):
    rows, expected = corpus
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    assert collect_rows(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    assert len({row[2] for row in expected[:40]}) < len(
        {row[1] for row in expected[:40]}
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus):
    rows, expected = corpus
    representatives = {
        row
        for row, (doc_id, _, component_id) in zip(rows, expected)
        if doc_id == component_id
    }
    assert collect_filtered_documents(
        drop_near_duplicates(documents(spark, rows))
    ) == sort_rows(representatives)


@pytest.mark.parametrize("max_distance", [1, 3, 4])
def test_skewed_buckets_preserve_connected_components(
    spark, many_partitions, max_distance
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(2)]

    def generate_flip_mask(bit_positions):
        return sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 5)))

    fingerprints = {centres[0] ^ generate_flip_mask(range(64)) for _ in range(300)}
    fingerprints |= {centres[1] ^ generate_flip_mask(range(30, 64)) for _ in range(300)}
    fingerprints = [fp - 2**63 for fp in fingerprints]
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_spanning_edges(df, max_distance, block_size=16).collect()
    assert find_connected_components(fingerprints, edges) == close_groups(
        fingerprints, max_distance
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_filtered_documents(drop_near_duplicates(documents(spark, []))) == []
