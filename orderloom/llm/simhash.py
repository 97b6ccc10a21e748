"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Each fingerprint is split into segments, and each segment is the key of its own hash table. Two
fingerprints within a small Hamming distance are closer still in at least one segment, so probing a
small Hamming ball around each key finds every candidate pair. Candidates are then verified using
the full Hamming distance.
"""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderloom.llm.columns import document_key, with_document_key, text_bytes
from orderloom.llm.tasks import Batches, concat_ranges, run_starts, iter_word_chunks
from orderloom.operators.graph import connected_components
from orderloom.operators.joins import lookup
from orderloom.session import materialize

_SEED = 42
_SEGMENTS = 2
_SEGMENT_BITS = 64 // _SEGMENTS
_PAIRS_PER_BATCH = 1 << 19


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest ``doc_id``), the document's ``key``, and ``leads`` (true for the group representative).

    Texts that are null or have no words get fingerprint 0 and are matched like any other. Duplicate
    rows get identical results. A row with a null ``doc_id`` is the representative only if its group
    has no ids, in which case ``component_id`` is null. Rows that share an id are each grouped by
    their own text. Empty input returns no rows.
    """
    fingerprint_col = fingerprint(text_bytes(), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(document_key(), fingerprint_col))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = materialize(find_spanning_edges(nodes.select("fingerprint"), max_distance))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = lookup(nodes, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    assignments = lookup(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup(fingerprints, assignments, ["fingerprint"]).select(
        "key.doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "key",
        (col("key") == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with the smallest ``doc_id``."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    representatives = groups.filter("leads").select("key").distinct()
    deduplicated = with_document_key(documents).dropDuplicates(["key"])
    return deduplicated.join(representatives, "key", "left_semi").select("document.*")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of UTF-8 bytes: the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased, and shingles are hashed with
    XXH64. Every occurrence of a shingle counts. A text shorter than a shingle is treated as one.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(value.as_py(), shingle_words) for value in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 256
) -> DataFrame:
    """Return edges (``node``, ``other``) forming the same components as all near-duplicate pairs.

    ``fingerprints`` must be unique on ``fingerprint``. Buckets with more than ``block_size``
    entries are salted into blocks, so verification of skewed buckets is spread across tasks.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, so that the Hamming balls stay small"
        )
    bucket_keys = [_bucket_key(segment) for segment in range(_SEGMENTS)]
    entries = fingerprints.select(
        explode(array(*bucket_keys)).alias("cell"), "fingerprint"
    )
    salt = pmod(xxhash64("fingerprint"), ceil(col("count") / block_size))
    blocks = materialize(
        lookup(entries, entries.groupBy("cell").count(), ["cell"])
        .groupBy("cell", salt.alias("salt"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    masks = array(
        *(lit(mask).cast("long") for mask in _hamming_ball(max_distance // _SEGMENTS))
    )
    probes = blocks.select(
        struct("cell", "salt").alias("origin"),
        col("members").alias("probing"),
        explode(masks).alias("mask"),
    ).withColumn("cell", col("origin.cell").bitwiseXOR(col("mask")))
    # Matching is symmetric, so only probe from the block with the smaller key.
    probes = probes.filter(col("origin.cell") <= col("cell"))
    matches = lookup(probes, blocks, ["cell"], "inner")
    block_key = struct("cell", "salt")
    has_internal_pairs = (col("origin") == block_key) & (size("members") > 1)
    matches = matches.filter((col("origin") < block_key) | has_internal_pairs)
    block_pairs = matches.repartition("origin", "cell", "salt").select(
        "probing", "members"
    )
    return block_pairs.mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node long, other long"
    )


def _bucket_key(segment: int) -> Column:
    """Build a bucket key from one segment of ``fingerprint``, with its index in the high bits."""
    bits = shiftright("fingerprint", segment * _SEGMENT_BITS).bitwiseAND(
        (1 << _SEGMENT_BITS) - 1
    )
    return bits + (segment << _SEGMENT_BITS)


def _hamming_ball(radius: int) -> list[int]:
    flips = (
        combinations(range(_SEGMENT_BITS), distance) for distance in range(radius + 1)
    )
    return [sum(1 << bit for bit in bits) for bit_sets in flips for bits in bit_sets]


def _simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in iter_word_chunks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    if words and not num_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _verify_candidate_pairs(max_distance: int, batches: Batches) -> Batches:
    """Compare all pairs in matched blocks and yield a spanning forest of the near duplicates."""
    for batch in batches:
        probes = batch["probing"]
        members = batch["members"]
        probe_values = probes.flatten().to_numpy()
        member_values = members.flatten().to_numpy()
        sizes = members.value_lengths().to_numpy()
        probe_sizes = probes.value_lengths().to_numpy()
        starts = np.repeat(np.cumsum(sizes) - sizes, probe_sizes)
        counts = np.repeat(sizes, probe_sizes)
        split_points = run_starts(np.cumsum(counts) // _PAIRS_PER_BATCH)[1:]
        for indices in np.split(np.arange(len(probe_values)), split_points):
            left = np.repeat(probe_values[indices], counts[indices])
            right = member_values[concat_ranges(starts[indices], counts[indices])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _spanning_forest(left[is_match], right[is_match])


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    nodes, edges = np.unique(np.concatenate((left, right)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "other": nodes[parent[is_child]]})
