"""Exact removal of repeated passages with a distributed, sparse suffix array.

1. Select one suffix per window by its minimizer, so equal windows map to suffixes with the same
   prefix. Suffixes whose prefix is known to be unique in the corpus are dropped before the shuffle.
2. Range-partition the remaining suffixes by prefix into evenly sized buckets, using sampled bounds.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes byte by byte.
4. Compare the suffixes at both ends of each bucket across partition boundaries.
5. Handle skewed prefixes, such as those at the edge of a very common passage, in a second pass
   rather than in a single task. That pass repeats the steps with the whole window as the prefix.

Hashes only select candidates; every byte-level match is verified to occur at least twice.
Word-level matching follows the same steps, with each word encoded as its 64-bit hash.

Throughout this module, ``lead`` is the prefix length in bytes, ``lead_filter`` is a Bloom filter of
shared prefixes, and ``spell`` is the transform applied to a text before its suffixes are selected.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    bit_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    floor,
    isnull,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from orderloom.llm.columns import document_key, with_document_key, let, text_bytes
from orderloom.llm.suffixes import select_minimizer_suffixes, compute_repeat_extents
from orderloom.llm.tasks import Batches, in_slices, share, iter_word_chunks
from orderloom.operators.joins import lookup, union_by_name
from orderloom.session import materialize

# At two prefixes per 64-bit word, a Bloom filter for this many prefixes takes 64 MB.
_LEADS_PER_FILTER = 1 << 24
_PREFIXES_PER_FILTER_WORD = 2
_WINDOW_TO_PREFIX_RATIO = 6
_SKEW_THRESHOLD = 256
_SUFFIXES_PER_BATCH = 20_000
_WORD_HASH_BYTES = 8
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# Converts a text to the bytes whose suffixes are sorted.
TextTransform = Callable[[bytes], bytes]


def find_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 400,
    bucket_rows: int = 40_000,
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Find all passages of ``text`` of at least ``min_bytes`` bytes that occur more than once.

    Returns one row per input row: the original row as ``document``, the maximal ``removed`` byte
    ranges (``start``, ``end``), and the remaining byte segments as the array ``kept``. Every
    occurrence is removed, including overlapping ones within a document; matches never span
    documents. ``bucket_rows`` controls task size and does not affect the result.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of
    their byte length. Words are delimited by any run of ASCII whitespace. Whitespace inside such a
    passage is removed with it, as is whitespace between it and either end of the text. An extra
    column, ``repeated_words``, holds the maximal ranges of these passages as word offsets. If
    ``cut_words`` is false they are only reported there, and only ``min_bytes`` determines removal.

    Nothing is removed from null or empty texts. Duplicate rows count as separate occurrences. Rows
    with a null or duplicate ``doc_id`` are each evaluated on their own text. Empty input returns
    no rows.
    """
    if min_bytes < 1 or bucket_rows < 1:
        raise ValueError("min_bytes and bucket_rows must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    segments = documents.select(
        document_key(), lit(0).cast("long").alias("start"), text_bytes()
    )
    byte_spans = _merge_spans(_find_repeated_spans(segments, min_bytes, bucket_rows))
    if min_words is None:
        annotated = lookup(with_document_key(documents), byte_spans, ["key"])
        word_cols = []
    else:
        word_spans = _merge_spans(
            _find_repeated_word_spans(segments, min_words, bucket_rows)
        )
        annotated = _with_byte_and_word_spans(
            with_document_key(documents), byte_spans, word_spans
        )
        annotated = _extend_removed_spans(annotated) if cut_words else annotated
        word_cols = [coalesce("words", array()).alias("repeated_words")]
    removed = coalesce("removed", array())

    def extract_kept_segments(text: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], length(text))
        return zip_with(
            starts, ends, lambda start, end: substr(text, start + 1, end - start)
        )

    kept = let(text_bytes("document.text"), extract_kept_segments)
    return annotated.select(
        "document", removed.alias("removed"), kept.alias("kept"), *word_cols
    )


def remove_repeated_passages(
    documents: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove repeated passages from each document's ``text``; see ``find_repeated_passages``.

    A partially matched multi-byte character is removed entirely, so texts remain valid UTF-8.
    Documents whose text is fully removed are dropped; those with null or empty text are unchanged.
    """

    def trim_partial_chars(segment: Column) -> Column:
        text = segment.cast("string")
        trimmed = btrim(make_valid_utf8(text), lit("\N{REPLACEMENT CHARACTER}"))
        return coalesce(try_validate_utf8(text), trimmed)

    is_unchanged = size("removed") == 0
    remaining_text = array_join(transform("kept", trim_partial_chars), "")
    text = when(is_unchanged, col("document.text")).otherwise(remaining_text)
    annotated = find_repeated_passages(documents, min_bytes, min_words=min_words)
    retained = annotated.filter(is_unchanged | (remaining_text != ""))
    return retained.select(col("document").withField("text", text).alias("cut")).select(
        "cut.*"
    )


def _find_repeated_word_spans(
    segments: DataFrame, window: int, bucket_rows: int
) -> DataFrame:
    """Return word ranges per ``key`` that cover all repeated sequences of ``window`` words."""
    spans = _find_repeated_spans(
        segments, window * _WORD_HASH_BYTES, bucket_rows, _hash_words
    )
    # Round inward, since a match can extend into the hashes of the differing words on either side.
    start, end = (col(bound) / _WORD_HASH_BYTES for bound in ("start", "end"))
    word_spans = spans.select(
        "key", ceil(start).alias("start"), floor(end).alias("end")
    )
    return word_spans.filter(col("end") - col("start") >= window)


def _hash_words(text: bytes) -> bytes:
    return b"".join(
        b"".join(map(xxh3_64_digest, words)) for words in iter_word_chunks(text)
    )


def _with_byte_and_word_spans(
    documents: DataFrame, byte_spans: DataFrame, word_spans: DataFrame
) -> DataFrame:
    """Join byte ranges (``removed``) and word ranges (``words``) to documents in one shuffle."""
    spans = union_by_name(
        [byte_spans, word_spans.withColumnRenamed("removed", "words")]
    ).groupBy("key")
    spans = spans.agg(
        *(flatten(collect_list(name)).alias(name) for name in ("removed", "words"))
    )
    return lookup(documents, spans, ["key"])


def _extend_removed_spans(annotated: DataFrame) -> DataFrame:
    """Extend the ``removed`` byte ranges to cover the word ranges in ``words``."""

    @arrow_udf("array<struct<start int, end int>>")
    def union_spans_udf(
        texts: pa.Array, removed: pa.Array, words: pa.Array
    ) -> pa.Array:
        merged = map(
            _union_spans, texts.to_pylist(), removed.to_pylist(), words.to_pylist()
        )
        return pa.array(
            list(merged), pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    text = when(size("words") > 0, text_bytes("document.text"))
    # Mark the UDF nondeterministic so a downstream filter does not evaluate it a second time.
    removed = union_spans_udf.asNondeterministic()(text, "removed", "words")
    return annotated.withColumn("removed", removed)


def _union_spans(
    text: bytes | None, removed: list | None, words: list | None
) -> list | None:
    """Merge byte ranges (``removed``) and word ranges (``words``) into maximal byte ranges."""
    if not words:
        return removed
    in_word = _IS_WORD_BYTE[np.frombuffer(text, np.uint8)]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    boundaries[0], boundaries[-1] = 0, len(text)
    spans = [
        (boundaries[2 * span["start"]], boundaries[2 * span["end"] - 1])
        for span in words
    ]
    merged = []
    for start, end in sorted(
        spans + [(span["start"], span["end"]) for span in removed]
    ):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    return merged


def _find_repeated_spans(
    segments: DataFrame, window: int, bucket_rows: int, spell: TextTransform = bytes
) -> DataFrame:
    """Return byte ranges per ``key`` that cover exactly the repeated windows of ``segments``."""
    spans, skewed = _compare_suffixes(
        segments, window, window // _WINDOW_TO_PREFIX_RATIO + 1, bucket_rows, spell
    )
    if not skewed.isEmpty():
        segments = skewed.select(
            "key", "start", concat("before", "after").alias("text")
        )
        # Suffixes that share a window-length prefix are all repeats, regardless of group size.
        spans = union_by_name(
            [spans, *_compare_suffixes(segments, window, window, bucket_rows)]
        )
    return spans.select("key", "start", "end")


def _compare_suffixes(
    segments: DataFrame,
    window: int,
    lead: int,
    bucket_rows: int,
    spell: TextTransform = bytes,
) -> tuple[DataFrame, DataFrame]:
    """Run steps 1 to 4 and return the repeated spans and the skewed suffixes left to compare.

    An intermediate row is a confirmed span if ``after`` is null, and otherwise a candidate suffix
    with its preceding bytes.
    """
    key_type = segments.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start long, end long, before binary, after binary"
    is_confirmed = isnull("after")
    prefix = substring("after", 1, lead)
    segments, lead_filter = _with_shared_prefixes(segments, window, lead, spell)
    select_candidates = partial(_candidates, window, lead, spell, lead_filter)
    candidates = materialize(segments.mapInArrow(select_candidates, schema))
    suffixes = candidates.filter(~is_confirmed)
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    buckets = suffixes.repartitionByRange(
        max(math.ceil(suffixes.count() / bucket_rows), parallelism),
        prefix,
        xxhash64("before", "after"),
        xxhash64("key", "start"),
    )
    compared = materialize(
        buckets.mapInArrow(partial(_sort_bucket, window, lead), schema)
    )
    boundary_rows = compared.filter(~is_confirmed).withColumn("lead", prefix)
    boundary_rows = lookup(
        boundary_rows, boundary_rows.groupBy("lead").count(), ["lead"]
    )
    boundary_rows = materialize(boundary_rows.filter(col("count") > 1))
    is_skewed = col("count") > min(_SKEW_THRESHOLD, bucket_rows)
    small_groups = boundary_rows.filter(~is_skewed).groupBy("lead")
    boundary_spans = small_groups.applyInArrow(
        lambda group: _find_suffix_repeats(group, window), schema
    )
    spans = union_by_name(
        [candidates.filter(is_confirmed), compared.filter(is_confirmed), boundary_spans]
    )
    return spans, boundary_rows.filter(is_skewed)


def _with_shared_prefixes(
    segments: DataFrame, window: int, lead: int, spell: TextTransform
) -> tuple[DataFrame, Broadcast | None]:
    """Find the prefixes that occur more than once and make them available to each segment.

    If they fit in a Bloom filter, it is broadcast. Otherwise each segment is joined to the hashes
    of its own ``shared`` prefixes, which costs an extra shuffle of the texts.
    """
    schema = segments.drop("text").schema.add("hash", "long")
    prefixes = segments.mapInArrow(
        partial(_hash_prefix_batches, window, lead, spell), schema
    )
    shared = materialize(
        prefixes.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    if (count := shared.count()) <= _LEADS_PER_FILTER:
        return segments, share(
            segments.sparkSession, _build_bloom_filter(shared, count)
        )
    segment_hashes = lookup(prefixes, shared, ["hash"], "left_semi").groupBy(
        "key", "start"
    )
    segment_hashes = segment_hashes.agg(collect_set("hash").alias("shared"))
    return lookup(segments, segment_hashes, ["key", "start"], "inner"), None


def _build_bloom_filter(hashes: DataFrame, count: int) -> np.ndarray:
    num_words = count // _PREFIXES_PER_FILTER_WORD + 1
    bit_mask = expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int((hash >> 6) & 63))"
    )
    word_index = (shiftrightunsigned("hash", 12) % num_words).alias("place")
    nonzero_words = (
        hashes.groupBy(word_index).agg(bit_or(bit_mask).alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _bloom_might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word = words[(hashes >> 12) % len(words)]
    return ((word >> (hashes & 63)) & (word >> ((hashes >> 6) & 63)) & 1).astype(bool)


def _hash_prefixes(text: bytes, suffixes: np.ndarray, lead: int) -> np.ndarray:
    anchors = suffixes[:, 1].tolist()
    return np.array(
        [xxh3_64_intdigest(text[pos : pos + lead]) for pos in anchors], np.uint64
    )


def _hash_prefix_batches(
    window: int, lead: int, spell: TextTransform, batches: Batches
) -> Batches:
    for batch in in_slices(batches):
        rows, hashes = [], []
        for row, text in enumerate(map(spell, batch["text"].to_pylist())):
            for suffixes in select_minimizer_suffixes(text, window, lead):
                rows.append(np.full(len(suffixes), row))
                hashes.append(_hash_prefixes(text, suffixes, lead).view(np.int64))
        if rows:
            segments = batch.drop_columns("text").take(np.concatenate(rows))
            yield segments.append_column("hash", pa.array(np.concatenate(hashes)))


def _candidates(
    window: int,
    lead: int,
    spell: TextTransform,
    lead_filter: Broadcast | None,
    batches: Batches,
) -> Batches:
    for batch in in_slices(batches):
        candidates = _iter_candidate_suffixes(batch, window, lead, spell, lead_filter)
        while chunk := _deduplicate_suffixes(islice(candidates, _SUFFIXES_PER_BATCH)):
            rows, starts, ends, before, after = zip(*chunk)
            keys = batch["key"].take(pa.array(rows))
            yield pa.record_batch(
                {
                    "key": keys,
                    "start": starts,
                    "end": ends,
                    "before": before,
                    "after": after,
                }
            )


def _iter_candidate_suffixes(
    batch: pa.RecordBatch,
    window: int,
    lead: int,
    spell: TextTransform,
    lead_filter: Broadcast | None,
) -> Iterator[tuple[tuple, tuple]]:
    """Yield the span (row, start, end) and context (before, after) of each candidate suffix."""
    texts = map(spell, batch["text"].to_pylist())
    offsets = batch["start"].to_pylist()
    for row, (text, offset) in enumerate(zip(texts, offsets)):
        for suffixes in select_minimizer_suffixes(text, window, lead):
            hashes = _hash_prefixes(text, suffixes, lead)
            if lead_filter:
                is_candidate = _bloom_might_contain(lead_filter.value, hashes)
            else:
                is_candidate = np.isin(
                    hashes.view(np.int64), batch["shared"][row].values.to_numpy()
                )
            for start, anchor, end in suffixes[is_candidate].tolist():
                yield (row, offset + start, offset + end), (
                    text[start:anchor],
                    text[anchor:end],
                )


def _deduplicate_suffixes(suffixes: Iterable[tuple[tuple, tuple]]) -> list:
    """Confirm equal contexts as repeats before the shuffle; only the first stays a candidate."""
    candidates, confirmed, first_spans = [], [], {}
    for span, context in suffixes:
        if context not in first_spans:
            first_spans[context] = span
            candidates.append((*span, *context))
            continue
        if first_spans[context]:
            _add_or_merge_span(confirmed, *first_spans[context])
            first_spans[context] = None
        _add_or_merge_span(confirmed, *span)
    return candidates + confirmed


def _add_or_merge_span(spans: list[list], row: int, start: int, end: int) -> None:
    """Append a span, or merge it into the previous span if they overlap."""
    if spans and spans[-1][0] == row and spans[-1][1] <= start <= spans[-1][2]:
        spans[-1][2] = max(spans[-1][2], end)
    else:
        spans.append([row, start, end, None, None])


def _sort_bucket(window: int, lead: int, batches: Batches) -> Batches:
    """Yield the repeats in a bucket, then the distinct suffixes with its first or last prefix."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    bucket = pa.Table.from_batches(batches)
    yield from _find_suffix_repeats(bucket, window).to_batches()
    after = bucket["after"].to_pylist()
    boundary_prefixes = min(after)[:lead], max(after)[:lead]
    boundary_rows = bucket.filter(
        [suffix.startswith(boundary_prefixes) for suffix in after]
    )
    contexts = zip(
        boundary_rows["before"].to_pylist(), boundary_rows["after"].to_pylist()
    )
    row_by_context = {context: row for row, context in enumerate(contexts)}
    yield from boundary_rows.take(list(row_by_context.values())).to_batches()


def _find_suffix_repeats(suffixes: pa.Table, window: int) -> pa.Table:
    before = suffixes["before"].to_pylist()
    backward, forward = compute_repeat_extents(
        before, suffixes["after"].to_pylist(), window
    )
    anchors = suffixes["start"].to_numpy() + [len(context) for context in before]
    nulls = pa.nulls(len(suffixes), pa.binary())
    columns = [suffixes["key"], anchors - backward, anchors + forward, nulls, nulls]
    schema = suffixes.select(["key", "start", "end", "before", "after"]).schema
    return pa.table(columns, schema=schema).filter(forward > 0)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans. Pre-aggregation limits a document to one span per byte."""
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy("key").agg(sorted_spans.alias("removed"))
