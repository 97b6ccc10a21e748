"""Find benchmark passages in training documents using a positional inverted index.

Documents have ``doc_id`` and ``text``; benchmark items have ``item_id`` and ``text``. A window is
``window_words`` consecutive words of an item, or the whole item if it is shorter but non-empty.

When given documents, a search indexes only the benchmark's vocabulary. To check one corpus against
many benchmarks, build and save a ``PositionalIndex`` of all its words, and pass that instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from orderloom.llm.columns import with_document_key, let
from orderloom.llm.phrase_index import PositionalIndex, tokenize_words
from orderloom.operators.joins import lookup
from orderloom.session import materialize


def find_benchmark_passages(
    documents: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``end`` and ``distance`` for each window match.

    ``start`` and ``end`` are zero-based word offsets in the document. Distance 0 is an exact match.
    Words may be shifted by up to ``slop`` positions, which also finds lightly edited passages.
    """
    index, phrase_items, matches = _search_benchmark_phrases(
        documents, benchmark, window_words, slop
    )
    joined = lookup(lookup(matches, phrase_items, ["phrase"]), index.documents, ["row"])
    return joined.select("key.doc_id", "item_id", "start", "end", "distance")


def compute_contamination(
    documents: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Compute how much of each document is covered by matches of benchmark windows.

    Returns one row per input row: ``key``, ``doc_id``, ``n_words``, ``n_hit``, the sorted matching
    ``item_ids``, and ``contaminated``, which is true if at least one word and at least
    ``min_percent`` percent of all words are covered.

    Null and empty texts have no words, in either input. Duplicate documents get identical results,
    and documents with a null or shared id are each scored on their own text. Duplicate items count
    once. An item with a null id counts towards ``n_hit`` but is omitted from ``item_ids``. An empty
    benchmark matches nothing.
    """
    index, phrase_items, matches = _search_benchmark_phrases(
        documents, benchmark, window_words, slop
    )
    matches = materialize(matches)
    preceding = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_hit = col("end") - greatest("start", F.max("end").over(preceding))
    hit_counts = (
        matches.groupBy("row", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("newly_hit", greatest(newly_hit, lit(0)))
        .groupBy("row")
        .agg(F.sum("newly_hit").alias("n_hit"))
    )
    matched_items = (
        lookup(matches.select("row", "phrase").distinct(), phrase_items, ["phrase"])
        .groupBy("row")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_hit = zeroifnull("n_hit")
    return index.documents.join(
        hit_counts.join(matched_items, "row"), "row", "left"
    ).select(
        "key",
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the documents that ``compute_contamination`` flags as contaminated."""
    metrics = compute_contamination(documents, benchmark, window_words, min_percent)
    contaminated = materialize(metrics.filter("contaminated").select("key").distinct())
    return lookup(
        with_document_key(documents), contaminated, ["key"], "left_anti"
    ).select("document.*")


def _search_benchmark_phrases(
    documents: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window_words: int,
    slop: int,
) -> tuple[PositionalIndex, DataFrame, DataFrame]:
    """Return the index, the ``phrase`` to ``item_id`` mapping, and the phrase matches."""
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive, and slop must not be negative")

    def build_windows(words):
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_words))

    ngrams = explode(let(tokenize_words(col("text")), build_windows)).alias("words")
    windows = materialize(
        benchmark.select("item_id", ngrams).filter(size("words") > 0).distinct()
    )
    phrases = windows.select("words").distinct()
    phrases = materialize(phrases.withColumn("phrase", monotonically_increasing_id()))
    if isinstance(documents, PositionalIndex):
        index = documents
    else:
        index = PositionalIndex.build(
            documents, phrases.select(explode("words").alias("word"))
        )
    phrase_items = lookup(windows, phrases, ["words"]).select("phrase", "item_id")
    return index, phrase_items, index.search(phrases, slop)
