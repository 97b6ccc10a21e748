"""A positional inverted index with phrase and proximity search, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from orderloom.llm.columns import document_key, lower_ascii
from orderloom.operators.joins import lookup
from orderloom.session import materialize

# Runs of anything but ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_END_OF_TEXT = -1
_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
_MATCH_KEYS = ["row", "phrase", "origin"]


def tokenize_words(text: Column) -> Column:
    """Split text into words and lowercase A to Z. Null text yields an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    return transform(tokens, lower_ascii)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index of ``terms`` (word ids) and ``postings`` (``term``, ``row``, ``position``).

    Both are stored as Parquet. Every document also has an end-of-text posting, which holds its
    ``key`` and stores its word count as the position.
    """

    terms: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, documents: DataFrame, vocabulary: DataFrame | None = None
    ) -> "PositionalIndex":
        """Index every occurrence of each ``word`` in ``vocabulary``, or of all words by default."""
        if vocabulary is None:
            vocabulary = documents.select(
                explode(tokenize_words(col("text"))).alias("word")
            )
        words = vocabulary.select("word").distinct()
        end_marker = documents.sparkSession.range(1).select(lit(""), lit(_END_OF_TEXT))
        terms = materialize(_with_row_id(words, "term").union(end_marker))
        # The regex's second alternative adds one empty token at the end of the text.
        token_array = regexp_extract_all(
            coalesce("text", lit("")), lit(rf"{_WORD_PATTERN}|\z"), 0
        )
        tokens = (
            _with_row_id(documents.select(document_key(), "text"), "row")
            .select("row", "key", posexplode(token_array).alias("position", "word"))
            .withColumn("word", lower_ascii(col("word")))
        )
        postings = lookup(
            tokens, _broadcast_if_small(terms, octet_length("word")), ["word"], "inner"
        )
        key_at_end = when(col("term") == _END_OF_TEXT, col("key")).alias("key")
        return cls(
            terms, materialize(postings.select("term", "row", "position", key_at_end))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load an index that ``save`` wrote to ``folder``."""
        return cls(
            spark.read.parquet(f"{folder}/terms"),
            spark.read.parquet(f"{folder}/postings"),
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder, sorted by term. Long posting lists span many files."""
        self.terms.write.parquet(f"{folder}/terms")
        sort_keys = "term", "row", "position"
        sorted_postings = self.postings.repartitionByRange(
            *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_postings.write.parquet(f"{folder}/postings")

    @property
    def documents(self) -> DataFrame:
        """The ``row``, ``key`` and ``n_words`` of every indexed document."""
        end_postings = self.postings.filter(col("term") == _END_OF_TEXT)
        return end_postings.select(
            "row", "key", col("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each ``phrase``, given as ``words``. Phrases with an unindexed word never match.

        The postings of a phrase's rarest word give candidate start positions. These are intersected
        with the postings of the second rarest word, then the few that remain with all the others.
        Each word may be up to ``slop`` positions from its expected position relative to the rarest.
        Returns ``row``, ``phrase``, the word range ``start`` to ``end``, and ``distance``, the
        largest such shift (0 for an exact match).
        """
        slots = self._slots_by_rarity(phrases)
        rank, position = col("rank"), col("position")
        anchors = lookup(
            self.postings,
            _broadcast_if_small(slots.filter(rank == 0)),
            ["term"],
            "inner",
        )
        matches = anchors.select(
            "row",
            "phrase",
            (position - col("offset")).alias("origin"),
            position.alias("start"),
            (position + 1).alias("end"),
            lit(0).alias("distance"),
        )
        second_rarest = slots.filter(rank == 1).withColumn("needed", lit(1))
        remaining = slots.filter(rank > 1).withColumn("needed", col("slots") - 2)
        return self._intersect(
            self._intersect(matches, second_rarest, slop), remaining, slop
        ).drop("origin")

    def _slots_by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return the ``term`` at each phrase ``offset`` and its frequency ``rank``, rarest first."""
        frequencies = self.postings.groupBy("term").count()
        words = phrases.select("phrase", posexplode("words").alias("offset", "word"))
        words = lookup(words, lookup(self.terms, frequencies, ["term"]), ["word"])
        slot = struct(zeroifnull("count").alias("count"), "offset", "term")
        ranked = words.groupBy("phrase").agg(
            sort_array(collect_list(slot)).alias("ranked")
        )
        # Pad one- and two-word phrases with their rarest term so neither intersection drops them.
        padded = concat("ranked", array_repeat(col("ranked")[0], 3 - size("ranked")))
        slots = ranked.filter(col("ranked")[0]["count"] > 0).select(
            "phrase",
            size(padded).alias("slots"),
            posexplode(padded).alias("rank", "slot"),
        )
        return materialize(
            slots.select("phrase", "slots", "rank", "slot.offset", "slot.term")
        )

    def _intersect(self, matches: DataFrame, slots: DataFrame, slop: int) -> DataFrame:
        """Keep the matches that have a posting for each of their phrase's ``needed`` slots."""
        slots = _broadcast_if_small(slots)
        postings = lookup(
            self.postings.drop("key"), slots.select("term"), ["term"], "left_semi"
        )
        expected = (
            lookup(matches, slots, ["phrase"], "inner")
            .withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
            .withColumn("position", col("origin") + col("offset") + col("shift"))
        )
        group_keys = [*_MATCH_KEYS, "start", "end", "distance", "needed"]
        nearest = F.min(struct(F.abs("shift").alias("distance"), "position")).alias(
            "nearest"
        )
        match_stats = (
            lookup(expected, postings, ["row", "position", "term"], "left_semi")
            .groupBy(*group_keys, "rank")
            .agg(nearest)
            .groupBy(*group_keys)
            .agg(
                count("*").alias("found"),
                F.min("nearest.position").alias("first"),
                F.max("nearest.position").alias("last"),
                F.max("nearest.distance").alias("farthest"),
            )
        )
        return match_stats.filter(col("found") == col("needed")).select(
            *_MATCH_KEYS,
            least("start", "first").alias("start"),
            greatest("end", col("last") + 1).alias("end"),
            greatest("distance", "farthest").alias("distance"),
        )


def _with_row_id(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, monotonically_increasing_id())


def _broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if ``df`` is estimated at 32 MB or less; larger inputs are shuffled."""
    estimated_bytes = df.agg(F.sum(lit(_ROW_BYTES) + extra_bytes)).first()[0] or 0
    return broadcast(df) if estimated_bytes <= _BROADCAST_BYTES else df
