"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity.

With the full vocabulary, neighbours match on language and topic rather than tone. Features are
therefore limited to cue terms: words and stems that a G-test finds far more frequent in toxic
examples than in clean ones (Yang and Pedersen, 1997). The rest of each text forms a separate
dimension, so an isolated cue in a long text has little weight. Neighbour votes are weighted by
cosine similarity and calibrated to probabilities by isotonic regression on leave-one-out votes.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.block_max import BlockMaxIndex
from orderloom.llm.columns import text_bytes
from orderloom.llm.tasks import Batches, WordCache, in_slices, share
from orderloom.operators.joins import lookup
from orderloom.session import materialize

_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
_STEM_LENGTH = 5
_BYTES_PER_WORD = 6
_MIN_LIFT = 8
# Critical value of the G-test at p = 0.0001.
_MIN_G_STATISTIC = 15.1
_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id long, similarity double, toxic double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """An index of the examples containing a cue term, with a probability calibration curve."""

    cues: WordCache
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    curve: tuple[tuple[float, ...], tuple[float, ...]] = ((0.0,), (0.0,))

    def nearest(
        self, text: bytes, exclude: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest examples' indices and similarities, skipping index ``exclude``."""
        terms, weights = _tf_idf_vector(self.cues, self.idf, text)
        if not len(terms):
            return terms, weights
        indices, similarities = self.index.nearest(terms, weights, self.neighbours + 1)
        top_k = np.flatnonzero(indices != exclude)[: self.neighbours]
        return indices[top_k], similarities[top_k]

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the weighted vote, from -1 (all identical and clean) to 1 (identical and toxic)."""
        return (
            float(similarities @ (2 * self.example_labels[indices] - 1))
            / self.neighbours
        )

    def judge(self, text: bytes) -> dict:
        indices, similarities = self.nearest(text)
        evidence = self.example_ids[indices], similarities, self.example_labels[indices]
        return {
            "score": np.interp(self.vote(indices, similarities), *self.curve),
            "evidence": list(zip(*(column.tolist() for column in evidence))),
        }


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_terms: int = 4096,
    num_neighbours: int = 25,
) -> ToxicityModel:
    """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the ``text`` of ``documents``.

    About ``examples_per_class`` labelled ids per class are sampled by hash. Together with
    ``max_terms``, this bounds the model size. Document frequencies are computed over all documents.

    Null labels and labels without a matching document are ignored, and an id with conflicting
    labels is treated as toxic. Duplicate texts are merged into one example with their mean label.
    If an id has several texts, only one is used. If either class has no labels, every text gets
    the same score.
    """
    examples = materialize(_sample_examples(documents, labels, examples_per_class))
    terms = _select_cue_terms(examples, max_terms)
    cues = WordCache(partial(_encode_cue_terms, dict(zip(terms, range(len(terms))))))
    idf = _compute_idf(documents, share(documents.sparkSession, cues), len(terms))
    model, id_to_index = _index_examples(examples, cues, idf, num_neighbours)
    return replace(model, curve=_fit_calibration_curve(model, examples, id_to_index))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 for the full ``text``, and its ``evidence``.

    The evidence lists the nearest examples, with ties broken by lowest id. Text without cue terms,
    including null or empty text, has no evidence and is scored at the toxic rate of such examples.
    Returns one row per input row, regardless of id, without a shuffle.
    """
    scored = documents.select(
        "doc_id", _predict_toxicity(documents, model).alias("judged")
    )
    return scored.select("doc_id", "judged.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents that ``score_toxicity`` scores below ``threshold``."""
    return documents.filter(_predict_toxicity(documents, model)["score"] < threshold)


def fit_isotonic_curve(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit an isotonic regression with pool adjacent violators (PAVA) and return its breakpoints."""
    unique_votes, inverse = np.unique(votes, return_inverse=True)
    pools = []
    for vote, total, toxic in zip(
        unique_votes,
        np.bincount(inverse, weights),
        np.bincount(inverse, weights * labels),
    ):
        min_vote = vote
        while pools and pools[-1][3] / pools[-1][2] >= toxic / total:
            min_vote, _, prev_total, prev_toxic = pools.pop()
            total, toxic = total + prev_total, toxic + prev_toxic
        pools.append((min_vote, vote, total, toxic))
    knots = {
        vote: toxic / total for *bounds, total, toxic in pools for vote in bounds
    } or {0.0: 0.0}
    return tuple(knots), tuple(knots.values())


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = share(documents.sparkSession, model)
    evidence_type = pa.struct(
        {"doc_id": pa.int64(), "similarity": pa.float64(), "toxic": pa.float64()}
    )
    result_type = pa.struct(
        {"score": pa.float64(), "evidence": pa.list_(evidence_type)}
    )

    @arrow_udf(f"struct<{_RESULT_SCHEMA}>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.judge(text.as_py()) for text in texts], result_type
        )

    return predict(text_bytes())


def _terms(text: bytes) -> list[str]:
    words = _WORD_PATTERN.findall(text.decode(errors="replace").casefold())
    return words + [
        f"{word[:_STEM_LENGTH]}-" for word in words if len(word) > _STEM_LENGTH
    ]


def _encode_cue_terms(vocabulary: dict[str, int], word: bytes) -> bytes:
    term_ids = [vocabulary[term] for term in _terms(word) if term in vocabulary]
    return pack(f"<{len(term_ids)}i", *term_ids)


def _tf_idf_vector(
    cues: WordCache, idf: np.ndarray, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return cue term ids and normalized TF-IDF weights; each word adds 1 to the squared norm.

    Square-root term frequency makes the weights track cue density, regardless of text length.
    """
    terms, counts = np.unique(
        np.frombuffer(cues.convert_text(text), "<i4"), return_counts=True
    )
    weights = np.sqrt(counts) * idf[terms]
    return terms, weights / np.sqrt(weights @ weights + len(text) / _BYTES_PER_WORD)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample distinct texts with ``doc_id``, ``toxic`` and an inverse-probability ``weight``."""
    valid_labels = labels.filter(isnotnull("doc_id") & col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    text_hashes = documents.groupBy("doc_id").agg(
        F.min(xxhash64("text")).alias("text_hash")
    )
    valid_labels = materialize(valid_labels.join(text_hashes, "doc_id"))
    sampled_labels = (
        lookup(
            valid_labels, broadcast(valid_labels.groupBy("toxic").count()), ["toxic"]
        )
        .filter(pmod(xxhash64("doc_id"), col("count")) < per_class)
        .withColumn("weight", greatest(col("count") / per_class, lit(1.0)))
    )
    texts = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), text_bytes()
    )
    return (
        texts.join(broadcast(sampled_labels), ["doc_id", "text_hash"])
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("doc_id"),
            avg("toxic").alias("toxic"),
            F.max("weight").alias("weight"),
        )
    )


def _select_cue_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the top terms by G-statistic among those with high lift in toxic texts."""

    def count_terms(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            counts_by_class = Counter(), Counter()
            for text, toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counts_by_class[toxic >= 0.5].update(set(_terms(text)))
            for toxic, term_counts in enumerate(counts_by_class):
                counts = np.fromiter(term_counts.values(), np.int64)
                terms = pa.array(list(term_counts), pa.string())
                yield pa.record_batch(
                    {"term": terms, "texts": counts, "toxic": counts * toxic}
                )

    num_texts, num_toxic = examples.agg(
        count("*"), count_if(col("toxic") >= 0.5)
    ).first()
    if not 0 < num_toxic < num_texts:
        return []
    stats = examples.mapInArrow(
        count_terms, "term string, texts long, toxic long"
    ).groupBy("term")
    stats = stats.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    toxic_rate = num_toxic / num_texts

    def deviance(toxic: Column, total: Column) -> Column:
        cells = (toxic, total * toxic_rate), (total - toxic, total * (1 - toxic_rate))
        return 2 * sum(
            zeroifnull(obs * log(try_divide(obs, exp))) for obs, exp in cells
        )

    toxic, total = col("toxic"), col("texts")
    g_statistic = deviance(toxic, total) + deviance(
        num_toxic - toxic, num_texts - total
    )
    has_min_lift = toxic / num_toxic >= _MIN_LIFT * (total - toxic) / (
        num_texts - num_toxic
    )
    cues = stats.filter(has_min_lift & (g_statistic >= _MIN_G_STATISTIC))
    return sorted(
        row.term for row in cues.orderBy(g_statistic.desc(), "term").take(max_terms)
    )


def _compute_idf(documents: DataFrame, cues: Broadcast, num_terms: int) -> np.ndarray:
    """Compute smoothed IDF per term, using one extra array slot for the total document count."""

    def count_docs(batches: Batches) -> Batches:
        counts = np.zeros(num_terms + 1, np.int64)
        for batch in in_slices(batches):
            counts[num_terms] += len(batch)
            for text in batch["text"].to_pylist():
                counts[np.frombuffer(cues.value.convert_text(text), "<i4")] += 1
        yield pa.record_batch({"term": np.arange(num_terms + 1), "count": counts})

    partial_counts = documents.select(text_bytes()).mapInArrow(
        count_docs, "term long, count long"
    )
    term_ids, counts = partial_counts.groupBy("term").sum("count").toArrow().columns
    frequencies = np.bincount(term_ids.to_numpy(), counts.to_numpy(), num_terms + 1)
    return 1 + np.log((1 + frequencies[num_terms]) / (1 + frequencies[:num_terms]))


def _index_examples(
    examples: DataFrame, cues: WordCache, idf: np.ndarray, num_neighbours: int
) -> tuple[ToxicityModel, dict[int, int]]:
    """Return an uncalibrated model and a mapping from ``doc_id`` to example index."""

    @arrow_udf("array<struct<term int, weight double>>")
    def vectorize(texts: pa.Array) -> pa.Array:
        vectors = [
            list(zip(*_tf_idf_vector(cues, idf, text.as_py()))) for text in texts
        ]
        return pa.array(
            vectors, pa.list_(pa.struct({"term": pa.int32(), "weight": pa.float64()}))
        )

    table = examples.select(
        "doc_id", "toxic", vectorize("text").alias("vector")
    ).toArrow()
    table = table.filter(pc.list_value_length(pc.field("vector")) > 0).sort_by("doc_id")
    vectors = table["vector"].combine_chunks()
    terms, weights = (column.to_numpy() for column in vectors.flatten().flatten())
    index = BlockMaxIndex(terms, vectors.value_parent_indices().to_numpy(), weights)
    ids = table["doc_id"].to_numpy()
    model = ToxicityModel(
        cues, idf, index, ids, table["toxic"].to_numpy(), num_neighbours
    )
    return model, {doc_id: i for i, doc_id in enumerate(ids.tolist())}


def _fit_calibration_curve(
    model: ToxicityModel, examples: DataFrame, id_to_index: dict[int, int]
) -> tuple:
    broadcast_model = share(examples.sparkSession, model)

    @arrow_udf("double")
    def leave_one_out_vote(ids: pa.Array, texts: pa.Array) -> pa.Array:
        knn = broadcast_model.value
        held_out = map(id_to_index.get, ids.to_pylist())
        results = (
            knn.nearest(text.as_py(), index) for text, index in zip(texts, held_out)
        )
        return pa.array([knn.vote(*neighbours) for neighbours in results], pa.float64())

    table = examples.select(
        "doc_id", leave_one_out_vote("doc_id", "text"), "toxic", "weight"
    ).toArrow()
    votes, labels, weights = (
        column.to_numpy() for column in table.sort_by("doc_id").columns[1:]
    )
    # Platt's smoothed targets keep probabilities strictly between 0 and 1 for any sample size.
    toxic_target = 1 - 1 / (labels.sum() + 2)
    clean_target = 1 / ((1 - labels).sum() + 2)
    return fit_isotonic_curve(
        votes, labels * toxic_target + (1 - labels) * clean_target, weights
    )
