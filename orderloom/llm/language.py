"""Language identification using calibrated logistic regression on TF-IDF character n-grams.

Document frequencies come from all training documents. The weights are fitted on a bounded sample:
each shard runs FTRL in one task, and the shard states are averaged after every epoch.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    avg,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from orderloom.llm.columns import text_bytes
from orderloom.llm.ftrl import Ftrl, fit_temperature, softmax
from orderloom.llm.tasks import Batches, in_slices, share
from orderloom.session import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHARS_PER_CHUNK = 1 << 20
_MAX_LANGUAGES = 128
_EXAMPLES_PER_SHARD = 1000
_CALIBRATION_MODULUS = 5
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse language classifier. Features with all-zero weights share row 0 of ``weights``."""

    languages: list[str]
    idf: np.ndarray
    row_of_feature: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: bytes) -> np.ndarray:
        features, values = _tf_idf(text, self.idf)
        return values @ self.weights[self.row_of_feature[features]] / self.temperature


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 2500,
    epochs: int = 3,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a classifier for up to 128 languages from ``text`` and ``lang``.

    Weights and temperature are fitted on about ``examples_per_language`` distinct texts per
    language, sampled by hash; a fifth are held out for calibration. Rows with a null language or
    no letters are ignored. If no rows remain, the model predicts only ``und``.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter(isnotnull("lang") & _has_letter()).select(
        "lang", text_bytes()
    )
    lang_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"More than {_MAX_LANGUAGES} languages")
    languages = list(lang_counts) or [UNDETERMINED]
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    examples = materialize(
        _sample_per_language(labelled, lang_counts, examples_per_language)
    )
    is_held_out = pmod("draw", lit(_CALIBRATION_MODULUS)) == 0
    training = examples.filter(~is_held_out)
    shard = pmod(xxhash64("draw"), lit(training.count() // _EXAMPLES_PER_SHARD + 1))
    shards = training.withColumn("shard", shard).groupBy("shard")
    state = np.zeros((2, _FEATURES, len(languages)), np.float32)
    for epoch in range(epochs):
        shared = share(spark, (idf, state))
        train_shard = partial(_train_shard, optimizer, shared, epoch)
        deltas = shards.applyInArrow(
            lambda examples: train_shard(examples),
            "feature long, label long, z float, n float",
        )
        mean_deltas = (
            deltas.groupBy("feature", "label").agg(avg("z"), avg("n")).toArrow()
        )
        feature, label, *delta = (column.to_numpy() for column in mean_deltas.columns)
        state[:, feature, label] += delta
        shared.destroy()
    weights = optimizer.weights(*state)
    nonzero = weights.any(axis=1)
    weight_rows = np.concatenate((np.zeros_like(weights[:1]), weights[nonzero]))
    model = LanguageModel(
        languages, idf, (np.cumsum(nonzero) * nonzero).astype(np.int32), weight_rows
    )
    return replace(
        model, temperature=_calibrate_temperature(model, examples.filter(is_held_out))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document from its full ``text``.

    Returns ``doc_id``, the most likely language ``lang_pred``, and its probability ``score``. Text
    that is null or has no letters gets ``und`` with score 0. Ties go to the language that sorts
    first. Produces one row per input row, regardless of id, without a shuffle.
    """
    broadcast_model = share(documents.sparkSession, model)

    def predict(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            logits = np.array(
                [
                    broadcast_model.value.logits(text)
                    for text in batch["text"].to_pylist()
                ]
            )
            probs = softmax(logits.astype(np.float64))
            predictions = pa.array(broadcast_model.value.languages).take(
                probs.argmax(axis=1)
            )
            batch = batch.drop_columns("text").append_column("lang_pred", predictions)
            yield batch.append_column("score", pa.array(probs.max(axis=1)))

    texts = documents.select("doc_id", _has_letter().alias("lettered"), text_bytes())
    schema = texts.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return texts.mapInArrow(predict, schema).select(
        "doc_id",
        when(col("lettered"), col("lang_pred"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(col("lettered"), col("score")).otherwise(0.0).alias("score"),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed character n-grams of the full text and their counts."""
    padded = f" {text.decode(errors='replace').lower()} "
    codepoints = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    if len(codepoints) <= _CHARS_PER_CHUNK:
        return np.unique(_hash_ngrams(codepoints, 0), return_counts=True)
    starts = range(0, len(codepoints), _CHARS_PER_CHUNK)
    counts = sum(
        np.bincount(_hash_ngrams(codepoints, start), minlength=_FEATURES)
        for start in starts
    )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(codepoints: np.ndarray, start: int) -> np.ndarray:
    """Return the feature indices of the n-grams that begin in the chunk at ``start``."""
    hashes = np.zeros_like(codepoints[start : start + _CHARS_PER_CHUNK])
    ngram_hashes = []
    for offset in range(start, start + _MAX_NGRAM_LENGTH):
        next_chars = codepoints[offset : offset + _CHARS_PER_CHUNK]
        hashes = (hashes[: len(next_chars)] ^ next_chars) * _HASH_MULTIPLIER
        ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - _FEATURE_BITS)


def _tf_idf(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)


def _compute_idf(labelled: DataFrame, n_documents: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches) -> Batches:
        counts = np.zeros(_FEATURES, np.int64)
        for batch in in_slices(batches):
            for text in batch["text"].to_pylist():
                counts[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature long, count long"
    )
    features, counts = partial_counts.groupBy("feature").sum("count").toArrow().columns
    doc_frequencies = np.bincount(features.to_numpy(), counts.to_numpy(), _FEATURES)
    return (1 + np.log((1 + n_documents) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, lang_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` texts per language by hash and deduplicate them.

    Returns ``label`` (the language's index in ``lang_counts``), ``text`` and its hash ``draw``.
    """
    label = (
        array_position(lit(list(lang_counts)).cast("array<string>"), col("lang")) - 1
    )
    lang_count = get(
        lit(list(lang_counts.values())).cast("array<long>"), label.cast("int")
    )
    sampled = labelled.filter(pmod(xxhash64("lang", "text"), lang_count) < sample_size)
    return sampled.select(
        label.alias("label"), "text", xxhash64("text").alias("draw")
    ).distinct()


def _train_shard(
    optimizer: Ftrl, shared: Broadcast, epoch: int, examples: pa.Table
) -> pa.Table:
    """Train one epoch on a shard in seeded random order and return the state deltas."""
    idf, initial_state = shared.value
    state = initial_state.copy()
    examples = examples.sort_by([("draw", "ascending"), ("label", "ascending")])
    shuffled = examples.take(np.random.default_rng(epoch).permutation(len(examples)))
    for example in shuffled.to_pylist():
        optimizer.learn(state, *_tf_idf(example["text"], idf), example["label"])
    state -= initial_state
    feature, label = np.nonzero(state[0])
    z, n = state[:, feature, label]
    return pa.table({"feature": feature, "label": label, "z": z, "n": n})


def _calibrate_temperature(model: LanguageModel, held_out: DataFrame) -> float:
    broadcast_model = share(held_out.sparkSession, model)

    @arrow_udf("array<float>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.logits, texts.to_pylist()), pa.list_(pa.float32())
        )

    labels, logits = held_out.select("label", compute_logits("text")).toArrow().columns
    return fit_temperature(np.array(logits.to_pylist()), labels.to_numpy())
