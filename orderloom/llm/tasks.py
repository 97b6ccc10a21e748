"""Helpers for Python code that runs inside Spark tasks."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WHITESPACE_PATTERN = re.compile(rb"\s")
_MAX_CACHED_WORD_LENGTH = 40


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)


def use_small_batches(spark: SparkSession) -> None:
    """Configure the session to send Arrow batches of about 2 MB to Python workers.

    By default a batch holds up to 64 MB and is copied several times off-heap. The setting is read
    at execution time, so it must remain set after this call returns. It does not affect results.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def in_slices(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    target_bytes: int = _SLICE_BYTES,
) -> Batches:
    """Slice batches so ``column`` holds about ``target_bytes``, plus at most one large value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused, so release Arrow's freed memory rather than hold it for the next task.
        pa.default_memory_pool().release_unused()


def iter_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Split text on ASCII whitespace and yield the words in chunks of bounded size."""
    start = 0
    while start < len(text):
        delimiter = _WHITESPACE_PATTERN.search(text, start + _SLICE_BYTES)
        end = delimiter.end() if delimiter else len(text)
        yield text[start:end].split()
        start = end


class WordCache(dict):
    """Caches the results of ``convert`` for short words, up to ``capacity`` entries."""

    def __init__(self, convert: Callable[[Any], bytes], capacity: int = 300_000):
        super().__init__()
        self._convert, self._capacity = convert, capacity

    def __missing__(self, word) -> bytes:
        converted = self._convert(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= self._capacity:
                # Frequent words tend to appear early, so evict the most recently added entries.
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = converted
        return converted

    def convert_text(self, text: bytes) -> bytes:
        """Convert each word of ``text`` and concatenate the results."""
        return b"".join(
            b"".join(map(self.__getitem__, words)) for words in iter_word_chunks(text)
        )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
