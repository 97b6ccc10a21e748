"""Tokenized training files with random access to individual documents.

A folder contains ``*.zst`` files (see ``seekable``) and a Parquet ``manifest`` that defines their
order. Each document is one frame of token ids, stored as little-endian unsigned 32-bit integers.
Each task attempt writes to unique file names, and Spark commits the manifest rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, length, lit, xxhash64
from tokenizers import Tokenizer

from orderloom.llm.columns import text_bytes
from orderloom.llm.seekable import FrameReader, FrameWriter
from orderloom.llm.tasks import Batches, WordCache, in_slices, share
from orderloom.llm.tokenizer_files import LatinSplitter, encodes_word_by_word
from orderloom.operators.sequences import Sequences
from orderloom.sources.filesystem import FileSystem

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, n_documents long, n_tokens long"
)
_ID_BYTES = 4
_WORD_CACHE_SIZE = 1_000_000
_BYTES_PER_BATCH = 4 << 20


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    tokens_per_file: int = 1 << 26,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write in ascending ``doc_id`` order.

    ``folder`` must be new and accessible to executors through ``pyarrow.fs``. Null or empty text
    encodes to just ``end_id``. Every row is written: null ids sort last, and duplicate ids are
    ordered by text hash. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    encoder = share(
        spark, _LibraryEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_fn = partial(
        _write_files, FileSystem(spark, folder).uri(folder), encoder, tokens_per_file
    )
    sorted_texts.mapInArrow(write_fn, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or decompress only those in ``doc_ids``, ignoring unknown ids.

    Returns ``doc_id``, ``start`` (the document's global token offset), the packed ``ids`` and
    ``n_tokens``. A frame checksum mismatch fails the job.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = Sequences.of(
        manifest.withColumn("folder", lit(folder)), ["folder"], ["file"]
    )
    files = files.running_sum(end=col("n_tokens")).rows.repartitionByRange(
        max(manifest.count(), 1), "file"
    )
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    read_fn = partial(_read_files, FileSystem(spark, folder).uri(folder), requested_ids)
    documents = files.mapInArrow(read_fn, "doc_id long, start long, ids binary")
    return documents.withColumn("n_tokens", (length("ids") / _ID_BYTES).cast("long"))


class _LibraryEncoder:
    """Encodes text with ``tokenizers``, caching per word when that does not change the output."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = pack("<I", end_id)
        config = json.loads(tokenizer_json)
        self._latin, self._model = LatinSplitter(config), self._tokenizer.model
        cacheable = encodes_word_by_word(config)
        self._cache = WordCache(self._encode, _WORD_CACHE_SIZE) if cacheable else None

    def encode(self, text: bytes) -> bytes:
        ids = (
            self._encode(text)
            if self._cache is None
            else self._cache.convert_text(text)
        )
        return ids + self._end

    def _encode(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        if words := self._latin.split(decoded):
            ids = [token.id for word in words for token in self._model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(decoded, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


def _open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_files(
    uri: str, encoder: Broadcast, tokens_per_file: int, batches: Batches
) -> Batches:
    fs, folder = _open_folder(uri)
    fs.create_dir(folder)
    rows = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
        for batch in in_slices(batches)
    )
    for file_index, first_row in zip(count(), rows):
        name = f"{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(
            f"{folder}/{name}", None, _BYTES_PER_BATCH
        ) as stream:
            writer = FrameWriter(stream)
            for doc_id, text in chain([first_row], rows):
                writer.add(doc_id, encoder.value.encode(text))
                if writer.plain_bytes >= tokens_per_file * _ID_BYTES:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [name],
                "first_id": pa.array(writer.labels[:1], pa.int64()),
                "last_id": pa.array(writer.labels[-1:], pa.int64()),
                "n_documents": [len(writer.labels)],
                "n_tokens": [writer.plain_bytes // _ID_BYTES],
            }
        )


def _read_files(uri: str, wanted: frozenset[int] | None, batches: Batches) -> Batches:
    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})
    rows, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if wanted is None or _may_contain_ids(entry, wanted):
            for row in _read_file(uri, entry, wanted):
                rows.append(row)
                buffered_bytes += len(row["ids"])
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _may_contain_ids(entry: dict, wanted: frozenset[int]) -> bool:
    first_id = entry["first_id"]
    last_id = entry["last_id"]
    return first_id is not None and any(
        first_id <= doc_id and (last_id is None or doc_id <= last_id)
        for doc_id in wanted
    )


def _read_file(uri: str, entry: dict, wanted: frozenset[int] | None) -> Iterator[dict]:
    fs, folder = _open_folder(uri)
    with fs.open_input_file(f"{folder}/{entry['file']}") as file:
        reader = FrameReader(file)
        offsets = entry["end"] - entry["n_tokens"] + reader.plain_offsets // _ID_BYTES
        for index, doc_id in enumerate(reader.labels):
            if wanted is None or doc_id in wanted:
                yield {
                    "doc_id": doc_id,
                    "start": offsets[index],
                    "ids": reader.record(index),
                }
