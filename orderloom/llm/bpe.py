"""Byte-pair encoding and decoding of documents using narrow transformations (no shuffle).

Token ids are packed into the binary ``ids`` column as little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy. Merging and decoding are implemented here.
The ``tokenizers`` library only pre-tokenizes non-Latin text, so that its Unicode tables apply.
"""

import json
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from orderloom.llm.backtracking import BacktrackingEncoder
from orderloom.llm.columns import text_bytes
from orderloom.llm.tasks import Batches, WordCache, in_slices, share
from orderloom.llm.tokenizer_files import (
    LatinSplitter,
    byte_symbols,
    encodes_word_by_word,
    get_tokenizer_steps,
)

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Keep slices small: decoding allocates several per-token arrays, totalling many times the text size.
_SLICE_BYTES = 256 << 10


def encode_documents(
    documents: DataFrame, tokenizer_file: str | Path, round_trip: bool = False
) -> DataFrame:
    """Encode each full ``text`` with byte-level BPE, returning ``doc_id``, ``ids``, ``n_tokens``.

    No special tokens are added, and the tokenizer's truncation and padding settings are ignored.
    With ``round_trip``, the same worker also adds the decoded ``text``, as ``decode_documents``
    would. Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Returns
    one row per input row, regardless of id.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    codec = TextEncoder(tokenizer_json), (
        OffsetTable(tokenizer_json) if round_trip else None
    )
    shared_codec = share(documents.sparkSession, codec)

    def encode_batches(batches: Batches) -> Batches:
        encoder, table = shared_codec.value
        for batch in in_slices(batches, "text", _SLICE_BYTES):
            ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
            encoded_batch = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded_batch.append_column("text", table.decode(ids))
                if table
                else encoded_batch
            )

    texts = documents.select("doc_id", text_bytes())
    schema = texts.withColumnRenamed("text", "ids").schema
    encoded = texts.mapInArrow(
        encode_batches, schema.add("text", "string") if round_trip else schema
    )
    return encoded.withColumn("n_tokens", (length("ids") / 4).cast("long"))


def decode_documents(encoded: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column, including special tokens.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped. If the tokenizer has
    no decoder, token strings are joined with spaces, matching the ``tokenizers`` library.
    """
    shared_table = share(
        encoded.sparkSession, OffsetTable(Path(tokenizer_file).read_text("utf-8"))
    )

    def decode_batches(batches: Batches) -> Batches:
        for batch in in_slices(batches, "ids", _SLICE_BYTES):
            ids = batch["ids"].fill_null(b"").to_pylist()
            yield batch.append_column("text", shared_table.value.decode(ids))

    df = encoded.drop("text")
    return df.mapInArrow(
        decode_batches, df.withColumn("text", lit(None).cast("string")).schema
    )


class TextEncoder:
    """Encodes UTF-8 bytes as packed token ids, matching special tokens before applying BPE."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or all(
                step["type"] != "ByteLevel"
                for step in get_tokenizer_steps(config, "pre_tokenizer")
            )
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._merger = BacktrackingEncoder(model["vocab"], merges, word_suffix)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._latin = LatinSplitter(config)
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cache = WordCache(self._encode) if encodes_word_by_word(config) else None

    def encode(self, text: bytes) -> bytes:
        return (
            self._encode(text)
            if self._cache is None
            else self._cache.convert_text(text)
        )

    def _encode(self, text: bytes) -> bytes:
        ids = []
        for part in self._specials.split(text.decode(errors="replace")):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word in self._latin.split(part) or self._words(part):
                    ids += self._merger.encode(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return (
            [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]
            if text
            else []
        )


class OffsetTable:
    """Decoding table that stores all token bytes in one buffer, with an offset per token id."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        decoder = config["decoder"]
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"Unsupported decoder: {decoder['type']}")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}

        def token_to_bytes(token: str) -> bytes:
            is_byte_level = decoder and all(char in symbol_to_byte for char in token)
            return (
                bytes(map(symbol_to_byte.get, token))
                if is_byte_level
                else token.encode()
            )

        # Ids beyond the vocabulary map to an extra empty entry at the end.
        token_bytes = [
            token_to_bytes(id_to_token.get(token_id, ""))
            for token_id in range(max(id_to_token) + 2)
        ]
        self._bytes = b"".join(token_bytes)
        self._offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        self._separator = b"" if decoder else b" "

    def decode(self, documents: list[bytes]) -> pa.Array:
        num_entries = len(self._offsets) - 1
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._bytes)]
        tokens = pa.Array.from_buffers(pa.binary(), num_entries, buffers)
        ids = np.minimum(np.frombuffer(b"".join(documents), "<u4"), num_entries - 1)
        in_vocab = self._offsets[ids + 1] > self._offsets[ids]
        doc_offsets = np.cumsum(
            [0, *(len(packed_ids) // 4 for packed_ids in documents)]
        )
        doc_offsets = np.concatenate(([0], np.cumsum(in_vocab)))[doc_offsets]
        doc_tokens = pa.ListArray.from_arrays(
            doc_offsets.astype(np.int32), tokens.take(ids[in_vocab])
        )
        doc_bytes = pc.binary_join(doc_tokens, self._separator).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in doc_bytes], pa.string()
        )
