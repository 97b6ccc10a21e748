import json

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from orderloom.llm.seekable import FrameReader, FrameWriter
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokenizer_files import LatinSplitter, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    generate_text,
    collect_rows,
)

EOS_TOKEN_ID = 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_contain_all_documents_in_order(spark, many_partitions, tmp_path, name):
    rows = [
        (i * 37 % 101, generate_text(i, 30)) for i in range(60)
    ] + EDGE_CASE_DOCUMENTS
    output_dir = tmp_path / "a b"
    tokenizer_file = tokenizer_path(name)
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        tokenizer_file,
        EOS_TOKEN_ID,
        tokens_per_file=300,
    )
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    )
    expected = [
        (row[0], np.array([*ids, EOS_TOKEN_ID], "<u4").tobytes())
        for row, ids in zip(rows, encoded)
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(expected)
    ids = [row.doc_id for row in stored]
    assert ids == sorted(ids[:-2]) + [None, None]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]
    decompressor = zstandard.ZstdDecompressor()
    files = sorted(output_dir.glob("*.zst"))
    readers = (
        decompressor.stream_reader(path.read_bytes(), read_across_frames=True)
        for path in files
    )
    assert b"".join(reader.read() for reader in readers) == b"".join(
        row.ids for row in stored
    )
    assert len(files) > 8


def test_only_requested_documents_are_decompressed(spark, tmp_path):
    rows = [(i, generate_text(i, 40)) for i in range(10)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    all_rows = collect_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    # Simulate a bit flip in the first frame and an orphaned file from a failed task attempt.
    first_file = min(tmp_path.glob("*.zst"))
    content = bytearray(first_file.read_bytes())
    content[40] ^= 1
    first_file.write_bytes(content)
    (tmp_path / "00000000-000000-lost.zst").write_bytes(content[:50])

    subset_df = read_token_files(spark, str(tmp_path), [3, 7, 99])
    assert collect_rows(subset_df, "doc_id", "start", "ids") == [
        all_rows[3],
        all_rows[7],
    ]
    with pytest.raises(PythonException, match="Frame 0 is damaged"):
        read_token_files(spark, str(tmp_path), [0]).collect()


@pytest.mark.parametrize("kept", [slice(0, 3), slice(0, -1), slice(5, None)])
def test_rejects_truncated_file(kept):
    stream = pa.BufferOutputStream()
    writer = FrameWriter(stream)
    writer.add("only", b"record")
    writer.finish()
    content = stream.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(content)).record(0) == b"record"
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(content[kept]))


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_latin_fast_path_matches_reference_tokenizer_for_every_character():
    definition = tokenizer_path("word_bpe_49k.json").read_text("utf-8")
    tokenizer = Tokenizer.from_str(definition)
    splitter = LatinSplitter(json.loads(definition))
    fast_path_hits = 0
    for char in map(chr, range(0x400)):
        for text in (char, char.join(["A", "'", "1", "!", "'S", "", "é"])):
            if (words := splitter.split(text)) is not None:
                pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
                    tokenizer.normalizer.normalize_str(text)
                )
                assert words == [word for word, _ in pre_tokens]
                fast_path_hits += 1
    assert fast_path_hits == 2 * 700
