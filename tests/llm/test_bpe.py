import json
import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.backtracking import BacktrackingEncoder
from orderloom.llm.bpe import (
    OffsetTable,
    TextEncoder,
    decode_documents,
    encode_documents,
)
from orderloom.llm.tasks import WordCache
from orderloom.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    get_executed_plan,
    collect_rows,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\x85\u2003'!sStΣİ\u0301\u1100\u11611", "<|endoftext|>", "</w>"]
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    definition = tokenizer_path(request.param).read_text("utf-8")
    return (
        Tokenizer.from_str(definition),
        TextEncoder(definition),
        OffsetTable(definition),
    )


def pack_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def apply_merges_sequentially(word, merges, word_end):
    tokens = [*word[:-1], word[-1] + word_end]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("word_end", ["", "$"])
def test_backtracking_matches_sequential_merges(word_end):
    rng = random.Random(0)
    for _ in range(150):
        vocab, merges = sorted({"a", "b", f"a{word_end}", f"b{word_end}"}), []
        for _ in range(25):
            pair = rng.choice(
                [token for token in vocab if "$" not in token]
            ), rng.choice(vocab)
            if "".join(pair) not in vocab and len("".join(pair)) < 7:
                merges.append(pair)
                vocab.append("".join(pair))
        encoder = BacktrackingEncoder(dict(zip(vocab, range(99))), merges, word_end)
        for size in range(1, 30):
            word = "".join(rng.choices("aab", k=size))
            tokens = [vocab[token_id] for token_id in encoder.encode(word)]
            assert tokens == apply_merges_sequentially(word, merges, word_end)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5), max_size=20).map("".join))
def test_encode_and_decode_match_reference_tokenizer(codec, text):
    tokenizer, encoder, offset_table = codec
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(text.encode()) == pack_token_ids(ids)
    ids_with_unknown = [*ids[1:], 4_000_000_000]
    assert offset_table.decode([pack_token_ids(ids_with_unknown)]).to_pylist() == [
        tokenizer.decode(ids_with_unknown, False)
    ]


def test_encodes_very_long_word_in_linear_time(codec):
    tokenizer, encoder, _ = codec
    word = "ha" * 100_000 + "a" * 200_001
    start_time = time.process_time()
    ids = encoder.encode(word.encode())
    assert time.process_time() - start_time < 30
    assert ids == pack_token_ids(tokenizer.encode(word, add_special_tokens=False).ids)


def test_documents_round_trip_without_a_shuffle(spark):
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, pack_token_ids(ids), len(ids), tokenizer.decode(ids, False))
        )
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_DOCUMENTS), tokenizer_file),
        tokenizer_file,
    )
    assert collect_rows(decoded_df, "doc_id", "ids", "n_tokens", "text") == sort_rows(
        expected
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert (
        decode_documents(
            encode_documents(documents(spark, []), tokenizer_file), tokenizer_file
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer():
    definition = json.loads(tokenizer_path("word_bpe_49k.json").read_text("utf-8"))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        TextEncoder(json.dumps(definition))


def test_word_cache_stays_within_capacity():
    cache = WordCache(bytes.upper, capacity=4)
    assert cache.convert_text(b"a b c d e f g a\nb") == b"ABCDEFGAB"
    assert len(cache) <= 4
