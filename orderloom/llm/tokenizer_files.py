"""Helpers for locating and inspecting ``tokenizers`` JSON files."""

import os
import re
from pathlib import Path

# Matches contractions, letter runs, single digits and other symbols, but never whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Initial pre-tokenizer steps that split on whitespace and discard it.
_WHITESPACE_DROPPING_STEPS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
# Normalizer steps that preserve whitespace boundaries and treat each word independently.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Printable characters below the combining marks (U+0300).
_LATIN = "".join(map(chr, [*range(0x21, 0x7F), *range(0xA1, 0x300)]))


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def get_tokenizer_steps(config: dict, component: str) -> list[dict]:
    """Return the steps of a tokenizer's ``normalizer`` or ``pre_tokenizer``."""
    step = config.get(component)
    return step.get("normalizers", step.get("pretokenizers", [step])) if step else []


def encodes_word_by_word(config: dict) -> bool:
    """Return whether per-word encoding is guaranteed to match full-text encoding, for caching."""
    return (
        all(
            step in _WORD_LEVEL_STEPS
            for step in get_tokenizer_steps(config, "normalizer")
        )
        and any(
            step in _WHITESPACE_DROPPING_STEPS
            for step in get_tokenizer_steps(config, "pre_tokenizer")[:1]
        )
        and all(
            step["type"] == "ByteLevel"
            for step in get_tokenizer_steps(config, "pre_tokenizer")[1:]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def byte_symbols() -> list[str]:
    """Return the byte-to-character mapping of a byte-level vocabulary."""
    extra_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _VISIBLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


class LatinSplitter:
    """Fast path that bypasses the normalizer and pre-tokenizer, which cost more than BPE merges.

    Latin text without combining marks is already NFC-normalized, and its letters are stable across
    Unicode versions, so lowercasing and a single regex reproduce the library's output.
    """

    def __init__(self, config: dict):
        normalizers = {
            step["type"] for step in get_tokenizer_steps(config, "normalizer")
        }
        pre_tokenizers = get_tokenizer_steps(config, "pre_tokenizer")
        self._applies = (
            encodes_word_by_word(config)
            and normalizers - {"NFC", "Replace"} == {"Lowercase"}
            and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
            and not (
                pre_tokenizers[1]["add_prefix_space"]
                or pre_tokenizers[1].get("use_regex", True)
            )
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        added_token_prefixes = {token["content"][0] for token in config["added_tokens"]}
        self._plain = frozenset(_LATIN) - added_token_prefixes
        letters = "".join(filter(str.isalpha, _LATIN.lower()))
        numbers = "".join(filter(str.isnumeric, _LATIN))
        self._word = re.compile(
            _WORD_PATTERN.replace(r"\p{L}", letters).replace(r"\p{N}", numbers)
        )
        self._symbols = byte_symbols()

    def split(self, text: str) -> list[str] | None:
        """Split ``text`` into byte-level words, or return None if the fast path does not apply."""
        if not (self._applies and self._plain.issuperset(text)):
            return None
        words = self._word.findall(text.lower())
        if text.isascii():
            return words
        return [
            word.encode().decode("latin-1").translate(self._symbols) for word in words
        ]
