"""Linear-time byte-pair encoding of a single word, without replaying the merges.

A word's encoding is the only segmentation in which every adjacent token pair is compatible, meaning
that encoding their concatenated text yields the same pair. The encoder greedily takes the longest
compatible token and backtracks when needed. Each position is marked as a dead end at most once.
"""

from collections.abc import Iterable, Mapping, Sequence

import ahocorasick

# End-of-word symbols are mapped to private-use characters starting at this code point.
_FIRST_WORD_END = 0x100000
_PAIR_CACHE_SIZE = 200_000


class BacktrackingEncoder:
    """BPE encoder that indexes tokens by rank: base symbols first, then one per merge, in order."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        merges: Iterable[Sequence[str]],
        word_suffix: str,
    ):
        alphabet = [token_str for token_str in vocab if len(token_str) == 1]
        patterns = dict(zip(alphabet, alphabet))
        if word_suffix:
            for index, char in enumerate(alphabet):
                patterns[char + word_suffix] = chr(_FIRST_WORD_END + index)
        self._at_word_end = {char: patterns[char + word_suffix] for char in alphabet}
        self._symbols = len(patterns)
        self._halves: list[tuple[int, int] | None] = [None] * self._symbols
        self._merged: dict[tuple[int, int], int] = {}
        self._compatibility: dict[int, bool] = {}
        self._learn(merges, patterns)
        self._ids = [vocab[token_str] for token_str in patterns]
        self._lengths = [len(pattern) for pattern in patterns.values()]
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in enumerate(patterns.values()):
            self._matcher.add_word(pattern, token)
        self._next_shorter = [
            self._longest_prefix(pattern[:-1]) for pattern in patterns.values()
        ]
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the vocabulary ids for a non-empty word that contains only known symbols."""
        word = word[:-1] + self._at_word_end[word[-1]]
        lengths, word_length = self._lengths, len(word)
        longest_match = [0] * (word_length + 1)
        for last_pos, token in self._matcher.iter(word):
            longest_match[last_pos + 1 - lengths[token]] = token
        tokens, pos, token, dead_ends = (
            [],
            0,
            longest_match[0],
            bytearray(word_length + 1),
        )
        while pos < word_length:
            end = pos + lengths[token]
            if not dead_ends[end] and (
                not tokens or self._compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif (token := self._next_shorter[token]) is None:
                dead_ends[pos] = True
                token = tokens.pop()
                pos -= lengths[token]
        return [self._ids[token] for token in tokens]

    def _learn(self, merges: Iterable[Sequence[str]], patterns: dict[str, str]) -> None:
        """Register a token for each reachable merge."""
        ranks = {token_str: rank for rank, token_str in enumerate(patterns)}
        unresolved = set()
        for left, right in merges:
            if left not in ranks or right not in ranks:
                unresolved |= {left, right} - ranks.keys()
            elif self._stay_apart(*(pair := (ranks[left], ranks[right]))):
                self._merged[pair] = ranks[left + right] = len(self._halves)
                self._halves.append(pair)
                patterns[left + right] = patterns[left] + patterns[right]
        if unresolved & ranks.keys():
            raise ValueError("A merge uses a token that only a later merge makes")

    def _longest_prefix(self, pattern: str) -> int | None:
        while pattern and pattern not in self._matcher:
            pattern = pattern[:-1]
        return self._matcher.get(pattern) if pattern else None

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether a token pair is compatible, caching the result."""
        cache_key = left << 32 | right
        is_compatible = self._compatibility.get(cache_key)
        if is_compatible is None:
            if len(self._compatibility) >= _PAIR_CACHE_SIZE:
                self._compatibility.clear()
            is_compatible = self._compatibility[cache_key] = self._stay_apart(
                left, right
            )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the token boundary by undoing merges in reverse."""
        rank_limit = len(self._halves)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # When two merges have the same rank, the leftmost is applied first.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False
