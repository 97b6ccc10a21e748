"""The work on one text or one bucket of a sparse suffix array; ``repeats`` distributes it."""

from collections.abc import Iterator, Sequence

import numpy as np

from orderloom.llm.tasks import run_starts

_WINDOWS_PER_BATCH = 1 << 18
_POSITION_MASK = np.uint64(0xFFFFFFFF)
# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def select_minimizer_suffixes(
    text: bytes, window: int, lead: int
) -> Iterator[np.ndarray]:
    """Let every window of a text choose a suffix whose first ``lead`` bytes lie inside it.

    A window chooses by its content alone (its minimizer), so equal windows choose the same offset,
    and neighbouring windows mostly choose the same suffix. Yields arrays with a row per suffix:
    where the first window that chose it starts, where it starts, and where the last one ends.
    """
    choices = window - lead + 1
    windows = len(text) - window + 1
    within_lead = np.uint64((1 << 8 * min(lead, 8)) - 1)
    for first in range(0, windows, _WINDOWS_PER_BATCH):
        count = min(_WINDOWS_PER_BATCH, windows - first)
        places = count + choices - 1
        stretch = text[first : first + places + 7].ljust(places + 7)
        words = np.ndarray(places, "<u8", stretch, strides=1) & within_lead
        draws = (words * _HASH_MULTIPLIER) & ~_POSITION_MASK | np.arange(
            places, dtype=np.uint64
        )
        covered = 1
        while covered < choices:
            step = min(covered, choices - covered)
            draws = np.minimum(draws[:-step], draws[step:])
            covered += step
        starts = run_starts(draws)
        anchors = (draws[starts] & _POSITION_MASK).astype(np.int64)
        ends = np.append(starts[1:], count) + (window - 1)
        yield np.column_stack((starts, anchors, ends)) + first


def compute_repeat_extents(
    before: Sequence[bytes], after: Sequence[bytes], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """How far back and ahead of each suffix's start a repeat of ``window`` or more bytes reaches.

    ``after`` holds the suffixes and ``before`` the bytes that precede them. Suffixes that share
    ``depth`` bytes form an interval of the suffix array. Within it, the one that agrees longest
    backwards with a given suffix is its neighbour in the order of the reversed ``before``. So only
    neighbours are compared, never all pairs. Both reaches are 0 where nothing repeats.
    """
    count = len(after)
    back = np.zeros(count, np.int64)
    ahead = np.zeros(count, np.int64)
    if count < 2:
        return back, ahead
    order, shared_ahead = sort_strings(after)
    back_order, shared_back = sort_strings([each[::-1] for each in before])
    back_rank = np.argsort(back_order)[order]
    minima = _build_sparse_table(shared_back)
    for depth in np.unique(shared_ahead[shared_ahead + shared_back.max() >= window]):
        interval = np.concatenate(([0], np.cumsum(shared_ahead < depth)))
        branches_here = np.zeros(count, bool)
        branches_here[interval[1:][shared_ahead == depth]] = True
        members = branches_here[interval]
        interval, rank = np.divmod(
            np.sort(interval[members] * count + back_rank[members]), count
        )
        together = interval[1:] == interval[:-1]
        low = rank[:-1][together]
        high = rank[1:][together]
        level = np.frexp(high - low)[1] - 1
        shared = np.minimum(minima[level, low], minima[level, high - (1 << level)])
        repeats = shared + depth >= window
        for suffixes in (back_order[low[repeats]], back_order[high[repeats]]):
            back[suffixes] = np.maximum(back[suffixes], shared[repeats])
            ahead[suffixes] = depth
    return back, ahead


def sort_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``strings``, and the length of the prefix that each shares with the next."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = (lengths.max() // 8 + 1) * 8
    letters = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    # The length is the last key, as it tells padding from zero bytes.
    order = multikey_quicksort(
        np.column_stack((letters.view(">u8"), lengths.astype(np.uint64)))
    )
    letters, lengths = letters[order], lengths[order]
    differs = letters[1:] != letters[:-1]
    differs[:, -1] = True
    return order, np.minimum(
        differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """The order of a matrix's rows (Bentley and Sedgewick, 1997), all open parts split at once.

    A part is split three ways around one key of a random pivot row. The rows that equal the pivot
    go on with the next key, the others with the same one.
    """
    random = np.random.default_rng(0)
    order = np.arange(len(keys))
    places = np.arange(len(keys))
    part = np.zeros(len(keys), np.int64)
    depth = np.zeros(len(keys), np.int64)
    while len(places):
        firsts = run_starts(part)
        sizes = np.diff(firsts, append=len(part))
        rows = order[places]
        key = keys[rows, depth]
        pivot = np.repeat(key[firsts + random.integers(sizes)], sizes)
        part = np.repeat(3 * firsts, sizes) + (key >= pivot) + (key > pivot)
        moved = np.argsort(part, kind="stable")
        order[places] = rows[moved]
        part = part[moved]
        depth = (depth + (key == pivot))[moved]
        is_open = (np.bincount(part)[part] > 1) & (depth < keys.shape[1])
        places = places[is_open]
        part = part[is_open]
        depth = depth[is_open]
    return order


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Row ``k`` holds the least of the ``2^k`` values that start at each place."""
    table = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
