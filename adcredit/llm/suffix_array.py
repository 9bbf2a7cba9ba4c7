"""Suffix arrays by two-stage sorting, exact on the first ``DEPTH`` bytes of each suffix.

A suffix either rises (it is smaller than the suffix one byte later) or falls.  Only rising suffixes are
sorted directly.  A falling suffix starts with some byte and goes on with a smaller suffix, whose place is known when the buckets
are scanned from the smallest first byte up; so the falling suffixes of a bucket are put in the order of their
successors, without looking at their text again."""

from __future__ import annotations

import numpy as np

DEPTH = 50


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    data = text.tobytes() + bytes(16)
    found = np.empty(len(text) + 8, "u8")
    for shift in range(8):
        part = np.frombuffer(data, ">u8", len(text) // 8 + 1, shift)
        found[shift : shift + 8 * len(part) : 8] = part[: len(found[shift::8])]
    return found[: len(text)]


def _directly(words: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first ``DEPTH`` bytes, eight at a time; only ties are looked at again."""
    order = suffixes[np.argsort(words[suffixes], kind="stable")]
    first = words[order]
    tied = np.r_[False, first[1:] == first[:-1]]
    for depth in range(8, DEPTH, 8):
        group = np.cumsum(~tied)
        again = np.flatnonzero(tied | np.r_[tied[1:], False])
        if not len(again):
            break
        at = np.minimum(order[again] + depth, len(words) - 1)
        value = np.where(order[again] + depth < len(words), words[at], np.uint64(0))
        place = np.lexsort((value, group[again]))
        order[again] = order[again][place]
        value, groups = value[place], group[again]
        tied[again] = np.r_[False, (value[1:] == value[:-1]) & (groups[1:] == groups[:-1])]
    return order


def suffix_array(text: np.ndarray, words: np.ndarray | None = None) -> np.ndarray:
    """The start positions of all suffixes of ``text`` (bytes) in order."""
    n = len(text)
    if not n:
        return np.zeros(0, "i4")
    words = words_at(text) if words is None else words
    # A suffix compares with the next one like its first byte with the next different byte.
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    rises = np.zeros(n, bool)
    inside = after < n - 1
    rises[inside] = text[after[inside]] < text[after[inside] + 1]
    rising = _directly(words, np.flatnonzero(rises).astype("i4"))
    falling = np.flatnonzero(~rises).astype("i4")
    run = (after[falling] - falling).astype("i4")  # further copies of the first byte
    by_bucket = np.lexsort((run, text[falling]))
    falling, run = falling[by_bucket], run[by_bucket]
    starts = np.searchsorted(text[falling], np.arange(257))
    rising_starts = np.searchsorted(text[rising], np.arange(257))
    order, rank, filled = np.empty(n, "i4"), np.full(n + 1, -1, "i4"), 0
    for byte in range(256):
        low, high = starts[byte], starts[byte + 1]
        # Longer runs of the byte come later, and follow the order of the runs one shorter.
        while low < high:
            end = low + np.searchsorted(run[low:high], run[low], "right")
            batch = falling[low:end]
            batch = batch[np.argsort(rank[batch + 1], kind="stable")]
            order[filled : filled + len(batch)] = batch
            rank[batch] = np.arange(filled, filled + len(batch))
            filled, low = filled + len(batch), end
        batch = rising[rising_starts[byte] : rising_starts[byte + 1]]
        order[filled : filled + len(batch)] = batch
        rank[batch] = np.arange(filled, filled + len(batch))
        filled += len(batch)
    return order


def equal_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For neighbours in ``order``, whether their common prefix has ``DEPTH`` bytes.  All positions must have
    as many bytes after them."""
    same = np.ones(max(len(order) - 1, 0), bool)
    for depth in (*range(0, DEPTH - 8, 8), DEPTH - 8):
        value = words[order + depth]
        same &= value[1:] == value[:-1]
    return same
