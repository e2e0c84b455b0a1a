"""Two-stage suffix sorting of a byte string with array operations."""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one big-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
    out = np.empty(len(data) + 8, dtype=np.uint64)
    for shift in range(8):
        part = padded[shift: shift + (len(padded) - shift) // 8 * 8].view(">u8")
        out[shift::8] = part[: len(out[shift::8])]
    return out


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """For every suffix, whether it is smaller than the suffix after it."""
    run_ends = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    rises = np.append(data[run_ends[:-1]] < data[run_ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(run_ends, prepend=-1))


def sort_directly(starts: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes at least; only those still tied are compared further."""
    order = starts[np.argsort(words[starts], kind="stable")]
    last = len(words) - 1
    word = words[order]
    places, new = np.arange(len(order)), np.append(True, word[1:] != word[:-1])
    for at in range(8, depth, 8):
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        places, group = places[tied], np.cumsum(new)[tied]
        word = words[np.minimum(order[places] + at, last)]
        # most ties are long repeats, equal in this word too: only groups with a difference need sorting
        differ = (group[1:] == group[:-1]) & (word[1:] != word[:-1])
        mixed = np.flatnonzero(np.isin(group, group[1:][differ]))
        inner = mixed[np.lexsort((word[mixed], group[mixed]))]
        order[places[mixed]], word[mixed] = order[places[inner]], word[inner]
        # tied suffixes that differ in this word part ways
        new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes of ``data`` in order of their first ``depth`` bytes at least.

    Only suffixes smaller than their successor are sorted directly. The others follow from one
    scan of the buckets by first byte: a suffix's predecessor, if it is larger than the suffix,
    takes the next free place at the front of its own bucket.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.int64)
    small = smaller_than_next(data)
    out = np.empty(n, dtype=np.int64)
    ends = np.cumsum(np.bincount(data, minlength=256))
    starts = ends - np.bincount(data, minlength=256)
    direct = sort_directly(np.flatnonzero(small), words_at(data), depth)
    small_counts = np.bincount(data[direct], minlength=256)
    at = np.concatenate([[0], np.cumsum(small_counts)])
    free = starts.copy()
    out[free[data[-1]]] = n - 1  # nothing follows the last suffix, so it leads its bucket
    free[data[-1]] += 1
    for byte in range(256):
        out[ends[byte] - small_counts[byte]: ends[byte]] = direct[at[byte]: at[byte + 1]]
        begin = starts[byte]
        while begin < free[byte]:  # runs of this byte fill their own bucket
            before = out[begin: free[byte]] - 1
            begin = free[byte]
            own = before[(before >= 0) & (data[before] == byte)]
            out[begin: begin + len(own)] = own
            free[byte] += len(own)
        before = out[starts[byte]: ends[byte]] - 1
        before = before[before >= 0]
        first = data[before]
        before, first = before[first > byte], first[first > byte]
        if len(before):
            order = np.argsort(first, kind="stable")
            counts = np.bincount(first, minlength=256)
            skip = np.cumsum(counts) - counts
            first = first[order]
            out[free[first] + np.arange(len(first)) - skip[first]] = before[order]
            free += counts
    return out


def shares_prefix(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """For every suffix in ``order``, whether its first ``length`` bytes equal those of the one before.

    The last word is compared first: neighbours begin alike, but few are still equal there.
    """
    same = np.arange(1, len(order))
    last = len(words) - 1
    for at in [length - 8, *range(0, length - 8, 8)]:
        same = same[words[np.minimum(order[same] + at, last)] == words[np.minimum(order[same - 1] + at, last)]]
    out = np.zeros(len(order), dtype=bool)
    out[same] = True
    return out
