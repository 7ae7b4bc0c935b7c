"""Suffix arrays by induced sorting, and common prefixes in text order, in numpy.

The array is built as in Nong, Zhang and Chan, "Linear Suffix Array Construction
by Almost Pure Induced-Sorting" (2009): suffixes are classified, the leftmost
smaller ones are sorted through their substrings (recursively, where substrings
repeat), and all others are induced from them in one pass each way. A pass works
on runs of the array whose entries are final, so numpy handles a run at a time.
"""

from __future__ import annotations

import numpy as np


def _smaller(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one; the last one is."""
    n = len(text)
    out = np.ones(n, bool)
    if n > 1:
        changes = text[1:] != text[:-1]
        rises = np.append((text[:-1] < text[1:])[changes], False)
        out[:-1] = rises[np.cumsum(changes) - changes]
    return out


def _ranks_within(keys: np.ndarray) -> np.ndarray:
    """How many earlier entries hold the same key."""
    order = keys.argsort(kind="stable")
    ordered = keys[order]
    at = np.arange(len(keys))
    same = ordered[1:] == ordered[:-1]
    first = at.copy()
    first[1:][same] = 0
    out = np.empty(len(keys), np.int64)
    out[order] = at - np.maximum.accumulate(first)
    return out


def _scan(array: np.ndarray, text: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Induce from left to right: behind each entry, its left neighbour joins its own bucket.

    ``wanted`` marks the suffixes to place and ``free`` the next place of each
    bucket. A run ends where an entry placed by the run itself would come next.
    """
    at, step, n = 0, 256, len(array)
    while at < n:
        run = array[at : at + step]
        from_ = (run > 0).nonzero()[0]
        left = run[from_] - 1
        keep = wanted[left]
        from_, left = from_[keep], left[keep]
        if not len(left):
            at, step = at + len(run), step * 2
            continue
        keys = text[left]
        target = free[keys] + _ranks_within(keys)
        nearest = np.minimum.accumulate(target)
        clash = (nearest[:-1] <= at + from_[1:]).nonzero()[0]
        if len(clash):
            used = int(clash[0]) + 1
            end = min(int(nearest[used - 1]), at + len(run))
            step = max(64, step // 2)
        else:
            used, end = len(left), min(int(nearest[-1]), at + len(run))
            step *= 2
        array[target[:used]] = left[:used]
        free[keys[:used]] = target[:used] + 1  # places of a bucket rise, and the last value stays
        at = end


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All suffixes in order, from leftmost-smaller suffixes (or their substrings) in order."""
    n = len(text)
    ends = np.cumsum(sizes)
    array = np.full(n, -1, np.int64)
    keys = text[seeds[::-1]]
    array[ends[keys] - 1 - _ranks_within(keys)] = seeds[::-1]
    _scan(array, text, ~small, ends - sizes)
    # the pass from right to left is the same pass over the mirrored array
    array[small[array] & (array >= 0)] = -1
    array[0] = n - 1
    mirrored = array[::-1].copy()
    _scan(mirrored, text, small, n - ends)
    return mirrored[::-1]


def _names(text: np.ndarray, starts: np.ndarray, number: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Rank of each leftmost-smaller substring by content; ``ordered`` has them in order, ``number`` their places in ``starts``."""
    length = np.append(np.diff(starts) + 1, 1)[number]
    same = length[1:] == length[:-1]
    left, k = np.flatnonzero(same), 0
    while len(left):
        differ = text[ordered[left] + k] != text[ordered[left + 1] + k]
        same[left[differ]] = False
        k += 1
        left = left[~differ]
        left = left[length[left] > k]
    return np.concatenate(([0], np.cumsum(~same)))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in lexicographic order.

    ``text`` holds integers from 1; the order treats the end as smaller than any value.
    """
    return _sorted(np.append(text.astype(np.int64), 0))[1:]


def _sorted(text: np.ndarray) -> np.ndarray:
    if len(text) == 1:
        return np.zeros(1, np.int64)
    text = text.astype(np.min_scalar_type(text.max()))  # short integers sort faster
    small = _smaller(text)
    starts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(text)
    array = _induce(text, small, starts, sizes)
    is_start = np.zeros(len(text), bool)
    is_start[starts] = True
    ordered = array[is_start[array]]
    number = (np.cumsum(is_start) - 1)[ordered]
    names = _names(text, starts, number, ordered)
    if names[-1] + 1 < len(starts):
        reduced = np.empty(len(starts), np.int64)
        reduced[number] = names
        ordered = starts[_sorted(reduced)]
    return _induce(text, small, ordered, sizes)


def common_prefixes(text: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Length shared with the suffix before it in the array, for each suffix in text order.

    In text order a value is one less than the one before it wherever both
    suffixes have equal left neighbours. Only the other values are compared
    (Karkkainen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[array[1:]] = array[:-1]
    at = np.arange(n)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    start = np.flatnonzero(~follows)
    other = before[start]
    shared = np.zeros(len(start), np.int64)
    active = np.flatnonzero(other >= 0)
    padded = np.concatenate((text.astype(np.uint8), np.zeros(8, np.uint8)))
    eight = np.lib.stride_tricks.as_strided(padded, (n + 1, 8), (1, 1))
    while len(active):
        a, b = start[active] + shared[active], other[active] + shared[active]
        inside = (a < n) & (b < n)
        equal = (eight[np.minimum(a, n)] == eight[np.minimum(b, n)]).cumprod(1).sum(1)
        equal = np.where(inside, np.minimum(equal, n - np.maximum(a, b)), 0)
        shared[active] += equal
        active = active[equal == 8]
    last = np.maximum.accumulate(np.where(~follows, at, -1))
    value = np.zeros(n, np.int64)
    value[start] = shared
    return value[last] - (at - last)
