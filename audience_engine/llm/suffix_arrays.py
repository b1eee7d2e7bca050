"""Suffix arrays by induced sorting, and the prefixes that neighbouring suffixes share.

Both work on whole buckets of suffixes with array operations.  A suffix is
small if it is less than the one that follows it.  The leftmost of adjoining
small suffixes are sorted first, by the substrings between them; scanning the
buckets upwards and then downwards puts all others in place.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 256


def small_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is less than the one after it; the last suffix is."""
    places = np.arange(len(text))
    differs = np.ones(len(text), bool)
    differs[:-1] = text[1:] != text[:-1]
    # Within a stretch of one symbol, all suffixes compare like the last one does.
    decides = np.minimum.accumulate(np.where(differs, places, len(text))[::-1])[::-1]
    rises = np.ones(len(text), bool)
    rises[:-1] = text[1:] > text[:-1]
    return rises[decides]


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order."""
    ends = np.cumsum(np.bincount(text, minlength=SYMBOLS))
    heads = ends - np.diff(ends, prepend=0)
    out = np.zeros(len(text), np.int64)

    def push(part: np.ndarray, kind: bool, free: np.ndarray, step: int) -> None:
        """Put the suffixes before those of ``part`` at the free places of their buckets, in this order."""
        before = part[part > 0] - 1
        before = before[small[before] == kind]
        symbol = text[before]
        order = np.argsort(symbol, kind="stable")
        counts = np.bincount(symbol, minlength=SYMBOLS)
        within = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        out[free[symbol[order]] + step * within] = before[order]
        free += step * counts

    seed_symbols = text[seeds]
    first = np.searchsorted(seed_symbols, np.arange(SYMBOLS + 1))
    free = heads.copy()
    for symbol in np.flatnonzero(ends > heads):
        at = heads[symbol]
        while at < free[symbol]:
            at, part = free[symbol], out[at:free[symbol]].copy()
            push(part, False, free, 1)
        push(seeds[first[symbol]:first[symbol + 1]], False, free, 1)
    large, free = free.copy(), ends - 1
    # The last suffix has no larger one before it that could lead to it.
    out[0], free[text[-1]] = len(text) - 1, free[text[-1]] - 1
    for symbol in np.flatnonzero(ends > heads)[::-1]:
        at = ends[symbol] - 1
        while at > free[symbol]:
            at, part = free[symbol], out[free[symbol] + 1:at + 1][::-1].copy()
            push(part, True, free, -1)
        push(out[heads[symbol]:large[symbol]][::-1], True, free, -1)
    return out


def name_substrings(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Numbers for substrings given in order: equal ones get equal numbers."""
    same = lengths[1:] == lengths[:-1]
    active, at = np.flatnonzero(same), 0
    while len(active):
        equal = text[starts[active] + at] == text[starts[active + 1] + at]
        same[active[~equal]] = False
        at += 1
        active = active[equal]
        active = active[lengths[active] > at]
    return np.concatenate([[0], np.cumsum(~same)])


def sort_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a sequence of names.

    Equal names are told apart by what follows them, looking twice as far each time.
    """
    ranks, ahead = names, 1
    while True:
        follows = np.zeros(len(ranks), np.int64)
        follows[:-ahead or None] = ranks[ahead:] + 1 if ahead < len(ranks) else 0
        keys = ranks * (len(ranks) + 1) + follows
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        ranks = np.empty_like(ranks)
        ranks[order] = new
        if new[-1] == len(ranks) - 1:
            return order
        ahead *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The suffixes of a byte array in order.  Its last byte must be its only zero."""
    small = small_suffixes(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) < 2:
        return induce(text, small, leftmost)
    roughly = induce(text, small, leftmost[np.argsort(text[leftmost], kind="stable")])
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    order = number[roughly]
    order = order[order >= 0]
    lengths = np.diff(leftmost, append=len(text) - 1) + 1
    names = np.empty(len(leftmost), np.int64)
    names[order] = name_substrings(text, leftmost[order], lengths[order])
    return induce(text, small, leftmost[sort_names(names)])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of the text: the suffix just before its own in order, and how many bytes both share.

    Where the bytes before both are equal too, the number is one less than
    that of the place before, so only the other places are compared.
    """
    previous = np.zeros(len(text), np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    previous[suffixes[0]] = len(text) - 1
    fresh = np.ones(len(text), bool)
    fresh[1:] = (text[:-1] != text[previous[1:] - 1]) | (previous[1:] == 0)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.zeros(len(text), np.uint64)
    for k in range(8):
        eight |= padded[k:k + len(text)].astype(np.uint64) << np.uint64(8 * k)
    shared = np.zeros(len(text), np.int64)
    active = np.flatnonzero(fresh[:-1])
    while len(active):
        rest = eight[active + shared[active]] ^ eight[previous[active] + shared[active]]
        lowest = rest & (~rest + np.uint64(1))
        shared[active] += np.where(rest == 0, 8, (np.frexp(lowest.astype(float))[1] - 1) // 8)
        active = active[rest == 0]
    last = np.maximum.accumulate(np.where(fresh, np.arange(len(text)), 0))
    return previous, shared[last] - (np.arange(len(text)) - last)
