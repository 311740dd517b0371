"""Suffix arrays by induced sorting, and the permuted common prefixes of their neighbours.

The textbook algorithm places one suffix at a time. Here a whole range of buckets is placed in
one array operation wherever no suffix of the range decides the place of another one in it.
"""

from __future__ import annotations

import numpy as np


def _place(sa: np.ndarray, edge: np.ndarray, chars: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Appends suffixes, in order, to their buckets: from the left (step 1) or from the right (step -1)."""
    if len(chars) > 1:
        order = chars.argsort(kind="stable")
        chars, suffixes = chars[order], suffixes[order]
    first = np.concatenate((_ZERO, (chars[1:] != chars[:-1]).nonzero()[0] + 1))
    keys = chars[first]
    counts = np.concatenate((first[1:], [len(chars)])) - first
    begin = edge[keys]
    if len(keys) == 1:
        at = begin[0] + step * np.arange(len(chars)) - (step < 0)
    else:
        at = (begin - step * first - (step < 0)).repeat(counts) + step * np.arange(len(chars))
    sa[at] = suffixes
    edge[keys] = begin + step * counts


_ZERO = np.zeros(1, np.int64)


def _induce(text: np.ndarray, smaller: np.ndarray, start: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones (``seeds``) in order.

    smaller: whether the suffix at each place is smaller than the next one. start: where each bucket begins.
    """
    n, k = len(text), len(start) - 1
    sa = np.full(n, -1, np.int32)
    tail = start[1:].copy()
    _place(sa, tail, text[seeds[::-1]], seeds[::-1], -1)
    here, after = text[:-1], text[1:]
    # Of the suffix one place earlier: its first character, or -1 if it isn't placed in this pass.
    larger_before = np.concatenate(([-1], np.where(smaller[:-1], -1, here))).astype(text.dtype)
    smaller_before = np.concatenate(([-1], np.where(smaller[:-1], here, -1))).astype(text.dtype)

    def feed(found: np.ndarray, before: np.ndarray, edge: np.ndarray, step: int) -> None:
        chars = before[found]
        placed = (chars >= 0).nonzero()[0]
        if len(placed):
            _place(sa, edge, chars[placed], found[placed] - 1, step)

    # Larger suffixes, bucket ranges from left to right. safe[c]: the first bucket that one at c or later feeds.
    safe = np.full(k + 1, k, np.int64)
    np.minimum.at(safe, after[~smaller[:-1]], here[~smaller[:-1]].astype(np.int64))
    safe = np.minimum.accumulate(safe[::-1])[::-1].tolist()
    bounds = start.tolist()
    head, c = start[:-1].copy(), 0
    while c < k:
        stop = max(c + 1, safe[c])
        if stop == c + 1:
            done = bounds[c]
            while done < head[c]:
                now, done = sa[done : head[c]], head[c]
                feed(now, larger_before, head, 1)
            if tail[c] < bounds[c + 1]:
                feed(sa[tail[c] : bounds[c + 1]], larger_before, head, 1)
        else:
            found = sa[bounds[c] : bounds[stop]]
            feed(found[found >= 0], larger_before, head, 1)
        c = stop

    # Smaller suffixes, from right to left; they replace the seeds.
    safe = np.full(k + 1, -1, np.int64)
    np.maximum.at(safe, after[smaller[:-1]], here[smaller[:-1]].astype(np.int64))
    safe = np.maximum.accumulate(safe).tolist()
    tail, c = start[1:].copy(), k - 1
    sa[0] = n - 1
    while c >= 0:
        stop = min(c, safe[c] + 1)
        if stop == c:
            done = bounds[c + 1]
            while done > tail[c]:
                now, done = sa[tail[c] : done][::-1], tail[c]
                feed(now, smaller_before, tail, -1)
            if head[c] > bounds[c]:
                feed(sa[bounds[c] : head[c]][::-1], smaller_before, tail, -1)
        else:
            # Each bucket of the range is complete: larger suffixes on the left, smaller ones on the right.
            feed(sa[bounds[stop] : bounds[c + 1]][::-1], smaller_before, tail, -1)
        c = stop - 1
    return sa


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of the text's suffixes in lexicographic order. The text, of signed integers, ends in its only 0."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int32)
    rises = np.empty(n, bool)
    rises[:-1], rises[-1] = text[:-1] < text[1:], True
    turns = np.empty(n, bool)
    turns[:-1], turns[-1] = text[:-1] != text[1:], True
    nearest = np.minimum.accumulate(np.where(turns, np.arange(n), n)[::-1])[::-1]
    smaller = rises[nearest]
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    start = np.concatenate(([0], np.cumsum(np.bincount(text))))
    sa = _induce(text, smaller, start, lms)
    if len(lms) > 1:
        is_lms = np.zeros(n, bool)
        is_lms[lms] = True
        ordered = sa[is_lms[sa]]
        names = _name(text, lms, ordered)
        if names.max() + 1 < len(lms):
            ordered = lms[suffix_array(names)]
            sa = _induce(text, smaller, start, ordered)
        elif not np.array_equal(ordered, lms):
            sa = _induce(text, smaller, start, ordered)
    return sa


def _name(text: np.ndarray, lms: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """For each leftmost-smaller substring, in text order, its rank; equal substrings share one."""
    length = np.zeros(len(text), np.int32)
    length[lms[:-1]], length[lms[-1]] = np.diff(lms) + 1, 1
    a, b = ordered[:-1], ordered[1:]
    same = length[a] == length[b]
    active, at = np.flatnonzero(same), 0
    while len(active):
        active = active[at < length[a[active]]]
        equal = text[a[active] + at] == text[b[active] + at]
        same[active[~equal]] = False
        active, at = active[equal], at + 1
    rank = np.zeros(len(text), np.int32)
    rank[ordered] = np.concatenate(([0], np.cumsum(~same)))
    return rank[lms]


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each place of the text, the length its suffix shares with the one before it in order.

    In text order a value is at least the last one less 1, and exactly that wherever both suffixes
    follow the same character; only the other places are compared character by character.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[sa[1:]], before[sa[0]] = sa[:-1], -1
    place = np.arange(n)
    compared = (before <= 0) | (place == 0)
    inner = np.flatnonzero(~compared)
    compared[inner] = text[inner - 1] != text[before[inner] - 1]
    shared = np.zeros(n, np.int64)
    active, at = np.flatnonzero(compared & (before >= 0)), 0
    while len(active):
        active = active[text[active + at] == text[before[active] + at]]
        at += 1
        shared[active] = at
    last = np.maximum.accumulate(np.where(compared, place, 0))
    return shared[last] - (place - last)
