"""Anchors: places that equal strings of a given length choose alike, wherever they stand.

Every string of ``length`` bytes contains ``length - gram + 1`` shorter grams and takes the one with
the smallest hash as its anchor. Equal strings take equal anchors at equal places within them, so
comparing strings that share an anchor finds all repeats. Neighbouring strings mostly share their
anchor too and are described together, as one run.

Strings can also be strings of words: each word's hash then stands where a byte would.
"""

from __future__ import annotations

import functools

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
BLOCK = 1 << 18


@functools.cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 texts start and stop; the texts lie end to end between ``offsets``.

    White space parts words. Chinese and Japanese characters are a word each, as nothing parts them.
    """
    space = (data == 32) | ((data >= 9) & (data <= 13))
    alone = (data >= 0xE3) & (data <= 0xE9)
    begin = alone.copy()
    begin[1:] |= space[:-1]
    begin[3:] |= alone[:-3]
    begin[offsets[:-1][offsets[:-1] < len(data)]] = True
    begin &= ~space
    edges = np.append(np.flatnonzero(begin | space), len(data))
    first = np.flatnonzero(begin[edges[:-1]])
    return edges[first], edges[first + 1]


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes."""
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        lo = starts[first]
        last = max(first + 1, int(np.searchsorted(stops, lo + BLOCK, "right")))
        hi = stops[last - 1]
        up, down = _powers(max(BLOCK, int(hi - lo)))
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTES[data[lo:hi]] * up[: hi - lo], out=total[1:])
        start = starts[first:last] - lo
        hashes[first:last] = _mixed((total[stops[first:last] - lo] - total[start]) * down[start])
        first = last
    return hashes


def runs(data: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor, for texts that lie end to end in ``data`` (each ends at one of ``ends``).

    ``data`` holds bytes or the hashes of words.

    Returns four arrays: where the run's first string starts, the number of strings, the anchor's
    hash and a hash of all bytes from the first string's start to the last one's end.
    No string crosses the end of a text.
    """
    n, window = len(data), length - gram + 1
    empty = np.zeros(0, np.int64)
    if n < length:
        return empty, empty, empty, empty
    up, down = _powers(BLOCK + 4 * length) if n <= BLOCK + 4 * length else _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTES[data] if data.dtype == np.uint8 else data) * up[:n], out=total[1:])
    grams = _mixed((total[gram:] - total[:-gram]) * down[: n - gram + 1])

    # Smallest gram of each window, the leftmost of equals: the lowest bits hold the place.
    bits = np.uint64(int(n).bit_length())
    keys = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(keys) // window) * window + window, _MASK, np.uint64)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    smallest = np.minimum(back[:starts], ahead[window - 1 : window - 1 + starts])

    # A string belongs to a text if it ends in the text that it starts in.
    valid = np.ones(starts, bool)
    for end in ends[:-1]:
        valid[max(0, end - length + 1) : end] = False
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (smallest[1:] != smallest[:-1])
    new_at = np.flatnonzero(new)
    closed = valid.copy()
    closed[:-1] &= ~valid[1:] | new[1:]
    last = np.flatnonzero(closed)
    anchor = grams[(smallest[new_at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)]
    stop = last + length
    whole = _mixed((total[stop] - total[new_at]) * down[new_at]) ^ (stop - new_at).astype(np.uint64)
    return new_at, last - new_at + 1, anchor.view(np.int64), whole.view(np.int64)
