"""Sorting suffixes of short byte strings by prefix hashes.

The hash of any substring follows from two prefix hashes, so the common extension of two suffixes
is found by binary search in a number of steps that grows with the logarithm of its length.
Merge sort needs only such comparisons. All of them in a step are made at once as NumPy arrays.
"""

from __future__ import annotations

import numpy as np

from segmint.llm.words import U64, mix

_BASE = 0x9E3779B97F4A7C15
_BYTES = 8


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in known or len(known[base]) < n:
        factors = np.full(max(n, 1 << 16), base, dtype=U64)
        factors[0] = 1
        known[base] = np.cumprod(factors, dtype=U64)
    return known[base][:n]


class PrefixHashes:
    """Prefix hashes of a byte buffer. The symbols hashed are 8 bytes long, one for each position,
    so a substring of ``n`` bytes has ``n - 7`` of them."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate([data, np.zeros(_BYTES, dtype=np.uint8)])
        loads = np.ndarray((len(data),), dtype="<u8", buffer=padded, strides=(1,)).astype(U64)
        self.data, self.leading = data, loads.byteswap()
        terms = mix(loads + U64(_BASE)) * _powers(_BASE, len(data))
        self.prefix = np.concatenate([np.zeros(1, dtype=U64), np.cumsum(terms, dtype=U64)])
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def symbols(self, start: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Hash of ``n`` symbols from each start."""
        return (self.prefix[start + n] - self.prefix[start]) * self.inverse[start]

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash of the ``length`` bytes (8 at least) from each start."""
        return mix(self.symbols(start, length - _BYTES + 1))

    def common(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Symbols that the ``length`` bytes from ``a`` and from ``b`` share at their beginning."""
        most = length - _BYTES + 1
        result = np.full(len(a), most)
        rest = np.flatnonzero(self.symbols(a, most) != self.symbols(b, most))
        a, b, same = a[rest], b[rest], np.zeros(len(rest), dtype=np.int64)
        a_hash, b_hash, a_inverse, b_inverse = self.prefix[a], self.prefix[b], self.inverse[a], self.inverse[b]
        step = 1 << (most.bit_length() - 1)
        while step:
            longer = np.minimum(same + step, most)
            equal = (self.prefix[a + longer] - a_hash) * a_inverse == (self.prefix[b + longer] - b_hash) * b_inverse
            same = np.where(equal, longer, same)
            step //= 2
        result[rest] = same
        return result

    def compare(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """-1, 0 or 1 as the ``length`` bytes from ``a`` come before, equal or follow those from ``b``."""
        same = self.common(a, b, length)
        differ = same < length - _BYTES + 1
        x, y = self.leading[np.where(differ, a + same, 0)], self.leading[np.where(differ, b + same, 0)]
        return np.where(x < y, -1, (x > y).astype(np.int64))


def sort_suffixes(hashed: PrefixHashes, starts: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """The order of the suffixes at ``starts`` by bucket, then by their first ``length`` bytes.

    One plain sort deals them by bucket and first 8 bytes; merge sort orders the rest.
    """
    order = np.lexsort((hashed.leading[starts], bucket))
    new = np.ones(len(order) + 1, dtype=bool)
    new[1:-1] = (np.diff(bucket[order]) != 0) | (np.diff(hashed.leading[starts[order]]) != 0)
    edges = np.flatnonzero(new)
    sizes = np.diff(edges)
    at = np.flatnonzero(np.repeat(sizes > 1, sizes))
    begin, end = np.repeat(edges[:-1], sizes)[at], np.repeat(edges[1:], sizes)[at]
    width = 1
    while len(at):
        run = (at - begin) // width
        other = begin + (run ^ 1) * width
        paired = other < end
        own, low, right = order[at[paired]], other[paired], (run & 1)[paired] == 1
        high = np.minimum(low + width, end[paired])
        rank = _ranks(hashed, starts, order, own, low, high, right, length)
        place = begin[paired] + (run[paired] & ~1) * width + (at - begin)[paired] % width + rank - low
        order[place] = own
        width *= 2
        large = end - begin > width
        at, begin, end = at[large], begin[large], end[large]
    return order


def _ranks(hashed: PrefixHashes, starts: np.ndarray, order: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Where each suffix belongs in the run from ``low`` to ``high``, by binary search."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) // 2
        sign = hashed.compare(starts[order[middle]], starts[own[open_]], length)
        before = (sign < 0) | (right[open_] & (sign == 0))
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
        open_ = open_[low[open_] < high[open_]]
    return low


def equal_classes(hashed: PrefixHashes, starts: np.ndarray, bucket: np.ndarray, length: int) -> np.ndarray:
    """A class number for each suffix: equal where bucket and first ``length`` bytes are.

    Neighbours in suffix order whose hashes agree are checked byte by byte; where a hash
    misled, the class is split by its bytes.
    """
    order = sort_suffixes(hashed, starts, bucket, length)
    a, b = order[:-1], order[1:]
    near = np.flatnonzero(bucket[a] == bucket[b])
    equal = np.zeros(len(a), dtype=bool)
    equal[near] = hashed.common(starts[a[near]], starts[b[near]], length) == length - _BYTES + 1
    classes = np.empty(len(order), dtype=np.int64)
    classes[order] = np.cumsum(np.concatenate([[0], ~equal])) if len(order) else 0
    pairs = np.flatnonzero(equal)
    windows = np.lib.stride_tricks.sliding_window_view(hashed.data, length) if len(pairs) else None
    for i in range(0, len(pairs), 1 << 14):
        part = pairs[i : i + (1 << 14)]
        wrong = part[(windows[starts[a[part]]] != windows[starts[b[part]]]).any(axis=1)]
        for number in np.unique(classes[a[wrong]]).tolist():
            members = np.flatnonzero(classes == number)
            _, inner = np.unique(windows[starts[members]], axis=0, return_inverse=True)
            classes[members] = np.where(inner == 0, number, classes.max() + inner)
    return classes
