"""Suffix arrays by induced sorting, and permuted common prefixes.

Numpy does the work on whole buckets at a time: all suffixes that a bucket
induces are placed together, and so are those of neighbouring buckets that
induce nothing into each other.  A pass takes a few steps per group of buckets
instead of one per suffix.
"""

from __future__ import annotations

import numpy as np

from panelstats.llm.hashing import mixed, word_hashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Classify suffixes: true where a suffix is smaller than the one after it.

    The empty suffix after the end is the smallest of all.
    """
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    run_end = np.repeat(change, np.diff(change, prepend=-1))
    after = np.append(text[1:].astype(np.int64), -1)
    return text < after[run_end]


def leftmost_smaller(smaller: np.ndarray) -> np.ndarray:
    """Positions of smaller-type suffixes that follow a larger-type one."""
    return np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1


class _Buckets:
    """Where the suffixes of each first symbol lie in a suffix array."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray) -> None:
        self.text, self.smaller = text, smaller
        sizes = np.bincount(text)
        self.ends = np.cumsum(sizes)
        self.heads = self.ends - sizes
        # the nearest bucket that a bucket's suffixes induce others into, upwards and downwards
        n, before, after = len(sizes), text[:-1].astype(np.int64), text[1:]
        above, below = np.full(n, n), np.full(n, -1)
        np.minimum.at(above, after[~smaller[:-1]], before[~smaller[:-1]])
        np.maximum.at(below, after[smaller[:-1]], before[smaller[:-1]])
        self.upwards = _steps(above)
        self.downwards = [(n - high, n - low) for low, high in _steps(n - 1 - below[::-1])]

    def induced(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes in order, from the leftmost-smaller ones in order."""
        text, smaller, heads, ends = self.text, self.smaller, self.heads, self.ends
        order = np.full(len(text), -1, np.int32)
        seeds = ends.copy()
        self._place(order, seeds, leftmost[::-1], -1)

        free = heads.copy()

        def forward(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            self._place(order, free, before[~smaller[before]], 1)

        self._place(order, free, np.array([len(text) - 1]), 1)
        for low, high in self.upwards:
            if high - low > 1:
                forward(order[heads[low] : ends[high - 1]])
                continue
            at = heads[low]
            while at < free[low]:
                at, start = free[low], at
                forward(order[start:at])
            forward(order[seeds[low] : ends[low]])

        larger_end, free = free, ends.copy()

        def backward(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            self._place(order, free, before[smaller[before]], -1)

        for low, high in self.downwards:
            if high - low > 1:
                backward(order[heads[low] : ends[high - 1]][::-1])
                continue
            at = ends[low]
            while at > free[low]:
                at, stop = free[low], at
                backward(order[at:stop][::-1])
            backward(order[heads[low] : larger_end[low]][::-1])
        return order

    def _place(self, order: np.ndarray, free: np.ndarray, found: np.ndarray, step: int) -> None:
        """Put suffixes into their buckets in turn, upwards or downwards."""
        values = self.text[found]
        if len(found) < 8:  # as most steps through runs of one symbol are; arrays would cost more
            for suffix, value in zip(found.tolist(), values.tolist(), strict=True):
                order[free[value] - (step < 0)] = suffix
                free[value] += step
            return
        by_value = np.argsort(values, kind="stable")
        values = values[by_value]
        edge = np.ones(len(found) + 1, bool)
        np.not_equal(values[1:], values[:-1], out=edge[1:-1])
        limits = np.flatnonzero(edge)
        first, sizes = limits[:-1], limits[1:] - limits[:-1]
        rank = np.arange(len(found)) - first.repeat(sizes)
        order[free[values] + rank if step > 0 else free[values] - 1 - rank] = found[by_value]
        free[values[first]] += step * sizes


def _steps(nearest: np.ndarray) -> list[tuple[int, int]]:
    """Split buckets into runs that induce nothing into themselves, or single buckets.

    ``nearest`` holds the first bucket, its own or a later one, that each induces into.
    """
    steps, low, limit = [], 0, len(nearest)
    for value, reached in enumerate(nearest.tolist()):
        if value > low and (value == limit or reached == value):
            steps.append((low, value))
            low, limit = value, len(nearest)
        if reached == value:
            steps.append((value, value + 1))
            low = value + 1
        else:
            limit = min(limit, reached)
    return [*steps, (low, len(nearest))] if low < len(nearest) else steps


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of a string of small whole numbers, such as bytes, in order.

    Induced sorting puts the substrings between leftmost-smaller suffixes in
    order, which names them.  Unless all names differ, the string of names, at most
    half as long, is sorted in the same way, and its order induces that of all suffixes.
    """
    if not len(text):
        return np.empty(0, np.int32)
    smaller = smaller_than_next(text)
    leftmost = leftmost_smaller(smaller)
    buckets = _Buckets(text, smaller)
    if len(leftmost) > 1:
        stop = np.append(leftmost[1:] + 1, len(text))
        content = word_hashes(text, leftmost, stop, mixed(np.arange(1, int(text.max()) + 2, dtype=np.uint64)))
        which = np.full(len(text), -1, np.int32)
        which[leftmost] = np.arange(len(leftmost))
        order = which[buckets.induced(leftmost)]
        order = order[order >= 0]
        in_turn = np.cumsum(np.diff(content[order], prepend=content[order[0]]) != 0)
        if in_turn[-1] < len(order) - 1:
            names = np.empty(len(order), np.int64)
            names[order] = in_turn
            order = _order_of_names(names, order)
        leftmost = leftmost[order]
    return buckets.induced(leftmost)


def _order_of_names(names: np.ndarray, by_name: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, from their order by first name.

    No comparison goes beyond a name that occurs once, so only repeated names
    and those right after them are sorted; the others have their place already.
    """
    open_names = np.bincount(names)[names] > 1
    open_names[1:] |= open_names[:-1].copy()
    left = np.flatnonzero(open_names)
    found, text = np.unique(names[left], return_inverse=True)
    order = by_name.copy()
    order[open_names[by_name]] = left[suffix_array(text.astype(np.min_scalar_type(len(found))))]
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Per suffix in text order: the bytes it shares with the one before it in order.

    Where the bytes in front of both are equal too, the length is one less than
    that of the suffix in front; only the others are compared, eight bytes at a
    time.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: n + 1]
    told = np.zeros(n, bool)
    told[1:] = (before[1:] > 0) & (before[:-1] >= 0) & (text[:-1] == text[before[1:] - 1])
    own = np.flatnonzero(~told)
    lengths = np.zeros(n, np.int64)
    active = own[before[own] >= 0]
    done = 0
    while len(active):
        a, b = active + done, before[active] + done
        high = np.maximum(a, b)
        inside = high < n
        active, a, b, high = active[inside], a[inside], b[inside], high[inside]
        differ = eight[a] != eight[b]
        shared = np.where(differ.any(axis=1), differ.argmax(axis=1), 8)
        lengths[active] = done + np.minimum(shared, n - high)
        active = active[shared == 8]
        done += 8
    source = own[np.searchsorted(own, np.arange(n), "right") - 1]
    return np.maximum(lengths[source] - (np.arange(n) - source), 0)
