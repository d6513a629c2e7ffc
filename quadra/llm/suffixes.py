"""Column-wise construction of the Burrows-Wheeler transform of many strings.

All strings grow from their ends at once: each round inserts one more symbol of
every string, and updates the transform and the common prefixes of neighbouring
suffixes in one pass over the structure so far.  No suffix is ever compared
with another.
"""

from __future__ import annotations

import numpy as np

END = 0  # sorts before every symbol; symbols are bytes plus one


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of values[low..high] for each pair, from minima over spans of powers of two."""
    spans = high - low + 1
    level = np.frexp(spans.astype(np.float64))[1] - 1
    out, table = np.empty(len(low), dtype=values.dtype), values
    for k in range(int(level.max()) + 1 if len(level) else 0):
        own = level == k
        out[own] = np.minimum(table[low[own]], table[high[own] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


def sorted_suffixes(strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all strings in order: string, length, and prefix shared with the suffix before.

    ``strings`` holds a string in each row, aligned to the right; rows are at
    most 255 wide.  Equal suffixes of different strings are neighbours.
    """
    n, width = strings.shape
    # Every string starts as its empty suffix, whose preceding symbol is not known yet.
    transform = np.zeros(n, dtype=np.uint16)
    common = np.zeros(n, dtype=np.uint8)
    owner, size = np.arange(n, dtype=np.int32), np.zeros(n, dtype=np.uint8)
    place = np.arange(n)  # of the longest suffix so far of each string
    for column in range(1, int(lengths.max(initial=0)) + 1):
        active = np.flatnonzero(lengths >= column)
        symbols = strings[active, width - column].astype(np.uint16) + 1
        transform[place[active]] = symbols
        # The suffix before symbol c at place p is the k-th of those that start with c.
        order = np.argsort(transform, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        counts = np.bincount(transform, minlength=258)
        begin = np.cumsum(counts) - counts
        at = rank[place[active]]
        target = at - counts[END] + n  # the n empty suffixes come first
        # Prefixes shared with the neighbours that start with the same symbol.
        shared = {}
        for side, step in (("before", -1), ("after", 1)):
            near = at + step
            same = (near >= begin[symbols]) & (near < begin[symbols] + counts[symbols])
            here, there = place[active][same], order[near[same]]
            found = np.zeros(len(active), dtype=np.uint8)
            found[same] = 1 + _range_minimum(common, np.minimum(here, there) + 1, np.maximum(here, there))
            shared[side] = found
        total = len(transform) + len(active)
        old = np.ones(total, dtype=bool)
        old[target] = False
        grown = []
        for values, new in ((transform, END), (common, shared["before"]), (owner, active), (size, column)):
            out = np.empty(total, dtype=values.dtype)
            out[old], out[target] = values, new
            grown.append(out)
        transform, common, owner, size = grown
        follows = target + 1 < total
        common[target[follows] + 1] = shared["after"][follows]
        moved = np.flatnonzero(old)
        place = moved[place]
        place[active] = target
    return owner, size, common
