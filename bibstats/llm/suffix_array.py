"""Suffix arrays by induced sorting, with whole buckets handled as numpy arrays.

After Nong, Zhang and Chan (2009): a suffix is smaller (S) or larger (L) than the next one.
The leftmost S suffixes are sorted by sorting the string of their substrings' names, and they
induce the order of all others in two passes over the buckets.
"""

from __future__ import annotations

import numpy as np

from bibstats.llm.arrays import span_hashes

#: Strings of at most so many names are not worth the passes over all buckets of a further recursion.
SHORT = 1 << 17


def _spread(order: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray, free: np.ndarray, step: int) -> None:
    """Put suffixes, in order, into the next free places of their symbols' buckets."""
    keys = symbols[suffixes]
    by_key = np.argsort(keys, kind="stable")
    keys = keys[by_key]
    counts = np.bincount(keys, minlength=len(free))
    rank = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
    order[free[keys] + step * rank] = suffixes[by_key]
    free += step * counts


def _induce(symbols: np.ndarray, small: np.ndarray, seeds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given the leftmost S suffixes in order (or just their places in any order)."""
    order = np.full(len(symbols), -1, np.int32)
    used = np.flatnonzero(np.diff(bounds)).tolist()
    seed_counts = np.bincount(symbols[seeds], minlength=len(bounds) - 1)
    seed_ends = np.cumsum(seed_counts)
    free = bounds[:-1].copy()
    for c in used:
        done = bounds[c]
        while True:
            fresh = order[done : free[c]]
            done = free[c]
            if not len(fresh):
                break
            before = fresh[fresh > 0] - 1
            _spread(order, symbols, before[~small[before]], free, 1)
        before = seeds[seed_ends[c] - seed_counts[c] : seed_ends[c]]
        before = before[before > 0] - 1
        if len(before):
            _spread(order, symbols, before, free, 1)
    large_ends, free = free, bounds[1:] - 1
    for c in reversed(used):
        done = bounds[c + 1] - 1
        while True:
            fresh = order[free[c] + 1 : done + 1][::-1]
            done = free[c]
            if not len(fresh):
                break
            before = fresh[fresh > 0] - 1
            _spread(order, symbols, before[small[before]], free, -1)
        before = order[bounds[c] : large_ends[c]][::-1]
        before = before[before > 0] - 1
        before = before[small[before]]
        if len(before):
            _spread(order, symbols, before, free, -1)
    # the end mark is the one S suffix that no other induces
    order[0] = len(symbols) - 1
    return order


def _sort_by_doubling(names: np.ndarray) -> np.ndarray:
    """Suffix array of a short string of names, by ranking prefixes of twice the length each time."""
    order = np.argsort(names, kind="stable")
    slots, length = np.arange(len(order)), 1
    ranks = np.zeros(len(order) + 1, np.int64)
    keys = names[order]
    while True:
        # a rank is the first slot of its group; groups of one are done
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        ranks[order[slots] + 1] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
        open_slots = ~(new & np.concatenate((new[1:], [True])))
        slots = slots[open_slots]
        if not len(slots):
            return order
        tied = order[slots]
        keys = ranks[tied + 1] * (len(order) + 1) + ranks[np.where(tied + length < len(order), tied + length + 1, 0)]
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = tied[by_key], keys[by_key]
        length *= 2


def _sort(symbols: np.ndarray) -> np.ndarray:
    """Suffix array of 16-bit symbols (which numpy sorts by radix) that end in a single 0, the smallest."""
    n = len(symbols)
    if n <= 2:
        return np.arange(n)[::-1].copy()
    differ = np.flatnonzero(symbols[1:] != symbols[:-1])
    small = np.ones(n, bool)
    small[:-1] = np.repeat(symbols[differ] < symbols[differ + 1], np.diff(np.concatenate(([-1], differ))))
    leftmost = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int32)
    bounds = np.concatenate(([0], np.cumsum(np.bincount(symbols))))

    def by_bucket(suffixes: np.ndarray) -> np.ndarray:
        return suffixes[np.argsort(symbols[suffixes], kind="stable")]

    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = _induce(symbols, small, by_bucket(leftmost), bounds)
    rough = rough[is_leftmost[rough]]
    ends = np.minimum(np.concatenate((leftmost[1:], [n - 1])) + 1, n)
    number = np.empty(n, np.int64)
    number[leftmost] = np.arange(len(leftmost))
    hashes, lengths = span_hashes(symbols.astype(np.uint64), leftmost, ends), ends - leftmost
    ranked = number[rough]
    new = (hashes[ranked][1:] != hashes[ranked][:-1]) | (lengths[ranked][1:] != lengths[ranked][:-1])
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.concatenate(([0], np.cumsum(new)))
    if names.max() + 1 < len(names) <= SHORT:
        ranked = _sort_by_doubling(names)
    elif names.max() + 1 < len(names):
        # two digits for a name keep the number of buckets small
        base = int(np.sqrt(names.max() + 1)) + 1
        digits = np.zeros(2 * len(names) + 1, np.uint16)
        digits[:-1:2], digits[1::2] = names // base + 1, names % base + 1
        sorted_digits = _sort(digits)
        ranked = sorted_digits[1:][sorted_digits[1:] % 2 == 0] // 2
    return _induce(symbols, small, by_bucket(leftmost[ranked]), bounds)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in ascending order of the suffixes."""
    symbols = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    return _sort(np.concatenate((symbols[data], np.zeros(1, np.uint16))))[1:]


def _common_prefixes(data: np.ndarray, suffix: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Bytes that pairs of suffixes share at their starts, up to ``most``, compared eight at a time."""
    padded = np.concatenate((data, np.zeros(most + 16, np.uint8))).astype(np.uint64)
    eight = padded[: len(data) + most + 8].copy()
    for k in range(1, 8):
        eight |= padded[k : k + len(eight)] << np.uint64(8 * k)
    shared, going = np.full(len(suffix), most), np.arange(len(suffix))
    for k in range(0, most, 8):
        differ = eight[suffix[going] + k] ^ eight[other[going] + k]
        ended = differ != 0
        last = differ[ended]
        shared[going[ended]] = k + np.log2((last & (~last + np.uint64(1))).astype(float)).astype(np.int64) // 8
        going = going[~ended]
    return np.minimum(shared, np.minimum(most, len(data) - np.maximum(suffix, other)))


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each suffix by its start, the bytes it shares with the suffix before it in ``order``, up to ``most``.

    Where the next suffix has the next neighbour, it shares one byte less, so only the last of
    such a chain is compared.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.empty(n + 1, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = before[n] = -2
    chained = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0)
    chained &= data == data[np.maximum(before[:-1], 0)]
    ends = np.flatnonzero(~chained)
    shared = np.zeros(len(ends), np.int64)
    paired = before[ends] >= 0
    shared[paired] = _common_prefixes(data, ends[paired], before[ends[paired]], most)
    lengths = np.diff(np.concatenate(([-1], ends)))
    return np.minimum(most, np.repeat(shared + ends, lengths) - np.arange(n))
