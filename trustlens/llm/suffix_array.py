"""Suffix arrays by induced sorting, with permuted common prefixes.

A suffix is *rising* if it is smaller than the one that starts a place later,
else *falling*. The order of the leftmost rising suffixes of all runs decides the
order of all others: one scan of the half-filled array puts the falling suffixes
in place, a scan backwards the rising ones. The leftmost ones themselves are
sorted by the pieces of text between them; where pieces repeat, their names form
a shorter text that is sorted the same way.

Each scan works through as many buckets at once as cannot affect one another.
"""

from __future__ import annotations

import numpy as np


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counted anew for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _edges(symbols: np.ndarray) -> np.ndarray:
    """Where a new symbol begins."""
    return np.flatnonzero(np.append(symbols[:1] == symbols[:1], symbols[1:] != symbols[:-1]))


def _narrow(keys: np.ndarray) -> np.ndarray:
    """``keys`` in 16 bits where they fit, as those sort in linear time."""
    return keys.astype(np.uint16) if keys.max(initial=0) < 1 << 16 else keys


def _append(sa: np.ndarray, free: np.ndarray, found: np.ndarray, symbols: np.ndarray) -> None:
    """Put ``found`` into the next free slots of their symbols' buckets, in order."""
    order = np.argsort(symbols, kind="stable")
    symbols = symbols[order]
    edges = _edges(symbols)
    counts = np.diff(edges, append=len(symbols))
    sa[free[symbols] + _within(counts)] = found[order]
    free[symbols[edges]] += counts


def _induce(sa: np.ndarray, text: np.ndarray, starts: np.ndarray, own: np.ndarray, runs: np.ndarray) -> None:
    """Scan ``sa``; every suffix puts the one before it, if ``own``, into its bucket.

    ``runs`` counts the equal symbols directly before each place. Those follow
    their suffix within the same bucket, all at once.
    """
    free, low, last, reach = starts[:-1].copy(), 0, len(starts) - 1, 16
    while low < last:
        high = min(low + reach, last)
        found = sa[starts[low]:starts[high]]
        found = found[found >= 0]
        chained = np.where(own[found], runs[found], 0)
        before = found - chained - 1
        fresh = (before >= 0) & own[before]
        first = text[before[fresh]].min(initial=last)
        if first < high:
            high = int(first)
            mine = text[found] < high
            found, chained, before, fresh = found[mine], chained[mine], before[mine], fresh[mine]
        if chained.any():
            wave = _within(chained + 1)
            source = np.repeat(np.arange(len(found)), chained + 1)
            every = found[source] - wave
            waves = int(chained.max()) + 2
            key = (text[every].astype(np.int64) - low) * waves + np.where(own[every], wave, waves - 1)
            order = np.argsort(_narrow(key), kind="stable")
            every, source, wave = every[order], source[order], wave[order]
            symbols = text[every]
            place = starts[symbols] + _within(np.diff(_edges(symbols), append=len(symbols)))
            mine = own[every]
            sa[place[mine]] = every[mine]
            ends = source[wave == chained[source]]
            before, fresh = before[ends], fresh[ends]
        before = before[fresh]
        _append(sa, free, before, text[before])
        low, reach = high, 2 * (high - low) + 16


def _sorted(text: np.ndarray) -> np.ndarray:
    """The suffix array of ``text``, whose last symbol is 0 and stands nowhere else."""
    n = len(text)
    step = np.sign(np.diff(text))
    decided = np.where(step != 0, np.arange(n - 1), n - 1)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    rising = np.append(step[decided] > 0, True) if n > 1 else np.ones(1, bool)
    leftmost = rising & ~np.roll(rising, 1)
    leftmost[0] = n == 1
    same = np.append(False, step == 0)
    runs = np.arange(n) - np.maximum.accumulate(np.where(same, 0, np.arange(n)))
    counts = np.bincount(text)
    starts = np.append(0, np.cumsum(counts))
    text = _narrow(text)

    def induced(order: np.ndarray) -> np.ndarray:
        sa = np.full(n, -1)
        _append(sa, starts[1:] - np.bincount(text[order], minlength=len(counts)), order, text[order])
        _induce(sa, text, starts, ~rising, runs)
        sa[rising[sa] & (sa >= 0)] = -1
        sa[0] = n - 1
        _induce(sa[::-1], len(counts) - 1 - text, n - starts[::-1], rising, runs)
        return sa

    places = np.flatnonzero(leftmost)
    sa = induced(places)
    order = sa[leftmost[sa]]
    ends = np.empty(n, np.int64)
    ends[places] = np.append(places[1:], n - 1)
    sizes = ends[order] - order + 1
    alike = np.flatnonzero(sizes[1:] == sizes[:-1])
    inside = _within(sizes[alike])
    equal = text[np.repeat(order[alike], sizes[alike]) + inside] == text[np.repeat(order[alike + 1], sizes[alike]) + inside]
    different = np.ones(len(order), np.int64)
    if len(alike):
        different[alike + 1] = ~np.logical_and.reduceat(equal, np.cumsum(sizes[alike]) - sizes[alike])
    names = np.empty(n, np.int64)
    names[order] = np.cumsum(different) - 1
    if not different.all():
        order = places[_sorted(names[places])]
    return induced(order)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (whole numbers from 0) in ascending order."""
    return _sorted(np.append(text.astype(np.int64) + 1, 0))[1:]


def common_prefixes(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """For each place in ``text`` (symbols below 2**32 - 1), how much its suffix shares with the one before it in ``sa``.

    In text order the length falls by one from place to place, unless the symbols
    before the two suffixes differ; only there it is measured.
    """
    n = len(text)
    before = np.full(n, -1)
    before[sa[1:]] = sa[:-1]
    at = np.arange(n)
    kept = (at > 0) & (before > 0) & (text[at - 1] == text[np.maximum(before, 1) - 1])
    wide = np.append(text.astype(np.uint64) + np.uint64(1), np.zeros(2, np.uint64))
    pairs = wide[:-1] | wide[1:] << np.uint64(32)
    value = np.zeros(n, np.int64)
    a = np.flatnonzero(~kept & (before >= 0))
    b = before[a]
    while len(a):
        shared = value[a]
        x = pairs[a + shared] ^ pairs[b + shared]
        value[a] += (x & np.uint64(0xFFFFFFFF) == 0).astype(np.int64) + (x == 0)
        a, b = a[x == 0], b[x == 0]
    measured = np.maximum.accumulate(np.where(kept, 0, at))
    return value[measured] - (at - measured)
