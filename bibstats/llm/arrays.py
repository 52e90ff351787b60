"""Words, lines and rolling hashes of many texts at once, as numpy arrays.

Texts stay the UTF-8 bytes that Arrow hands over. A word or window is hashed from
differences of one running sum, so the cost per byte does not depend on its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes, so temporary arrays stay small.
RUN_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _power(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below ``n``."""
    if len(_powers[base]) < n:
        table = np.full(max(n, 2 * RUN_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of whole texts: (first row, bytes, offsets).

    Text ``i`` of a run is ``bytes[offsets[i]:offsets[i + 1]]``. A null is an empty text.
    A text longer than ``RUN_BYTES`` is a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of true values that do not cross texts: (starts, ends, text of each)."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every span; bytes are mapped to 64-bit values first."""
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(values) + 1)[starts])


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of the ``size`` items from each place on, without the last mixing of ``span_hashes``."""
    if values.dtype == np.uint8:
        values = _BYTE_VALUES[values]
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return (sums[size:] - sums[:-size]) * _power(_BASE_INVERSE, len(values) + 1)[: max(0, len(values) - size + 1)]


def window_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Start, in the joined sequence, of each window of ``size`` items that lies in one text.

    ``counts`` holds the number of items of each text, in order.
    """
    ends = np.cumsum(counts)
    limit = np.repeat(ends, counts)
    at = np.arange(len(limit))
    return at[at + size <= limit]


def covered(n: int, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Which of ``n`` items lie in at least one window ``[start, start + size)``."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


#: ASCII letters in lower case and all bytes of other scripts; anything else parts words.
PLAIN = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
PLAIN_WORD = np.isin(np.arange(256), [*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)])


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a run of texts, whatever their case and punctuation, and each text's word count."""
    starts, ends, owner = spans(PLAIN_WORD[data], offsets)
    return span_hashes(PLAIN[data], starts, ends), np.bincount(owner, minlength=len(offsets) - 1)
