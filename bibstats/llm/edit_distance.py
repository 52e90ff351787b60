"""Bit-parallel edit distances between sequences of any hashable items.

A column of the distance matrix is held as two integers of +1 and -1 steps (Myers 1999),
so one item of the other sequence costs a dozen integer operations.
"""

from __future__ import annotations

from collections.abc import Sequence


def _places(pattern: Sequence) -> dict:
    places: dict = {}
    for i, x in enumerate(pattern):
        places[x] = places.get(x, 0) | 1 << i
    return places


def best_end(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any stretch of ``text``, and the first end of such a stretch."""
    places, ones = _places(pattern), (1 << len(pattern)) - 1
    last = len(pattern) - 1
    up, down, edits = ones, 0, len(pattern)
    best = (edits, 0)
    for end, x in enumerate(text, 1):
        same = places.get(x, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & ones, up & diagonal
        edits += (right >> last & 1) - (left >> last & 1)
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & ones, right & diagonal & ones
        if edits < best[0]:
            best = (edits, end)
    return best


def best_stretch(pattern: Sequence, text: Sequence) -> tuple[int, int, int]:
    """Fewest edits between ``pattern`` and a stretch of ``text``, and where the stretch starts and ends."""
    edits, end = best_end(pattern, text)
    _, length = best_end(pattern[::-1], text[:end][::-1])
    return edits, end - length, end


def banded_distance(a: Sequence, b: Sequence, most: int) -> int | None:
    """Edits that turn ``a`` into ``b``, or None if there are more than ``most``.

    Only the diagonals within ``most`` of the main one are computed: the bits of a column
    stand for ``2 * most + 1`` cells that move down by one with every item of ``b``.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return None
    if not b:
        return len(a)
    places, width = _places(a), 2 * most + 1
    ones = (1 << width) - 1
    # bit i stands for row (column - most + i); rows above the matrix count as matches
    up, down, edits = ones ^ ((1 << most) - 1), 0, 0
    for column, x in enumerate(b):
        shift = column - most
        same = places.get(x, 0)
        same = (same >> shift if shift > 0 else same << -shift) & ones
        diagonal = (((same & up) + up) ^ up | same | down) & ones
        right, left = down | ~(diagonal | up) & ones, diagonal & up
        edits += not diagonal >> most & 1
        if edits > most + len(a) - len(b):
            return None
        diagonal >>= 1
        up, down = (left | ~(diagonal | right)) & ones, diagonal & right
    # from the main diagonal in the last column, go down to the last row
    for i in range(len(a) - len(b)):
        edits += (up >> most + i & 1) - (down >> most + i & 1)
    return edits if edits <= most else None
