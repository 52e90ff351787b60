"""Sparse incidence matrices in compressed rows, and their products row by row."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Rows(NamedTuple):
    """A matrix of zeros and ones: row i has ones in columns ``cols[starts[i]:starts[i + 1]]``, in ascending order."""

    starts: np.ndarray
    cols: np.ndarray


def borders(lengths: np.ndarray) -> np.ndarray:
    """Where parts of the given lengths begin when put end to end, and where the last one ends."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def spans(starts: np.ndarray) -> Rows:
    """Row i covers the columns from ``starts[i]`` up to ``starts[i + 1]``."""
    return Rows(starts, np.arange(starts[-1], dtype=np.int32))


def transposed_spans(starts: np.ndarray) -> Rows:
    """The transpose of ``spans(starts)``: every row has the one part that covers it."""
    parts = np.repeat(np.arange(len(starts) - 1, dtype=np.int32), np.diff(starts))
    return Rows(np.arange(len(parts) + 1, dtype=np.int64), parts)


def product_sizes(a: Rows, b: Rows) -> np.ndarray:
    """For each row of a·b how many products of ones add up in it, without computing the row."""
    sizes = borders(np.diff(b.starts)[a.cols])
    return sizes[a.starts[1:]] - sizes[a.starts[:-1]]


def row_products(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a·b as (row, column, value), in order.

    Row i of the product is the sum of the rows of ``b`` that row i of ``a`` names. All rows are
    expanded at once; equal columns of a row are then added up.
    """
    sizes = np.diff(b.starts)[a.cols]
    row = np.repeat(np.arange(len(a.starts) - 1, dtype=np.int32), product_sizes(a, b))
    if len(sizes) and sizes.min() == sizes.max() == 1:
        col = b.cols[b.starts[a.cols]]
    else:
        first = np.repeat(b.starts[a.cols] - borders(sizes)[:-1], sizes)
        col = b.cols[first + np.arange(len(first))]
    if not len(row):
        return row, col, row.astype(np.int64)
    new = (row[1:] != row[:-1]) | (col[1:] != col[:-1])
    if np.any((row[1:] == row[:-1]) & (col[1:] < col[:-1])):
        order = np.lexsort((col, row))
        row, col = row[order], col[order]
        new = (row[1:] != row[:-1]) | (col[1:] != col[:-1])
    at = np.concatenate(([0], np.flatnonzero(new) + 1))
    return row[at], col[at], np.diff(np.append(at, len(row)))
