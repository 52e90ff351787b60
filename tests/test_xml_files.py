"""Dump files read by path give the lines that were written, however they are split."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from bibstats.sources import framing


def test_a_long_file_is_cut_in_pieces_that_take_little_memory():
    # Made-up records, 6 MB of them.
    lines = ['<article key="a">' + "x" * 973 + "</article>"] * 6000
    batch = pa.record_batch({"file_name": ["f"] * 6000, "line_no": range(1, 6001), "text": lines})
    tracemalloc.start()
    try:
        n_records = sum(rows.num_rows - 1 for rows in framing._cut(framing.STRETCH_LINES, ("article",))(batch.slice(i, 500) for i in range(0, 6000, 500)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_records == 6000 and peak < 12e6
