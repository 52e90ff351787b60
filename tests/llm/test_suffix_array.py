"""Suffix arrays and common prefixes against sorted suffixes."""

from __future__ import annotations

import numpy as np
import pytest

from bibstats.llm import suffix_array as suffix_array_module
from bibstats.llm.suffix_array import permuted_common_prefixes, suffix_array


@pytest.mark.parametrize("short", [0, 20, suffix_array_module.SHORT])
def test_matches_sorted_suffixes(monkeypatch, short):
    monkeypatch.setattr(suffix_array_module, "SHORT", short)
    rng = np.random.RandomState(10)
    texts = [b"", b"a", b"aaaaaaaa", b"mississippi", b"abcabcabcabc" * 20, b"ba" * 50, bytes(range(256)) * 3]
    texts += [bytes(rng.randint(0, rng.randint(1, 6) + 1, rng.randint(1, 200)).astype(np.uint8)) for _ in range(400)]
    phrases = [bytes(rng.randint(97, 110, rng.randint(1, 90)).astype(np.uint8)) for _ in range(12)]
    texts += [b"".join(phrases[i] for i in rng.randint(0, 12, 40)) for _ in range(20)]
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        want = sorted(range(len(text)), key=lambda i: text[i:])
        got = suffix_array(data)
        assert got.tolist() == want, text
        shared = permuted_common_prefixes(data, got, 30)
        for before, at in zip(want, want[1:]):
            n = next((k for k in range(30) if text[at + k : at + k + 1] != text[before + k : before + k + 1] or at + k >= len(text)), 30)
            assert shared[at] == n
