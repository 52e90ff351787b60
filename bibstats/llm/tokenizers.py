"""Two kinds of public tokenizer files, read so that every token's bytes are known."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

from bibstats.llm.incidence import borders

# The split pattern of byte-level vocabularies of this kind.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Units kept with their pieces before the memory is emptied.
KEPT_UNITS = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 and on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(other)}}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary (a ``tokenizers`` JSON file). Special tokens are never recognised."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if i not in special}
        self.n_ids = max([*special, *vocab.values()]) + 1
        self.n_bytes = np.zeros(self.n_ids, dtype=np.int64)
        for token, i in vocab.items():
            self.n_bytes[i] = len(token)
        # Merges of such a vocabulary are listed in the order of their ids, so ids serve as merge ranks.
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=vocab, special_tokens={})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        ids = [self._encoding.encode_ordinary(t) for t in texts]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for one in ids for i in one), np.int32, int(sizes.sum())), sizes


class PieceTokenizer:
    """A sentencepiece model. It puts a space before each text.

    No piece has a space after another character, so a text's pieces are those of its units, which are
    words with the spaces before them. Units recur, so their pieces are kept.
    """

    _UNIT = re.compile(r" +[^ ]*")

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("this model has pieces that span words")
        self._model = model
        self._bytes = [
            bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.n_ids = len(pieces)
        self.n_bytes = np.array([len(b) for b in self._bytes], dtype=np.int64)
        self._forget()

    def _forget(self) -> None:
        self._row: dict[str, int] = {}
        self._ids: list[np.ndarray] = [np.zeros(0, np.int32)]
        self._sizes: list[np.ndarray] = [np.zeros(0, np.int64)]
        self._same: list[np.ndarray] = [np.zeros(0, bool)]

    def _learn(self, units: list[str]) -> None:
        # An empty text gets no space before it, so a lone space at the end of a text is looked up.
        lone = [self._model.piece_to_id("▁")]
        ids = [p or lone for p in self._model.encode([u[1:] for u in units], num_threads=1)]
        token = self._bytes
        self._same.append(np.fromiter((b"".join([token[i] for i in p]) == u.encode() for u, p in zip(units, ids)), bool, len(units)))
        self._sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
        self._ids.append(np.fromiter((i for one in ids for i in one), np.int32, int(self._sizes[-1].sum())))
        self._row.update(zip(units, range(len(self._row), len(self._row) + len(units))))
        for kept in (self._ids, self._sizes, self._same):
            kept[:] = [np.concatenate(kept)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, each with the space before it, the number of ids of each, and whether the ids spell the text."""
        if len(self._row) > KEPT_UNITS:
            self._forget()
        units = [self._UNIT.findall(t) for t in texts]
        new = {u for one in units for u in one if u not in self._row}
        if new:
            self._learn(list(new))
        row = self._row
        n_units = borders(np.fromiter(map(len, units), np.int64, len(units)))
        rows = np.fromiter((row[u] for one in units for u in one), np.int64, int(n_units[-1]))
        sizes = self._sizes[0][rows]
        ends = borders(sizes)
        starts = borders(self._sizes[0])[rows]
        ids = self._ids[0][np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        wrong = borders(~self._same[0][rows])
        return ids, ends[n_units[1:]] - ends[n_units[:-1]], wrong[n_units[1:]] == wrong[n_units[:-1]]


@lru_cache(maxsize=2)
def byte_level(path: str) -> ByteLevelTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return ByteLevelTokenizer(path)


@lru_cache(maxsize=2)
def pieces(path: str) -> PieceTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return PieceTokenizer(path)
