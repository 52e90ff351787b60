"""Token alignment against a plain version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bibstats.llm import alignment
from bibstats.llm.incidence import Rows, product_sizes, row_products
from bibstats.llm.tokenizers import byte_letters

TEXTS = [
    "The quick brown fox doesn't jump over 12,345 lazy dogs.\n\n  Indented\tline",
    "Größe und Äpfel, naïve café; 漢字かな交じり文 \U0001f600\U0001f1e9\U0001f1ea",
    "Größe und Äpfel, naïve café; 漢字かな交じり文 \U0001f600\U0001f1e9\U0001f1ea",
    "<|endoftext|> <s> </s> <unk> <0x41> are plain text here",
    "a ▁ mark that one tokenizer reads as a space",
    " leading and trailing   spaces   ",
    "\x00\x07 control \r\n characters   and é combined",
    "",
    None,
    " ",
    "ends in a space ",
    "x" * 5000 + " " * 300 + "word " * 2000,
]


def plain_report(rows, paths):
    first = Tokenizer.from_file(paths[0])
    first.encode_special_tokens = True
    letters = byte_letters()
    second = sentencepiece.SentencePieceProcessor(model_file=paths[1])

    def spans(tokens):
        at, out = 0, []
        for i, token in tokens:
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    docs, counts = [], Counter()
    for doc_id, text in rows:
        a = b = []
        if text:
            a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
            b = []
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(t for _, t in tokens) != f" {text}".encode() for tokens in (a, b)):
                a = b = []
        a, b = spans(a), spans(b)
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        counts.update(links)
        groups, ga, gb = [], [], []
        ends_b = {f for _, _, f in b}
        rest = list(b)
        for i, _, e in a:
            ga.append(str(i))
            if e in ends_b:
                while rest and rest[0][2] <= e:
                    gb.append(str(rest.pop(0)[0]))
                groups.append((ga, gb))
                ga, gb = [], []
        docs.append((doc_id, len(a), len(b), links, groups))
    most = Counter()
    for (_, k), n in counts.items():
        most[k] = max(most[k], n)
    out = []
    for doc_id, n_a, n_b, links, groups in docs:
        text = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        n_best = sum(counts[p] == most[p[1]] for p in links)
        shared = sum(len(x) * len(y) for x, y in groups)
        out.append((doc_id, n_a, n_b, len(groups), len(links), n_best, sum(counts[p] for p in links), digest, shared))
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("chunk_bytes", [1, 200, 8 << 20])
def test_odd_texts_align_as_in_the_plain_version(spark, chunk_bytes):
    paths = alignment.tokenizer_paths()
    rows = [*enumerate(TEXTS[:-1]), (None, "no id"), (3, "same id again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pairs", F.lit("other")).coalesce(1)
    assert in_order(alignment.alignment_report(docs, *paths, chunk_bytes).collect()) == in_order(plain_report(rows, paths))


def test_documents_align_as_in_the_plain_version(spark, small_dir):
    paths = alignment.tokenizer_paths()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) < 3000").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert in_order(alignment.alignment_report(docs, *paths).collect()) == in_order(plain_report(rows, paths))


def test_a_very_long_text_has_the_tokens_of_both_tokenizers(spark):
    paths = alignment.tokenizer_paths()
    docs = spark.createDataFrame([(1, TEXTS[-1])], "doc_id long, text string")
    got = alignment.alignment_report(docs, *paths).first()
    first = Tokenizer.from_file(paths[0])
    assert got.n_a == len(first.encode(f" {TEXTS[-1]}", add_special_tokens=False).ids)
    assert got.n_b == len(sentencepiece.SentencePieceProcessor(model_file=paths[1]).encode(TEXTS[-1]))
    groups = alignment.token_groups(docs, *paths).first().groups
    assert hashlib.sha256(groups.encode()).hexdigest() == got.groups_sha256


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_report(docs, *alignment.tokenizer_paths()).count() == 0


def test_row_products_equal_dense_ones():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = rng.random((6, 7)) < 0.3, rng.random((7, 5)) < 0.4

        def rows(m):
            return Rows(np.concatenate(([0], np.cumsum(m.sum(1)))), np.nonzero(m)[1])

        dense = a.astype(int) @ b.astype(int)
        row, col, value = row_products(rows(a), rows(b))
        assert list(zip(row, col, value)) == [(i, j, dense[i, j]) for i, j in zip(*np.nonzero(dense))]
        assert list(product_sizes(rows(a), rows(b))) == list(dense.sum(1))
