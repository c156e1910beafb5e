"""Text scores, token alignment and whitening against plain versions on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from covertlens.llm.alignment import align, piece_encoder
from covertlens.llm.whitening import leading_components, whiten

TEXTS = ["The cat sat on the mat.\nIt  was\t a cat.", "a cat  sat", "", None, " ", "é日本 ▁ odd", "don't  stop \n\n here ", "the cat", "the cat",
         "<s> <|endoftext|> plain text", "x" * 3000, "\n  b c", "trailing "]


def _documents(spark):
    rows = [(k, t, "extra", {"block": k}) for k, t in enumerate(TEXTS)] + [(None, "no id at all", "extra", {}), (7, "the cat", "extra", {})]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, word map<string,int>")


def test_alignment_equals_a_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    with open(f"{folder}/piece_bpe_32k.model", "rb") as f:
        b, pieces = piece_encoder(f.read())

    def groups(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        spans = [a.decode([i]) for i in ids_a.ids]
        whole = (" " + text).encode()
        if not text or b"".join(pieces[i] for i in ids_b) != whole:
            return []
        ends_b = np.cumsum([len(pieces[i]) for i in ids_b]).tolist()
        vocabulary = {v: k for k, v in a.get_vocab().items()}
        ends_a = np.cumsum([len(vocabulary[i]) for i in ids_a.ids]).tolist()  # a character of an entry is a byte
        assert len(spans) == len(ends_a) and ends_a[-1] == ends_b[-1] == len(whole)
        found, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            found.append(tuple([i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((ids_a.ids, ends_a), (ids_b, ends_b))))
            start = end
        return found

    docs = _documents(spark)
    rows = [(r.doc_id, groups(r.text or "")) for r in docs.collect()]
    links = [[(x, y) for g in found for x in g[0] for y in g[1]] for _, found in rows]
    held = Counter(pair for found in links for pair in set(found))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    expected = sorted((-1 if k is None else k, sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(pairs),
                       sum(held[p] == most[p[0]] for p in pairs), sum(held[p] for p in pairs),
                       hashlib.sha256(";".join("|".join(",".join(map(str, ids)) for ids in g) for g in found).encode()).hexdigest() if found else "")
                      for (k, found), pairs in zip(rows, links))
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in align(docs).collect()) == expected


def test_components_of_a_matrix_with_close_eigenvalues():
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.normal(size=(150, 150)))[0]
    values = np.append([2.0, 1.001, 1.0, 0.999], np.linspace(0.99, 0.01, 146))
    found, vectors = leading_components(lambda v: basis @ (values[:, None] * (basis.T @ v)), 150, 4)
    assert found == pytest.approx(values[:4], rel=1e-13)
    assert np.abs(vectors.T @ basis[:, :4]) == pytest.approx(np.eye(4), abs=1e-9)


def test_whitening_equals_a_dense_solution_and_leaves_odd_rows_out(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(80, 6)) * [3, 2, 1.5, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(100, x[0].tolist()), (101, None), (102, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (103, [float("nan")] * 6),
                                                       (104, [float("inf")] * 6), (105, [1.0, 2.0]), (106, [])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas()
    whole = np.floor(256 * x.astype(float))
    centred = whole - whole.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 80)
    assert len(found) == 81 * 4 and set(found.n) == {80} and found.identity_error.max() < 1e-10
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert np.abs(table.loc[:79].to_numpy()) == pytest.approx(np.abs(centred @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])), abs=1e-8)
    assert (table.loc[100] == table.loc[0]).all()
    deviation = ((80 * whole - whole.sum(0)) ** 2).sum(1)
    assert found[found.component == 1].set_index("vec_id")["deviation"].loc[:79].tolist() == deviation.astype(int).tolist()
    assert whiten(spark.createDataFrame(rows[81:82], "vec_id long, embedding array<float>")).count() == 0
