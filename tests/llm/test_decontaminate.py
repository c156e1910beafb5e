"""Benchmark passages are found where a full alignment finds them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from covertlens.llm.decontaminate import SHORTEST, WINDOW, WindowIndex, characters, find_leaks, without_leaks


def _text(n: int) -> str:
    """Made-up words."""
    words = ["alpha", "river", "of", "stone", "the", "quick", "seven", "marble", "a", "lantern", "north", "winter", "éclair", "to"]
    out = ""
    while len(out) < n:
        out += random.choice(words) + random.choice(["", "s", "ed", "ly"]) + " "
    return out[:n].strip()


def _edited(text: str, n: int) -> str:
    chars = list(text)
    for _ in range(n):
        k = random.randrange(len(chars))
        chars[k:k + 1] = random.choice([[], ["x"], [chars[k], "q"]])
    return "".join(chars)


def _fewest_edits(window: np.ndarray, text: np.ndarray) -> int:
    """Edits between the window and the closest stretch of the text, by full dynamic programming."""
    row = np.zeros(len(text) + 1, int)
    steps = np.arange(len(text) + 1)
    for char in window:
        new = np.minimum(row + 1, np.append(0, row[:-1] + (text != char)))
        new[0] = row[0] + 1
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def test_windows_are_found_exactly_where_they_lie_within_the_budget():
    random.seed(6)
    items = [(k, _text(random.choice([30, 70, WINDOW, 180, 400]))) for k in range(12)]
    index = WindowIndex(items)
    for _ in range(60):
        _, item = random.choice(items)
        text = characters(_text(300) + " " + _edited(item, random.randint(0, 14)) + " " + _text(200))
        found = set(index.search(text)[0].tolist())
        expected = {w for w in range(len(index.owner))
                    if _fewest_edits(index.chars[w, :index.length[w]], text) <= index.budget[w]}
        assert found == expected


def test_quotes_are_found_wherever_they_begin():
    random.seed(8)
    item = _text(400)
    index = WindowIndex([(5, item)])
    for start in range(len(item) - WINDOW):
        text = characters(_text(200) + " " + item[start:start + WINDOW] + " " + _text(200))
        assert len(index.search(text)[0]), start


@pytest.fixture(scope="module")
def tables(spark):
    random.seed(7)
    passages = [_text(300) for _ in range(6)]
    items = spark.createDataFrame([*enumerate(passages), (90, None), (91, ""), (92, "the"), (0, passages[0])], "item_id long, text string")
    texts = [_text(3000) for _ in range(30)] + [None, "", "the", passages[4].upper().replace(" ", "\n  ")]
    texts += [_text(500) + " " + _edited(p, 3) + " " + _text(500) for p in passages[:3]]
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(None, _text(200), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, item_id string"), items


def test_leaking_documents(tables):
    docs, items = tables
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert found == {(33, 4), (34, 0), (35, 1), (36, 2)}
    kept = without_leaks(docs, items)
    assert kept.schema == docs.schema and kept.count() == docs.count() - 4


def test_items_in_several_blocks_and_empty_tables(tables, monkeypatch):
    docs, items = tables
    monkeypatch.setattr("covertlens.llm.decontaminate.INDEX_CHARS", 500)
    assert find_leaks(docs, items).select("doc_id").distinct().count() == 4
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0
    assert len(characters("x" * (SHORTEST - 1))) < SHORTEST
