"""Counts after edits equal those of the edited text encoded anew."""

from __future__ import annotations

import os
import random

import pytest

from covertlens.llm.token_counts import SegmentTree, apply_edits, count_tokens, edit_text, piece_counter, update


@pytest.fixture(scope="module")
def counter():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return piece_counter(f.read())


def test_random_edits_lead_to_the_count_of_the_new_text(counter):
    random.seed(5)
    # Made-up text of the characters at which pieces begin and end.
    symbols = ["a", "bc", " ", "  ", "\n", "'", "'s", "'re", "7", "é", "-", "漢", " "]
    for length in (0, 1, 3, 40, 400, 3000):
        for _ in range(60):
            text = "".join(random.choices(symbols, k=length))
            places = sorted(random.choices(range(len(text) + 1), k=2 * random.randint(0, 6)))
            edits = [(a, b, "".join(random.choices(symbols, k=random.randint(0, 5))))
                     for a, b in zip(places[::2], places[1::2], strict=True)]
            tree = SegmentTree.of(text, counter)
            new = edit_text(text, edits)
            update(tree, new, edits, counter)
            assert tree.tokens[1] == len(counter.encoding.encode_ordinary(new))
            assert tree.chars[1] == len(new)


def test_only_the_edit_and_its_surroundings_are_encoded(counter):
    text = "one two three four. " * 5000
    tree = SegmentTree.of(text, counter)
    edits = [(50_000, 50_003, "new words")]
    assert update(tree, edit_text(text, edits), edits, counter) < 400


def test_documents_with_and_without_edits(spark):
    docs = spark.createDataFrame([(1, "Hello there", "x"), (2, None, "y"), (3, "", None), (3, "same id", "z")],
                                 "doc_id long, text string, tokens string")
    edits = "IF(doc_id < 3, array(named_struct('start', 0L, 'end', 0L, 'text', 'Well. ')), null) AS edits"
    counted = count_tokens(docs)
    rows = apply_edits(counted.selectExpr("*", edits)).select("doc_id", "text", "n_edits", "n_tokens").collect()
    assert sorted(map(tuple, rows)) == [(1, "Well. Hello there", 1, 4), (2, "Well. ", 1, 3), (3, "", 0, 0), (3, "same id", 0, 2)]
    assert apply_edits(count_tokens(docs.limit(0)).selectExpr("*", edits)).count() == 0
