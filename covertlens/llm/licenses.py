"""Licences that documents name, in notices and in identifier tags.

One Aho-Corasick automaton finds the phrases of licence notices and the tag
that announces a licence expression.  Notices are matched on words, so case,
punctuation and line breaks between them do not matter.  An expression, such as
``(MIT OR GPL-2.0) AND CC-BY-4.0``, is evaluated by a shunting-yard parser with
one stack of operands and one of operators; ``WITH`` binds closer than ``AND``,
and ``AND`` closer than ``OR``.

The value of a licence is how freely the text may be reused, from 0 (nothing is
granted) to 1 (any use).  ``AND`` takes the stricter side, ``OR`` the freer one,
and ``WITH`` lifts half of what the licence restricts.  All notices and
expressions of a document hold together, so its score is the strictest of them.
Documents that name no licence grant nothing and score 0.

Null and empty texts have no words.  A malformed expression still yields its
labels, and counts as the strictest of them.  Repeated rows give repeated
results.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from covertlens.session import ship_package

# Phrases whose places are counted, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# More phrases that only add a label.
NOTICES = {
    "all rights reserved": "proprietary",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
# How freely a text may be reused under each label.
FREEDOM = {
    "agpl": 0.2, "apache": 0.9, "bsd": 0.9, "cc-by": 0.8, "cc-by-nc": 0.2, "cc-by-nd": 0.1, "cc-by-sa": 0.5, "cc0": 1.0,
    "epl": 0.5, "gpl": 0.3, "lgpl": 0.5, "mit": 0.9, "mpl": 0.6, "proprietary": 0.0, "public-domain": 1.0,
}
UNKNOWN = 0.5
BINDING = {"or": 1, "and": 2, "with": 3}
EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\n]*)", re.IGNORECASE | re.ASCII)
TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:+-]*[a-z0-9+])?)", re.IGNORECASE | re.ASCII)

# Word characters keep their byte, with A-Z in lower case; all others become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

SCAN = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                  ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                  ("expressions", pa.list_(pa.string()))])
SCAN_TYPES = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double, expressions array<string>")


@cache
def automaton():
    """All phrases, each between spaces."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def licence_label(identifier: str) -> str:
    """Label of an identifier such as ``gpl-2.0-or-later``: its longest known beginning, else itself."""
    return max((x for x in FREEDOM if re.match(rf"{x}(?![a-z])", identifier)), key=len, default=identifier)


def licence_expression(text: str) -> str:
    """The licence expression that ``text`` begins with, up to where the grammar allows no more."""
    depth = at = end = 0
    operand = True  # whether a licence may come next, or an operator
    before = ""
    while match := TOKEN.match(text, at):
        token, at = match[1].lower(), match.end()
        opens = token == "(" and before != "with"
        closes = token == ")" and depth > 0
        licence = token not in BINDING and token not in "()"
        if not (opens or licence if operand else closes or token in BINDING):
            break
        depth += opens - closes
        operand = opens or token in BINDING
        before = token
        if not operand:
            end = at
        if token not in "()" and text[at:at + 1] not in ("", " ", "\t", "(", ")"):
            break
    return text[:end].strip()


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels of a licence expression, and how freely it lets a text be reused; None if its licences are all unknown."""
    labels: set[str] = set()
    values: list[float | None] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(None if left is None else (1 + left) / 2)
        else:
            known = [x for x in (left, right) if x is not None]
            values.append((max if operator == "or" else min)(known, default=None))

    for token in TOKEN.findall(licence_expression(expression).lower()):
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in BINDING:
            while operators and BINDING.get(operators[-1], 0) >= BINDING[token]:
                apply()
            operators.append(token)
        elif operators[-1:] == ["with"]:
            values.append(None)  # an exception, not a licence
        else:
            labels.add(licence_label(token))
            values.append(FREEDOM.get(licence_label(token)))
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return labels, values[0] if values else 0.0


def scan_text(text: str) -> dict[str, object]:
    """Words, phrase places, labels and score of one text."""
    words = text.encode().translate(WORD_BYTES).split()
    line = f" {b' '.join(words).decode()} "
    places, base, labels, expressions = [], set(), set(), []
    tagged = False
    at = words_before = 0
    for end, phrase in automaton().iter(line):
        words_before, at = words_before + line.count(" ", at, end), end
        if phrase in PHRASES:
            places.append(words_before - phrase.count(" ") - 1)
            base.add(PHRASES[phrase])
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
        else:
            tagged = True
    values: list[float | None] = [FREEDOM[x] for x in base | labels]
    if tagged:
        for match in EXPRESSION.finditer(text):
            expression = licence_expression(match[1])
            expressions.append(expression)
            if expression:
                named, value = evaluate(expression)
                labels |= named
                values.append(value)
    known = [x for x in values if x is not None]
    return {"n_words": len(words), "n_base": len(places), "first_word": min(places, default=None),
            "last_word": max(places, default=None), "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | labels)), "score": min(known, default=UNKNOWN if labels else 0.0), "expressions": expressions}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence notices and expressions of every whole text."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"doc_id": doc_id, **scan_text(text.as_py() or "")}
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=SCAN)

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(scan, SCAN_TYPES)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences of every document."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
