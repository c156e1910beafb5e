"""Personal data against Python's regular expressions, and terms that give it away."""

from __future__ import annotations

import re

from covertlens.llm.disclosure import sanitise

# The plain patterns, in listed order.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _spans(text: str | None) -> list[tuple[int, int, str, int]]:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                    "card": 12 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                found.append((m.start(), order, kind, m.end()))
    return sorted(found)


def test_places_equal_those_of_plain_patterns(spark):
    # All personal data here is made up for the test.
    texts = [
        None, "", "no data", "é漢😀 ann@mail.example.org, bob@a.b.c_d@e.f x@y @z.de a..b@c-d.e.", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.0003.255 1.2.3",
        "4539 1488 0343 6467 and 4539148803436467-1 or 4539-1488-0343-6468", "+1 (017) 555-7713 +49 30 1234567. +12 +123456789012345678",
        "+4539 1488 0343 6467", "9" * 50_000, "a" * 50_000 + "@", "a@b.c" * 300, "1 " * 30_000, "+1" * 20_000, "1." * 2000, "a@b." * 500,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in sanitise(docs).collect()}
    for doc_id, text in enumerate(texts):
        assert found[doc_id] == _spans(text), doc_id


def test_a_term_that_stands_by_one_address_only_is_removed_everywhere(spark):
    # Made-up names and addresses.
    rows = [f"Day {k}: write to Zebulon at zeb@mail.example.org about item {'abcdefgh'[k]}xx" for k in range(6)]
    rows += [f"Please write about the item number {k} to the office" for k in range(300)]
    rows += ["Zebulon was here", "Zebulonia is a place"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.sanitised for r in sanitise(docs).collect()}
    assert found[0] == " 0: write to  at <email> about item axx"
    assert "Zebulon " not in found[306] and found[307] == rows[307]
    assert found[100] == rows[100]


def test_empty_table(spark):
    assert sanitise(spark.createDataFrame([], "doc_id long, text string, spans int")).count() == 0
