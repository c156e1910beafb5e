"""Reference SQL of the queries whose result can be stated exactly.

Each query's SQL is its own ``<query>.sql`` file beside this module, written
for DuckDB over the raw tables registered as views under their names.
Shared frames live in ``_<fragment>.sql`` files and are spliced in where a
query writes ``{{fragment}}``; ``{{fragment|other}}`` splices ``other`` where
the fragment reads ``{{$input}}``.  The tests compare every query with its SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent
_REF = re.compile(r"\{\{(\w+)(?:\|(\w+))?\}\}")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 5:
        raise ValueError("fragment nesting too deep")

    def sub(m: re.Match) -> str:
        frag = (HERE / f"_{m.group(1)}.sql").read_text()
        if m.group(2):
            frag = frag.replace("{{$input}}", "{{" + m.group(2) + "}}")
        return "(" + _expand(frag, depth + 1) + ")"

    return _REF.sub(sub, text)


def load(name: str) -> str:
    """Expanded SQL of one query."""
    return _expand((HERE / f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    """Expanded SQL of every query that has a reference SQL file."""
    return {p.stem: load(p.stem) for p in sorted(HERE.glob("*.sql")) if not p.stem.startswith("_")}
