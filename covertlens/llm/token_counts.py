"""Token counts that follow edits without encoding whole texts again.

A text's pre-tokens, the pieces that a byte-pair tokenizer never joins, are cut
into segments of ``SEGMENT`` pieces.  A segment tree per document keeps the
characters and tokens of each segment and the sums above them.  After an edit,
pieces are cut and encoded again from the segment that holds the edit's left
context up to the first place where the new cuts meet an old segment's end;
everything beyond is as it was.  The tree's sums are updated along the paths from
the changed segments to the root, which holds the document's count.

The left context is ``CONTEXT`` characters, as far as the cutting pattern looks
beyond the end of a piece.

Edits are (start, end, text): characters from start to end, counted from 0 in
the text before any edit, give way to text.  They do not overlap.  Null and empty
texts have no tokens and can be inserted into.  Repeated rows are counted
separately.  Other columns are not read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from covertlens.session import ship_package

PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTEXT = 2
SEGMENT = 32
HELD_PIECES = 1_000_000


class PieceCounter:
    """Tokens of pre-tokens, remembered."""

    def __init__(self, ranks: bytes):
        import regex
        import tiktoken

        self.pattern = regex.compile(PRE_TOKEN)
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks=merges, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, pieces: list[str]) -> list[int]:
        """Tokens of each piece."""
        try:
            return list(map(self.known.__getitem__, pieces))
        except KeyError:
            if len(self.known) > HELD_PIECES:
                self.known.clear()
            for piece in set(pieces).difference(self.known):
                self.known[piece] = len(self.encoding.encode_ordinary(piece))
            return list(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=1)
def piece_counter(ranks: bytes) -> PieceCounter:
    """This worker process's counter, kept from task to task with its pieces."""
    return PieceCounter(ranks)


class SegmentTree:
    """Characters and tokens of a text's segments; node k holds the sums of nodes 2k and 2k + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: PieceCounter) -> SegmentTree:
        pieces = counter.pattern.findall(text)
        chars = [sum(map(len, s)) for s in batched(pieces, SEGMENT)]
        tokens = [sum(s) for s in batched(counter.count(pieces), SEGMENT)]
        leaves = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls(*([0] * leaves + x + [0] * (leaves - len(x)) for x in (chars, tokens)))
        for node in range(leaves - 1, 0, -1):
            tree._sum(node)
        return tree

    def _sum(self, node: int) -> None:
        for values in (self.chars, self.tokens):
            values[node] = values[2 * node] + values[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, or the last one, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, first: int, last: int, chars: int, tokens: int) -> None:
        """Let segment ``first`` stand for all segments up to ``last``."""
        self.chars[first:last + 1] = [chars] + [0] * (last - first)
        self.tokens[first:last + 1] = [tokens] + [0] * (last - first)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._sum(node)


def edit_text(text: str, edits: list[tuple[int, int, str]]) -> str:
    """The text after all edits."""
    parts, at = [], 0
    for start, end, new in edits:
        parts += text[at:start], new
        at = end
    return "".join([*parts, text[at:]])


def update(tree: SegmentTree, text: str, edits: list[tuple[int, int, str]], counter: PieceCounter) -> int:
    """Bring ``tree`` up to date with ``text``, which the ordered ``edits`` led to.

    Returns how many characters were encoded again.
    """
    changed = []
    grown = k = 0  # characters that the edits so far have added, and the next edit
    while k < len(edits):
        first, start = tree.find(max(edits[k][0] - CONTEXT, 0))
        last, reach, at = first, start, start + grown
        pieces: list[str] = []
        cuts = counter.pattern.finditer(text, at)
        while True:
            while start + tree.chars[last] < reach:
                start += tree.chars[last]
                last += 1
            end = start + tree.chars[last]
            if k < len(edits) and edits[k][0] - CONTEXT < end:
                reach = max(end, edits[k][1])
                grown += len(edits[k][2]) - edits[k][1] + edits[k][0]
                k += 1
            elif at < end + grown:
                pieces.append(next(cuts)[0])
                at += len(pieces[-1])
            elif at > end + grown:
                reach = at - grown
            else:
                break
        changed.append((first, last, sum(map(len, pieces)), sum(counter.count(pieces))))
    for change in changed:
        tree.replace(*change)
    return sum(chars for _, _, chars, _ in changed)


TREE = [("tree_chars", pa.list_(pa.int32())), ("tree_tokens", pa.list_(pa.int32()))]


def _vocabulary(docs: DataFrame, folder: str | None):
    """The tokenizer's ranks, sent to all workers."""
    ship_package(docs.sparkSession)
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def count_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Every text with its segment tree; ``tree_tokens[1]`` is its token count."""
    ranks = _vocabulary(docs, tokenizer_folder)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *TREE])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(ranks.value)
        for batch in batches:
            made = [SegmentTree.of(text.as_py() or "", counter) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array([t.chars for t in made], TREE[0][1]),
                                              pa.array([t.tokens for t in made], TREE[1][1])], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(trees, "doc_id long, text string, tree_chars array<int>, tree_tokens array<int>")


def apply_edits(counted: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Apply the ``edits`` of each row of ``counted``, an array of (start, end, text) or null.

    Returns the new texts and trees, the token counts before and after, and how
    many characters had to be encoded again.
    """
    ranks = _vocabulary(counted, tokenizer_folder)
    counts = ("n_edits", "old_tokens", "n_tokens", "n_chars", "encoded_chars")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *TREE, *((c, pa.int64()) for c in counts)])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(ranks.value)
        for batch in batches:
            rows = []
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in ("doc_id", "text", "tree_chars", "tree_tokens")}
                edits = sorted((e["start"], e["end"], e["text"] or "") for e in batch.column("edits")[k].as_py() or ())
                tree = SegmentTree(row["tree_chars"], row["tree_tokens"])
                old_tokens, text = tree.tokens[1], edit_text(row["text"] or "", edits)
                encoded = update(tree, text, edits, counter)
                rows.append({**row, "text": text, "n_edits": len(edits), "old_tokens": old_tokens,
                             "n_tokens": tree.tokens[1], "n_chars": len(text), "encoded_chars": encoded})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return counted.select("doc_id", "text", "tree_chars", "tree_tokens", "edits").mapInArrow(
        edited, "doc_id long, text string, tree_chars array<int>, tree_tokens array<int>, " + ", ".join(f"{c} long" for c in counts))
