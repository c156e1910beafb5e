"""Which tokens of two tokenizers cover the same bytes, in every text, and how usual each pairing is.

Where a token of both ends, a text is cut; the tokens between two cuts form a group,
and each token of one side is linked with each of the other.

Both tokenizers always cut at a space behind a character that is no white space.  So a
text is a row of *stretches*, and every distinct stretch of a block is encoded and
merged once.  ``merge`` advances all stretches of a block in step: one state vector
holds each one's place on both sides; a step moves the side that lies behind, or both
where they meet, which closes a group and emits its links.  Finished stretches leave
the vector.

A pair's count is the number of documents that hold it linked.  Blocks list their pairs
once, Spark adds them up, and each block gets its own pairs' counts back.

Texts that are null or empty, or that a tokenizer doesn't return byte for byte, have no
tokens: their numbers are zero and their digest is empty.  Repeated rows each count as a
document.  An empty table gives no rows.  Columns other than ``doc_id`` and ``text`` are
not read.
"""

from __future__ import annotations

import hashlib
import os
import re
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.llm.blocks import byte_encoder, distinct, encode_words, in_blocks, ragged, read_ranks
from covertlens.session import ship_package, stored

SPACE_AFTER_SPACE = re.compile(r"\s ")
STRETCH = re.compile(r"(?<=\S)(?= )")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


@cache
def piece_encoder(model: bytes):
    """This process's encoder of word pieces, and the bytes of each id; an unknown piece has bytes that no text holds."""
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece_bytes(k: int) -> bytes:
        if encoder.is_byte(k):
            return bytes([int(encoder.id_to_piece(k)[3:5], 16)])
        return b"\xff" if encoder.is_unknown(k) else encoder.id_to_piece(k).replace("▁", " ").encode()

    return encoder, [piece_bytes(k) for k in range(encoder.get_piece_size())]


def stretches(text: str) -> list[str]:
    """The text cut before each space that follows a character other than white space; those spaces are left out."""
    if SPACE_AFTER_SPACE.search(" " + text):
        return [part[1:] for part in STRETCH.split(" " + text)]
    return text.split(" ")


@dataclass
class Tokens:
    """Ids of all stretches, one after the other; each stretch's first place and number of ids, and each id's end in bytes."""

    ids: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray

    def __post_init__(self) -> None:
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ends = np.cumsum(self.sizes[self.ids])


def merge(a: Tokens, b: Tokens, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups (stretch, first a, number of a, first b, number of b) and links (stretch, a id, b id) of the stretches ``which``.

    Both sides of a stretch must have the same bytes.
    """
    i, j = a.starts[which], b.starts[which]
    first_i, first_j, last = i, j, i + a.lengths[which]
    shift = np.where(i > 0, a.ends[i - 1], 0) - np.where(j > 0, b.ends[j - 1], 0)  # between both sides' byte counts
    groups, links = [np.zeros((5, 0), np.int64)], [np.zeros((3, 0), np.int64)]
    while len(which):
        gap = a.ends[i] - b.ends[j] - shift
        i, j, cut = i + (gap <= 0), j + (gap >= 0), gap == 0
        found = np.stack([which[cut], first_i[cut], (i - first_i)[cut], first_j[cut], (j - first_j)[cut]])
        groups.append(found)
        stretch, at, n_a, bt, n_b = found
        pair = ragged(np.zeros_like(n_a), n_a * n_b)
        stretch, at, bt, n_b = (np.repeat(x, n_a * n_b) for x in (stretch, at, bt, n_b))
        links.append(np.stack([stretch, a.ids[at + pair // n_b], b.ids[bt + pair % n_b]]))
        first_i, first_j = np.where(cut, i, first_i), np.where(cut, j, first_j)
        if (going := i < last).all():
            continue
        which, i, j, first_i, first_j, last, shift = (x[going] for x in (which, i, j, first_i, first_j, last, shift))
    groups, links = np.concatenate(groups, 1), np.concatenate(links, 1)
    return groups[:, np.argsort(groups[0], kind="stable")], links[:, np.argsort(links[0], kind="stable")]


class AlignedBlock:
    """All texts of a block as stretches, and the groups and links of each distinct stretch."""

    def __init__(self, texts: list[str | None], ranks: str, model: bytes):
        parts = [stretches(t) if t else [] for t in texts]
        coded = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        words: list[str] = coded.dictionary.to_pylist()
        self.number = coded.indices.to_numpy()
        self.text = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        byte_sizes = np.fromiter(map(len, byte_encoder(ranks)[1]), np.int64)
        encoder, pieces = piece_encoder(model)
        self.a = Tokens(*encode_words(words, ranks), byte_sizes)
        found = encoder.encode([w or " " for w in words], num_threads=1) if words else []
        if "" in words:  # the encoder gives nothing for an empty text, but here it is a space
            found[words.index("")] = [encoder.piece_to_id("▁")]
        self.b = Tokens(np.fromiter(chain.from_iterable(found), np.int64), np.fromiter(map(len, found), np.int64, len(found)),
                        np.fromiter(map(len, pieces), np.int64))
        whole = np.ones(len(words), bool)
        if b"".join(map(pieces.__getitem__, self.b.ids.tolist())) != "".join([" " + w for w in words]).encode():
            whole[:] = [(" " + w).encode() == b"".join(map(pieces.__getitem__, ids)) for w, ids in zip(words, found, strict=True)]
        broken = np.zeros(len(texts), bool)
        broken[self.text[~whole[self.number]]] = True
        used = ~broken[self.text]
        self.number, self.text, self.n_texts, self.n_words = self.number[used], self.text[used], len(texts), len(words)
        self.groups, links = merge(self.a, self.b, np.flatnonzero(whole))
        self.link_word = links[0]
        pairs = links[1] << 32 | links[2]
        self.pairs = distinct(pairs)
        self.pair = np.searchsorted(self.pairs, pairs)
        self.n_links = np.bincount(self.link_word, minlength=len(words))

    def pair_texts(self) -> np.ndarray:
        """In how many of the texts each of ``pairs`` is linked."""
        text, word = np.divmod(distinct(self.text * self.n_words + self.number), max(self.n_words, 1))
        starts = np.cumsum(self.n_links) - self.n_links
        held = self.pair[ragged(starts[word], self.n_links[word])] + np.repeat(text, self.n_links[word]) * len(self.pairs)
        return np.bincount(distinct(held) % max(len(self.pairs), 1), minlength=len(self.pairs))

    def per_text(self, of_words: np.ndarray) -> np.ndarray:
        """Each text's sum over its stretches."""
        return np.bincount(self.text, of_words[self.number], self.n_texts).astype(np.int64)

    def digests(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``, hashed; empty without tokens."""
        n_links = self.groups[2] * self.groups[4]
        single = [f"{pair >> 32}|{pair & 0xFFFFFFFF}" for pair in self.pairs.tolist()]
        groups = [single[k] for k in self.pair[np.cumsum(n_links) - n_links].tolist()]  # right where a group has one link
        a, b = self.a.ids.tolist(), self.b.ids.tolist()
        several = np.flatnonzero(n_links > 1)
        for k, i, n, j, m in zip(several.tolist(), *self.groups[1:, several].tolist(), strict=True):
            groups[k] = f"{','.join(map(str, a[i:i + n]))}|{','.join(map(str, b[j:j + m]))}"
        word_ends = np.cumsum(np.bincount(self.groups[0], minlength=self.n_words)).tolist()
        written = [";".join(groups[start:end]) for start, end in zip([0, *word_ends], word_ends)]
        ends = np.cumsum(np.bincount(self.text, minlength=self.n_texts)).tolist()
        numbers = self.number.tolist()
        return [hashlib.sha256(";".join(map(written.__getitem__, numbers[start:end])).encode()).hexdigest() if end > start else ""
                for start, end in zip([0, *ends], ends)]


def align(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Groups and links between both tokenizers' tokens of every document, rated by the counts of their pairs."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        shared = spark.sparkContext.broadcast((read_ranks(tokenizer_folder), f.read()))
    blocks = in_blocks(docs.select("doc_id", "text"))

    def count(table: pa.Table) -> pa.Table:
        block = AlignedBlock(table["text"].to_pylist(), *shared.value)
        n = block.pair_texts()
        return pa.table({"block": np.full(len(n), table["block"][0].as_py(), np.int32), "a": block.pairs >> 32, "pair": block.pairs, "own": n})

    own = stored(blocks.groupBy("block").applyInArrow(count, "block int, a long, pair long, own long"), "linked-pairs")
    totals = own.groupBy("a", "pair").agg(F.sum("own").alias("n"))
    highest = totals.groupBy("a").agg(F.max("n").alias("most"))
    rated = totals.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    counts = own.select("block", "pair").join(rated, "pair")

    def rate(texts: pa.Table, rows: pa.Table) -> pa.Table:
        block = AlignedBlock(texts["text"].to_pylist(), *shared.value)
        order = np.argsort(rows["pair"].to_numpy())
        n, best = (rows[name].to_numpy()[order] for name in ("n", "best"))  # in the order of the block's pairs

        def of_words(of_pairs: np.ndarray) -> np.ndarray:
            return np.bincount(block.link_word, of_pairs[block.pair], block.n_words)

        return pa.table({"doc_id": texts["doc_id"], "n_a": block.per_text(block.a.lengths), "n_b": block.per_text(block.b.lengths),
                         "n_groups": block.per_text(np.bincount(block.groups[0], minlength=block.n_words)),
                         "n_links": block.per_text(block.n_links), "n_best": block.per_text(of_words(best)),
                         "count_sum": block.per_text(of_words(n)), "groups_sha256": block.digests()})

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(rate, ALIGNED)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of both tokenizers on every document."""
    return align(spark.read.parquet(f"{tables_dir}/documents.parquet"))
