"""Documents dealt into blocks of bounded size, so that what a task looks up fits beside its texts.

An operator that needs corpus-wide counts for the words of a text first lists
the distinct words of each block, has Spark add them up, and then gives every
block the rows of its own words only.  No task and no broadcast ever holds the
whole vocabulary, which grows with the corpus.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20

# Splits text into the stretches that byte-level merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``block``: about ``block_bytes`` of text each, and at least two for every shuffle partition.

    Copies of a text lie in different blocks unless they share their ``doc_id``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(2 * partitions, -(-size // block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))


def read_ranks(tokenizer_folder: str | None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A byte-level vocabulary file as text; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


@cache
def byte_encoder(ranks: str):
    """This process's encoder for a vocabulary of ranks, and the bytes of each id."""
    import base64

    import tiktoken

    by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})
    return encoding, sorted(by_bytes, key=by_bytes.get)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places ``start .. start + length`` of every entry, one entry after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def encode_words(words: list[str], ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words, each as it is encoded after a space, and how many each word has.

    Words with white space at an end, where neighbours could matter, are encoded alone.
    """
    encoding, tokens = byte_encoder(ranks)
    plain = np.fromiter((w != "" and w == w.strip() for w in words), bool, len(words))
    joined = [w for w, is_plain in zip(words, plain, strict=True) if is_plain]
    ids = np.array(encoding.encode_ordinary(" " + " ".join(joined)) if joined else [], np.int64)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens))[ids])
    lengths, starts = np.zeros((2, len(words)), np.int64)
    lengths[plain] = np.diff(np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in joined]), "right"), prepend=0)
    if len(joined) == len(words):
        return ids, lengths
    alone = [encoding.encode_ordinary(" " + w) for w, is_plain in zip(words, plain, strict=True) if not is_plain]
    lengths[~plain] = list(map(len, alone))
    for chosen, first in ((plain, 0), (~plain, len(ids))):
        starts[chosen] = first + np.cumsum(lengths[chosen]) - lengths[chosen]
    return np.concatenate([ids, *(np.array(x, np.int64) for x in alone)])[ragged(starts, lengths)], lengths
