"""Token ids of a corpus as compressed byte planes.

``write_tokens`` puts the ids of all documents, in ascending order of
``doc_id``, into a Parquet table whose rows are *chunks* of whole documents.  A
chunk's ids are cut into blocks of ``BLOCK_IDS``; a block is transposed into its
four byte planes (all lowest bytes, then all second bytes, ...), and each plane
is compressed with zstandard on its own: the upper planes are nearly constant
and all but vanish.  The other columns are the index: a reader finds a
document's chunk by its id, or a position's chunk by ``first_id``, and opens
only that row.

``read_tokens`` turns the table back into one row per document.

Null and empty texts hold the end id alone.  Rows that share a ``doc_id`` are
all written, next to each other.  Other columns are not read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertlens.session import new_output_path, ship_package

BLOCK_IDS = 65_536
CHUNK_IDS = 1_048_576
CACHED_WORDS = 1_000_000

CHUNKS = ("part int, chunk int, first_id long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
          "blocks array<array<binary>>")
TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    Exact for tokenizers that drop white space, whose tokens never span two
    words.  Others need ``by_word=False``, which encodes whole texts.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = True):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = by_word
        self.known: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Encode words in one call, each on its own, and remember their ids."""
        found = self.tokenizer.encode([w.decode() for w in words], is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))
        self.known.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist())), strict=True))

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if not self.by_word:
            yield from map(self._encode, texts)
            return
        for text in texts:
            words = text.encode().split()
            new = [w for w in set(words) if w not in self.known]
            if new:
                if len(self.known) > CACHED_WORDS:
                    self.known.clear()
                    new = list(set(words))
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


_ENCODERS: dict[tuple[int, bool], WordEncoder] = {}


def encoder(tokenizer_json: str, by_word: bool) -> WordEncoder:
    """This worker process's encoder, kept from task to task with its words."""
    key = hash(tokenizer_json), by_word
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json, by_word)
    return _ENCODERS[key]


def to_planes(ids: bytes) -> list[list[bytes]]:
    """Compressed byte planes of each block of ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    rows = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [[pack(plane.tobytes()) for plane in rows[at:at + BLOCK_IDS].T] for at in range(0, len(rows), BLOCK_IDS)]


def from_planes(blocks: list[list[bytes]]) -> bytes:
    """Inverse of ``to_planes``."""
    unpack = zstandard.ZstdDecompressor().decompress
    return b"".join(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], 1).tobytes() for planes in blocks)


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, by_word: bool = True) -> None:
    """Write the ids of every whole text, each document closed by ``end_id``.

    Texts are put in order before they are encoded, so the costly step runs
    once.  A task holds one chunk at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value, by_word)
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        ids: list[bytes] = []

        def row() -> pa.RecordBatch:
            lengths = [len(x) // 4 for x in ids]
            columns = {"part": part, "chunk": chunk, "first_id": first, "n_ids": sum(lengths), "doc_ids": doc_ids,
                       "doc_lengths": lengths, "blocks": to_planes(b"".join(ids))}
            return pa.RecordBatch.from_pylist([columns], schema=arrow)

        held = 0
        for batch in batches:
            texts = (x.as_py() or "" for x in batch.column("text"))
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids.append(next(encode([text])) + end)
                doc_ids.append(doc_id)
                held += len(ids[-1]) // 4
                if held >= CHUNK_IDS:
                    yield row()
                    chunk, first, held = chunk + 1, first + held, 0
                    doc_ids, ids = [], []
        if ids:
            yield row()

    arrow = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                       ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                       ("blocks", pa.list_(pa.list_(pa.binary())))])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: where its ids start in the corpus, how many they are, and their checksum."""
    ship_package(spark)
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                ids = memoryview(from_planes(row["blocks"]))
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                checksums = [zlib.crc32(ids[4 * (e - n):4 * e]) for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": pd.array(row["doc_ids"], "Int64"), "start": row["part_start"] + row["first_id"] + ends - lengths,
                    "n_tokens": lengths, "ids_crc32": np.array(checksums, np.int64)}), preserve_index=False)

    return chunks.join(parts, "part").drop("part", "chunk", "n_ids").mapInArrow(documents, TOKENS)


def encode_corpus(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the work folder and read them back."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    path = new_output_path(docs.sparkSession, "token-files")
    write_tokens(docs, path, tokenizer_json, end_id=2)
    return read_tokens(docs.sparkSession, path)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, as read back from the files."""
    return encode_corpus(spark.read.parquet(f"{tables_dir}/documents.parquet"))
