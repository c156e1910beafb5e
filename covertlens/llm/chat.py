"""Chat transcripts as training sequences in which shared turns occur once.

Conversations that begin with the same turns form a prefix tree.  Its nodes are
turns, each named by a hash of everything up to and including it.  Leaves are
sorted by the hashes on their path, which is the order of a depth-first walk, and
cut into *blocks* of about ``BLOCK_TOKENS``.  Within a block each turn's tokens
are stored once; every token carries its position on its own path, and every turn
the intervals of the tokens it may attend to: those of its ancestors.  A block
stands alone, so the ancestors of its first leaf are repeated there.

A turn is written as ``<turn ROLE>TEXT</turn>`` and a line end.  Backslashes and
angle brackets inside roles and texts get a backslash in front, so no text can
pass for a control string and the original reads back exactly.  The loss mask
covers the texts of assistant turns.

Null roles and texts count as empty, and null turn numbers come first.  Repeated
rows are repeated turns.  Equal conversations share a leaf, however many they
are.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.session import new_output_path, ship_package, stored

BLOCK_TOKENS = 262_144
GROUP_BYTES = 16 << 20  # of a row group
LEARNED_ROLE = "assistant"
CONTROL = re.compile(r"[\\<>]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*+)>((?:[^\\<>]|\\.)*+)</turn>\n", re.DOTALL)

NODES = ("array<struct<parent: int, first_token: int, n_tokens: int, loss_start: int, loss_end: int, "
         "attends: array<struct<start: int, end: int>>>>")
BLOCKS = f"tokens array<int>, position_ids array<int>, nodes {NODES}, leaves array<struct<leaf: binary, node: int>>"
TRANSCRIPTS = "leaf binary, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

BLOCK_SCHEMA = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("nodes", pa.list_(pa.struct([
        ("parent", pa.int32()), ("first_token", pa.int32()), ("n_tokens", pa.int32()), ("loss_start", pa.int32()),
        ("loss_end", pa.int32()), ("attends", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))),
    ("leaves", pa.list_(pa.struct([("leaf", pa.binary()), ("node", pa.int32())])))])


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening, body and closing."""
    return f"<turn {escape(role)}>", escape(text), "</turn>\n"


def leaf_paths(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations as (conv_id, leaf), and distinct leaves as (leaf, path, turns)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    said = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    # Lengths keep ("ab", "c") apart from ("a", "bc").
    digest = F.transform("turns", lambda t: F.sha2(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"]), 256))
    path = F.aggregate(digest, F.array().cast("array<string>"), lambda path, d: F.array_append(
        path, F.substring(F.sha2(F.concat(F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit("")), d), 256), 1, 32)))
    chats = stored(chats.select("conv_id", path.alias("path"), said.alias("turns"))
                   .withColumn("leaf", F.unhex(F.element_at("path", -1))), "conversations")
    leaves = chats.dropDuplicates(["leaf"]).select("leaf", "path", "turns")
    return chats.select("conv_id", "leaf"), leaves


class Block:
    """The part of the prefix tree that one stored row holds."""

    def __init__(self, encode) -> None:
        self.encode = encode
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.nodes: list[dict] = []
        self.leaves: list[dict] = []
        self.path: list[tuple[str, int]] = []  # the last leaf's turns and their nodes

    def add(self, leaf: bytes, path: list[str], turns: list[dict]) -> None:
        """Add a leaf that follows the last one in depth-first order."""
        shared = 0
        while shared < min(len(path), len(self.path)) and path[shared] == self.path[shared][0]:
            shared += 1
        del self.path[shared:]
        for key, turn in zip(path[shared:], turns[shared:], strict=True):
            parent = self.path[-1][1] if self.path else -1
            attends, position = [], 0
            if parent >= 0:
                above = self.nodes[parent]
                own = {"start": above["first_token"], "end": above["first_token"] + above["n_tokens"]}
                attends = [*above["attends"]]
                if attends and attends[-1]["end"] == own["start"]:
                    attends[-1] = {"start": attends[-1]["start"], "end": own["end"]}
                else:
                    attends.append(own)
                position = self.positions[own["end"] - 1] + 1
            first = len(self.tokens)
            opening, body, closing = map(self.encode, format_turn(turn["role"], turn["text"]))
            self.tokens += opening + body + closing
            n = len(self.tokens) - first
            self.positions += range(position, position + n)
            start = first + len(opening)
            learned = turn["role"] == LEARNED_ROLE
            self.nodes.append({"parent": parent, "first_token": first, "n_tokens": n, "loss_start": start,
                               "loss_end": start + len(body) * learned, "attends": attends})
            self.path.append((key, len(self.nodes) - 1))
        self.leaves.append({"leaf": leaf, "node": self.path[-1][1]})

    def row(self) -> pa.RecordBatch:
        columns = {"tokens": self.tokens, "position_ids": self.positions, "nodes": self.nodes, "leaves": self.leaves}
        return pa.RecordBatch.from_pylist([columns], schema=BLOCK_SCHEMA)


def byte_tokenizer(vocabulary: str):
    """A byte-level tokenizer, which decodes to the very text it encoded."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def write_blocks(leaves: DataFrame, path: str, vocabulary: str) -> None:
    """Write the prefix tree of ``leaves`` in depth-first order."""
    ship_package(leaves.sparkSession)
    shared = leaves.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(shared.value)

        def encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        block = Block(encode)
        for batch in batches:
            for k in range(batch.num_rows):
                block.add(*(batch.column(c)[k].as_py() for c in ("leaf", "path", "turns")))
                if len(block.tokens) >= BLOCK_TOKENS:
                    yield block.row()
                    block = Block(encode)
        if block.leaves:
            yield block.row()

    # A block is a row of megabytes.  Parquet holds a row group in memory, by default a hundred rows before it looks
    # at their size, and readers take a group at once.
    (leaves.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(blocks, BLOCKS).write
     .option("parquet.block.size", GROUP_BYTES).option("parquet.page.size.row.check.min", 1).parquet(path))


def read_transcript(text: str, loss: list[str]) -> dict[str, object]:
    """Turns of one formatted conversation, and the digest of the text under the loss mask."""
    turns = [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(text)]
    learned = "".join(map(unescape, loss))
    return {"n_turns": len(turns), "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
            "loss_chars": len(learned), "loss_sha256": _sha256(learned), "formatted_chars": len(text)}


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_blocks(spark: SparkSession, path: str, vocabulary: str) -> DataFrame:
    """One row per leaf, decoded from the tokens that its last turn attends to and its own."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("leaf", pa.binary()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(shared.value)

        def decode(ids: np.ndarray) -> str:
            return tokenizer.decode(ids.tolist(), skip_special_tokens=False)

        for batch in batches:
            for k in range(batch.num_rows):
                tokens = batch.column("tokens")[k].values.to_numpy()
                nodes, rows = batch.column("nodes")[k].as_py(), []
                for leaf in batch.column("leaves")[k].as_py():
                    node = nodes[leaf["node"]]
                    spans = [(x["start"], x["end"]) for x in node["attends"]]
                    spans.append((node["first_token"], node["first_token"] + node["n_tokens"]))
                    chain, at = [], leaf["node"]
                    while at >= 0:
                        chain.append(nodes[at])
                        at = nodes[at]["parent"]
                    loss = [decode(tokens[x["loss_start"]:x["loss_end"]]) for x in reversed(chain)]
                    text = decode(np.concatenate([tokens[a:b] for a, b in spans]))
                    rows.append({"leaf": leaf["leaf"], **read_transcript(text, loss)})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(transcripts, TRANSCRIPTS)


def format_chats(turns: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Format all conversations of ``turns`` (conv_id, turn, role, text) and read them back."""
    spark = turns.sparkSession
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    members, leaves = leaf_paths(turns)
    path = new_output_path(spark, "chat-blocks")
    write_blocks(leaves, path, vocabulary)
    return members.join(stored(read_blocks(spark, path, vocabulary), "transcripts"), "leaf").drop("leaf")
