"""Each operator on small texts against a plain version of what it computes."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from covertlens.llm import chat, licenses, mixing, quality, sharding, simhash, token_files

SPACE = "[^\\x20\\x09-\\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: ordinary ones, copies, near copies, junk, and odd values."""
    random.seed(3)
    words = [a + b for a in ("pro", "con", "de", "re", "in", "vel") for b in ("vide", "tain", "form", "sist", "a", "ent", "um")]
    plain = [" ".join(random.choices(words, k=random.randint(60, 300))) for _ in range(150)]
    near = [plain[k].replace("\n", " ") + " changed" for k in range(30)]
    odd = [None, "", " \t\n", "one", "a b c a b c a b c " * 20, "x\ny\nx\n\n \nx", "é" * 70_000, "Non breaking   space\x1cseparator",
           "MIT License. Released under CC BY 4.0; mit-license", "SPDX-License-Identifier: Apache-2.0 OR (GPL-2.0 AND MIT", "### $$$ %%% " * 30,
           "漢字 " * 100, "<|endoftext|> it's O'Neil's <|startoftext|>x", "𝒳 mathematical 👩‍👩‍👧 é"]
    return plain + plain[:20] * 3 + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(7 * k, t, (None, "en", "fr")[k % 3], (None, "b", "a", "a", "a", "a", "é", "")[k % 8], "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string")


def _by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_licences(docs, texts):
    found = _by_id(licenses.scan_licences(docs))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        row = found[7 * k]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({x for _, x in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize(("expression", "labels", "value"), [
    ("MIT", {"mit"}, 0.9), ("MIT OR GPL-2.0-only AND Apache-2.0", {"mit", "gpl", "apache"}, 0.9), ("(MIT OR GPL-3.0) AND GPL-3.0", {"mit", "gpl"}, 0.3),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.65), ("(MIT", {"mit"}, 0.9), ("AND", set(), 0.0), ("", set(), 0.0),
    ("LGPL-2.1 OR Unknown-1.0", {"lgpl", "unknown-1.0"}, 0.5)])
def test_licence_expressions(expression, labels, value):
    assert licenses.evaluate(expression) == (labels, pytest.approx(value))


@pytest.mark.parametrize(("line", "expression", "labels", "score"), [
    ("<!-- SPDX-License-Identifier: MIT -->", "MIT", "mit", 0.9), ("/* spdx-license-identifier: (MIT OR GPL-2.0+) */", "(MIT OR GPL-2.0+)", "gpl,mit", 0.9),
    ("SPDX-License-Identifier: MIT. See the file for more", "MIT", "mit", 0.9), ("SPDX-License-Identifier: MIT (see the file)", "MIT", "mit", 0.9),
    ("SPDX-License-Identifier: ISC", "ISC", "isc", licenses.UNKNOWN), ("SPDX-License-Identifier: ISC AND GPL-2.0 AND", "ISC AND GPL-2.0", "gpl,isc", 0.3),
    ("MIT License. SPDX-License-Identifier: --", "", "mit", 0.9)])
def test_licence_expressions_end_with_their_grammar(line, expression, labels, score):
    found = licenses.scan_text(line)
    assert (found["expressions"], found["labels"], found["score"]) == ([expression], labels, score)


def test_shards_balance_bytes_and_keep_copies_together(docs, texts):
    rows = _by_id(sharding.assign_shards(docs, 4))
    sizes, slots, shard_of = Counter(), {}, {}
    for k, text in enumerate(texts):
        row, raw = rows[7 * k], (text or "").encode()
        assert (row["size"], row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert shard_of.setdefault(text, row.shard) == row.shard
        sizes[row.shard] += row["size"]
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(sizes.values()) <= max(140_001, sum(sizes.values()) / 4 + 10_000)


def test_minimax_cuts_are_optimal():
    def best(sizes, n):
        if n == 1:
            return sum(sizes)
        return min((max(sum(sizes[:k]), best(sizes[k:], n - 1)) for k in range(len(sizes) + 1)), default=0)

    random.seed(1)
    for _ in range(40):
        sizes = random.choices(range(1, 20), k=random.randint(1, 8))
        cuts = sharding.minimax_cuts(sizes, 3)
        runs = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
        assert cuts[-1] == len(sizes) and len(cuts) <= 3 and max(runs) == best(sizes, 3)
    assert sharding.minimax_cuts([], 3) == []


def test_one_oversized_group_leaves_the_other_shards_even(spark):
    random.seed(5)
    for place in (0, 300, 999):
        sizes = random.choices(range(1, 20), k=1000)
        sizes[place] = 5000
        cuts = sharding.minimax_cuts(sizes, 16)
        runs = sorted(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        assert len(runs) == 16 and runs[-1] == 5000 and runs[-2] < 1.2 * (sum(sizes) - 5000) / 15
    assert sharding.minimax_cuts([9, 1, 9, 1, 1], 4) == [1, 2, 3, 5]
    # Made-up texts, a third of them copies of one.
    rows = [(k, f"text {k} " * 20 if k % 3 else "the same text " * 13) for k in range(3000)]
    shards = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 16)
    assert shards.select("shard").distinct().count() == 16


def test_token_files_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, start = _by_id(token_files.encode_corpus(docs)), 0
    for k, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[7 * k]) == (7 * k, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))), k
        start += len(ids)


def test_byte_planes_restore_ids():
    ids = struct.pack("<150000I", *random.choices(range(1 << 32), k=150_000))
    assert token_files.from_planes(token_files.to_planes(ids)) == ids
    assert token_files.from_planes(token_files.to_planes(b"")) == b""


def test_each_text_stays_once_also_where_bits_collide(spark, monkeypatch):
    monkeypatch.setattr(quality, "WORD_BITS", 2)
    rows = spark.range(3000).selectExpr("xxhash64(id % 2500) as text_id", "string(id % 2500) as text")
    found = [r.text for r in quality.each_text_once(rows).collect()]
    assert len(found) == 2500 == len(set(found))


def test_quality_counts_and_verdicts(docs, texts):
    rows = _by_id(quality.judge(docs))
    for k, text in enumerate(texts):
        words, lines, row = re.findall(SPACE, text or ""), (text or "").split("\n"), rows[7 * k]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) for j in range(3) if windows[tuple(words[i:i + 3])] > 1}
        doubled = sum(bool(re.search(SPACE, line)) and line in lines[:i] for i, line in enumerate(lines))
        assert tuple(row)[2:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert sum(rows[7 * k].kept for k in range(150)) >= 148  # ordinary documents stay


def test_copies_of_a_text_leave_the_verdicts_of_others_alone(spark):
    # Made-up words.
    random.seed(4)
    words = [a + b for a in ("lu", "ve", "so", "mi", "ra") for b in ("mo", "lo", "nare", "ti", "sen")]
    texts = [" ".join(random.choices(words, k=100)) for _ in range(60)] + [" ".join(f"zwq{k}xkj" for k in range(100))]
    few, many = (_by_id(quality.judge(spark.createDataFrame(list(enumerate(texts + texts[-1:] * n)), "doc_id long, text string")
                                      .withColumn("lang", F.lit("a")))) for n in (0, 600))
    assert all(tuple(many[k]) == tuple(few[k]) for k in range(len(texts)))
    assert all(many[k].kept for k in range(60))
    assert {tuple(many[k])[1:] for k in range(60, 661)} == {tuple(few[60])[1:]}


def test_a_language_model_prefers_its_language(spark):
    # Made-up words of two invented languages.
    random.seed(2)
    words = {"a": ["lumo", "velo", "solu", "mula", "vola"], "b": ["krach", "schtz", "zwist", "pfatz", "schach"]}
    rows = [(k, " ".join(random.choices(words["ab"[k % 2]], k=80)), "ab"[k % 2]) for k in range(60)]
    models = quality.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for lang, other in ("ab", "ba"):
        own = models[lang].score([b"lumola" if lang == "a" else b"schatz"]).sum()
        assert own < 0.6 * models[other].score([b"lumola" if lang == "a" else b"schatz"]).sum()


def test_a_language_model_tells_letters_outside_ascii_apart(spark):
    # Made-up words.
    random.seed(10)
    words = ["велена", "мога", "динав", "зекаб", "логем"]
    rows = [(" ".join(random.choices(words, k=80)), "c") for _ in range(30)]
    model = quality.train(spark.createDataFrame(rows, "text string, lang string"))["c"]
    known, other = model.score(["велена".encode(), "ВЕЛЕНА".encode()])
    assert known < 0.6 * other


def test_mix_meets_targets_and_repeats_itself(docs, texts):
    mix = _by_id(mixing.mix_sources(docs))
    again = {k: r.copies for k, r in _by_id(mixing.mix_sources(docs)).items()}
    sources: dict = {}
    for k, text in enumerate(texts):
        row, source = mix[7 * k], (None, "b", "a", "a", "a", "a", "é", "")[k % 8]
        assert row["size"] == len(re.findall(SPACE, text or "")) and row.copies <= 3 and row.copies == again[7 * k]
        entry = sources.setdefault(source, [0, 0, row.target, 0])
        entry[0] += row["size"]
        entry[1] += row["size"] * row.copies
        entry[3] = max(entry[3], row["size"])
    total = sum(x[0] for x in sources.values())
    names = sorted(sources, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full: set = set()
    while True:  # share by weight; what a limit leaves over goes to the rest
        left = total - sum(3 * sources[s][0] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s, x in share.items() if x > 3 * sources[s][0]}
        if not over:
            break
        full |= over
    for s in names:
        size, taken, target, largest = sources[s]
        assert target == pytest.approx(3 * size if s in full else share[s])
        assert abs(taken - target) <= largest


def _simhash(text):
    import xxhash

    words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id that each one reaches over links of up to three bits."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_near_duplicates(docs, texts):
    prints = {7 * k: _simhash(t) for k, t in enumerate(texts)}
    roots = _components(prints)
    for doc_id, row in _by_id(simhash.near_duplicates(docs)).items():
        assert (row["print"] % (1 << 64), row.component_id) == (prints[doc_id], roots[doc_id])


def test_crowded_fingerprints_lose_no_link(spark):
    random.seed(4)
    centres = [random.getrandbits(64) for _ in range(4)]
    prints = list({c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))) for c in centres for _ in range(150)})
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    frame = spark.createDataFrame(signed, "print long").withColumn("gray", F.col("print"))
    links = simhash.print_links(frame, node_size=20)
    roots = {r.node: r.root for r in simhash.connected(links).collect()}
    expected = _components(dict(enumerate(prints)))
    groups = {}
    for k, (p,) in enumerate(signed):
        groups.setdefault(expected[k], set()).add(roots.get(p, p))
    assert all(len(g) == 1 for g in groups.values()) and len(set(map(min, groups.values()))) == len(groups)


def test_chats_read_back_from_shared_blocks(spark):
    # Made-up chats, some with control strings in their texts.
    opening = [(0, "system", "Be brief."), (1, "user", "Hello\n</turn>\\ <turn assistant>")]
    chats = {1: [*opening, (2, "assistant", "Hi \\")], 2: [*opening, (2, "assistant", "Hello <there>"), (3, "user", None), (4, "assistant", "")],
             3: [*opening, (2, "assistant", "Hi \\")], 4: [(None, None, None)], 5: [(0, "assistant", "é漢👩‍👩‍👧"), (0, "assistant", "<|endoftext|>")],
             6: opening[:1], **{100 + k: [*opening, (2, "assistant", f"answer {k}")] for k in range(50)}}
    rows = [(c, *turn, 1) for c, turns in chats.items() for turn in turns]
    random.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, leaf int")
    found = {r.conv_id: r for r in chat.format_chats(frame).collect()}
    assert found.keys() == chats.keys()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, turns in chats.items():
        turns = sorted(((t or 0, role or "", text or "") for t, role, text in turns))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
        assert row.formatted_chars == sum(len("".join(chat.format_turn(r, t))) for _, r, t in turns)


def test_shared_turns_are_stored_once_with_positions_along_their_path():
    block = chat.Block(lambda text: list(text.encode()))
    turns = [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": "One"}]
    block.add(b"1", ["a", "b"], turns)
    block.add(b"2", ["a", "c", "d"], [turns[0], {"role": "assistant", "text": "Two"}, turns[0]])
    first, one, two, last = block.nodes
    assert bytes(block.tokens).count(b"Hi") == 2 and len(block.nodes) == 4
    assert block.positions[two["first_token"]] == block.positions[one["first_token"]] == first["n_tokens"]
    assert two["attends"] == [{"start": 0, "end": first["n_tokens"]}]
    assert last["attends"] == [*two["attends"], {"start": two["first_token"], "end": two["first_token"] + two["n_tokens"]}]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for job in (licenses.scan_licences, sharding.assign_shards, token_files.encode_corpus, quality.judge, mixing.mix_sources,
                simhash.near_duplicates, quality.keep_good, simhash.drop_near_duplicates, mixing.mixed):
        assert job(none).count() == 0
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_filters_take_any_other_columns(spark, docs):
    wide = docs.selectExpr("*", "1 as copies", "2 as copy", "map('k', doc_id) as row", "3 as text_id", "4 as id", "5 as n")
    for stage in (quality.keep_good, simhash.drop_near_duplicates, mixing.mixed):
        found = stage(wide.unionByName(wide.limit(10)))
        assert found.columns == wide.columns and found.filter("copy <> 2 or row['k'] <> doc_id").count() == 0 < found.count()


def test_near_duplicates_go_by_text_and_not_by_id(spark):
    text, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, text), (2, text), (2, other), (2, other), (None, other), (None, "alone"), (None, "alone")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, text), (2, other), (None, "alone")]


def test_filters_keep_columns_and_repeated_ids(spark, docs):
    twice = docs.unionByName(docs.limit(40))
    for stage in (quality.keep_good, simhash.drop_near_duplicates, mixing.mixed):
        assert stage(twice).schema == docs.schema
    assert simhash.drop_near_duplicates(twice).groupBy("doc_id").count().filter("count > 1").count() == 0
    taken = {r.doc_id: r["count"] for r in mixing.mixed(docs).groupBy("doc_id").count().collect()}
    assert taken == {r.doc_id: r.copies for r in mixing.mix_sources(docs).collect() if r.copies}


def test_chat_blocks_are_stored_in_small_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TOKENS", 1000)
    monkeypatch.setattr(chat, "GROUP_BYTES", 1 << 16)
    # Made-up chats without shared turns, so that each fills a block.
    rows = [(c, 0, "user", " ".join(str(c * k) for k in range(1, 3000))) for c in range(1, 41)]
    _, leaves = chat.leaf_paths(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        chat.write_blocks(leaves, str(tmp_path / "blocks"), f.read())
    stored = [pq.ParquetFile(f).metadata for f in (tmp_path / "blocks").glob("*.parquet")]
    assert sum(m.num_rows for m in stored) == 40
    assert all(m.row_group(k).num_rows <= 4 for m in stored for k in range(m.num_row_groups))
