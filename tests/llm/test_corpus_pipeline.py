"""Documents with a known fate, followed through every stage of the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline


def test_planted_documents_meet_their_fate(spark, tmp_path):
    draw = random.Random(6)
    words = [a + b + c for a in ("pro", "con", "de", "re", "in", "vel") for b in ("vi", "ta", "for", "si", "mo") for c in ("de", "in", "m", "st", "ent")]

    def text(n: int) -> str:
        return " ".join(draw.choices(words, k=n))

    # Made-up documents: ordinary ones, a short one, an exact and a near copy, a benchmark passage, and odd values.
    docs = {k: text(120) for k in range(1, 200)}
    passage = text(40)
    docs |= {300: "too short", 301: docs[1], 302: docs[2].replace(" ", "  ", 5), 303: text(60) + " " + passage + " " + text(60), 304: None, 305: ""}
    rows = [(k, t, "en" if k % 3 else None, "ab"[k % 2] if k % 7 else None, {"k": k}, 1) for k, t in docs.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies map<string, long>, size int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    now = spark.read.parquet(f"{folder}/documents.parquet")
    kept, columns = {}, now.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder)
        now.write.parquet(f"{folder}/{name}")
        now = spark.read.parquet(f"{folder}/{name}")
        assert now.columns == columns
        kept[name] = {r.doc_id for r in now.select("doc_id").collect()}
    ordinary = set(range(1, 200))
    assert kept["quality rules"] == ordinary | {301, 302, 303}
    assert kept["near-duplicate removal"] == ordinary | {303}
    assert kept["benchmark decontamination"] == ordinary
    assert kept["source mixing"] <= ordinary
    files = corpus_pipeline.STAGES[-1][1](spark, now, folder)
    assert files.count() == now.count() == corpus_pipeline.run(spark, folder).count()
