"""Streamed incidents against batch incidents, and incidents of several runs against brute force."""

from __future__ import annotations

import random

from covertlens.plans.incidents import alert_incidents, overlap_table
from covertlens.sources.lexical import DNS_QUERIES_SCHEMA
from covertlens.sources.scores import DETECTOR_SCORES_SCHEMA, SCORE_RUNS_SCHEMA
from covertlens.streaming.incidents import current_incidents, live_incidents

HOUR = 3_600_000_000


def _save(spark, folder, name, schema, rows, mode="error"):
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{name}.parquet")


def test_late_alerts_and_restarts_lead_to_the_batch_incidents(spark, tmp_path):
    folder, table, checkpoint = (str(tmp_path / x) for x in ("tables", "parts", "checkpoint"))
    draw = random.Random(4)
    minutes = {k: draw.randrange(3000) for k in range(3, 90)} | {0: 5000, 1: 5050, 2: 5100}
    file = "x/heavy/{}/stateless_features-x.pcap.csv"
    queries = [{"query_id": k, "capture_file": file.format(draw.choice(["attack", "benign"])), "sld": "gap" if k < 3 else draw.choice(["a", "B ", None]),
                "timestamp": None if k % 20 == 7 else str(1_700_000_000 + 60 * m), "subdomain_length": k} for k, m in minutes.items()]
    _save(spark, folder, "dns_queries", DNS_QUERIES_SCHEMA, queries)
    _save(spark, folder, "score_runs", SCORE_RUNS_SCHEMA, [{"run_id": 1, "scored_dataset": "lexical"}, {"run_id": 2, "scored_dataset": "flow"}, {"run_id": 3, "scored_dataset": "lexical"}])
    scores = [{"run_id": r, "record_id": k, "score": 0.5, "pred": int(k < 3 or k % 7 > 0)} for r in (1, 2, 3) for k in minutes]
    draw.shuffle(scores)
    late = [s for s in scores if s["record_id"] == 1]
    early = [s for s in scores if s["record_id"] != 1]

    _save(spark, folder, "detector_scores", DETECTOR_SCORES_SCHEMA, early[:120])
    live_incidents(spark, folder, table, checkpoint)
    _save(spark, folder, "detector_scores", DETECTOR_SCORES_SCHEMA, early[100:], "append")  # some arrive twice
    before = live_incidents(spark, folder, table, checkpoint).filter("name = 'gap' and run_id = 1").collect()
    assert [r.n_alerts for r in before] == [1, 1]
    _save(spark, folder, "detector_scores", DETECTOR_SCORES_SCHEMA, late, "append")
    found = sorted(map(str, live_incidents(spark, folder, table, checkpoint).collect()))
    assert found == sorted(map(str, alert_incidents(spark, folder).collect()))
    assert sum("name='gap'" in r and "n_alerts=3" in r for r in found) == 2

    spark.read.parquet(table).filter("batch = 1").write.mode("append").parquet(table)  # as a batch repeated after a crash
    assert sorted(map(str, current_incidents(spark, table).collect())) == found


def test_overlap_equals_brute_force(spark):
    draw = random.Random(1)
    rows = []
    for run in (1, 2, 3):
        for name in ("a", "b"):
            at = 0
            for _ in range(25 if (run, name) != (3, "b") else 0):
                at += HOUR * draw.choice([2, 5, 30])
                rows.append((run, name, at, at := at + HOUR * draw.choice([0, 0, 1, 3, 60]), draw.randrange(4)))
    frame = spark.createDataFrame(rows, "run_id long, name string, first long, last long, attacks long")
    found = overlap_table(frame, [1, 2, 3, 4]).selectExpr("run_id", "name", "unix_micros(started_at)", "other_run", "n_attack", "n_met", "shared_seconds").collect()
    expected = set()
    for run, name, first, last, attacks in rows:
        for other in {1, 2, 3, 4} - {run}:
            shared = [min(last, e) - max(first, s) for r, n, s, e, _ in rows if (r, n) == (other, name) and s <= last and e >= first]
            expected.add((run, name, first, other, attacks, len(shared), sum(shared) / 1e6))
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
