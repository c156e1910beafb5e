"""Incidents and feature collisions on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from covertlens.plans.audits import feature_collision_audit
from covertlens.plans.incidents import alert_incidents
from covertlens.sources.flows import DOH_FLOWS_SCHEMA
from covertlens.sources.lexical import DNS_QUERIES_SCHEMA
from covertlens.sources.scores import DETECTOR_SCORES_SCHEMA, SCORE_RUNS_SCHEMA

ATTACK = "x/heavy/attack/stateless_features-heavy_text.pcap.csv"
BENIGN = "x/heavy/benign/stateless_features-benign_1.pcap.csv"


def _write(spark, folder, name, schema, rows):
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def _query(query_id, file, time, sld, length):
    counts = dict.fromkeys(("upper", "lower", "numeric", "special", "labels", "labels_max", "subdomain"), 1)
    return {"query_id": query_id, "capture_file": file, "timestamp": time, "sld": sld, "len": length, "FQDN_count": length,
            "subdomain_length": 10, "entropy": 1.0, "labels_average": 1.0, **counts}


def test_incidents_and_collisions(spark, tmp_path):
    folder = str(tmp_path / "tables")
    queries = [
        _query(1, ATTACK, "2024-01-01 10:00:00.000001", " Evil ", 5), _query(2, ATTACK, "2024-01-01T11:00:00.000001", "evil", 5),
        _query(3, BENIGN, "2024-01-01 12:00:00.000002", "EVIL", 5), _query(4, BENIGN, "1704106800.5", None, 6),
        _query(5, BENIGN, "", "evil", 7), _query(5, BENIGN, "", "evil", 7), _query(6, BENIGN, None, "evil", 8)]
    _write(spark, folder, "dns_queries", DNS_QUERIES_SCHEMA, queries)
    _write(spark, folder, "doh_flows", DOH_FLOWS_SCHEMA, [])
    _write(spark, folder, "score_runs", SCORE_RUNS_SCHEMA, [{"run_id": 1, "scored_dataset": "lexical"}, {"run_id": 2, "scored_dataset": "flow"}])
    scores = [{"run_id": r, "record_id": q, "score": 0.9, "pred": int(q != 6)} for r in (1, 2) for q in (1, 2, 2, 3, 4, 5, 6)]
    _write(spark, folder, "detector_scores", DETECTOR_SCORES_SCHEMA, scores)

    found = {tuple(r) for r in alert_incidents(spark, folder).selectExpr(
        "run_id", "name", "string(started_at)", "string(ended_at)", "n_alerts", "n_attack", "subdomain_chars").collect()}
    assert found == {
        (1, "evil", "2024-01-01 10:00:00.000001", "2024-01-01 11:00:00.000001", 2, 2, 20),  # an hour apart: together
        (1, "evil", "2024-01-01 12:00:00.000002", "2024-01-01 12:00:00.000002", 1, 0, 10),  # a microsecond more: apart
        (1, "evil", None, None, 1, 0, 10),
        (1, "", str(dt.datetime(2024, 1, 1, 11, 0, 0, 500_000)).rstrip("0"), "2024-01-01 11:00:00.5", 1, 0, 10)}

    audit = {(r.dataset, r.column_mode): tuple(r)[2:] for r in feature_collision_audit(spark, folder).collect()}
    assert audit["lexical", "full"] == audit["lexical", "F1_only"] == (6, 4, 3, 3, 1)
    assert audit["flow", "full"] == (0, 0, 0, 0, 0)
