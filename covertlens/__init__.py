"""covertlens: covert-channel (DNS exfiltration) analytics as Spark jobs.

Two telemetry sources — per-query lexical features of plain DNS and per-flow
statistics of DNS-over-HTTPS — are mapped onto one fixed 11-column feature
schema.  On top of that frame the package computes, as DataFrame jobs,
exact-count framings, rank statistics, data-quality and leakage audits,
leakage-safe cross-validated detectors, evaluation of stored detector scores,
error forensics, cross-source transfer and a three-stage triage cascade.
"""

__version__ = "0.1.0"
