"""Ingestion jobs: raw capture rows → labelled, harmonised, validated tables."""

from __future__ import annotations

import tomllib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.plans.framing import FRAMINGS, framed
from covertlens.schema import (FAMILIES, FAMILY, FLOW_RAW_COLUMNS, LEXICAL_RAW_COLUMNS, MODES, dropped_columns,
                               mode_columns, validate_features)
from covertlens.session import new_output_path
from covertlens.sources.flows import EASY_SOURCES, labelled_flows, read_doh_flows, validate_flows
from covertlens.sources.flows import flow_identifier_frame as _flow_identifier_frame
from covertlens.sources.lexical import (labelled_lexical, lexical_leakage_frame as _leakage, read_dns_queries,
                                        require_rows, validate_lexical)

RAW_TABLES = {"lexical": "dns_queries", "flow": "doh_flows"}
DEFAULT_CONFIG = Path(__file__).resolve().parent.parent / "conf" / "eda.toml"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back (lineage cut)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_lexical(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read lexical captures with the declared schema, label by file, harmonise, validate, write.

    Fails when there is no input file (the scan raises) or no row.  The
    identifier columns dropped on the way are listed by :func:`dropped_columns`.
    """
    raw = require_rows(read_dns_queries(spark, data_dir), "dns_queries")
    frame = validate_lexical(labelled_lexical(raw), check_rows=False)
    return write_table(frame, out_path or new_output_path(spark, "lexical_frame"))


def ingest_flows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the benign, malicious and non-DoH flow files, label by file, harmonise, validate, write.

    The combined DoH file repeats the benign and malicious flows and is skipped.
    """
    raw = require_rows(read_doh_flows(spark, data_dir), "doh_flows")
    frame = validate_flows(labelled_flows(raw, EASY_SOURCES), check_rows=False)
    return write_table(frame, out_path or new_output_path(spark, "flow_frame"))


def lexical_leakage_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in lexical frame with ``leakage_sld`` (deliberately outside the unified schema)."""
    return _leakage(spark, data_dir)


def flow_identifier_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in benign/malicious flow frame with the five connection identifiers appended."""
    return _flow_identifier_frame(spark, data_dir)


def dropped_columns_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provenance: the columns of each source's files that harmonising drops, with the reason."""
    rows = []
    for dataset, table in RAW_TABLES.items():
        columns = spark.read.parquet(f"{data_dir}/{table}.parquet").columns
        rows += [(dataset, *dropped) for dropped in dropped_columns(dataset, columns)]
    return spark.createDataFrame(rows, "dataset string, column_name string, is_identifier boolean, reason string")


def load_settings(path: str | Path | None = None) -> dict:
    with open(path or DEFAULT_CONFIG, "rb") as fh:
        return tomllib.load(fh)


def eda_summary(spark: SparkSession, data_dir: str, config_path: str | None = None,
                datasets: list[str] | None = None) -> DataFrame:
    """Exploratory run: framing → harmonise → validate → project → provenance banner.

    Settings (framing, column mode, sampling) come from a TOML file; an unknown
    dataset, framing or column mode fails.  One aggregate per dataset gives
    rows, positive rate and null cells per feature family.
    """
    settings = load_settings(config_path)["datasets"]
    parts = []
    for dataset in datasets or list(settings):
        if dataset not in FRAMINGS:
            raise ValueError(f"unknown dataset {dataset!r}")
        cfg = settings[dataset]
        mode = cfg["column_mode"]
        if mode not in MODES:
            raise ValueError(f"unknown column mode {mode!r}")
        frame = framed(spark, data_dir, dataset, cfg["framing"], sample=bool(cfg.get("sample", True)),
                       frac=float(cfg.get("sample_frac", 0.25)), seed=int(cfg.get("seed", 42)))
        cols = mode_columns(mode)
        projected = validate_features(frame.select(*cols, "y"), mode, extra=["y"], check_rows=False)
        null_aggs = []
        for fam in FAMILIES:
            fam_cols = [c for c in cols if FAMILY[c] == fam]
            if fam_cols:
                cells = sum((F.col(c).isNull().cast("long") for c in fam_cols), F.lit(0).cast("long"))
                null_aggs.append(F.sum(cells).cast("long").alias(f"null_{fam}"))
            else:
                null_aggs.append(F.lit(None).cast("long").alias(f"null_{fam}"))
        columns = spark.read.parquet(f"{data_dir}/{RAW_TABLES[dataset]}.parquet").columns
        dropped = sorted(c for c, _, _ in dropped_columns(dataset, columns))
        parts.append(projected.agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg("y").alias("positive_rate"), *null_aggs
        ).select(F.lit(dataset).alias("dataset"), "n_rows", "positive_rate",
                 F.lit(len(cols)).alias("n_features"),
                 F.array(*[F.lit(c) for c in dropped]).alias("dropped_columns"),
                 *[f"null_{f}" for f in FAMILIES]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected header line of each dataset's raw capture files.
EXPECTED_HEADERS = {
    "lexical": ",".join(LEXICAL_RAW_COLUMNS),
    "flow": ",".join(FLOW_RAW_COLUMNS),
}


def header_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header line of every capture file against its dataset's expected column list."""
    files = spark.read.parquet(f"{data_dir}/capture_files.parquet").select("file_path", "dataset", "header")
    expected = F.when(F.col("dataset") == "lexical", F.lit(EXPECTED_HEADERS["lexical"])).when(
        F.col("dataset") == "flow", F.lit(EXPECTED_HEADERS["flow"]))
    n_expected = F.size(F.split(expected, ","))
    clean = F.regexp_replace(F.regexp_replace(F.col("header"), "^\ufeff", ""), "\r$", "")
    n_fields = F.size(F.split(clean, ",", -1))
    first = F.element_at(F.split(clean, ","), 1)
    issue = (F.when(F.col("header") == expected, "ok")
             .when(F.col("header").startswith("\ufeff"), "byte_order_mark")
             .when(F.col("header").endswith("\r"), "carriage_return")
             .when(first == "Unnamed: 0", "index_column")
             .when(n_fields < n_expected, "missing_columns")
             .otherwise("other"))
    return files.select("file_path", "dataset", n_fields.cast("int").alias("n_fields"), issue.alias("issue"))
