"""The unified 11-column feature schema shared by both telemetry sources.

Column order is part of the contract: the neural detector reads the columns as
an ordered sequence, and the projection modes are prefixes of this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The unified feature columns, in schema order.
UNIFIED_COLUMNS = [
    "vol_primary",
    "vol_secondary",
    "vol_total",
    "rand_entropy",
    "rand_dispersion",
    "struct_segments",
    "struct_max_segment",
    "time_central",
    "time_dispersion",
    "time_skew",
    "disp_uniqueness",
]

# Feature family of each column (F1 volume, F2 randomness, F3 structure,
# F4 timing, F5 dispersion of uniqueness).
FAMILY = {
    "vol_primary": "f1",
    "vol_secondary": "f1",
    "vol_total": "f1",
    "rand_entropy": "f2",
    "rand_dispersion": "f2",
    "struct_segments": "f3",
    "struct_max_segment": "f3",
    "time_central": "f4",
    "time_dispersion": "f4",
    "time_skew": "f4",
    "disp_uniqueness": "f5",
}
FAMILIES = ["f1", "f2", "f3", "f4", "f5"]

# Columns only the flow source can fill; always null on lexical rows.
FLOW_ONLY_COLUMNS = UNIFIED_COLUMNS[7:]

# Projection modes: full schema, the seven columns both sources share, and the
# three volume columns.
MODES = {
    "full": UNIFIED_COLUMNS,
    "intersection": UNIFIED_COLUMNS[:7],
    "F1_only": UNIFIED_COLUMNS[:3],
}
SHARED_COLUMNS = MODES["intersection"]
VOLUME_COLUMNS = MODES["F1_only"]


class SchemaViolation(ValueError):
    """A frame does not have the unified shape it claims to have."""


def mode_columns(mode: str) -> list[str]:
    if mode not in MODES:
        raise SchemaViolation(f"unknown column mode {mode!r}; expected one of {sorted(MODES)}")
    return list(MODES[mode])


def feature_schema(mode: str = "full") -> T.StructType:
    return T.StructType([T.StructField(c, T.DoubleType(), True) for c in mode_columns(mode)])


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def validate_features(df: DataFrame, mode: str = "full", extra: list[str] | None = None,
                      check_rows: bool = True) -> DataFrame:
    """Check that ``df`` carries exactly the mode's feature columns, in order.

    ``extra`` names the non-feature columns (keys, labels) allowed after the
    features; anything else — a missing, reordered, duplicated or non-numeric
    feature, an unexpected column — raises :class:`SchemaViolation`.  Missing
    values are allowed.  Emptiness is tested with ``limit(1)``, never a count.
    """
    expected = mode_columns(mode)
    extra = list(extra or [])
    cols = df.columns
    if len(set(cols)) != len(cols):
        raise SchemaViolation(f"duplicate column names in {cols}")
    features = [c for c in cols if c not in extra]
    if features != expected:
        raise SchemaViolation(f"feature columns {features} differ from {expected} for mode {mode!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = [c for c in expected if not isinstance(types[c], _NUMERIC)]
    if bad:
        raise SchemaViolation(f"non-numeric feature columns {bad}")
    if check_rows and not df.limit(1).take(1):
        raise SchemaViolation("frame has no rows")
    return df


# Raw lexical columns, in file order, as the capture files carry them.
LEXICAL_RAW_COLUMNS = [
    "timestamp", "FQDN_count", "subdomain_length", "upper", "lower", "numeric",
    "entropy", "special", "labels", "labels_max", "labels_average",
    "longest_word", "sld", "len", "subdomain",
]

# Flow statistic suffixes, in file order.
FLOW_STAT_SUFFIXES = [
    "Variance", "StandardDeviation", "Mean", "Median", "Mode",
    "SkewFromMedian", "SkewFromMode", "CoefficientofVariation",
]
FLOW_IDENTIFIER_COLUMNS = ["SourceIP", "DestinationIP", "SourcePort", "DestinationPort", "TimeStamp"]
FLOW_RAW_COLUMNS = (
    FLOW_IDENTIFIER_COLUMNS
    + ["Duration", "FlowBytesSent", "FlowSentRate", "FlowBytesReceived", "FlowReceivedRate"]
    + [f"{g}{s}" for g in ("PacketLength", "PacketTime", "ResponseTimeTime") for s in FLOW_STAT_SUFFIXES]
    + ["Label"]
)

# Raw source column of every unified feature, per source (None: always null).
LEXICAL_SOURCE = {
    "vol_primary": "len",
    "vol_secondary": "subdomain_length",
    "vol_total": "FQDN_count",
    "rand_entropy": "entropy",
    "rand_dispersion": "(numeric + special + upper) / len",
    "struct_segments": "labels",
    "struct_max_segment": "labels_max",
    "time_central": None,
    "time_dispersion": None,
    "time_skew": None,
    "disp_uniqueness": None,
}
FLOW_SOURCE = {
    "vol_primary": "PacketLengthMean",
    "vol_secondary": "PacketLengthMedian",
    "vol_total": "FlowBytesSent",
    "rand_entropy": "PacketLengthCoefficientofVariation",
    "rand_dispersion": "ln(1 + PacketLengthVariance)",
    "struct_segments": "PacketLengthMode",
    "struct_max_segment": "PacketLengthStandardDeviation",
    "time_central": "PacketTimeMean",
    "time_dispersion": "PacketTimeStandardDeviation",
    "time_skew": "PacketTimeSkewFromMedian",
    "disp_uniqueness": "FlowSentRate",
}

_LEXICAL_USED = {"len", "subdomain_length", "FQDN_count", "entropy", "numeric", "special",
                 "upper", "labels", "labels_max"}
_FLOW_USED = {"PacketLengthMean", "PacketLengthMedian", "FlowBytesSent",
              "PacketLengthCoefficientofVariation", "PacketLengthVariance", "PacketLengthMode",
              "PacketLengthStandardDeviation", "PacketTimeMean", "PacketTimeStandardDeviation",
              "PacketTimeSkewFromMedian", "FlowSentRate"}


_BOOKKEEPING = {"query_id", "flow_id", "capture_file"}


def dropped_columns(dataset: str, columns: list[str]) -> list[tuple[str, bool, str]]:
    """Those of a source's ``columns`` that harmonising drops: (column, is_identifier, reason)."""
    columns = [c for c in columns if c not in _BOOKKEEPING]
    out = []
    if dataset == "lexical":
        for c in columns:
            if c in _LEXICAL_USED:
                continue
            if c == "sld":
                out.append((c, True, "identifier: the queried second-level name reveals the capture class"))
            elif c == "timestamp":
                out.append((c, False, "capture time: ordering artefact of the capture, not a query property"))
            else:
                out.append((c, False, "not mapped to a unified feature"))
    elif dataset == "flow":
        for c in columns:
            if c in _FLOW_USED or c == "Label":
                continue
            if c in FLOW_IDENTIFIER_COLUMNS:
                out.append((c, True, "identifier: connection endpoint or start time reveals the capture"))
            else:
                out.append((c, False, "not mapped to a unified feature"))
    else:
        raise SchemaViolation(f"unknown dataset {dataset!r}")
    return out
