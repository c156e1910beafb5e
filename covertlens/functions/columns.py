"""Scalar column expressions shared by the sources and jobs (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it; ±Infinity is kept."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def is_finite(c: Column) -> Column:
    """True for non-null values that are neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def file_name(path: Column) -> Column:
    """Last part of a slash-separated path."""
    return F.element_at(F.split(path, "/"), -1)


def lexical_subclass(path: Column) -> Column:
    """Capture class from the last two folders of a lexical capture file path.

    ``heavy/attack`` → heavy_attack, ``light/attack`` → light_attack, a last
    folder ``benign`` → benign; any other location gives NULL.
    """
    parts = F.split(path, "/")
    parent = F.element_at(parts, -2)
    grand = F.when(F.size(parts) >= 3, F.element_at(parts, -3))
    return (
        F.when((parent == "attack") & (grand == "heavy"), F.lit("heavy_attack"))
        .when((parent == "attack") & (grand == "light"), F.lit("light_attack"))
        .when(parent == "benign", F.lit("benign"))
    )


def payload_type(path: Column, subclass: Column) -> Column:
    """Payload token after ``heavy_``/``light_`` in an attack file name, up to ``.pcap``."""
    token = F.regexp_extract(file_name(path), r"(?:heavy|light)_(.+?)\.pcap", 1)
    return F.when((subclass != "benign") & (token != ""), token)


# Flow capture files and the class each one carries.
FLOW_FILE_CLASS = {
    "l2-benign.csv": "benign",
    "l2-malicious.csv": "malicious",
    "l1-nondoh.csv": "nondoh",
    "l1-doh.csv": "doh",
}


def flow_class(path: Column) -> Column:
    name = file_name(path)
    expr = None
    for fname, cls in FLOW_FILE_CLASS.items():
        expr = (F.when(name == fname, F.lit(cls)) if expr is None
                else expr.when(name == fname, F.lit(cls)))
    return expr


def normalised_identifier(c: Column) -> Column:
    """Trimmed, lower-cased name; NULL when null or empty after trimming."""
    v = F.lower(F.trim(c))
    return F.when(v != "", v)


def trimmed_identifier(c: Column) -> Column:
    """Value as stored after trimming white space; NULL when empty."""
    v = F.trim(c)
    return F.when(v != "", v)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num/den, or ``default`` when the denominator is 0 or null."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    r = F.when(den.cast("double") == 0, F.lit(None).cast("double")).otherwise(r)
    return r if default is None else F.coalesce(r, F.lit(default))


def verdict_band(delta: Column) -> Column:
    """Magnitude band of Cliff's delta (conventional cut points 0.147, 0.33, 0.474)."""
    a = F.abs(delta)
    return (
        F.when(a < 0.147, "negligible")
        .when(a < 0.33, "small")
        .when(a < 0.474, "medium")
        .otherwise("large")
    )


def capture_micros(text: Column, slashes: bool = False) -> Column:
    """Microseconds since 1970 of a capture time, read as UTC whatever the session's zone; other text gives null.

    Times are written as date and time or as epoch seconds; with ``slashes`` also as month/day/year and time.
    """
    if slashes:
        text = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) ", "$3-$1-$2 ")
    dated = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$")
    date = F.when(dated, F.unix_micros(F.try_to_timestamp(F.concat(text, F.lit("Z")))))
    seconds = F.when(text.rlike(r"^\d+(\.\d+)?$"), text.try_cast("decimal(30,6)"))
    return F.coalesce(date, (seconds * 1_000_000).try_cast("long"))
