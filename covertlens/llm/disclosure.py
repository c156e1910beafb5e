"""Personal data in documents, and the terms that would give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Blanking these is not enough: a name that stands next to one address wherever it
occurs still tells whose address was there.  So the corpus itself says what terms
reveal.  With N different texts, of which ``n(e)`` hold an entity e, ``n(t)`` a
term t, and ``n(e, t)`` the term next to the entity, t discloses

    log2(N * n(e, t) / (n(e) * n(t)))        of e's        log2(N / n(e))

bits of information.  Terms that disclose ``GENERALISE`` of an entity's bits or
more give way to a general word, and from ``REMOVE`` on they are taken out, in
every text they occur in.  Copies of a text are no new evidence and count once; a
pair needs ``EVIDENCE`` texts, and an entity that most texts hold has no bits to
protect.

Everything is expressed in Spark's own functions.  Places are code points from 0,
ends exclusive.  Null texts count as empty.  Repeated rows give repeated results.
Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.session import stored

# The kinds of personal data in the order in which equal places are listed.  Quantifiers are possessive and
# searches begin only where a match can, so that long runs of digits or letters take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NUMBER = r"[0-9][0-9. -]{6}"  # the least that an IP address or a card has
PLACES = "array<struct<start: int, order: int, kind: string, end: int, found: string, before: string, after: string>>"
TERM = r"\p{L}{3,}+"
NEARBY_TERMS = 5
NEARBY_CHARS = 200
EVIDENCE = 3
LEAST_BITS = 4.0
GENERALISE = 0.8
REMOVE = 0.95


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern is real."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})$"))
    if kind == "card":
        doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, k: d.cast("int") * (1 + k % 2))
        luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0
        return F.when(F.length(digits).between(12, 19), luhn).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _places(text: Column, pattern: Column, kind: str, order: int) -> Column:
    """Every match of a pattern with its place and what stands before and after it."""
    def placed(x: Column) -> Column:
        found, between = x["found"], x["between"]
        rows = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("before"),
                            F.slice(between, 2, F.size(found)).alias("after"))
        return F.aggregate(rows, F.struct(F.lit(0).alias("at"), F.array().cast(PLACES).alias("places")), step)["places"]

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.length(x["found"])
        place = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("found"),
                         F.right(x["before"], F.lit(NEARBY_CHARS)).alias("before"), F.left(x["after"], F.lit(NEARBY_CHARS)).alias("after"))
        return F.struct(end.alias("at"), F.array_append(state["places"], place).alias("places"))

    none = F.array().cast(PLACES)
    return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) == 0, none).otherwise(
        _let(F.struct(found.alias("found"), F.split(text, pattern, -1).alias("between")), placed)))


def personal_data(text: Column) -> Column:
    """Array of all personal data in a text, by place."""
    def of(kind: str) -> Column:
        places = _places(text, F.lit(PATTERNS[kind]), kind, list(PATTERNS).index(kind))
        return F.filter(places, lambda x: _valid(kind, x["found"]))

    none = F.array().cast(PLACES)
    return F.array_sort(F.concat(F.when(F.contains(text, F.lit("@")), of("email")).otherwise(none),
                                 F.when(text.rlike(NUMBER), F.concat(of("ip"), of("card"))).otherwise(none),
                                 F.when(F.contains(text, F.lit("+")), of("phone")).otherwise(none)))


def disclosing_terms(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms that reveal an entity, and the texts they occur in, as (term, share) and (text_id, term).

    ``marked`` has columns text_id, text and found.
    """
    entity = F.explode("found").alias("x")
    terms = F.concat(F.slice(F.reverse(F.regexp_extract_all("x.before", F.lit(TERM), F.lit(0))), 1, NEARBY_TERMS),
                     F.slice(F.regexp_extract_all("x.after", F.lit(TERM), F.lit(0)), 1, NEARBY_TERMS))
    near = stored(marked.filter(F.size("found") > 0).select("text_id", entity)
                  .select("text_id", F.xxhash64("x.kind", "x.found").alias("entity"), F.array_distinct(terms).alias("terms")), "near-entities")
    entities = (near.select("text_id", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
                .filter(F.col("n_entity") >= EVIDENCE))
    pairs = stored(near.select("text_id", "entity", F.explode("terms").alias("term")).distinct()
                   .groupBy("entity", "term").agg(F.count("*").alias("n_both")).filter(F.col("n_both") >= EVIDENCE)
                   .join(entities, "entity"), "term-entity-pairs")
    n_texts = marked.select("text_id").distinct().count()
    known = F.log2(F.lit(n_texts) / F.col("n_entity"))
    revealed = F.log2(F.lit(n_texts) * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    # A term too common in the texts with personal data alone need not be looked up in all others.
    for texts in (marked.filter(F.size("found") > 0), marked):
        words = texts.select("text_id", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
        occurring = stored(words.join(pairs.select("term").distinct(), "term", "left_semi").distinct(), "term-occurrences")
        counts = occurring.groupBy("term").agg(F.count("*").alias("n_term"))
        pairs = stored(pairs.drop("n_term").join(counts, "term").filter((revealed >= LEAST_BITS) & (revealed >= GENERALISE * known)), "term-entity-pairs")
    terms = pairs.groupBy("term").agg(F.max(revealed / known).alias("share"))
    return terms, occurring


def sanitise(docs: DataFrame) -> DataFrame:
    """Places of personal data and of disclosing terms in every text, and the text without them.

    Returns doc_id, spans (start, order, kind, end) and sanitised.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    terms, occurring = disclosing_terms(texts.select("text_id", "text", personal_data(F.col("text")).alias("found")))
    terms = stored(terms, "disclosing-terms")
    by_text = stored(occurring.join(terms, "term").groupBy("text_id").agg(
        F.collect_list(F.when(F.col("share") < REMOVE, F.col("term"))).alias("general"),
        F.collect_list(F.when(F.col("share") >= REMOVE, F.col("term"))).alias("removed")), "terms-by-text")

    def term_places(column: str, kind: str, order: int) -> Column:
        pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(column, "|"), F.lit(r")(?!\p{L})"))
        return F.when(F.size(column) > 0, _places(F.col("text"), pattern, kind, order)).otherwise(F.array().cast(PLACES))

    spans = F.transform(F.array_sort(F.concat(personal_data(F.col("text")), term_places("general", "general", len(PATTERNS)),
                                              term_places("removed", "removed", len(PATTERNS) + 1))),
                        lambda x: F.struct(*(x[c].alias(c) for c in ("start", "order", "kind", "end"))))
    rest = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def blank(state: Column, x: Column) -> Column:
        label = F.when(x["kind"] == "removed", "").when(x["kind"] == "general", "someone").otherwise(F.concat(F.lit("<"), x["kind"], F.lit(">")))
        kept = F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, x["start"] - state["at"]), label)
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= state["at"], kept).otherwise(state["out"]).alias("out"))

    sanitised = F.aggregate("spans", rest, blank, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return (texts.join(by_text, "text_id", "left").select("doc_id", "text", spans.alias("spans"))
            .select("doc_id", "spans", sanitised.alias("sanitised")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = sanitise(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["order"] < len(PATTERNS))
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
