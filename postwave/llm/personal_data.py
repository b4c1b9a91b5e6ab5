"""Personal data in texts: fixed patterns, and identifiers learned from their context.

Fixed patterns find e-mail and network addresses, payment cards and phone
numbers.  These, and credentials that their name or format gives away, are the
seeds of a bootstrap: the words around them, the name they are assigned to and
their shape are lexical patterns, a pattern is trusted by the share of its
instances that are known, and what a trusted pattern introduces becomes known
for the next pass, until a pass finds nothing new.  All steps are SQL
expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.expressions import bind
from postwave.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"

# Possessive quantifiers and the look-behinds only save time on long runs of
# digits or letters; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A word with at least six letters and digits, one of them a digit; or an access key, which may have no digit.
ACCESS_KEY = "(?:AKIA|ASIA)[0-9A-Z]{16}"
IDENTIFIER = rf"(?<![A-Za-z0-9])(?:{ACCESS_KEY}(?![A-Za-z0-9])|(?=[A-Za-z]*+[0-9])[A-Za-z0-9][A-Za-z0-9-]{{4,}}+(?<=[A-Za-z0-9]))"
# Names that credentials are assigned to, and the fixed beginnings of common access keys.
SECRET_NAME = r"(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)[:=]$"
KEY_START = r"(?:^|[^a-z0-9])(?:gh[opsru]_|glpat-|sk_live_|sk_test_|xox[abprs]-)$"
# How many characters on either side of a value its patterns can use.
CONTEXT_CHARS = 60
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    backwards = F.split(F.reverse(digits), "")

    def weight(d: Column, i: Column) -> Column:
        return bind(d.cast("int") * (1 + i % 2), lambda x: F.when(x > 9, x - 9).otherwise(x))

    return F.aggregate(F.transform(F.filter(backwards, lambda d: d != ""), weight), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return bind(_digits(value), lambda d: F.when(F.length(d).between(14, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def find_all(text: Column, pattern: str, kind: str) -> Column:
    """All matches as ``struct<start, rank, kind, end, value>``; offsets count code points, the end is exclusive.

    Splitting by the same pattern gives what lies between the matches, and
    the running sum of both kinds of length gives the offsets.
    """
    rank = (*KINDS, LEARNED).index(kind)
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    state = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(s["found"], found).alias("found"))

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = bind(hits, lambda h: F.when(F.size(h) > 0, F.arrays_zip(
        F.slice(F.split(text, pattern), F.lit(1), F.size(h)).alias("gap"), h.alias("hit"))))
    named = pairs.cast("array<struct<gap:string,hit:string>>")
    return F.coalesce(F.aggregate(named, state, step, lambda s: s["found"]), empty)


def fixed_spans(text: Column) -> Column:
    """Spans of all fixed patterns, by start and then kind; matches that fail their check are dropped."""
    def of(kind: str) -> Column:
        mark = "@" if kind == "email" else "+" if kind == "phone" else None
        found = F.filter(find_all(text, PATTERNS[kind], kind), lambda s: _valid(kind, s["value"]))
        return found if mark is None else F.when(F.contains(text, F.lit(mark)), found).otherwise(found_none)

    found_none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    spans = F.array_sort(F.concat(*[of(k) for k in KINDS]))
    return F.when(text.rlike("[0-9@]"), spans).otherwise(found_none)


def _evidence(text: Column, span: Column) -> Column:
    """What surrounds a span: ``patterns``, an array of strings, and ``seed``, whether the value is known from the start."""
    start, value = span["start"], span["value"]
    before = F.lower(F.substring(text, F.greatest(F.lit(1), start - CONTEXT_CHARS + 1), F.least(start, F.lit(CONTEXT_CHARS))))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))

    def patterns(b: Column) -> Column:
        name = F.regexp_replace(F.regexp_extract(b, r"([\p{L}][\p{L}_-]*+\s*[:=]\s*[\"']?)$", 1), r"[\s\"']", "")
        words = F.regexp_extract(b, r"(\S+\s+\S+\s+[^\sA-Za-z0-9]*)$", 1)
        left, right = F.regexp_extract(b, r"(\S+\s+[^\sA-Za-z0-9]*)$", 1), F.regexp_extract(after, r"^([^\sA-Za-z0-9]*\s+\S+)", 1)
        # Long mixtures of letters and digits are seldom words, so their shape tells something.
        mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9]") & (F.length(value) >= 12)
        kinds = F.concat(F.when(value.rlike("[G-Zg-z]"), "letters").otherwise("hex"), F.when(value.contains("-"), "-").otherwise(""))
        seed = (span["kind"] != LEARNED) | name.rlike(SECRET_NAME) | b.rlike(KEY_START) | value.rlike(f"^{ACCESS_KEY}$")
        return F.struct(
            F.array_compact(F.array(
                F.when(words != "", F.concat(F.lit("before "), words)),
                F.when(name != "", F.concat(F.lit("name "), name)),
                F.when((left != "") & (right != ""), F.concat(F.lit("around "), left, F.lit("_"), right)),
                F.when(mixed, F.concat_ws(" ", F.lit("shape"), kinds, F.length(value))))).alias("patterns"),
            seed.alias("seed"))

    return bind(before, patterns)


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       min_known: int = 3, min_share: float = 0.5) -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``struct<start, rank, kind, end, value>``.

    A pattern is trusted when at least ``min_known`` distinct known values
    and ``min_share`` of its distinct values are known; further identifiers
    with that pattern, and credentials among the seeds, get kind
    ``identifier``.  Learned spans never overlap fixed ones, which always
    stay.  Null and empty texts have no spans; repeated rows and ids each
    keep their own row.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    t = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:string>>")
    found = docs.select(F.col(doc_id), t.alias("_text")).withColumn("_fixed", fixed_spans(F.col("_text")))
    others = F.filter(find_all(F.col("_text"), IDENTIFIER, LEARNED), lambda s: ~F.exists(
        "_fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    found = found.withColumn("_others", F.when(F.col("_text").rlike("[0-9]|AKIA|ASIA"), others).otherwise(none))
    near = F.transform(F.concat("_fixed", "_others"), lambda s: F.struct(_evidence(F.col("_text"), s).alias("evidence"), s.alias("span")))
    found = found.select(doc_id, F.xxhash64("_text").alias("_hash"), "_fixed", near.alias("_near")).checkpoint()

    spans = found.select(F.explode("_near").alias("e")).groupBy(F.lower("e.span.value").alias("value"), F.col("e.evidence.patterns").alias("patterns"))
    spans = spans.agg(F.max(F.col("e.evidence.seed").cast("int")).alias("known"))
    # A value without any pattern keeps one row, for the seeds among them.
    edges = spans.select(F.explode_outer("patterns").alias("pattern"), "value", "known")
    edges = edges.groupBy("pattern", "value").agg(F.max("known").alias("known")).checkpoint()
    # Known values only ever increase, so the loop ends.
    while True:
        scores = edges.where("pattern is not null").groupBy("pattern").agg(F.sum("known").alias("k"), F.count("known").alias("n"))
        trusted = scores.where((F.col("k") >= min_known) & (F.col("k") >= min_share * F.col("n")) & (F.col("k") < F.col("n"))).select("pattern")
        trusted = trusted.checkpoint()
        learned = edges.join(trusted, "pattern", "left_semi").where("known = 0").select("value").distinct()
        if learned.isEmpty():
            break
        marked = edges.join(learned.withColumn("new", F.lit(1)), "value", "left")
        edges = marked.select("pattern", "value", F.greatest("known", F.coalesce("new", F.lit(0))).alias("known")).checkpoint()

    values = edges.where("known = 1").select("value").distinct()
    extra = found.select(doc_id, "_hash", F.explode("_near").alias("e")).where(F.col("e.span.kind") == LEARNED)
    extra = extra.withColumn("value", F.lower("e.span.value")).join(values, "value", "left_semi")
    extra = extra.groupBy(F.col(doc_id).alias("_id"), F.col("_hash").alias("_h")).agg(F.collect_set("e.span").alias("_extra"))
    joined = found.join(extra, found[doc_id].eqNullSafe(extra["_id"]) & (found["_hash"] == extra["_h"]), "left")
    return joined.select(doc_id, F.array_sort(F.concat("_fixed", F.coalesce("_extra", none))).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
