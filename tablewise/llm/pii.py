"""Personal data in texts: known formats, and identifiers found from the contexts that those appear in.

Spans of known formats are the seeds.  A pattern is the word before a token, the
words on both sides of it, or the two words after it; what the token looks like
doesn't matter.  Patterns and the tokens they extract form a graph: a pattern is
trusted by the share of its tokens that are trusted, a token by the patterns
that extract it.  After a few rounds, trusted patterns mark further tokens.  All
of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import materialised, packed, table, unpacked

#: Formats, in the order that spans are listed in. The repeats give nothing back, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: A token with a digit or an at sign, from its start.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"

#: Kind of the spans that patterns find.
FOUND = "other"

#: A pattern is trusted from this share of trusted tokens, and from so many different seeds.
TRUST, SEEDS, ROUNDS = 0.8, 3, 3

SPAN = "array<struct<start:bigint,end:bigint>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    return F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))


def _valid_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(match).between(13, 37) & F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (EMAIL, "@", lambda match: F.lit(True)),
    "ip": (IP, ".", _valid_ip),
    "card": (CARD, "", _valid_card),
    "phone": (PHONE, "+", lambda match: F.length(_digits(match)).between(9, 15)),
}


def matches(text: Column, pattern: str, valid: Callable[[Column], Column], made: Callable[..., Column], kind: str) -> Column:
    """An array with ``made(start, end, match, text before it, text after it)`` for each valid match, left to right.

    The texts before and after reach to the neighbouring matches.

    Starts and ends are code points.  They follow from the lengths of the
    matches and of the texts between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(gaps: Column) -> Column:
        return F.transform(found, lambda match, i: F.struct(match.alias("match"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("rest")))

    # As the element of an array, the text is split once and not for each match.
    steps = F.get(F.transform(F.array(F.split(text, pattern, -1)), placed), F.lit(0))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, own: Column) -> Column:
        first = state["at"] + F.length(own["gap"])
        last = first + F.length(own["match"])
        span = made(first, last, own["match"], own["gap"], own["rest"])
        spans = F.when(valid(own["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(last.cast("bigint").alias("at"), spans.alias("spans"))

    return F.aggregate(steps, start, step, lambda state: state["spans"])


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of every known format."""
    made = lambda first, last, match, gap, rest: F.struct(first.cast("bigint").alias("start"), last.cast("bigint").alias("end"))
    return {
        kind: F.when(F.contains(text, F.lit(sign)), matches(text, pattern, valid, made, SPAN)).otherwise(F.array().cast(SPAN))
        for kind, (pattern, sign, valid) in KINDS.items()
    }


def _tokens(text: Column) -> Column:
    """Tokens with digits or at signs: start, end, value and patterns (the words around it, the token being ``_``)."""

    def made(first: Column, last: Column, match: Column, gap: Column, rest: Column) -> Column:
        before = F.lower(F.regexp_extract(F.right(gap, F.lit(40)), r"(\S+)\s*\z", 1))
        rest = F.lower(F.left(rest, F.lit(80)))
        after, second = (F.regexp_extract(rest, r"\A\s*+(\S++)(?:\s++(\S++))?", i) for i in (1, 2))
        # Where a word is missing, there is no pattern.
        patterns = F.array(
            F.when(before != "", F.concat(before, F.lit(" _"))),
            F.when((before != "") & (after != ""), F.concat(before, F.lit(" _ "), after)),
            F.when(second != "", F.concat(F.lit("_ "), after, F.lit(" "), second)),
        )
        return F.struct(
            first.cast("bigint").alias("start"), last.cast("bigint").alias("end"), match.alias("value"), F.array_compact(patterns).alias("patterns")
        )

    kind = "array<struct<start:bigint,end:bigint,value:string,patterns:array<string>>>"
    return matches(text, TOKEN, lambda match: F.length(match).between(6, 200), made, kind)


def trusted_patterns(tokens: DataFrame) -> DataFrame:
    """Patterns to believe, from ``tokens`` with pattern, value and seed (whether a known format covers the value)."""
    graph = tokens.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    lively = graph.groupBy("pattern").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= 1)
    graph = materialised(graph.join(lively, "pattern"), "pattern_graph")
    trust = graph.withColumn("trust", F.col("seed"))
    for _ in range(ROUNDS):
        patterns = trust.groupBy("pattern").agg(F.avg("trust").alias("belief"), F.first("seeds").alias("seeds"))
        values = graph.join(patterns.select("pattern", "belief"), "pattern").groupBy("value").agg(F.max("belief").alias("belief"))
        trust = graph.join(values, "value").withColumn("trust", F.greatest("seed", F.col("belief") * 0.9))
    return patterns.where((F.col("belief") >= TRUST) & (F.col("seeds") >= SEEDS)).select("pattern")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, and with a column of spans for each kind: email, ip, card, phone and other.

    A span has a start and an end (exclusive) in code points.  A null text
    counts as empty and has no spans.  Rows that share keys are treated one by
    one.  Columns of those five names are replaced.
    """
    kept = [name for name in docs.columns if name not in ("text", FOUND, *KINDS)]
    text = F.coalesce("text", F.lit(""))
    numbered = docs.select(*kept, *(spans.alias(kind) for kind, spans in base_spans(text).items()), _tokens(text).alias("_tokens"))
    # Row numbers are settled by writing them down.
    numbered = materialised(numbered.withColumn("_row", F.monotonically_increasing_id()), "personal_data")
    known = F.concat(*KINDS)
    token = F.col("_token")
    seed = F.exists(known, lambda span: (span["start"] < token["end"]) & (span["end"] > token["start"]))
    tokens = numbered.select("_row", *KINDS, F.explode("_tokens").alias("_token")).select("_row", "_token.*", seed.alias("seed"))
    tokens = tokens.withColumn("pattern", F.explode("patterns")).drop("patterns")
    more = tokens.where("not seed").join(trusted_patterns(tokens), "pattern")
    more = more.groupBy("_row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(FOUND))
    found = numbered.drop("_tokens").join(more, "_row", "left")
    return found.select(*kept, *KINDS, F.coalesce(FOUND, F.array().cast(SPAN)).alias(FOUND))


def listed(*kinds: str) -> Column:
    """Spans as text: kind:start:end, kind by kind, joined by commas."""

    def each(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    return F.array_join(F.concat(*map(each, kinds)), ",")


def masked(text: Column, *kinds: str) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the first names both."""

    def each(kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(span["start"], span["end"], F.lit(f"[{kind}]").alias("name")))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, span["name"]))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"].cast("int") + 1, 2**31 - 1))
    return F.aggregate(F.array_sort(F.concat(*map(each, kinds))), start, step, rest)


def corpus_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the known formats, a digest of their spans, and all spans."""
    found = find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(*KINDS), 256).alias("base_sha256"), listed(*KINDS, FOUND).alias("spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Stage: replace personal data by its kind, and bring n_chars up to date."""
    found = find_personal_data(packed(docs).withColumn("_text", F.col("text")))
    cleaned = found.withColumn("text", F.when(F.col("_text").isNotNull(), masked(F.col("_text"), *KINDS, FOUND)))
    counted = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return unpacked(cleaned, docs.columns, **counted)
