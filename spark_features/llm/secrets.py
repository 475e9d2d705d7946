"""Secrets in texts: known formats, and strings whose characters are too random to be words.

Known formats are assignments to a password-like name, cloud access key ids and long runs of hexadecimal digits.
Beyond them, every long run of key characters is a candidate. A window slides over it, and the window's Shannon
entropy is kept up to date from the counts of the character that leaves and the one that enters. The threshold
depends on the candidate's character class, and an allow-list suppresses what is random but harmless.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_features.llm.tables import all_columns, unused

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 6
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}", "entropy": r"[A-Za-z0-9+/_=-]{20,}"}
WINDOW = 20
#: Bits per character that a window must reach: (pattern of the class, threshold). The first class that fits counts.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"^[A-Za-z0-9+/_=-]+$", 3.9))
#: Harmless strings: without digits or without letters, words and numbers joined by marks, UUIDs, documented examples.
ALLOWED = (
    r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^([A-Za-z]*|[0-9]*)([+/_=-]+([A-Za-z]*|[0-9]*))*$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"EXAMPLE",
)


def spans(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern, leftmost and without overlaps: start, rank of the kind, end, kind, value."""
    pattern = F.lit(PATTERNS[kind])
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, PATTERNS[kind], -1)
    empty = F.expr("cast(array() AS array<struct<start: int, rank: int, `end`: int, kind: string, value: string>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # Where a text has no match, it is not split either.
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda f, b: F.struct(f.alias("found"), b.alias("between")))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(empty)


def window_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width`` neighbouring characters.

    With c the count of a character in the window, entropy is log2(width) - sum(c * log2(c)) / width. A step changes
    two counts, so it changes two terms of the sum.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    count = lambda window, x: F.size(window) - F.size(F.array_remove(window, x))

    def step(characters: Column):
        def slide(state: Column, i: Column) -> Column:
            held = F.slice(characters, F.greatest(i - width, F.lit(1)), F.least(i - 1, F.lit(width)))
            gone = count(held, F.get(characters, i - width - 1))
            left = F.when(i > width, state["sum"] - term(gone) + term(gone - 1)).otherwise(state["sum"])
            kept = F.slice(characters, F.greatest(i - width + 1, F.lit(1)), F.least(i - 1, F.lit(width - 1)))
            come = count(kept, F.get(characters, i - 1))
            total = left - term(come) + term(come + 1)
            return F.struct(total.alias("sum"), F.when(i >= width, F.greatest(state["best"], math.log2(width) - total / width)).otherwise(state["best"]).alias("best"))

        return slide

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    over = lambda characters: F.aggregate(F.sequence(F.lit(1), F.size(characters)), start, step(characters), lambda s: s["best"])
    return F.get(F.transform(F.array(F.split(value, "")), over), F.lit(0))


def is_random(value: Column) -> Column:
    """Whether a candidate's entropy reaches its class's threshold and nothing on the allow-list fits it."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | F.regexp_like(value, F.lit(pattern))
    threshold = F.lit(float("inf"))
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(F.regexp_like(value, F.lit(pattern)), F.lit(bits)).otherwise(threshold)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(value) >= threshold)


def _counts(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern is a secret: assigned values need a least length."""
    return F.length(F.regexp_extract(found, ASSIGNMENT, 2)) >= MIN_VALUE if kind == "assign" else F.lit(True)


def _blanked(text: Column, kind: str) -> Column:
    """``text`` with as many spaces in place of each secret of one kind, so that all other positions stay."""
    pattern = PATTERNS[kind]
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    blank = lambda x: F.when(_counts(kind, x), F.repeat(F.lit(" "), F.length(x))).otherwise(x)
    parts = F.zip_with(between, found, lambda b, f: F.concat(b, F.coalesce(blank(f), F.lit(""))))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.array_join(parts, "")).otherwise(text)


def find_secrets(docs: DataFrame, *, text_column: str = "text", column: str = "secrets") -> DataFrame:
    """``docs`` with a column named ``column``: an array of (start, rank, end, kind, value) by start, then kind.

    Positions are code points of the whole text, ends exclusive. Spans of the kind ``entropy`` are sought in what the
    known formats leave over, so a random string joined to a known secret is found too. NULL and empty texts have none.
    An input column of that name is replaced.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    assigned = F.filter(spans(text, "assign"), lambda s: _counts("assign", s["value"]))
    rest = unused(docs, "rest")
    out = docs.withColumn(rest, text)
    for kind in KINDS[:-1]:
        out = out.withColumn(rest, _blanked(F.col(rest), kind))
    random = F.filter(spans(F.col(rest), "entropy"), lambda s: is_random(s["value"]))
    return out.withColumn(column, F.array_sort(F.concat(assigned, spans(text, "access"), spans(text, "hex"), random))).drop(rest)


def redact(docs: DataFrame, *, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mask``; overlapping spans become one mask."""
    text, column = F.col(f"`{text_column}`"), unused(docs, "secrets")

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        piece = F.when(span["start"] >= state["at"], F.concat(before, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], piece).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(column, start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    found = find_secrets(docs, text_column=text_column, column=column)
    return found.withColumn(text_column, F.when(F.size(column) > 0, clean).otherwise(text)).select(*all_columns(docs))


def secret_report(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: counts of the known formats and all spans as kind:start:end, comma-joined.

    ``base_sha256`` digests the spans of the known formats alone, so reports can be compared without their texts.
    """
    rows = find_secrets(docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")))
    rows = rows.select("id", F.transform("secrets", lambda s: F.struct(s["kind"].alias("kind"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("at"))).alias("found"))
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda found: F.array_join(F.transform(found, lambda s: s["at"]), ",")
    return rows.select(
        F.col("id").alias(id_column), *map(number, KINDS),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )
