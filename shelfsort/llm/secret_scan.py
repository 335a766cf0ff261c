"""Find secrets in texts: fixed forms by pattern, others by how random they look.

Two character Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled strings.  A long token that the first explains much better than the
second is reported beside what the patterns find.  Everything is a column expression."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_PATTERNS = {ASSIGN: _ASSIGN, ACCESS: "AKIA[A-Z0-9]{16,}", HEX: "[0-9a-f]{24,}",
             # Long tokens that hold both letters and digits.
             RANDOM: r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"}
_ORDER = {kind: place for place, kind in enumerate(_PATTERNS)}
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
_SPAN = "struct<start:int,place:int,end:int,kind:string,string:string>"


def _matches(text: Column, kind: str) -> Column:
    """All matches of one pattern, as spans in code points with their strings.

    The pieces between the matches and the matches themselves take turns, so running sums of
    their lengths give the positions."""
    pattern = F.lit(_PATTERNS[kind])
    pieces = F.arrays_zip(F.split(text, _PATTERNS[kind], -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("string"))

    def add(held: Column, piece: Column) -> Column:
        start = held["at"] + F.length(piece["gap"])
        end = start + F.length(piece["string"])
        span = F.struct(start.alias("start"), F.lit(_ORDER[kind]).alias("place"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["string"].alias("string"))
        return F.struct(end.alias("at"), F.concat(held["spans"], F.array(span).cast(f"array<{_SPAN}>")).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))
    spans = F.aggregate(pieces, start, add, lambda held: F.filter(held["spans"], lambda s: s["end"].isNotNull()))
    if kind == ASSIGN:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["string"], _ASSIGN, 1)) >= 6)
    return F.when(text.rlike(_PATTERNS[kind]), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed forms, in order of their start; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_matches(text, kind) for kind in (ASSIGN, ACCESS, HEX)]))


def labelled_strings(docs: DataFrame, about: int = 20_000) -> DataFrame:
    """Training strings from about ``about`` documents: ``string`` and ``is_random``.

    Values in a fixed secret form are labelled random; words and identifiers without digits
    of every twentieth of those documents are labelled ordinary."""
    rows = max(docs.count(), 1)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / (1 << 30)
    chosen = docs.where(place < about / rows).select("text", (place < about / rows / 20).alias("both"))
    value = F.transform(pattern_spans(F.col("text")), lambda s: F.regexp_extract(s["string"], "[A-Za-z0-9+/_.=-]+$", 0))
    words = F.when(F.col("both"), F.regexp_extract_all("text", F.lit("[A-Za-z_]{6,}"), F.lit(0)))
    return chosen.select(F.explode(value).alias("string"), F.lit(True).alias("is_random")).union(
        chosen.select(F.explode(words), F.lit(False)))


def fit_randomness(strings: DataFrame, smoothing: float = 20.0) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every character following every other.

    Rows of the table follow ``ALPHABET`` with one more place for all other characters.
    Each model is smoothed towards even chances, so without strings all ratios are 0."""
    size = len(ALPHABET) + 1
    at = F.explode(F.sequence(F.lit(1), F.length("string") - 1))
    pairs = strings.where(F.length("string") > 1).select("is_random", "string", at.alias("at"))
    counts = {(row[0], row[1], row[2]): row[3] for row in pairs.groupBy(
        "is_random", _symbol(F.col("string"), F.col("at")).alias("a"),
        _symbol(F.col("string"), F.col("at") + 1).alias("b")).count().collect()}
    totals = {(kind, a): sum(counts.get((kind, a, b), 0) for b in range(size)) for kind in (True, False) for a in range(size)}

    def chance(kind: bool, a: int, b: int) -> float:
        return (counts.get((kind, a, b), 0) + smoothing / size) / (totals[kind, a] + smoothing)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(size) for b in range(size)]


def _symbol(string: Column, at: Column) -> Column:
    """The place of a character in the alphabet, from 1; 0 for any other character."""
    return F.call_function("instr", F.lit(ALPHABET), F.substr(string, at, F.lit(1)))


def secret_spans(text: Column, ratios: list[float], least: float = 8.0) -> Column:
    """All spans of secrets in a text, in order of their start.

    To the fixed forms it adds tokens of 16 or more letters and digits whose log-likelihood
    ratio is at least ``least``, unless they overlap a fixed form."""
    size = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{ratio:.5f}" for ratio in ratios)), ",").cast("array<double>")

    def ratio(string: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0), lambda held, at: held + F.get(
            table, _symbol(string, at) * size + _symbol(string, at + 1)))

    tokens = F.filter(_matches(F.coalesce(text, F.lit("")), RANDOM), lambda s: ratio(s["string"]) >= least)

    def joined(base: Column) -> Column:
        return F.array_sort(F.concat(base, F.filter(tokens, lambda t: ~F.exists(
            base, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))))

    return F.transform(F.array(pattern_spans(text)), joined)[0]


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    def add(held: Column, span: Column) -> Column:
        before = F.concat(held["text"], F.substr(text, held["at"] + 1, span["start"] - held["at"]), F.lit(mark))
        return F.struct(F.greatest(held["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= held["at"], before).otherwise(held["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, add, lambda held: F.concat(held["text"], F.substr(text, held["at"] + 1, F.length(text)))))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
