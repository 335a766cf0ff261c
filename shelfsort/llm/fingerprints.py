"""Winnowed fingerprints of texts, as column expressions.

Every run of ``gram`` words is hashed, and each window of ``WINDOW`` neighbouring hashes keeps
its smallest one, the rightmost where several are equal.  Two texts that share a passage of
``gram + WINDOW - 1`` words therefore share a kept hash, whose position says where it stands."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
_LAST = (1 << 31) - 1
# Scripts without blanks between words count each sign as a word.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{N}&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, gram: int = GRAM) -> Column:
    """The kept hashes with their word positions, packed as hash * 2**31 + (2**31 - 1 - position).

    A text of fewer words than a run is hashed as a whole, and one without words by its
    characters, so every text has a fingerprint, a null one that of an empty text."""
    text = F.coalesce(text, F.lit(""))

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0)))
        return F.transform(starts, lambda at: F.shiftleft(
            F.hash(*[F.get(words, at + k) for k in range(gram)]).cast("long").bitwiseAND(0xFFFFFFFF), 31) + (_LAST - at))

    def halved(reach: int) -> Callable[[Column], Column]:
        """Minima over twice the reach, from minima over ``reach`` neighbours."""
        return lambda low: F.transform(low, lambda x, at: F.least(x, F.get(low, at + reach)))

    def kept(low: Column) -> Column:
        return F.array_distinct(F.slice(low, 1, F.greatest(F.size(low) - WINDOW + 1, F.lit(1))))

    words = _let(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)),
                 lambda found: F.when(F.size(found) == 0, F.array(text)).otherwise(found))
    low = _let(words, hashes)
    reach = 1
    while reach < WINDOW:
        low = _let(low, halved(reach))
        reach *= 2
    return _let(low, kept)


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint as ``hash@position`` entries in the order of their positions."""
    return F.array_join(F.transform(packed, lambda x: F.concat(
        F.lower(F.hex(F.shiftrightunsigned(x, 31))), F.lit("@"), F.lit(_LAST) - x.bitwiseAND(_LAST))), ",")


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints over all of their hashes, wherever they stand."""
    def values(packed: Column) -> Column:
        return F.array_distinct(F.transform(packed, lambda x: F.shiftrightunsigned(x, 31)))

    return _let(F.struct(values(one).alias("a"), values(other).alias("b")), lambda s: _let(
        F.size(F.array_intersect(s["a"], s["b"])), lambda both: both / (F.size(s["a"]) + F.size(s["b"]) - both)))
