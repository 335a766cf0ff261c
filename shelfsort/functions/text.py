"""Text cleaning as native Spark expressions.

The cleaning order is: markup out, entities decoded, lower case, words
extracted, stop words dropped, words re-joined with single spaces.  Words
are maximal runs of Unicode letters, non-decimal numbers (such as ``²`` or
``½``) and underscore, so a digit splits a word (``x2go`` -> ``x go``) while
accents survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsort.functions.stopwords import FRENCH_STOP_WORDS

# Markup removed before entities are decoded: scripts, styles and comments
# with their content (shortest match, across lines), then any tag that starts
# with a letter, '/', '!' or '?'.  Nothing replaces them, so 'a<br>b' is 'ab'.
HTML_MARKUP = (r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>"
               r"|<!--.*?-->|<[a-z/!?][^>]*>")

# A word of the Unicode cleaner: letters, letter-like and other numbers, '_'.
WORD = r"[\p{L}\p{Nl}\p{No}_]+"

# A word of the ASCII cleaner; any other character splits words.
ASCII_WORD = r"[a-zA-Z]+"

# Characters at which vocabulary fitting splits words again: white space and
# ASCII punctuation, underscore included.
VOCAB_SPLIT = r"[\s!-/:-@\[-`{-~]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_entities(c: Column | str) -> Column:
    """Decode HTML 4 named and numeric entities with commons-text (JVM side)."""
    return F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"),
                     F.lit("unescapeHtml4"), _col(c))


def strip_html(c: Column | str) -> Column:
    """Visible text of an HTML fragment; null becomes the empty string."""
    no_markup = F.regexp_replace(F.coalesce(_col(c), F.lit("")), HTML_MARKUP, "")
    return F.coalesce(decode_entities(no_markup), F.lit(""))


def words(c: Column | str) -> Column:
    """Lower-cased words of a text, in order; null gives an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(WORD), 0)


def drop_stop_words(arr: Column, stop_words=FRENCH_STOP_WORDS) -> Column:
    """Drop stop words from a word array, keeping order and repeats."""
    stop = list(stop_words)
    return F.filter(arr, lambda w: ~w.isin(stop))


def normalize_text(c: Column | str) -> Column:
    """Lower case, everything but word characters blanked, spaces collapsed."""
    return F.array_join(words(c), " ")


def clean_words(c: Column | str) -> Column:
    """Word array of the full cleaner: markup out, lower case, stop words out."""
    return drop_stop_words(words(strip_html(c)))


def clean_text(c: Column | str) -> Column:
    """The full cleaner's text: cleaned words joined by one space."""
    return F.array_join(clean_words(c), " ")


def merge_text(designation: Column | str, description: Column | str) -> Column:
    """Title immediately followed by description; a null description counts
    as empty and a null title gives null."""
    return F.concat(_col(designation), F.coalesce(_col(description), F.lit("")))


def ascii_words(c: Column | str) -> Column:
    """Lower-cased runs of ASCII letters of the visible text, stop words out."""
    raw = F.regexp_extract_all(strip_html(c), F.lit(ASCII_WORD), 0)
    return drop_stop_words(F.transform(raw, F.lower))


def vocabulary_words(text: Column | str) -> Column:
    """Split cleaned text again at white space and ASCII punctuation."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), VOCAB_SPLIT)
    return F.filter(parts, lambda w: w != F.lit(""))


def word_count(text: Column | str) -> Column:
    """Number of space-separated words in a cleaned text; empty text has 0."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, " ")))


# Texts that the catalog files use for a missing description.
NULL_TOKENS = ("", "NA", "N/A", "null", "None", "nan")


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the value is one of the missing-value texts, else unchanged."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)
