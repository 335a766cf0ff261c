"""Text cleaning expressions on small built rows, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsort.functions import text as T


def one(spark, expr, *values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_html_removes_markup_and_decodes_entities_once(spark):
    # Made-up listing texts with markup, entities and a script, for the test.
    got = one(spark, T.strip_html,
              "<p>Caf&eacute; &amp;lt;b&amp;gt;</p><script>var x = '<p>';</script><!-- note -->ok",
              "<STYLE>p {color: red}</STYLE>a<br />b&nbsp;c &#39;q&#39; &quot;z&quot; &middot;",
              None, "plain 3 < 4 text")
    assert got == ["Café &lt;b&gt;ok", "ab c 'q' \"z\" ·", "", "plain 3 < 4 text"]


def test_words_split_at_digits_and_keep_accents_and_number_signs(spark):
    got = one(spark, T.words, "X2go Étagère ½ l’été 25cm²", None)
    assert got == [["x", "go", "étagère", "½", "l", "été", "cm²"], []]


def test_stop_words_dropped_with_order_and_repeats_kept(spark):
    got = one(spark, lambda c: T.drop_stop_words(T.words(c)), "Le chat et le chat ILS dorment")
    assert got == [["chat", "chat", "dorment"]]


def test_clean_text_of_html_description(spark):
    got = one(spark, T.clean_text, "<b>Lampe</b> de <i>BUREAU</i>&nbsp;LED x2", "NA", "")
    assert got == ["lampe bureau led x", "na", ""]


def test_merge_text_treats_null_description_as_empty(spark):
    df = spark.createDataFrame([("Titre ", "desc"), ("Titre", None), (None, "desc")],
                               "designation string, description string")
    got = [r[0] for r in df.select(T.merge_text("designation", "description")).collect()]
    assert got == ["Titre desc", "Titre", None]


def test_ascii_words_split_at_every_other_character(spark):
    got = one(spark, T.ascii_words, "Étagère x2GO <b>de</b> bois&amp;fer")
    assert got == [["tag", "re", "x", "go", "bois", "fer"]]


def test_vocabulary_words_and_word_count(spark):
    assert one(spark, T.vocabulary_words, "a_b c-d  e", "", None) == [["a", "b", "c", "d", "e"], [], []]
    assert one(spark, T.word_count, "a b c", "", None) == [3, 0, 0]


def test_null_if_token(spark):
    got = one(spark, T.null_if_token, "NA", "N/A", "null", "None", "nan", "", "na", "text")
    assert got == [None, None, None, None, None, None, "na", "text"]
