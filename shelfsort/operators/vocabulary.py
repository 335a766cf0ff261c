"""Word index, token ids, lemmas and corpus word counts.

Per-word work is done on exploded (row_id, position, word) rows: lookups are
equi-joins against a dictionary table (the vocabulary is bounded by
``num_words`` by construction, so it is broadcast), and arrays are rebuilt
with a group-by on row_id that sorts (position, value) structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.functions.text import vocabulary_words

PAD_ID = 0
OOV_ID = 1
OOV_TOKEN = "<OOV>"

VOCAB_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("token_id", T.IntegerType()),
    T.StructField("term_count", T.LongType()),
    T.StructField("doc_count", T.LongType()),
])


def token_occurrences(rows: DataFrame, text_col: str = "text") -> DataFrame:
    """(row_id, pos, token) of every vocabulary word of every row."""
    return rows.select("row_id", F.posexplode(vocabulary_words(text_col)).alias("pos", "token"))


def fit_vocabulary(rows: DataFrame, num_words: int = 10000, text_col: str = "text") -> DataFrame:
    """Frequency-ranked word index: ids from 2 by descending term count, ties
    by first appearance (smallest row_id, then position); id 1 is the
    unknown-word token.  Only ids below ``num_words`` are kept.

    Counting is two partial aggregations (per row and word, then per word);
    the ranking is a distributed top-(num_words - 2)."""
    occ = token_occurrences(rows, text_col)
    per_doc = occ.groupBy("row_id", "token").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("pos"))
    per_token = per_doc.groupBy("token").agg(
        F.sum("n").cast("bigint").alias("term_count"),
        F.count(F.lit(1)).alias("doc_count"),
        F.min(F.struct("row_id", "pos")).alias("first"))
    order = [F.desc("term_count"), F.col("first.row_id"), F.col("first.pos")]
    top = per_token.orderBy(*order).limit(max(num_words - 2, 0))
    ranked = top.select("token", (F.row_number().over(Window.orderBy(*order)) + 1).cast("int").alias("token_id"),
                        "term_count", "doc_count")
    oov = rows.sparkSession.createDataFrame([(OOV_TOKEN, OOV_ID, None, None)], VOCAB_SCHEMA)
    return oov.unionByName(ranked)


def encode_tokens(rows: DataFrame, vocabulary: DataFrame, max_len: int = 10,
                  num_words: int = 10000, text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The first ``max_len`` word ids of each row, unknown words (or ids of
    ``num_words`` and above) as 1, right-padded with 0.

    Only the first ``max_len`` words are exploded, so the lookup costs at
    most ``max_len`` rows per listing."""
    words = F.slice(vocabulary_words(text_col), 1, max_len)
    exploded = rows.select("row_id", *keep, F.posexplode_outer(words).alias("pos", "token"))
    vocab = F.broadcast(vocabulary.where(F.col("token") != OOV_TOKEN).select("token", "token_id"))
    looked = exploded.join(vocab, "token", "left")
    tid = (F.when(F.col("token_id").isNull() | (F.col("token_id") >= num_words), F.lit(OOV_ID))
           .otherwise(F.col("token_id")))
    grouped = looked.groupBy("row_id", *keep).agg(
        F.array_sort(F.collect_list(F.when(F.col("token").isNotNull(), F.struct("pos", tid.alias("id"))))).alias("s"))
    ids = F.transform(F.col("s"), lambda x: x["id"])
    padded = F.slice(F.concat(ids, F.array_repeat(F.lit(PAD_ID), max_len)), 1, max_len)
    return grouped.select("row_id", *keep, padded.cast("array<int>").alias("ids"))


def lemmatize(rows: DataFrame, words_col: str, lemmas: DataFrame, out_col: str = "lemmas") -> DataFrame:
    """Replace each word of an array column by its lemma when the dictionary
    lists it; order, length and repeats are kept.  The dictionary joins on
    the exploded words (Spark broadcasts it when its size allows)."""
    exploded = rows.select("row_id", F.posexplode_outer(words_col).alias("pos", "word"))
    d = lemmas.select(F.col("token").alias("word"), "lemma")
    joined = exploded.join(d, "word", "left")
    grouped = joined.groupBy("row_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("word").isNotNull(), F.struct("pos", F.coalesce("lemma", "word").alias("w"))))).alias("s"))
    return grouped.select("row_id", F.transform("s", lambda x: x["w"]).alias(out_col))


def word_counts(rows: DataFrame, words_col: str, k: int = 10000) -> DataFrame:
    """The k most frequent words and their counts over a corpus.

    Counts are exact: a hash aggregation that combines counts in each task
    before the shuffle (its memory per task is bounded by Spark's spilling
    aggregate) followed by a distributed top-k.  Every word whose count
    exceeds N/k is among the k largest, so it is always listed."""
    occ = rows.select(F.explode(words_col).alias("token"))
    counts = occ.groupBy("token").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.desc("est_count"), "token").limit(k)
