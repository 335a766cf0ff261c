"""Catalog queries: vocabulary, lemmas and the daily cleaner.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import text as T
from shelfsort.operators import labels as lab
from shelfsort.operators import listings as lst
from shelfsort.operators import vocabulary as voc
from shelfsort.plans import features as feat
from shelfsort.session import new_run_folder
from shelfsort.sources.tables import replace_table
from shelfsort.queries.common import (
    SPLIT_SEED, TRAIN_QUOTA, VALIDATION_QUOTA, catalog_tables, prepared_splits, training_rows,
)
from shelfsort.queries.sql_parts import (
    ASCII_TEXT, FEATURES, LISTINGS, SPLITS, VOCAB, VOCAB_SPLIT_RE, lemmatized_sql,
)


VOCAB_SIZE = 10000
SEQUENCE_LENGTH = 10


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked word index of the training split, saved for the model that uses it."""
    vocabulary = voc.fit_vocabulary(training_rows(catalog_tables(spark, data_dir)), VOCAB_SIZE)
    return replace_table(vocabulary, f"{new_run_folder(spark, 'model')}/vocabulary")


FIT_VOCABULARY_SQL = f"""
SELECT '<OOV>' AS token, 1 AS token_id, CAST(NULL AS BIGINT) AS term_count, CAST(NULL AS BIGINT) AS doc_count
UNION ALL SELECT * FROM {VOCAB}"""


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten word ids per prepared row, with the training vocabulary."""
    rows = prepared_splits(catalog_tables(spark, data_dir))
    # Every prepared row is encoded, so the vocabulary reuses their training part.
    vocab = voc.fit_vocabulary(rows.where(F.col("split") == "train"), VOCAB_SIZE)
    return voc.encode_tokens(rows, vocab, SEQUENCE_LENGTH, VOCAB_SIZE, keep=("split",))


ENCODE_TOKENS_SQL = f"""
WITH r AS (SELECT row_id, split,
                  list_filter(string_split_regex(text, '{VOCAB_SPLIT_RE}'), lambda x: x <> '')[1:10] AS w FROM {SPLITS}),
     e AS (SELECT row_id, unnest(w) AS token, generate_subscripts(w, 1) AS pos FROM r),
     m AS (SELECT e.row_id, list(coalesce(v.token_id, 1) ORDER BY e.pos) AS ids
           FROM e LEFT JOIN {VOCAB} v USING (token) GROUP BY e.row_id)
SELECT r.row_id, r.split, list_concat(coalesce(m.ids, []), [0, 0, 0, 0, 0, 0, 0, 0, 0, 0])[1:10] AS ids
FROM r LEFT JOIN m USING (row_id)"""


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 most frequent cleaned words of the whole listing corpus."""
    listings = catalog_tables(spark, data_dir).product_listings
    words = F.concat(T.clean_words("designation"), T.clean_words("description"))
    return voc.word_counts(lst.per_listing(listings, words.alias("w")), "w", VOCAB_SIZE)


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words replaced by their dictionary forms."""
    tb = catalog_tables(spark, data_dir)
    w = lst.per_listing(tb.product_listings, F.regexp_extract_all(
        F.lower(F.coalesce("designation", F.lit(""))), F.lit("[a-zA-Z]+"), 0).alias("words"))
    return voc.lemmatize(w, "words", tb.lemma_pairs, "lemmas")


LEMMATIZE_TOKENS_SQL = "SELECT row_id, lemmas FROM " + lemmatized_sql(
    f"(SELECT row_id, regexp_extract_all(lower(coalesce(designation, '')), '[a-zA-Z]+') AS w FROM {LISTINGS})")


def clean_text_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily cleaner's ten-word ASCII text per listing."""
    tb = catalog_tables(spark, data_dir)
    first = feat.first_ascii_words(tb.product_listings).dropDuplicates(["row_id"])
    return feat.lemmatized_text(first, tb.lemma_pairs)


CLEAN_TEXT_ASCII_SQL = f"SELECT * FROM {ASCII_TEXT}"


def build_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature rows; the CSV files and label map go to a new run folder."""
    tb = catalog_tables(spark, data_dir)
    run = new_run_folder(spark, "feature-files")
    rows = feat.staged(feat.feature_rows(tb.product_listings, tb.listing_codes, tb.lemma_pairs,
                                         TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED), f"{run}/feature_rows")
    feat.write_feature_files(rows, f"{run}/files", lab.fit_label_map(tb.listing_codes))
    return rows.select(*feat.FEATURE_COLUMNS)


BUILD_FEATURE_FILES_SQL = f"SELECT * FROM {FEATURES}"


def export_split_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows written as six CSV folders and read back."""
    tb = catalog_tables(spark, data_dir)
    run = new_run_folder(spark, "split-csv")
    rows = feat.staged(feat.feature_rows(tb.product_listings, tb.listing_codes, tb.lemma_pairs,
                                         TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED), f"{run}/feature_rows")
    feat.write_feature_files(rows, f"{run}/files")
    return feat.read_feature_files(spark, f"{run}/files")


EXPORT_SPLIT_CSV_SQL = f"""
SELECT 'features_' || split AS file, row_id, text, image_path, CAST(NULL AS INTEGER) AS label FROM {FEATURES}
UNION ALL SELECT 'labels_' || split, row_id, NULL, NULL, label FROM {FEATURES}"""
