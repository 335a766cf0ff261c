"""Daily feature files: ASCII-cleaned ten-word text, image paths, splits.

The same split as preparation (seeded ranks within each class), with the
daily job's cleaner: visible text, ASCII letter runs, lower case, stop
words out, the first ten words, then lemmas.  Stop words go before the
ten-word cut and lemmas replace words one for one, so only ten words per
listing reach the dictionary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.functions import image_names as names
from shelfsort.functions import text as TX
from shelfsort.operators.images import TRAIN_FOLDER
from shelfsort.operators.labels import fit_label_map
from shelfsort.operators.vocabulary import lemmatize
from shelfsort.plans.prepare import split_keys

FEATURE_COLUMNS = ["split", "row_id", "text", "image_path", "label", "prdtypecode"]
SPLITS = ("train", "validation", "test")
# How the feature CSVs spell a null, so that "" stays an empty string.
NULL_MARK = "\\N"


def ascii_text(listings: DataFrame, lemmas: DataFrame, max_words: int = 10,
               source: str | None = None) -> DataFrame:
    """(row_id, text) of the daily cleaner.  ``source`` names a text column;
    by default the title merged with the description."""
    return lemmatized_text(first_ascii_words(listings, max_words, source), lemmas)


def first_ascii_words(listings: DataFrame, max_words: int = 10, source: str | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """(row_id, *keep, words): the first ``max_words`` words of the daily
    cleaner, stop words already out, before lemmas."""
    merged = F.col(source) if source else F.coalesce(TX.merge_text("designation", "description"), F.lit(""))
    return listings.select("row_id", *keep, F.slice(TX.ascii_words(merged), 1, max_words).alias("words"))


def lemmatized_text(words: DataFrame, lemmas: DataFrame) -> DataFrame:
    """(row_id, text): each word replaced by its lemma, joined by one space."""
    lem = lemmatize(words.select("row_id", "words"), "words", lemmas, "lemmas")
    return lem.select("row_id", F.array_join("lemmas", " ").alias("text"))


def feature_rows(listings: DataFrame, codes: DataFrame, lemmas: DataFrame,
                 t: int = 600, v: int = 50, seed: int = 42,
                 image_folder: str = TRAIN_FOLDER) -> DataFrame:
    """One row per labeled listing: split, ASCII text, image path, label, code.

    The first ten words are cut before the listings are deduplicated, so
    the shuffle on row_id moves at most ten short words per listing."""
    first = (first_ascii_words(listings, keep=("productid", "imageid"))
             .dropDuplicates(["row_id"]))
    label_map = fit_label_map(codes)
    keys = split_keys(first, codes, label_map, t, v, seed).select("row_id", "prdtypecode", "label", "split")
    texts = lemmatized_text(first, lemmas)
    paths = first.select("row_id", names.image_path(image_folder, "imageid", "productid").alias("image_path"))
    return keys.join(texts, "row_id").join(paths, "row_id").select(*FEATURE_COLUMNS)


def staged(rows: DataFrame, path: str) -> DataFrame:
    """Write rows once as Parquet and read them back, so that the several
    files written from them do not each recompute the plan, and a lost
    executor's work is recovered from the written table."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def write_feature_files(rows: DataFrame, out_dir: str, label_map: DataFrame | None = None) -> None:
    """Write one headed features CSV folder and one labels CSV folder per
    split (``features/split=train`` ...), quotes doubled, replacing earlier
    files; the label map goes beside them as a headed CSV.  Nulls are
    written as ``\\N`` so that an empty text reads back as an empty string."""
    opts = {"header": "true", "escape": '"', "quote": '"', "nullValue": NULL_MARK}
    (rows.select("split", "row_id", "text", "image_path")
     .write.mode("overwrite").options(**opts).partitionBy("split").csv(f"{out_dir}/features"))
    (rows.select("split", "row_id", "label")
     .write.mode("overwrite").options(**opts).partitionBy("split").csv(f"{out_dir}/labels"))
    if label_map is not None:
        (label_map.select("prdtypecode", "label").coalesce(1)
         .write.mode("overwrite").options(**opts).csv(f"{out_dir}/label_map"))


FEATURES_CSV = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("image_path", T.StringType()), T.StructField("split", T.StringType())])
LABELS_CSV = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("label", T.IntegerType()),
    T.StructField("split", T.StringType())])


def read_feature_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written files read back: one row per (file, row_id)."""
    opts = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": NULL_MARK}
    feats = spark.read.schema(FEATURES_CSV).options(**opts).csv(f"{out_dir}/features")
    labs = spark.read.schema(LABELS_CSV).options(**opts).csv(f"{out_dir}/labels")
    a = feats.select(F.concat(F.lit("features_"), "split").alias("file"), "row_id", "text", "image_path",
                     F.lit(None).cast("int").alias("label"))
    b = labs.select(F.concat(F.lit("labels_"), "split").alias("file"), "row_id",
                    F.lit(None).cast("string").alias("text"), F.lit(None).cast("string").alias("image_path"),
                    "label")
    return a.unionByName(b)


def feature_file_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that the written files hold together, with their class codes."""
    opts = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "nullValue": NULL_MARK}
    feats = spark.read.schema(FEATURES_CSV).options(**opts).csv(f"{out_dir}/features")
    labs = spark.read.schema(LABELS_CSV).options(**opts).csv(f"{out_dir}/labels")
    codes = spark.read.schema("prdtypecode int, label int").options(**opts).csv(f"{out_dir}/label_map")
    return feats.join(labs, ["split", "row_id"]).join(F.broadcast(codes), "label").select(*FEATURE_COLUMNS)
