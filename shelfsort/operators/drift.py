"""Whether new listings look like those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions import text as T
from shelfsort.operators.images import SPLITS, images_by_ids
from shelfsort.operators.vocabulary import OOV_ID, PAD_ID, encode_tokens

SOURCES = (*SPLITS, "new")


def listing_traits(listings: DataFrame, images: DataFrame, folder: str) -> DataFrame:
    """Every listing once: cleaned text, and whether it lacks a description or a picture in ``folder``."""
    text = T.clean_text(F.coalesce(T.merge_text("designation", "description"), F.lit(""))).alias("text")
    rows = listings.select("row_id", "productid", "imageid", F.col("description").isNull().alias("no_description"), text)
    return rows.dropDuplicates(["row_id"]).join(images_by_ids(images, folder), ["productid", "imageid"], "left").select(
        "row_id", "text", "no_description", F.col("image_path").isNull().alias("no_image"))


def source_profile(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Counts of missing parts and unknown words for each ``source`` of listings; always all four sources."""
    ids = encode_tokens(rows, vocabulary, keep=("source", "no_description", "no_image")).select(
        "*", F.size(F.filter("ids", lambda i: i != PAD_ID)).alias("words"), F.size(F.filter("ids", lambda i: i == OOV_ID)).alias("unknown"))
    counts = ids.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("no_description").alias("n_no_description"), F.count_if("no_image").alias("n_no_image"),
        F.count_if(F.col("words") == 0).alias("n_no_text"), F.sum("words").alias("n_words"), F.sum("unknown").alias("n_unknown"),
        F.count_if((F.col("words") > 0) & (F.col("words") == F.col("unknown"))).alias("n_all_unknown"))
    return rows.sparkSession.createDataFrame([(s,) for s in SOURCES], "source string").join(counts, "source", "left").na.fill(0)
