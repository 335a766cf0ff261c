"""Declared schemas of every table the package reads or writes.

Catalog files are read with these schemas rather than inferred, so a bad
file fails loudly at the cast instead of silently changing a column's type.
"""

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("designation", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("productid", T.LongType()),
    T.StructField("imageid", T.LongType()),
])

CODES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("prdtypecode", T.IntegerType()),
])

IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

CLASS_SCORES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("modality", T.StringType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

VERSION_SPLITS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("split", T.StringType()),
])

MODEL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_version", T.IntegerType()),
    T.StructField("training_date", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("text_weight", T.DoubleType()),
    T.StructField("image_weight", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("train_samples", T.LongType()),
    T.StructField("val_samples", T.LongType()),
])

TRAINING_STEPS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("event", T.StringType()),
])

LEMMA_PAIRS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

OBJECT_MANIFEST = T.StructType([T.StructField("line", T.StringType())])

# Table name -> schema for the catalog tables the jobs read.
CATALOG_TABLES = {
    "product_listings": LISTINGS,
    "new_listings": LISTINGS,
    "listing_codes": CODES,
    "image_files": IMAGE_FILES,
    "class_scores": CLASS_SCORES,
    "version_splits": VERSION_SPLITS,
    "listing_pictures": IMAGE_FILES,
    "model_runs": MODEL_RUNS,
    "training_steps": TRAINING_STEPS,
    "lemma_pairs": LEMMA_PAIRS,
    "object_manifest": OBJECT_MANIFEST,
}

LOAD_LOG = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("error_message", T.StringType()),
])
