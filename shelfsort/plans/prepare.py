"""Prepare: raw listings and codes -> cleaned, labeled, image-linked splits.

Plan shape: text is cleaned before listings are deduplicated (copies that
share a row_id are identical), so the one shuffle on row_id moves cleaned
text, not raw HTML descriptions.  Splits are
computed on narrow (row_id, label) rows and joined back on row_id, which the
deduplicated listings are already partitioned by.  Images are grouped by
both ids before the link join.

``run_prepare`` is the job around it: the label map, the splits and the
split-image table are written (each read back from where it was written,
which cuts the lineage), then one record is appended to the prepare log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as TY

from shelfsort.functions import text as T
from shelfsort.functions.hashing import seeded_hash
from shelfsort.operators import images as img
from shelfsort.operators.labels import fit_label_map, labeled_codes
from shelfsort.operators.quality import prepare_run_record
from shelfsort.operators.sampling import split_by_quota, undersized_classes

SPLIT_COLUMNS = ["split", "row_id", "text", "productid", "imageid", "image_path", "label"]


def labeled_listing_keys(listings: DataFrame, codes: DataFrame, label_map: DataFrame) -> DataFrame:
    """(row_id, prdtypecode, label) of listings that have exactly one code."""
    return (listings.select("row_id").distinct()
            .join(labeled_codes(codes), "row_id")
            .join(label_map.select("prdtypecode", "label"), "prdtypecode")
            .select("row_id", "prdtypecode", "label"))


def split_keys(listings: DataFrame, codes: DataFrame, label_map: DataFrame,
               t: int = 600, v: int = 50, seed: int = 42) -> DataFrame:
    """(row_id, prdtypecode, label, split) of every labeled listing; only the
    rows next to a class's quota cuts are ranked."""
    keys = labeled_listing_keys(listings, codes, label_map)
    return split_by_quota(keys, ["label"], seeded_hash(seed, "row_id"), t, v)


def cleaned_listings(listings: DataFrame) -> DataFrame:
    """(row_id, productid, imageid, text) once per listing, text cleaned
    before the deduplicating shuffle."""
    return (listings.select("row_id", "productid", "imageid",
                            T.clean_text(F.coalesce(T.merge_text("designation", "description"),
                                                    F.lit(""))).alias("text"))
            .dropDuplicates(["row_id"]))


def training_rows(listings: DataFrame, codes: DataFrame, t: int = 600, v: int = 50, seed: int = 42,
                  label_map: DataFrame | None = None, splits: tuple[str, ...] = ("train",)) -> DataFrame:
    """The training split of ``prepare_splits`` (or train and validation, as ``splits``
    names them) without its image path: (split, row_id, text, productid, imageid, label).

    The split is decided on narrow keys; the keys of both are at most t + v per
    class, so at most (t + v) x K rows, and are broadcast to filter the listings
    map-side.  Only those listings are cleaned and deduplicated; the rest of
    the catalog's text is never cleaned or shuffled."""
    label_map = label_map if label_map is not None else fit_label_map(codes)
    keys = (split_keys(listings, codes, label_map, t, v, seed)
            .where(F.col("split").isin(*splits)).select("row_id", "label", "split"))
    picked = listings.join(F.broadcast(keys.select("row_id")), "row_id", "left_semi")
    return (cleaned_listings(picked).join(F.broadcast(keys), "row_id")
            .select("split", "row_id", "text", "productid", "imageid", "label"))


def prepare_splits(listings: DataFrame, codes: DataFrame, images: DataFrame,
                   t: int = 600, v: int = 50, seed: int = 42,
                   label_map: DataFrame | None = None, with_code: bool = False) -> DataFrame:
    """One row per labeled listing: split, cleaned text, ids, image path, label."""
    label_map = label_map if label_map is not None else fit_label_map(codes)
    cleaned = cleaned_listings(listings)
    keys = split_keys(cleaned, codes, label_map, t, v, seed).select("row_id", "prdtypecode", "label", "split")
    rows = cleaned.join(keys, "row_id")
    linked = rows.join(img.images_by_ids(images, img.TRAIN_FOLDER).select("productid", "imageid", "image_path"),
                       ["productid", "imageid"], "left")
    cols = SPLIT_COLUMNS + (["prdtypecode"] if with_code else [])
    return linked.select(*cols)


def split_word_counts(splits: DataFrame) -> DataFrame:
    """Per split and class: products and cleaned words."""
    return (splits.groupBy("split", "label", "prdtypecode")
            .agg(F.count(F.lit(1)).alias("n_products"),
                 F.sum(T.word_count("text")).cast("bigint").alias("n_words"))
            .select("split", "label", "prdtypecode", "n_products", "n_words"))


def class_distribution(split_rows: DataFrame) -> DataFrame:
    """Rows per (split, label) with the class code."""
    return (split_rows.groupBy("split", "label", "prdtypecode")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("split", "label", "prdtypecode", "n_rows"))


PREPARE_LOG_SCHEMA = TY.StructType([
    TY.StructField("status", TY.StringType()),
    TY.StructField("execution_date", TY.TimestampType()),
    TY.StructField("error_message", TY.StringType()),
    TY.StructField("total", TY.LongType()),
    TY.StructField("train", TY.LongType()),
    TY.StructField("validation", TY.LongType()),
    TY.StructField("test", TY.LongType()),
    TY.StructField("images_train", TY.LongType()),
    TY.StructField("images_validation", TY.LongType()),
    TY.StructField("images_test", TY.LongType()),
    TY.StructField("distribution", TY.MapType(TY.StringType(), TY.LongType())),
    TY.StructField("undersized_classes", TY.ArrayType(TY.IntegerType())),
])


def run_prepare(spark: SparkSession, listings: DataFrame, codes: DataFrame, images: DataFrame,
                store: str, t: int = 600, v: int = 50, seed: int = 42,
                now: dt.datetime | None = None, overlap: bool = False) -> DataFrame:
    """Write ``{store}/label_map``, ``{store}/splits`` (partitioned by split,
    replacing earlier files) and ``{store}/split_images``, append one record
    to ``{store}/prepare_log`` and return the written splits.

    The record holds the counts per split and per label, the tagged images
    per split and the classes with fewer than ``t + v`` labeled rows.  With
    ``overlap`` every validation row is written as a test row too.  When a
    step fails, a 'failed' record with the error is appended and the error
    is raised again."""
    when = F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    log_dir = f"{store}/prepare_log"
    try:
        fit_label_map(codes).write.mode("overwrite").parquet(f"{store}/label_map")
        label_map = spark.read.parquet(f"{store}/label_map")
        rows = prepare_splits(listings, codes, images, t, v, seed, label_map=label_map, with_code=True)
        if overlap:
            kept_in = F.when(F.col("split") == "validation", F.array(F.lit("validation"), F.lit("test"))).otherwise(F.array("split"))
            rows = rows.withColumn("split", F.explode(kept_in))
        rows.write.mode("overwrite").partitionBy("split").parquet(f"{store}/splits")
        splits = spark.read.parquet(f"{store}/splits")
        (img.tag_split_images(splits, images)
         .write.mode("overwrite").partitionBy("split").parquet(f"{store}/split_images"))
        tagged = spark.read.parquet(f"{store}/split_images")
        small = (undersized_classes(splits.where(F.col("split") != "test"), t + v)
                 .agg(F.array_sort(F.collect_list("prdtypecode")).alias("c")).scalar())
        record = prepare_run_record(splits, tagged).select(
            F.lit("completed").alias("status"), when.alias("execution_date"),
            F.lit(None).cast("string").alias("error_message"), "*",
            F.coalesce(small, F.array()).cast("array<int>").alias("undersized_classes"))
        record.select(*PREPARE_LOG_SCHEMA.fieldNames()).write.mode("append").parquet(log_dir)
    except Exception as exc:
        failed = spark.createDataFrame([("failed", str(exc))], "status string, error_message string")
        failed.select(*[F.col(f.name) if f.name in ("status", "error_message")
                        else (when if f.name == "execution_date" else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in PREPARE_LOG_SCHEMA.fields]).write.mode("append").parquet(log_dir)
        raise
    return splits.select(*SPLIT_COLUMNS, "prdtypecode")


def read_prepare_log(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(PREPARE_LOG_SCHEMA).parquet(f"{store}/prepare_log")
