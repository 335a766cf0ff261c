"""Catalog queries: images.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import image_names as names
from shelfsort.operators import images as img
from shelfsort.operators import listings as lst
from shelfsort.plans.load import store_images
from shelfsort.queries.common import catalog_tables
from shelfsort.queries.sql_parts import (
    LISTINGS, NEW_LISTINGS, PARSED, PARSED_ALL, SCAN, TRAIN_IMAGES,
)
from shelfsort.session import new_run_folder


def parse_image_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and image ids parsed from image file names."""
    return img.parse_image_names(catalog_tables(spark, data_dir).image_files).drop("length")


PARSE_IMAGE_NAME_SQL = f"SELECT path, origin, imageid, productid FROM {PARSED}"


def build_image_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected training image path of each listing."""
    d = lst.distinct_listings(catalog_tables(spark, data_dir).product_listings)
    return d.select("row_id", names.image_path(img.TRAIN_FOLDER, "imageid", "productid").alias("image_path"))


BUILD_IMAGE_PATH_SQL = f"""
SELECT row_id, 'image_train/image_' || imageid || '_product_' || productid || '.jpg' AS image_path FROM {LISTINGS}"""


def scan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both image folders as rows with ids, handle and load status.  Loaded files go to an
    image table with their bytes, rejected ones to a table of their own."""
    scanned, store = img.scan_images(catalog_tables(spark, data_dir).image_files), new_run_folder(spark, "images")
    store_images(scanned, store)
    rejected = spark.read.parquet(f"{store}/images_quarantine")
    loaded = spark.read.parquet(f"{store}/images").withColumn("status", F.lit("loaded"))
    return loaded.select(rejected.columns).union(rejected)


SCAN_IMAGES_SQL = f"SELECT * FROM {SCAN}"


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and failed image files per folder."""
    return img.ingest_summary(img.scan_images(catalog_tables(spark, data_dir).image_files).drop("content"))


INGEST_SUMMARY_SQL = f"SELECT origin, status, count(*) AS n_files FROM {SCAN} GROUP BY ALL"


def link_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing with its first matching training image."""
    tb = catalog_tables(spark, data_dir)
    d = lst.distinct_listings(tb.product_listings).select("row_id", "productid", "imageid")
    return img.link_images(d, tb.image_files).select("row_id", "productid", "imageid", "image_path", "n_matches")


LINK_IMAGES_SQL = f"""
SELECT l.row_id, l.productid, l.imageid, i.image_path, coalesce(i.n_matches, 0) AS n_matches
FROM {LISTINGS} l LEFT JOIN {TRAIN_IMAGES} i ON i.productid = l.productid AND i.imageid = l.imageid"""


def missing_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of either table that have no image in their folder."""
    tb = catalog_tables(spark, data_dir)
    train = img.missing_images(lst.distinct_listings(tb.product_listings), tb.image_files, img.TRAIN_FOLDER)
    test = img.missing_images(lst.distinct_listings(tb.new_listings), tb.image_files, img.TEST_FOLDER)
    return train.unionByName(test)


MISSING_IMAGES_SQL = f"""
SELECT 'image_train' AS origin, row_id, productid, imageid FROM {LISTINGS} l
WHERE NOT EXISTS (SELECT 1 FROM {PARSED} p WHERE p.origin = 'image_train' AND p.productid = l.productid AND p.imageid = l.imageid)
UNION ALL
SELECT 'image_test', row_id, productid, imageid FROM {NEW_LISTINGS} l
WHERE NOT EXISTS (SELECT 1 FROM {PARSED} p WHERE p.origin = 'image_test' AND p.productid = l.productid AND p.imageid = l.imageid)"""


def orphan_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image files with a bad name or no listing in their folder."""
    tb = catalog_tables(spark, data_dir)
    return img.orphan_images(tb.image_files, {img.TRAIN_FOLDER: tb.product_listings,
                                              img.TEST_FOLDER: tb.new_listings})


ORPHAN_IMAGES_SQL = f"""
WITH keys AS (SELECT 'image_train' AS origin, productid, imageid FROM product_listings
              UNION SELECT 'image_test', productid, imageid FROM new_listings)
SELECT path, 'bad_name' AS reason FROM {PARSED_ALL} WHERE imageid IS NULL
UNION ALL
SELECT p.path, 'no_listing' FROM {PARSED} p
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.origin = p.origin AND k.productid = p.productid AND k.imageid = p.imageid)"""


def example_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example image record per folder."""
    return img.example_images(catalog_tables(spark, data_dir).image_files)


EXAMPLE_IMAGES_SQL = f"""
SELECT origin, min(path) AS path, arg_min(imageid, path) AS imageid, arg_min(productid, path) AS productid,
       arg_min(length, path) AS length FROM {PARSED} GROUP BY origin"""


def image_key_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked images indexed by their product_image key."""
    tb = catalog_tables(spark, data_dir)
    d = lst.distinct_listings(tb.product_listings).select("row_id", "productid", "imageid")
    return img.image_key_index(img.link_images(d, tb.image_files))


IMAGE_KEY_INDEX_SQL = f"""
WITH links AS ({LINK_IMAGES_SQL})
SELECT productid || '_' || imageid AS key, productid, imageid, min(image_path) AS image_path,
       count(DISTINCT row_id) AS n_listings
FROM links WHERE image_path IS NOT NULL GROUP BY productid, imageid"""


def subset_with_images(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first n listings, their codes and only their training images."""
    tb = catalog_tables(spark, data_dir)
    subset = lst.head_rows(tb.product_listings, n).select("row_id", "productid", "imageid")
    listings = subset.select(F.lit("listing").alias("kind"), "row_id", F.lit(None).cast("string").alias("ref"))
    codes = (tb.listing_codes.select("row_id", "prdtypecode").distinct()
             .join(subset.select("row_id"), "row_id", "left_semi")
             .select(F.lit("code").alias("kind"), "row_id", F.lit(None).cast("string").alias("ref")))
    files = (img.parse_image_names(tb.image_files).where(F.col("origin") == img.TRAIN_FOLDER)
             .join(subset.select("productid", "imageid").distinct(), ["productid", "imageid"], "left_semi")
             .select(F.lit("image").alias("kind"), F.lit(None).cast("bigint").alias("row_id"),
                     F.col("path").alias("ref")))
    return listings.unionByName(codes).unionByName(files)


SUBSET_WITH_IMAGES_SQL = f"""
WITH s AS (SELECT * FROM {LISTINGS} ORDER BY row_id LIMIT 1000)
SELECT 'listing' AS kind, row_id, CAST(NULL AS VARCHAR) AS ref FROM s
UNION ALL SELECT 'code', c.row_id, NULL FROM (SELECT DISTINCT row_id, prdtypecode FROM listing_codes) c
          WHERE c.row_id IN (SELECT row_id FROM s)
UNION ALL SELECT 'image', NULL, p.path FROM {PARSED} p WHERE p.origin = 'image_train'
          AND EXISTS (SELECT 1 FROM s WHERE s.productid = p.productid AND s.imageid = p.imageid)"""
