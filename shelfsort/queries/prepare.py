"""Catalog queries: prepare.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.functions import image_names as names
from shelfsort.operators import images as img
from shelfsort.plans import prepare as prep
from shelfsort.session import new_run_folder
from shelfsort.queries.common import (
    SPLIT_SEED, TRAIN_QUOTA, VALIDATION_QUOTA, catalog_tables, prepared_splits,
)
from shelfsort.queries.sql_parts import SPLITS, TAG


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare job into a new store; the written train / validation /
    test rows: cleaned, labeled and image-linked."""
    tb = catalog_tables(spark, data_dir)
    store = new_run_folder(spark, "prepare")
    written = prep.run_prepare(spark, tb.product_listings, tb.listing_codes, tb.image_files, store,
                               TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED)
    return written.select(*prep.SPLIT_COLUMNS)


PREPARE_SPLITS_SQL = f"SELECT split, row_id, text, productid, imageid, image_path, label FROM {SPLITS}"


def split_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and cleaned words per split and class."""
    return prep.split_word_counts(prepared_splits(catalog_tables(spark, data_dir), with_code=True))


SPLIT_WORD_COUNTS_SQL = f"""
SELECT split, label, prdtypecode, count(*) AS n_products,
       sum(CASE WHEN text = '' THEN 0 ELSE len(string_split(text, ' ')) END) AS n_words
FROM {SPLITS} GROUP BY ALL"""


def tag_split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows tagged with their matching training images."""
    tb = catalog_tables(spark, data_dir)
    return img.tag_split_images(prepared_splits(tb), tb.image_files)


TAG_SPLIT_IMAGES_SQL = f"SELECT * FROM {TAG}"


def split_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged images per split, zero included."""
    tb = catalog_tables(spark, data_dir)
    return img.split_image_counts(img.tag_split_images(prepared_splits(tb), tb.image_files))


SPLIT_IMAGE_COUNTS_SQL = f"""
SELECT s.split, count(t.row_id) AS n_images
FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN {TAG} t USING (split) GROUP BY s.split"""


def fetch_images_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of the linked image of each split row that has one.

    Split rows link training-folder files only, so the image table is cut to
    that folder before the join and no other file's bytes are shuffled."""
    tb = catalog_tables(spark, data_dir)
    train_files = tb.image_files.where(names.folder_name("path") == img.TRAIN_FOLDER)
    return (img.fetch_images_by_path(prepared_splits(tb), train_files)
            .select("split", "row_id", "length", "content"))


FETCH_IMAGES_BY_ID_SQL = f"""
SELECT s.split, s.row_id, f.length, f.content FROM {SPLITS} s JOIN image_files f ON f.path = s.image_path"""
