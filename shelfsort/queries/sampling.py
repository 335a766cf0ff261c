"""Catalog queries: sampling.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import labels as lab
from shelfsort.operators import sampling as smp
from shelfsort.plans import prepare as prep
from shelfsort.queries.common import (
    SPLIT_SEED, TRAIN_QUOTA, VALIDATION_QUOTA, catalog_tables, labeled_codes,
)
from shelfsort.queries.sql_parts import LABELED, LABEL_MAP, STRATIFIED, hash_sql


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test assignment of labeled rows, with ranks."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    return (smp.stratified_split(labeled, TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED)
            .select("row_id", "prdtypecode", "split", "rank"))


STRATIFIED_SPLIT_SQL = f"""
SELECT row_id, prdtypecode,
       CASE WHEN rnk <= 600 THEN 'train' WHEN rnk <= 650 THEN 'validation' ELSE 'test' END AS split,
       CAST(rnk AS INTEGER) AS rank FROM {STRATIFIED}"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows per split and class."""
    tb = catalog_tables(spark, data_dir)
    labeled = labeled_codes(tb)
    split = smp.stratified_split(labeled, TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED, with_rank=False)
    return prep.class_distribution(split)


CLASS_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN rnk <= 600 THEN 'train' WHEN rnk <= 650 THEN 'validation' ELSE 'test' END AS split,
       m.label, s.prdtypecode, count(*) AS n_rows
FROM {STRATIFIED} s JOIN {LABEL_MAP} m USING (prdtypecode) GROUP BY ALL"""


def sample_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty seeded rows per class for blend tuning."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    return smp.sample_per_class(labeled, 50, SPLIT_SEED).select("row_id", "prdtypecode")


SAMPLE_PER_CLASS_SQL = f"SELECT row_id, prdtypecode FROM {STRATIFIED} WHERE rnk <= 50"


def remaining_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled rows left after removing the per-class training sample."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    sample = smp.sample_per_class(labeled, TRAIN_QUOTA, SPLIT_SEED)
    return smp.remaining_rows(labeled, sample).select("row_id", "prdtypecode")


REMAINING_ROWS_SQL = f"SELECT row_id, prdtypecode FROM {STRATIFIED} WHERE rnk > 600"


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded dense positions of the train rows."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    train = smp.stratified_split(labeled, TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED,
                                 with_rank=False).where(F.col("split") == "train")
    return smp.shuffle_rows(train.select("row_id"), 7).select("row_id", "position")


SHUFFLE_ROWS_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY {hash_sql("'7'")}, row_id) - 1 AS position
FROM {STRATIFIED} WHERE rnk <= 600"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 32 reshuffled train rows for three passes."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    train = smp.stratified_split(labeled, TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED,
                                 with_rank=False).where(F.col("split") == "train")
    return smp.assign_batches(train.select("row_id"), 32, 3, 100)


ASSIGN_BATCHES_SQL = f"""
WITH t AS (SELECT row_id FROM {STRATIFIED} WHERE rnk <= 600),
     e AS (SELECT CAST(range AS INTEGER) AS epoch FROM range(3)),
     p AS (SELECT epoch, row_id, row_number() OVER (PARTITION BY epoch
                  ORDER BY md5(concat(CAST(epoch + 100 AS VARCHAR), ':', CAST(row_id AS VARCHAR))), row_id) - 1 AS pos
           FROM t, e)
SELECT epoch, row_id, pos // 32 AS batch FROM p"""


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of at most 1,000 labeled rows with their own codes."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    return smp.capped_sample(labeled, 1000, 43).select("row_id", "prdtypecode")


EVALUATION_SAMPLE_SQL = f"SELECT row_id, prdtypecode FROM {LABELED} ORDER BY {hash_sql(chr(39) + '43' + chr(39))}, row_id LIMIT 1000"


def undersized_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes too small to fill the training and validation quotas."""
    labeled = lab.labeled_codes(catalog_tables(spark, data_dir).listing_codes)
    return smp.undersized_classes(labeled, TRAIN_QUOTA + VALIDATION_QUOTA)


UNDERSIZED_CLASSES_SQL = f"""
SELECT prdtypecode, count(*) AS n_rows, 650 - count(*) AS missing FROM {LABELED}
GROUP BY prdtypecode HAVING count(*) < 650"""
