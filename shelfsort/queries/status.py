"""Catalog queries: status, validation and run records.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort import schemas
from shelfsort.operators import listings as lst
from shelfsort.operators import quality as qual
from shelfsort.operators import runs as rns
from shelfsort.operators.labels import fit_label_map
from shelfsort.plans import load as ld
from shelfsort.plans import predict as pred
from shelfsort.plans import prepare as prep
from shelfsort.session import new_run_folder
from shelfsort.sources.tables import CatalogTables, replace_table
from shelfsort.queries.common import SPLIT_SEED, TRAIN_QUOTA, VALIDATION_QUOTA, catalog_tables
from shelfsort.queries.sql_parts import (
    COUNTS, LISTINGS, NULL_TEXTS, PARSED, PARSED_ALL, SPLITS, TAG,
)
from shelfsort.queries.scores import PREDICT_FROM_SCORES_SQL


def _input_counts(spark: SparkSession, tb: CatalogTables) -> DataFrame:
    return qual.input_counts(spark, tb.read_or_none("product_listings"), tb.read_or_none("new_listings"),
                             tb.read_or_none("listing_codes"), tb.read_or_none("image_files"))


def data_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the inputs are loaded and preparation can start."""
    return qual.data_status(_input_counts(spark, catalog_tables(spark, data_dir)))


DATA_STATUS_SQL = f"""
WITH c AS (SELECT * FROM {COUNTS} UNION ALL SELECT 'total', (SELECT sum(count) FROM {COUNTS}))
SELECT item, CAST(count AS BIGINT) AS count, count > 0 AS exists,
       (SELECT min(count) FROM {COUNTS}) > 0 AS ready FROM c"""


def load_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load job's log record, appended to a load log and read back."""
    store = new_run_folder(spark, "load")
    ld.append_load_log(qual.load_run_record(_input_counts(spark, catalog_tables(spark, data_dir))), store)
    return spark.read.schema(schemas.LOAD_LOG).parquet(f"{store}/load_log").drop("event_time")


LOAD_RUN_RECORD_SQL = f"""
WITH c AS (SELECT list(CASE item WHEN 'images_train' THEN 'image_train' WHEN 'images_test' THEN 'image_test'
                          ELSE item END ORDER BY ord) FILTER (WHERE count > 0) AS files,
                  count(*) FILTER (WHERE count = 0) AS n_missing
           FROM (SELECT *, row_number() OVER () AS ord FROM {COUNTS}))
SELECT CASE WHEN n_missing = 0 THEN 'completed' ELSE 'failed' END AS status, coalesce(files, []) AS files,
       CASE WHEN n_missing = 0 THEN NULL ELSE 'missing or empty inputs' END AS error_message FROM c"""


def validate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per input check; an absent table or column is an error."""
    tb = catalog_tables(spark, data_dir)
    return qual.validate_dataset(*(tb.as_stored(name) for name in (
        "product_listings", "listing_codes", "new_listings", "image_files")))


VALIDATE_DATASET_SQL = f"""
WITH v AS (
  SELECT 'listings_duplicate_row_id' AS "check", (SELECT count(*) - count(DISTINCT row_id) FROM product_listings) AS violations
  UNION ALL SELECT 'listings_without_code', (SELECT count(*) FROM {LISTINGS} l
      WHERE l.row_id NOT IN (SELECT row_id FROM listing_codes))
  UNION ALL SELECT 'codes_without_listing', (SELECT count(DISTINCT row_id) FROM listing_codes
      WHERE row_id NOT IN (SELECT row_id FROM product_listings))
  UNION ALL SELECT 'codes_null', (SELECT count(*) FROM listing_codes WHERE prdtypecode IS NULL)
  UNION ALL SELECT 'codes_conflicting', (SELECT count(*) FROM (SELECT row_id FROM listing_codes
      WHERE prdtypecode IS NOT NULL GROUP BY row_id HAVING count(DISTINCT prdtypecode) >= 2))
  UNION ALL SELECT 'titles_null', (SELECT count(*) FROM {LISTINGS} WHERE designation IS NULL)
  UNION ALL SELECT 'new_listings_empty', (SELECT CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM new_listings)
  UNION ALL SELECT 'train_images_missing', (SELECT count(*) FROM {LISTINGS} l WHERE NOT EXISTS
      (SELECT 1 FROM {PARSED} p WHERE p.origin = 'image_train' AND p.productid = l.productid AND p.imageid = l.imageid)))
SELECT "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v"""


def hot_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, codes and images per catalog product."""
    tb = catalog_tables(spark, data_dir)
    return qual.hot_product_profile(tb.product_listings, tb.listing_codes, tb.image_files)


HOT_PRODUCT_PROFILE_SQL = f"""
WITH l AS {LISTINGS},
     c AS (SELECT DISTINCT row_id, prdtypecode FROM listing_codes WHERE prdtypecode IS NOT NULL),
     img AS (SELECT p.productid, count(DISTINCT p.path) AS n_images FROM {PARSED} p
             WHERE p.origin = 'image_train' AND EXISTS (SELECT 1 FROM l WHERE l.productid = p.productid
                                                        AND l.imageid = p.imageid) GROUP BY p.productid)
SELECT l.productid, count(DISTINCT l.row_id) AS n_listings, count(DISTINCT c.row_id) AS n_coded,
       count(DISTINCT c.prdtypecode) AS n_codes, coalesce(any_value(img.n_images), 0) AS n_images,
       count(DISTINCT l.row_id) / (SELECT count(*) FROM l) AS share
FROM l LEFT JOIN c USING (row_id) LEFT JOIN img USING (productid) GROUP BY l.productid"""


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entries resolved to stored files."""
    tb = catalog_tables(spark, data_dir)
    return qual.fetch_manifest(tb.object_manifest, tb.image_files)


FETCH_MANIFEST_SQL = """
WITH u AS (SELECT DISTINCT trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS uri
           FROM object_manifest),
     v AS (SELECT uri, regexp_extract(uri, '[^/]*$') AS filename FROM u WHERE uri <> '' AND NOT starts_with(uri, '#')),
     f AS (SELECT regexp_extract(path, '[^/]*$') AS filename, arg_min(length, path) AS length FROM image_files GROUP BY 1)
SELECT v.uri, v.filename, f.length AS content_length, CASE WHEN f.filename IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM v LEFT JOIN f USING (filename)"""


def prepare_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record the prepare job appends to its log: counts per split,
    tagged images per split and class distribution."""
    tb = catalog_tables(spark, data_dir)
    store = new_run_folder(spark, "prepare")
    prep.run_prepare(spark, tb.product_listings, tb.listing_codes, tb.image_files, store,
                     TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED)
    return prep.read_prepare_log(spark, store).select(
        "total", "train", "validation", "test", "images_train", "images_validation", "images_test",
        "distribution")


PREPARE_RUN_RECORD_SQL = f"""
WITH s AS {SPLITS}, t AS {TAG}
SELECT (SELECT count(*) FROM s) AS total,
       (SELECT count(*) FROM s WHERE split = 'train') AS train,
       (SELECT count(*) FROM s WHERE split = 'validation') AS validation,
       (SELECT count(*) FROM s WHERE split = 'test') AS test,
       (SELECT count(*) FROM t WHERE split = 'train') AS images_train,
       (SELECT count(*) FROM t WHERE split = 'validation') AS images_validation,
       (SELECT count(*) FROM t WHERE split = 'test') AS images_test,
       (SELECT map_from_entries(list((k, n))) FROM (SELECT split || ':' || label AS k, count(*) AS n FROM s GROUP BY ALL))
         AS distribution"""


# Run published by the registration query: the shipped blend weight and the
# largest training and validation quotas (27 classes x 600 and x 50).
REGISTER_DEFAULTS = dict(run_id="20260701_000000", text_weight=0.82, accuracy=None,
                         train_samples=16200, val_samples=1350,
                         training_date=dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def register_model(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Publish a finished training run as the next version: its row is appended to a copy of
    the run table, beside the version's label map."""
    tb, store = catalog_tables(spark, data_dir), new_run_folder(spark, "registry")
    runs = tb.model_runs
    replace_table(runs, f"{store}/model_runs")
    row = rns.register_model(spark, runs, **{**REGISTER_DEFAULTS, **params})
    return rns.publish_run(row, fit_label_map(tb.listing_codes), store)


REGISTER_MODEL_SQL = """
SELECT '20260701_000000' AS run_id, CAST(coalesce(max(model_version), 0) + 1 AS INTEGER) AS model_version,
       TIMESTAMP '2026-07-01 00:00:00' AS training_date, 'completed' AS status,
       CAST(0.82 AS DOUBLE) AS text_weight, CAST(1.0 AS DOUBLE) - CAST(0.82 AS DOUBLE) AS image_weight,
       CAST(NULL AS DOUBLE) AS accuracy, CAST(16200 AS BIGINT) AS train_samples, CAST(1350 AS BIGINT) AS val_samples
FROM model_runs"""


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both listing tables with repeated rows kept once and counted, as they are stored."""
    tb = catalog_tables(spark, data_dir)
    return replace_table(lst.dedupe_listings(tb.product_listings, tb.new_listings),
                         f"{new_run_folder(spark, 'listings')}/listings", "source")


DEDUPE_LISTINGS_SQL = """
SELECT 'train' AS source, row_id, designation, description, productid, imageid, count(*) AS n_copies
FROM product_listings GROUP BY ALL
UNION ALL SELECT 'new', row_id, designation, description, productid, imageid, count(*) FROM new_listings GROUP BY ALL"""


def publish_predictions(spark: SparkSession, data_dir: str, version: int | None = None,
                        run_date: dt.datetime | None = None) -> DataFrame:
    """A version's predictions appended to a predictions table and read back.

    The run date defaults to the newest training date in the run table."""
    tb = catalog_tables(spark, data_dir)
    run = pred.serving_run(tb.model_runs, version)
    if run_date is None:
        run_date = tb.model_runs.agg(F.max("training_date")).first()[0]
    stamped = pred.publish_predictions(pred.predict_from_scores(tb.class_scores, tb.listing_codes, run), run_date)
    table = new_run_folder(spark, "predictions")
    pred.write_predictions(spark, stamped, table)
    return pred.read_predictions(spark, table)


PUBLISH_PREDICTIONS_SQL = f"""
SELECT model_version AS version, (SELECT max(training_date) FROM model_runs) AS date, row_id, label, category_code
FROM ({PREDICT_FROM_SCORES_SQL})"""


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listings, codes and both image folders into a new store."""
    tb = catalog_tables(spark, data_dir)
    return ld.load_catalog(spark, *(tb.read_or_none(name) for name in (
        "product_listings", "new_listings", "listing_codes", "image_files")), new_run_folder(spark, "catalog"))


LOAD_CATALOG_SQL = f"""
WITH img AS (SELECT regexp_extract(p.path, '([^/]*)/[^/]*$', 1) AS origin, p.imageid IS NOT NULL AND
                    (starts_with(hex(f.content), 'FFD8FF') OR starts_with(hex(f.content), '89504E47')) AS ok
             FROM {PARSED_ALL} p JOIN image_files f USING (path)),
     loaded AS (
       SELECT 'products_train' AS target, (SELECT count(*) FROM (SELECT DISTINCT row_id, designation,
              CASE WHEN description IN {NULL_TEXTS} THEN NULL ELSE description END, productid, imageid
              FROM product_listings)) AS n
       UNION ALL SELECT 'products_test', (SELECT count(*) FROM (SELECT DISTINCT row_id, designation,
              CASE WHEN description IN {NULL_TEXTS} THEN NULL ELSE description END, productid, imageid FROM new_listings))
       UNION ALL SELECT 'targets', (SELECT count(*) FROM (SELECT DISTINCT row_id, prdtypecode FROM listing_codes))
       UNION ALL SELECT 'images_train', (SELECT count(*) FROM img WHERE origin = 'image_train' AND ok)
       UNION ALL SELECT 'images_test', (SELECT count(*) FROM img WHERE origin = 'image_test' AND ok))
SELECT c.item AS target, CAST(c.count AS BIGINT) AS rows_read, CAST(l.n AS BIGINT) AS rows_loaded,
       CAST(c.count - l.n AS BIGINT) AS rows_rejected
FROM {COUNTS} c JOIN loaded l ON l.target = c.item"""
