"""Catalog queries: listings and codes.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators import labels as lab
from shelfsort.operators import listings as lst
from shelfsort.queries.common import catalog_tables
from shelfsort.queries.sql_parts import (
    LABELED, LABEL_MAP, LISTINGS, NEW_LISTINGS, null_profile_part,
)
from shelfsort.session import new_run_folder
from shelfsort.sources.tables import replace_table


def attach_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings full-outer-joined to codes on row_id (distinct rows of each)."""
    tb = catalog_tables(spark, data_dir)
    codes = tb.listing_codes.select("row_id", "prdtypecode").distinct()
    return (lst.distinct_listings(tb.product_listings).join(codes, "row_id", "full")
            .select(*lst.LISTING_COLUMNS, "prdtypecode"))


ATTACH_TARGETS_SQL = f"""
SELECT coalesce(l.row_id, c.row_id) AS row_id, l.designation, l.description, l.productid, l.imageid, c.prdtypecode
FROM {LISTINGS} l FULL JOIN (SELECT DISTINCT row_id, prdtypecode FROM listing_codes) c ON l.row_id = c.row_id"""


def fit_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense label index per class code, by first appearance, saved as the map that
    predictions are decoded with."""
    label_map = lab.fit_label_map(catalog_tables(spark, data_dir).listing_codes)
    return replace_table(label_map, f"{new_run_folder(spark, 'model')}/label_map")


FIT_LABEL_MAP_SQL = f"SELECT * FROM {LABEL_MAP}"


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct (row_id, code) row with its label index."""
    codes = catalog_tables(spark, data_dir).listing_codes
    return lab.encode_labels(codes, lab.fit_label_map(codes))


ENCODE_LABELS_SQL = f"""
SELECT c.row_id, c.prdtypecode, m.label FROM (SELECT DISTINCT row_id, prdtypecode FROM listing_codes) c
LEFT JOIN {LABEL_MAP} m ON m.prdtypecode = c.prdtypecode"""


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row_ids whose code is missing, repeated or contradicted."""
    return lab.label_conflicts(catalog_tables(spark, data_dir).listing_codes)


LABEL_CONFLICTS_SQL = """
WITH g AS (SELECT row_id, count(*) AS n_rows,
                  coalesce(list_sort(list_distinct(list(prdtypecode) FILTER (WHERE prdtypecode IS NOT NULL))), []) AS codes,
                  count(*) FILTER (WHERE prdtypecode IS NULL) AS n_null
           FROM listing_codes GROUP BY row_id)
SELECT row_id, n_rows, codes,
       CASE WHEN len(codes) >= 2 THEN 'conflict' WHEN n_null > 0 THEN 'null' ELSE 'repeat' END AS kind
FROM g WHERE n_null > 0 OR n_rows > 1 OR len(codes) >= 2"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator vector of each labeled row's class."""
    codes = catalog_tables(spark, data_dir).listing_codes
    return lab.one_hot_labels(codes, lab.fit_label_map(codes))


ONE_HOT_LABELS_SQL = f"""
SELECT l.row_id, m.label,
       list_transform(range(0, (SELECT count(*) FROM {LABEL_MAP})),
                      lambda i: CASE WHEN i = m.label THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS vector
FROM {LABELED} l JOIN {LABEL_MAP} m USING (prdtypecode)"""


def union_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both listing tables stacked, every row kept."""
    tb = catalog_tables(spark, data_dir)
    return lst.union_listings(tb.product_listings, tb.new_listings)


UNION_LISTINGS_SQL = """
SELECT 'train' AS source, row_id, designation, description, productid, imageid FROM product_listings
UNION ALL SELECT 'new', row_id, designation, description, productid, imageid FROM new_listings"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten unlabeled listings by row_id."""
    return lst.head_rows(catalog_tables(spark, data_dir).new_listings, 10)


HEAD_ROWS_SQL = f"SELECT * FROM {NEW_LISTINGS} ORDER BY row_id LIMIT 10"


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and blank counts of the text columns of both listing tables."""
    tb = catalog_tables(spark, data_dir)
    return lst.null_profile({"product_listings": tb.product_listings,
                             "new_listings": tb.new_listings})


NULL_PROFILE_SQL = " UNION ALL ".join(null_profile_part(t, c) for t in ("product_listings", "new_listings")
                                      for c in ("designation", "description"))
