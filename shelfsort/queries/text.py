"""Catalog queries: text.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import text as T
from shelfsort.operators import listings as lst
from shelfsort.queries.common import catalog_tables
from shelfsort.queries.sql_parts import LISTINGS, clean_sql, nostop_sql, strip_sql, words_sql


def merge_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title immediately followed by description, per distinct listing."""
    listings = catalog_tables(spark, data_dir).product_listings
    return lst.per_listing(listings, T.merge_text("designation", "description").alias("text"))


MERGE_TEXT_SQL = f"SELECT row_id, designation || coalesce(description, '') AS text FROM {LISTINGS}"


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of each listing description."""
    listings = catalog_tables(spark, data_dir).product_listings
    return lst.per_listing(listings, T.strip_html("description").alias("plain"))


STRIP_HTML_SQL = f"SELECT row_id, {strip_sql('description')} AS plain FROM {LISTINGS}"


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased title reduced to words separated by single spaces."""
    listings = catalog_tables(spark, data_dir).product_listings
    return lst.per_listing(listings, T.normalize_text("designation").alias("norm"))


NORMALIZE_TEXT_SQL = f"SELECT row_id, array_to_string({words_sql('designation')}, ' ') AS norm FROM {LISTINGS}"


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words without French stop words, order and repeats kept."""
    listings = catalog_tables(spark, data_dir).product_listings
    return lst.per_listing(listings, T.drop_stop_words(T.words("designation")).alias("words"))


REMOVE_STOPWORDS_SQL = f"SELECT row_id, {nostop_sql(words_sql('designation'))} AS words FROM {LISTINGS}"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cleaning of title and description, separately and joined."""
    listings = catalog_tables(spark, data_dir).product_listings
    a = T.clean_text("designation")
    b = T.clean_text("description")
    out = lst.per_listing(listings, a.alias("clean_designation"), b.alias("clean_description"))
    joined = F.concat_ws(" ", F.nullif(F.col("clean_designation"), F.lit("")),
                         F.nullif(F.col("clean_description"), F.lit("")))
    return out.withColumn("clean_text", joined)


CLEAN_TEXT_SQL = f"""
WITH c AS (SELECT row_id, {clean_sql('designation')} AS a, {clean_sql('description')} AS b FROM {LISTINGS})
SELECT row_id, a AS clean_designation, b AS clean_description,
       concat_ws(' ', nullif(a, ''), nullif(b, '')) AS clean_text FROM c"""
