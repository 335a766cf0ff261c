"""Operators over the listing tables: copies, stacking, profiles, first rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LISTING_COLUMNS = ["row_id", "designation", "description", "productid", "imageid"]


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Each listing once.  Rows sharing a row_id are identical copies, so the
    shuffle is keyed on row_id alone and leaves the table hash-partitioned by
    row_id, which later joins on row_id reuse."""
    return listings.select(*LISTING_COLUMNS).dropDuplicates(["row_id"])


def per_listing(listings: DataFrame, *columns) -> DataFrame:
    """``row_id`` and the given columns or expressions, once per listing.

    The expressions are computed before the deduplicating shuffle (copies
    that share a row_id are identical, so they give identical results), so
    only their results move, not the raw texts."""
    return listings.select("row_id", *columns).dropDuplicates(["row_id"])


def listings_with_copies(listings: DataFrame) -> DataFrame:
    """Each distinct listing with the number of times it occurs."""
    return (listings.groupBy("row_id")
            .agg(F.first("designation", ignorenulls=False).alias("designation"),
                 F.first("description", ignorenulls=False).alias("description"),
                 F.first("productid").alias("productid"),
                 F.first("imageid").alias("imageid"),
                 F.count(F.lit(1)).alias("n_copies")))


def dedupe_listings(train: DataFrame, new: DataFrame) -> DataFrame:
    """Both listing tables with each repeated row kept once and its copy count."""
    a = listings_with_copies(train).withColumn("source", F.lit("train"))
    b = listings_with_copies(new).withColumn("source", F.lit("new"))
    cols = ["source", *LISTING_COLUMNS, "n_copies"]
    return a.select(cols).unionByName(b.select(cols))


def union_listings(train: DataFrame, new: DataFrame) -> DataFrame:
    """Both listing tables stacked by column name, every row kept."""
    cols = ["source", *LISTING_COLUMNS]
    return (train.withColumn("source", F.lit("train")).select(cols)
            .unionByName(new.withColumn("source", F.lit("new")).select(cols)))


def head_rows(listings: DataFrame, n: int = 10) -> DataFrame:
    """The n distinct listings with the smallest row_id.

    The n smallest distinct row_ids are found on the row_id column alone (a
    partial distinct, then a distributed top-n), so only ids are shuffled;
    the listings are then filtered map-side by a semi-join to those at most
    n ids, and only the matching rows and their copies are deduplicated."""
    ids = listings.select("row_id").distinct().orderBy("row_id").limit(n)
    firsts = listings.join(F.broadcast(ids), "row_id", "left_semi")
    return distinct_listings(firsts).orderBy("row_id")


def null_profile(tables: dict[str, DataFrame], columns=("designation", "description")) -> DataFrame:
    """Per table and text column: rows, nulls, and blank non-null values."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
            aggs.append(F.count_if(F.col(c).isNotNull() & (F.trim(F.regexp_replace(F.col(c), r"[\s\p{Z}]", " ")) == ""))
                        .alias(f"{c}__blank"))
        one = df.agg(*aggs)
        stacked = one.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col("n_rows"),
                         F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__blank").alias("n_blank"))
                for c in columns])).alias("s"))
        part = stacked.select("table_name", "s.*")
        out = part if out is None else out.unionByName(part)
    return out
