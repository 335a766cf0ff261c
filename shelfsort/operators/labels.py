"""Class codes: which listings are labeled, the dense label map, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions.vectors import one_hot


def labeled_codes(codes: DataFrame) -> DataFrame:
    """Row_ids with exactly one distinct non-null code, with that code.

    ``min`` and ``max`` skip nulls, so equal bounds mean one distinct code;
    the aggregate is partial before the shuffle, so a hot row_id costs
    nothing extra."""
    return (codes.groupBy("row_id")
            .agg(F.min("prdtypecode").alias("lo"), F.max("prdtypecode").alias("hi"))
            .where(F.col("lo") == F.col("hi"))
            .select("row_id", F.col("lo").alias("prdtypecode")))


def fit_label_map(codes: DataFrame) -> DataFrame:
    """Number the distinct non-null codes from 0 by first appearance.

    First appearance is the smallest row_id carrying the code (ties, which
    only a relabel causes, by code).  The window runs over one row per class,
    never over the table."""
    per_code = (codes.where(F.col("prdtypecode").isNotNull())
                .groupBy("prdtypecode")
                .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_rows")))
    order = Window.orderBy("first_row_id", "prdtypecode")
    return per_code.select("prdtypecode", (F.row_number().over(order) - 1).cast("int").alias("label"),
                           "first_row_id", "n_rows")


def encode_labels(codes: DataFrame, label_map: DataFrame) -> DataFrame:
    """Each distinct (row_id, code) row with the code's dense index."""
    return (codes.select("row_id", "prdtypecode").distinct()
            .join(F.broadcast(label_map.select("prdtypecode", "label")), "prdtypecode", "left")
            .select("row_id", "prdtypecode", "label"))


def labeled_rows(codes: DataFrame, label_map: DataFrame) -> DataFrame:
    """Labeled row_ids with their code and label index.

    The map has one row per class, so it is sent to the rows: a class that
    holds a large share of them is never a shuffle key."""
    return (labeled_codes(codes)
            .join(F.broadcast(label_map.select("prdtypecode", "label")), "prdtypecode")
            .select("row_id", "prdtypecode", "label"))


def label_conflicts(codes: DataFrame) -> DataFrame:
    """Row_ids whose code is null, repeated or contradicted."""
    per_row = (codes.groupBy("row_id")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.array_sort(F.collect_set("prdtypecode")).alias("codes"),
                    F.count_if(F.col("prdtypecode").isNull()).alias("n_null")))
    kind = (F.when(F.size("codes") >= 2, F.lit("conflict"))
            .when(F.col("n_null") > 0, F.lit("null"))
            .otherwise(F.lit("repeat")))
    return (per_row.where((F.col("n_null") > 0) | (F.col("n_rows") > 1) | (F.size("codes") >= 2))
            .select("row_id", "n_rows", F.col("codes").cast("array<int>").alias("codes"),
                    kind.alias("kind")))


def one_hot_labels(codes: DataFrame, label_map: DataFrame) -> DataFrame:
    """Labeled rows with an indicator vector of length K (the map's size).

    K enters the plan as a scalar subquery, so no table is joined to every
    row."""
    k = label_map.select(F.count(F.lit(1))).scalar()
    return (labeled_rows(codes, label_map).withColumn("_k", k)
            .select("row_id", "label", one_hot(F.col("label"), F.col("_k")).alias("vector")))


def decode_labels(predicted: DataFrame, label_map: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``category_code``: the code with that index as text, or 'Unknown'."""
    m = label_map.select(F.col("label").alias("_map_label"), F.col("prdtypecode").alias("_map_code"))
    joined = predicted.join(F.broadcast(m), predicted[label_col] == m["_map_label"], "left")
    return (joined.withColumn("category_code",
                              F.coalesce(F.col("_map_code").cast("string"), F.lit("Unknown")))
            .drop("_map_label", "_map_code"))
