"""Readiness, validation and catalog-shape reports.

Each report is a union of one-row aggregates (one per check or table), so a
table is scanned once per check with partial aggregation and nothing but
the counts reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort.functions import image_names as names
from shelfsort.operators.images import TEST_FOLDER, TRAIN_FOLDER, parse_image_names
from shelfsort.operators.listings import distinct_listings


class MissingInputError(ValueError):
    """A required table or column is absent."""


def require_columns(name: str, df: DataFrame | None, columns: list[str]) -> None:
    if df is None:
        raise MissingInputError(f"required table {name} is absent")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"table {name} lacks columns {missing}")


def _count_row(spark: SparkSession, item: str, df: DataFrame | None, cond=None) -> DataFrame:
    if df is None:
        return spark.range(1).select(F.lit(item).alias("item"), F.lit(0).cast("bigint").alias("count"))
    agg = F.count_if(cond) if cond is not None else F.count(F.lit(1))
    return df.agg(agg.cast("bigint").alias("count")).select(F.lit(item).alias("item"), "count")


INPUT_ITEMS = ["products_train", "products_test", "targets", "images_train", "images_test"]


def input_counts(spark: SparkSession, train: DataFrame | None, new: DataFrame | None,
                 codes: DataFrame | None, images: DataFrame | None) -> DataFrame:
    """Rows of the three listing tables and files per image folder (0 when a
    table is absent)."""
    folder = names.folder_name("path") if images is not None else None
    parts = [
        _count_row(spark, "products_train", train),
        _count_row(spark, "products_test", new),
        _count_row(spark, "targets", codes),
        _count_row(spark, "images_train", images, folder == TRAIN_FOLDER if images is not None else None),
        _count_row(spark, "images_test", images, folder == TEST_FOLDER if images is not None else None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_status(counts: DataFrame) -> DataFrame:
    """Per input: count and existence; plus a total.  ``ready`` on every row
    when all five inputs are non-empty.  The window spans six rows."""
    total = counts.agg(F.sum("count").cast("bigint").alias("count")).select(F.lit("total").alias("item"), "count")
    every = Window.partitionBy()
    ready = F.min(F.when(F.col("item") == "total", F.lit(True)).otherwise(F.col("count") > 0)).over(every)
    return (counts.unionByName(total)
            .select("item", "count", (F.col("count") > 0).alias("exists"), ready.alias("ready")))


def load_run_record(counts: DataFrame) -> DataFrame:
    """The load log record: 'completed' when all five inputs have rows,
    the names of the inputs that have rows, and an error otherwise."""
    file_names = {"products_train": "products_train", "products_test": "products_test",
                  "targets": "targets", "images_train": "image_train", "images_test": "image_test"}
    wide = counts.agg(*[F.max(F.when(F.col("item") == k, F.col("count"))).alias(k) for k in INPUT_ITEMS])
    present = F.filter(F.array(*[F.when(F.col(k) > 0, F.lit(file_names[k])) for k in INPUT_ITEMS]),
                       lambda x: x.isNotNull())
    absent = F.filter(F.array(*[F.when(F.coalesce(F.col(k), F.lit(0)) <= 0, F.lit(file_names[k]))
                                for k in INPUT_ITEMS]), lambda x: x.isNotNull())
    ok = F.size(absent) == 0
    return wide.select(
        F.when(ok, F.lit("completed")).otherwise(F.lit("failed")).alias("status"),
        present.alias("files"),
        F.when(ok, F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("missing or empty inputs: "), F.array_join(absent, ", "))).alias("error_message"))


VALIDATION_CHECKS = ["listings_duplicate_row_id", "listings_without_code", "codes_without_listing",
                     "codes_null", "codes_conflicting", "titles_null", "new_listings_empty",
                     "train_images_missing"]


def validate_dataset(train: DataFrame, codes: DataFrame, new: DataFrame, images: DataFrame) -> DataFrame:
    """Violations per input check; ``passed`` when there are none."""
    require_columns("product_listings", train, ["row_id", "designation", "description", "productid", "imageid"])
    require_columns("listing_codes", codes, ["row_id", "prdtypecode"])
    require_columns("new_listings", new, ["row_id", "designation", "description", "productid", "imageid"])
    require_columns("image_files", images, ["path"])
    lst = distinct_listings(train)
    listing_ids = lst.select("row_id")
    code_ids = codes.select("row_id").distinct()
    files = parse_image_names(images).where(F.col("origin") == TRAIN_FOLDER).select("productid", "imageid")

    def one(check: str, df: DataFrame, agg=None) -> DataFrame:
        a = agg if agg is not None else F.count(F.lit(1))
        return df.agg(a.cast("bigint").alias("violations")).select(F.lit(check).alias("check"), "violations")

    parts = [
        one("listings_duplicate_row_id", train, F.count(F.lit(1)) - F.count_distinct("row_id")),
        one("listings_without_code", listing_ids.join(code_ids, "row_id", "left_anti")),
        one("codes_without_listing", code_ids.join(listing_ids, "row_id", "left_anti")),
        one("codes_null", codes, F.count_if(F.col("prdtypecode").isNull())),
        one("codes_conflicting", codes.where(F.col("prdtypecode").isNotNull()).groupBy("row_id")
            .agg(F.min("prdtypecode").alias("lo"), F.max("prdtypecode").alias("hi"))
            .where(F.col("lo") != F.col("hi"))),
        one("titles_null", lst, F.count_if(F.col("designation").isNull())),
        one("new_listings_empty", new.limit(1), F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
        one("train_images_missing", lst.join(files, ["productid", "imageid"], "left_anti")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def hot_product_profile(train: DataFrame, codes: DataFrame, images: DataFrame) -> DataFrame:
    """Per product: listings, coded listings, distinct codes, matching
    training images and share of all listings.

    Every count is a partial aggregate over bounded rows (listings, the
    distinct (product, code) pairs, image files), and the three per-product
    results are joined one row per product, so a product that dominates the
    catalog costs one partial row per task and never one large group."""
    lst = distinct_listings(train).select("row_id", "productid", "imageid")
    coded = codes.where(F.col("prdtypecode").isNotNull()).select("row_id", "prdtypecode").distinct()
    per_product = lst.groupBy("productid").agg(F.count(F.lit(1)).alias("n_listings"))
    coded_per_product = (lst.join(coded, "row_id").groupBy("productid")
                         .agg(F.count_distinct("row_id").alias("n_coded"),
                              F.count_distinct("prdtypecode").alias("n_codes")))
    files = parse_image_names(images).where(F.col("origin") == TRAIN_FOLDER).select("path", "productid", "imageid")
    pairs = lst.select("productid", "imageid").distinct()
    n_images = (files.join(pairs, ["productid", "imageid"], "left_semi")
                .groupBy("productid").agg(F.count_distinct("path").alias("n_images")))
    total = lst.select(F.count(F.lit(1))).scalar()
    return (per_product.join(coded_per_product, "productid", "left").join(n_images, "productid", "left")
            .select("productid", "n_listings",
                    F.coalesce("n_coded", F.lit(0)).cast("bigint").alias("n_coded"),
                    F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes"),
                    F.coalesce("n_images", F.lit(0)).cast("bigint").alias("n_images"),
                    (F.col("n_listings") / total).alias("share")))


def fetch_manifest(manifest: DataFrame, images: DataFrame) -> DataFrame:
    """Each distinct URI of a drop manifest resolved to a stored file by name
    (smallest path when several share it): its length and 'ok', or null and
    'missing'."""
    uris = (manifest.select(F.trim(F.regexp_replace("line", r"^\s+|\s+$", "")).alias("uri"))
            .where((F.col("uri") != "") & ~F.col("uri").startswith("#"))
            .distinct()
            .withColumn("filename", names.file_name("uri")))
    files = (images.select(names.file_name("path").alias("filename"), "path", "length")
             .groupBy("filename").agg(F.min(F.struct("path", "length")).alias("f")))
    joined = uris.join(files, "filename", "left")
    return joined.select("uri", "filename", F.col("f.length").alias("content_length"),
                         F.when(F.col("f").isNull(), F.lit("missing")).otherwise(F.lit("ok")).alias("status"))


def prepare_run_record(splits: DataFrame, tagged: DataFrame) -> DataFrame:
    """One row: labeled rows, rows and tagged images per split, and the
    class distribution as a map from 'split:label' to rows.

    The three sources are stacked as (kind, key, n) rows and folded by one
    global aggregate, so no table is joined to another."""
    by_split = splits.groupBy("split").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("rows").alias("kind"), F.col("split").alias("key"), "n")
    by_image = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("images").alias("kind"), F.col("split").alias("key"), "n")
    dist = splits.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("dist").alias("kind"), F.concat_ws(":", "split", F.col("label").cast("string")).alias("key"), "n")
    kv = by_split.unionByName(by_image).unionByName(dist)

    def pick(kind, key):
        return F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("key") == key), F.col("n"))),
                          F.lit(0)).cast("bigint")

    return kv.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "rows", F.col("n"))), F.lit(0)).cast("bigint").alias("total"),
        pick("rows", "train").alias("train"), pick("rows", "validation").alias("validation"),
        pick("rows", "test").alias("test"),
        pick("images", "train").alias("images_train"), pick("images", "validation").alias("images_validation"),
        pick("images", "test").alias("images_test"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "dist", F.struct("key", "n"))))
        .alias("distribution"))
