"""Image metadata: parse file names, link listings to images, find gaps.

All of these read only the small metadata columns of the image table
(path, length, and for status checks the first bytes of content); links are
equi-joins on both parsed ids, which spreads a product with many listings
over many tasks because its image ids differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions import image_names as names

TRAIN_FOLDER = "image_train"
TEST_FOLDER = "image_test"

# Leading bytes of the formats an image load accepts, as hex: JPEG, PNG.
JPEG_MAGIC = "FFD8FF"
PNG_MAGIC = "89504E47"


def parse_image_names(images: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """``path, origin, imageid, productid`` (+ length) of each image file.

    Names that do not parse are dropped unless ``keep_unparsed`` (then their
    ids are null)."""
    out = images.select(
        "path",
        names.folder_name("path").alias("origin"),
        names.parsed_imageid("path").alias("imageid"),
        names.parsed_productid("path").alias("productid"),
        "length")
    return out if keep_unparsed else out.where(F.col("imageid").isNotNull())


def scan_images(images: DataFrame) -> DataFrame:
    """Every '.jpg' file with parsed ids, origin, a stable handle and a status:
    'loaded' (ids parse, JPEG or PNG marker), 'bad_name' or 'unreadable'."""
    head = F.hex(F.substring(F.col("content"), 1, 4))
    readable = head.startswith(JPEG_MAGIC) | (head == PNG_MAGIC)
    parsed = images.where(names.file_name("path").endswith(".jpg")).select(
        names.file_handle(names.folder_name("path"), "path").alias("file_id"),
        "path",
        names.folder_name("path").alias("origin"),
        names.parsed_imageid("path").alias("imageid"),
        names.parsed_productid("path").alias("productid"),
        "length",
        readable.alias("_readable"),
        "content")
    status = (F.when(F.col("imageid").isNull(), F.lit("bad_name"))
              .when(F.col("_readable"), F.lit("loaded"))
              .otherwise(F.lit("unreadable")))
    return parsed.withColumn("status", status).drop("_readable")


def ingest_summary(scanned: DataFrame) -> DataFrame:
    """Files per (origin, status) after a scan."""
    return scanned.groupBy("origin", "status").agg(F.count(F.lit(1)).alias("n_files"))


def images_by_ids(images: DataFrame, origin: str = TRAIN_FOLDER) -> DataFrame:
    """One row per (productid, imageid) of a folder: smallest path and count."""
    return (parse_image_names(images).where(F.col("origin") == origin)
            .groupBy("productid", "imageid")
            .agg(F.min("path").alias("image_path"), F.count(F.lit(1)).alias("n_matches")))


def link_images(listings: DataFrame, images: DataFrame, origin: str = TRAIN_FOLDER) -> DataFrame:
    """Each listing with the smallest matching image path (null when none) and
    the number of matching files."""
    linked = listings.join(images_by_ids(images, origin), ["productid", "imageid"], "left")
    return linked.withColumn("n_matches", F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint"))


def pictures_of(rows: DataFrame, images: DataFrame, origin: str = TRAIN_FOLDER) -> DataFrame:
    """The files of a folder, bytes included, whose names carry both ids of one of the rows.

    Jobs that learn from a few listings of a large catalog decode only these.  The rows should come from a
    written table: Spark then knows how few they are and sends them to the files, so no bytes are shuffled."""
    wanted = rows.select(F.col("productid").alias("_product"), F.col("imageid").alias("_image"))
    same = (names.parsed_productid("path") == F.col("_product")) & (names.parsed_imageid("path") == F.col("_image"))
    return images.where(names.folder_name("path") == origin).join(wanted, same, "left_semi")


def missing_images(listings: DataFrame, images: DataFrame, origin: str) -> DataFrame:
    """Listings with no file of their folder that parses to both their ids."""
    files = parse_image_names(images).where(F.col("origin") == origin).select("productid", "imageid")
    return (listings.join(files, ["productid", "imageid"], "left_anti")
            .select(F.lit(origin).alias("origin"), "row_id", "productid", "imageid"))


def orphan_images(images: DataFrame, listings_by_origin: dict[str, DataFrame]) -> DataFrame:
    """Image files whose names do not parse ('bad_name') or whose ids match no
    listing of their folder ('no_listing')."""
    parsed = parse_image_names(images, keep_unparsed=True)
    bad = parsed.where(F.col("imageid").isNull()).select("path", F.lit("bad_name").alias("reason"))
    keys = None
    for origin, listings in listings_by_origin.items():
        k = listings.select(F.lit(origin).alias("origin"), "productid", "imageid")
        keys = k if keys is None else keys.unionByName(k)
    good = parsed.where(F.col("imageid").isNotNull())
    unmatched = (good.join(keys.distinct(), ["origin", "productid", "imageid"], "left_anti")
                 .select("path", F.lit("no_listing").alias("reason")))
    return bad.unionByName(unmatched)


def tag_split_images(split_rows: DataFrame, images: DataFrame, origin: str = TRAIN_FOLDER) -> DataFrame:
    """Each split row paired with every matching training image, with the
    canonical split file name ``{split}/{productid}_{imageid}.jpg``.  Only
    metadata moves; image bytes are not read."""
    files = (parse_image_names(images).where(F.col("origin") == origin)
             .select("productid", "imageid", F.col("path").alias("original_path")))
    tagged = split_rows.join(files, ["productid", "imageid"])
    return tagged.select(
        "split", "row_id", "label", "productid", "imageid", "original_path",
        F.concat(F.col("split"), F.lit("/"), names.image_key("productid", "imageid"),
                 F.lit(".jpg")).alias("filename"))


SPLITS = ("train", "validation", "test")


def split_image_counts(tagged: DataFrame) -> DataFrame:
    """Tagged images per split, zero included: one aggregate row unpivoted."""
    one = tagged.agg(*[F.count_if(F.col("split") == s).alias(s) for s in SPLITS])
    return one.unpivot([], list(SPLITS), "split", "n_images")


def image_key_index(linked: DataFrame) -> DataFrame:
    """Linked images indexed by their ``productid_imageid`` key."""
    return (linked.where(F.col("image_path").isNotNull())
            .groupBy("productid", "imageid")
            .agg(F.min("image_path").alias("image_path"),
                 F.count_distinct("row_id").alias("n_listings"))
            .select(names.image_key("productid", "imageid").alias("key"),
                    "productid", "imageid", "image_path", "n_listings"))


def example_images(images: DataFrame) -> DataFrame:
    """Per folder, the parseable file with the smallest path."""
    first = F.min(F.struct("path", "imageid", "productid", "length"))
    return (parse_image_names(images).groupBy("origin").agg(first.alias("f"))
            .select("origin", "f.path", "f.imageid", "f.productid", "f.length"))


def fetch_images_by_path(rows: DataFrame, images: DataFrame) -> DataFrame:
    """Rows with a stored image path, joined to that file's bytes; rows whose
    path is null or points at no file are skipped."""
    files = images.select(F.col("path").alias("image_path"), "length", "content")
    return rows.where(F.col("image_path").isNotNull()).join(files, "image_path")
