"""Stream ingest on deliveries the test builds: files arrive in two runs,
the second repeating the first delivery; a rerun with nothing new adds
nothing, and a replayed batch rewrites its own folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfsort import schemas
from shelfsort.operators.listings import LISTING_COLUMNS
from shelfsort.streaming.images import image_store, ingest_image_stream
from shelfsort.streaming.landing import land_batch, read_landed
from shelfsort.streaming.listings import ingest_listing_stream, landed_listings

CSV = {"header": "true", "escape": '"', "quote": '"'}


def listing_rows():
    # Made-up listings: commas, quotes, newlines, a missing-value text.
    return [(1, 'Lampe "LED", 2m', "ligne 1\nligne 2", 10, 100),
            (2, "Chaise", "NA", 11, 101),
            (3, "Table", None, 12, 102),
            (4, "Table", "", 12, 103)]


def test_listing_stream_lands_each_row_once_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="shelfsort-stream-")
    drop, table, ckpt = f"{root}/drop", f"{root}/landed", f"{root}/ckpt"
    df = spark.createDataFrame(listing_rows(), schemas.LISTINGS).select(*LISTING_COLUMNS)
    first = df.where(F.col("row_id") <= 2)
    first.write.mode("append").options(**CSV).csv(drop)
    ingest_listing_stream(spark, drop, table, ckpt)
    assert landed_listings(spark, table).count() == 2
    df.where(F.col("row_id") > 2).unionByName(first).write.mode("append").options(**CSV).csv(drop)
    ingest_listing_stream(spark, drop, table, ckpt)
    raw_after_second = read_landed(spark, table).count()
    ingest_listing_stream(spark, drop, table, ckpt)
    assert read_landed(spark, table).count() == raw_after_second
    got = {r.row_id: tuple(r) for r in landed_listings(spark, table).collect()}
    assert got == {1: (1, 'Lampe "LED", 2m', "ligne 1\nligne 2", 10, 100), 2: (2, "Chaise", None, 11, 101),
                   3: (3, "Table", None, 12, 102), 4: (4, "Table", None, 12, 103)}


def test_replayed_batch_replaces_its_folder(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="shelfsort-land-"), "t")
    df = spark.range(5).withColumnRenamed("id", "row_id")
    land_batch(df, 0, table)
    land_batch(df, 0, table)
    land_batch(df.where("row_id < 2"), 1, table)
    assert read_landed(spark, table).count() == 7


def test_image_stream_keeps_latest_copy_per_handle(spark):
    root = tempfile.mkdtemp(prefix="shelfsort-images-stream-")
    drop, store, quarantine, ckpt = (f"{root}/drop", f"{root}/store", f"{root}/quarantine", f"{root}/ckpt")
    # Made-up image files: marker-only bytes, one bad name and one file with no marker.
    jpeg = bytes.fromhex("FFD8FFE0") + b"x"
    rows = [("file:/c/image_train/image_1_product_2.jpg", jpeg), ("file:/c/image_test/image_1_product_2.jpg", jpeg),
            ("file:/c/image_train/image_9.jpg", jpeg), ("file:/c/image_train/image_3_product_4.jpg", b"zz")]
    t0 = dt.datetime(2026, 1, 1)
    df = spark.createDataFrame([(p, t0, len(c), c) for p, c in rows], schemas.IMAGE_FILES)
    df.write.mode("append").parquet(drop)
    ingest_image_stream(spark, drop, store, quarantine, ckpt, fmt="parquet")
    df.limit(1).write.mode("append").parquet(drop)
    ingest_image_stream(spark, drop, store, quarantine, ckpt, fmt="parquet")
    got = sorted((r.origin, r.imageid, r.productid) for r in image_store(spark, store).collect())
    assert got == [("image_test", 1, 2), ("image_train", 1, 2)]
    assert read_landed(spark, f"{store}/contents").count() == 1  # both handles hold the same bytes
    later = jpeg + b"new"
    spark.createDataFrame([(rows[0][0], t0, len(later), later)], schemas.IMAGE_FILES).write.mode("append").parquet(drop)
    ingest_image_stream(spark, drop, store, quarantine, ckpt, fmt="parquet")
    held = {r.origin: (r.length, bytes(r.content)) for r in image_store(spark, store, with_content=True).collect()}
    assert held == {"image_train": (len(later), later), "image_test": (len(jpeg), jpeg)}
    assert read_landed(spark, quarantine).count() == 2
