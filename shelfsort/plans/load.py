"""Load: catalog files and image folders -> typed tables, with a run log.

Listing and code files are read with declared schemas; identical repeated
rows are written once and every table is replaced as a whole, so a reload
of the same input leaves the same tables.  Image files whose names parse
and whose bytes start with a JPEG or PNG marker go to the image store,
partitioned by folder; the rest go to a quarantine table with the reason.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort import schemas
from shelfsort.functions import image_names as names
from shelfsort.functions.text import null_if_token
from shelfsort.operators.images import JPEG_MAGIC, PNG_MAGIC, TEST_FOLDER, TRAIN_FOLDER
from shelfsort.operators.listings import LISTING_COLUMNS, dedupe_listings
from shelfsort.operators.quality import input_counts, load_run_record
from shelfsort.session import ship_package

TARGETS = ["products_train", "products_test", "targets", "images_train", "images_test"]


def clean_listing_nulls(listings: DataFrame) -> DataFrame:
    """Descriptions that are a missing-value text (NA, N/A, null, None, nan
    or empty) become null."""
    return listings.withColumn("description", null_if_token("description"))


def image_records(images: DataFrame) -> DataFrame:
    """Every image file with parsed ids, folder, handle and a status:
    'loaded', 'bad_name' (no '.jpg' name, or its ids do not parse) or
    'unreadable' (no marker)."""
    head = F.hex(F.substring("content", 1, 4))
    readable = head.startswith(JPEG_MAGIC) | (head == PNG_MAGIC)
    origin = names.folder_name("path")
    out = images.select(
        names.file_handle(origin, "path").alias("file_id"), "path", origin.alias("origin"),
        names.file_name("path").alias("filename"),
        names.parsed_imageid("path").alias("imageid"), names.parsed_productid("path").alias("productid"),
        "length", "modification_time", readable.alias("_readable"), "content")
    status = (F.when(F.col("imageid").isNull() | ~F.col("filename").endswith(".jpg"), F.lit("bad_name"))
              .when(F.col("_readable"), F.lit("loaded")).otherwise(F.lit("unreadable")))
    return out.withColumn("status", status).drop("_readable")


def read_catalog_csv(spark: SparkSession, path: str, schema=schemas.LISTINGS,
                     null_tokens: tuple[str, ...] | None = None) -> DataFrame:
    """A headed catalog CSV with quoted newlines and doubled quotes, read with
    a declared schema; its unnamed first column is ``row_id``."""
    df = (spark.read.schema(schema)
          .options(header="true", multiLine="true", escape='"', quote='"', mode="FAILFAST")
          .csv(path))
    if null_tokens:
        for c, t in zip(schema.fieldNames(), schema.fields):
            if t.dataType.typeName() == "string":
                df = df.withColumn(c, null_if_token(c, null_tokens))
    return df


IMAGE_FILES = "path string, modification_time timestamp, length long, content binary"
# Files are handed on when so many bytes or files have been read.
BYTES_PER_BATCH, FILES_PER_BATCH = 16_000_000, 1_000


def file_names(folder: str) -> Iterator[str]:
    """Names of the files in a folder that are not hidden; local ones one by one, however many there are."""
    storage, base = FileSystem.from_uri(folder)
    if isinstance(storage, LocalFileSystem):
        with os.scandir(base) as entries:
            yield from (e.name for e in entries if not e.name.startswith(("_", ".")) and e.is_file())
    else:
        found = storage.get_file_info(FileSelector(base))
        yield from (f.base_name for f in found if not f.base_name.startswith(("_", ".")) and f.is_file)


def read_image_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """One folder of image files, not recursively, as (path,
    modification_time, length, content).

    One task lists the names and all tasks read the files, so that the driver
    holds no list of them.  Stores that only Spark can open go through its own
    file reader, which does hold one."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    address = place.removeprefix("file://").removeprefix("file:")  # any other scheme stays
    try:
        FileSystem.from_uri(address)
    except (OSError, ValueError):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "false")
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        return reader.load(folder).select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    ship_package(spark)

    def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names_found = (name for name in file_names(address) if not glob or fnmatchcase(name, glob))
        while part := list(islice(names_found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string())], names=["name"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = FileSystem.from_uri(address)
        schema = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", "UTC")), ("length", pa.int64()), ("content", pa.binary())])
        rows, size = [], 0
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            with storage.open_input_stream(f"{base}/{name}") as file:
                content = file.read()
            changed = storage.get_file_info(f"{base}/{name}").mtime_ns // 1_000_000 * 1_000
            rows.append({"path": f"{place}/{name}", "modification_time": changed, "length": len(content), "content": content})
            size += len(content)
            if size >= BYTES_PER_BATCH or len(rows) >= FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    listed = spark.range(0, 1, 1, 1).mapInArrow(list_names, "name string")
    return listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name").mapInArrow(read, IMAGE_FILES)


def append_load_log(record: DataFrame, store: str, now: dt.datetime | None = None) -> None:
    """Add a load record to the log under ``store``, stamped with ``now``."""
    stamped = record.withColumn("event_time", F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
    stamped.select(schemas.LOAD_LOG.fieldNames()).write.mode("append").parquet(f"{store}/load_log")


def store_images(records: DataFrame, store: str) -> None:
    """Write loaded image files with their bytes to the image table, one folder per origin, and
    what is known of the rejected ones to a table of their own.  Both are replaced as a whole."""
    (records.where(F.col("status") == "loaded").drop("status")
     .write.mode("overwrite").partitionBy("origin").parquet(f"{store}/images"))
    (records.where(F.col("status") != "loaded").drop("content")
     .write.mode("overwrite").parquet(f"{store}/images_quarantine"))


def load_catalog(spark: SparkSession, train: DataFrame | None, new: DataFrame | None,
                 codes: DataFrame | None, images: DataFrame | None, store: str,
                 now: dt.datetime | None = None) -> DataFrame:
    """Write the five typed tables under ``store`` and append a load log.

    Returns one row per target: rows read, rows loaded, rows rejected.  The log
    says 'completed' only after every table is written; a missing input or a
    failed write is logged as 'failed' and raised."""
    counts = input_counts(spark, train, new, codes, images)
    record = load_run_record(counts)
    status = record.select("status", "error_message").first()
    if status["status"] != "completed":
        append_load_log(record, store, now)
        raise FileNotFoundError(status["error_message"])
    try:
        _write_tables(train, new, codes, images, store)
    except Exception as error:
        append_load_log(record.withColumn("status", F.lit("failed")).withColumn("error_message", F.lit(str(error))), store, now)
        raise
    append_load_log(record, store, now)
    return load_summary(spark, counts, store)


def _write_tables(train: DataFrame, new: DataFrame, codes: DataFrame, images: DataFrame, store: str) -> None:
    deduped = dedupe_listings(clean_listing_nulls(train), clean_listing_nulls(new))
    (deduped.select("source", *LISTING_COLUMNS).write.mode("overwrite")
     .partitionBy("source").parquet(f"{store}/listings"))
    codes.select("row_id", "prdtypecode").distinct().write.mode("overwrite").parquet(f"{store}/targets")
    store_images(image_records(images), store)


def load_summary(spark: SparkSession, counts: DataFrame, store: str) -> DataFrame:
    """rows_read from the input counts, rows_loaded from the written tables."""
    listings = spark.read.parquet(f"{store}/listings")
    stored_images = spark.read.parquet(f"{store}/images")
    loaded = (listings.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
              .select(F.when(F.col("source") == "train", "products_train")
                      .otherwise("products_test").alias("target"), "n")
              .unionByName(spark.read.parquet(f"{store}/targets").agg(F.count(F.lit(1)).alias("n"))
                           .select(F.lit("targets").alias("target"), "n"))
              .unionByName(stored_images.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("origin").isin(TRAIN_FOLDER, TEST_FOLDER))
                           .select(F.when(F.col("origin") == TRAIN_FOLDER, "images_train")
                                   .otherwise("images_test").alias("target"), "n")))
    read = counts.select(F.col("item").alias("target"), F.col("count").alias("rows_read"))
    return (read.join(loaded, "target", "left")
            .select("target", "rows_read", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_loaded"))
            .withColumn("rows_rejected", F.col("rows_read") - F.col("rows_loaded")))
