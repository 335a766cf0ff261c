"""Image files arriving in the two folders -> an image store keyed by handle.

The store has two parts.  ``contents`` holds the bytes of every different file once, by their digest, so
a file that arrives again adds nothing there.  ``index`` has one row for each handle and names its current
content; a later delivery replaces that row.  Files with bad names or without an image marker are listed
in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort import schemas
from shelfsort.plans.load import image_records
from shelfsort.session import exists
from shelfsort.streaming.keyed_table import KeyedTable
from shelfsort.streaming.landing import land_batch, run_available

STORE_COLUMNS = ["file_id", "path", "origin", "imageid", "productid", "length"]
INDEX = T.StructType([
    T.StructField("file_id", T.StringType()), T.StructField("path", T.StringType()), T.StructField("origin", T.StringType()),
    T.StructField("imageid", T.LongType()), T.StructField("productid", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()), T.StructField("digest", T.StringType())])


def image_stream(spark: SparkSession, source_dir: str, fmt: str = "binaryFile",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of (path, modification_time, length, content).

    ``binaryFile`` reads the image folders themselves; ``parquet`` reads
    files that already hold those columns."""
    if fmt == "binaryFile":
        reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    else:
        reader = spark.readStream.schema(schemas.IMAGE_FILES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(source_dir)
    if fmt == "binaryFile":
        df = df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    return df


def _index(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{store_dir}/index", ["file_id"], INDEX)


def _contents(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema("digest string, content binary, batch_id long").parquet(f"{store_dir}/contents")


def _store_images(batch: DataFrame, batch_id: int, store_dir: str, quarantine_dir: str) -> None:
    """Store a batch, which may be a repeat.  Bytes are written first, so the index never names missing ones.

    The batch is read again for each part rather than held in memory."""
    spark = batch.sparkSession
    found = image_records(batch)
    land_batch(found.where(F.col("status") != "loaded").drop("content"), batch_id, quarantine_dir)
    loaded = found.where(F.col("status") == "loaded").withColumn("digest", F.sha2("content", 256))
    new = loaded.select("digest", "content")
    if exists(spark, f"{store_dir}/contents"):
        new = new.join(_contents(spark, store_dir).where(F.col("batch_id") < batch_id).select("digest"), "digest", "left_anti")
    land_batch(new.dropDuplicates(["digest"]), batch_id, f"{store_dir}/contents")
    latest = F.max_by(F.struct(*INDEX.fieldNames()), F.struct("modification_time", "digest")).alias("file")
    _index(spark, store_dir).upsert(loaded.groupBy(F.col("file_id").alias("id")).agg(latest).select("file.*"), batch_id)


def ingest_image_stream(spark: SparkSession, source_dir: str, store_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, fmt: str = "binaryFile",
                        max_files_per_trigger: int | None = None) -> None:
    """Merge every image file that has arrived since the last run."""
    stream = image_stream(spark, source_dir, fmt, max_files_per_trigger)
    run_available(stream, lambda df, bid: _store_images(df, bid, store_dir, quarantine_dir), checkpoint_dir)


def image_store(spark: SparkSession, store_dir: str, with_content: bool = False) -> DataFrame:
    """The current file of each handle, with its bytes on request."""
    files = _index(spark, store_dir).read()
    if with_content:
        files = files.join(_contents(spark, store_dir).select("digest", "content"), "digest")
    return files.select(*STORE_COLUMNS, *(["content"] if with_content else []))
