"""Load a delivery folder, three CSV files and two image folders, as five typed tables.

A load writes its tables to a folder of its own.  The record that it completed, added when all of them
are there, also publishes them: readers take the tables of the last completed load, so one that fails
changes nothing."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort import schemas
from shelfsort.functions.text import NULL_TOKENS
from shelfsort.operators.images import TEST_FOLDER, TRAIN_FOLDER
from shelfsort.plans.load import image_records, read_catalog_csv, read_image_folder
from shelfsort.session import exists

# Where a delivery has each table, and the schema of those that are CSV files.
FILES = {
    "products_train": ("product_listings.csv", schemas.LISTINGS),
    "targets": ("listing_codes.csv", schemas.CODES),
    "products_test": ("new_listings.csv", schemas.LISTINGS),
    "images_train": (TRAIN_FOLDER, None),
    "images_test": (TEST_FOLDER, None),
}
IMAGES = "filename string, productid long, imageid long, length long, content binary, status string"
LOG = "status string, event_time timestamp, folder string, files array<string>, rejected_images long, error_message string"


def load_delivery(spark: SparkSession, delivery: str, store: str, now: dt.datetime | None = None) -> None:
    """Load the files in ``delivery`` and publish them as the current tables of ``store``.

    Repeated rows are loaded once, and missing-value texts as null.  Images whose names or bytes are
    not usable are listed without their content in the ``status`` folders beside the loaded ones and counted in
    the load log.  A missing file or a failed write is logged with its error and raised."""
    folder = f"{store}/loads/{uuid.uuid4().hex}"
    files = [name for name, _ in FILES.values()]

    def log(status: str, rejected: int | None = None, error: str | None = None) -> None:
        when = now or dt.datetime.now(dt.timezone.utc)
        (spark.createDataFrame([(status, when, folder, files, rejected, error)], LOG).coalesce(1)
         .write.mode("append").parquet(f"{store}/load_log"))

    try:
        missing = [name for name in files if not exists(spark, f"{delivery}/{name}")]
        if missing:
            raise FileNotFoundError(f"{delivery} lacks {', '.join(missing)}")
        for target, (name, schema) in FILES.items():
            if schema:
                rows = read_catalog_csv(spark, f"{delivery}/{name}", schema, NULL_TOKENS).distinct()
                rows.write.parquet(f"{folder}/{target}")
            else:
                images = image_records(read_image_folder(spark, f"{delivery}/{name}"))
                content = F.when(F.col("status") == "loaded", F.col("content"))
                images.withColumn("content", content).write.partitionBy("status").parquet(f"{folder}/{target}")
        rejected = sum(spark.read.schema(IMAGES).parquet(f"{folder}/{target}").where("status <> 'loaded'").count()
                       for target, (_, schema) in FILES.items() if not schema)
    except Exception as error:
        log("failed", error=str(error))
        raise
    log("completed", rejected)


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """Every load of a store, failed ones included."""
    return spark.read.schema(LOG).parquet(f"{store}/load_log")


def loaded_table(spark: SparkSession, store: str, target: str) -> DataFrame:
    """A table of the last completed load; images with their bytes."""
    last = load_log(spark, store).where("status = 'completed'").orderBy(F.desc("event_time"), "folder").first()
    if last is None:
        raise FileNotFoundError(f"no load of {store} has completed")
    schema = FILES[target][1]
    if schema:
        return spark.read.schema(schema).parquet(f"{last.folder}/{target}")
    return spark.read.schema(IMAGES).parquet(f"{last.folder}/{target}").where("status = 'loaded'").drop("status")


def loaded_rows(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all five tables under each other, without image bytes."""
    tables = [loaded_table(spark, store, target).drop("content").withColumn("target", F.lit(target)) for target in FILES]
    found = tables[0]
    for table in tables[1:]:
        found = found.unionByName(table, allowMissingColumns=True)
    return found.select("target", "row_id", "designation", "description", "productid", "imageid", "prdtypecode", "filename", "length")
