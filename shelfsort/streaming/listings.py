"""Listing files arriving in a drop folder -> a deduplicated listing table.

Files are read with the declared listing schema (CSV in production, Parquet
also accepted), missing-value texts in the description become null, and
each micro-batch is landed by batch id.  The table's rows are the distinct
listings landed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort import schemas
from shelfsort.operators.listings import LISTING_COLUMNS
from shelfsort.plans.load import clean_listing_nulls
from shelfsort.streaming.landing import land_batch, read_landed, run_available

CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"'}


def listing_stream(spark: SparkSession, source_dir: str, fmt: str = "csv",
                   max_files_per_trigger: int | None = None, clean_nulls: bool = True) -> DataFrame:
    """A streaming DataFrame of listing rows from files added to a folder.

    With ``clean_nulls`` the missing-value texts of descriptions become null
    as the load job does; the feature refresh keeps the texts as delivered."""
    reader = spark.readStream.schema(schemas.LISTINGS).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source_dir)
    return clean_listing_nulls(stream) if clean_nulls else stream


def ingest_listing_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                          fmt: str = "csv", max_files_per_trigger: int | None = None) -> None:
    """Land every listing file that has arrived since the last run."""
    stream = listing_stream(spark, source_dir, fmt, max_files_per_trigger)
    run_available(stream, lambda df, bid: land_batch(df, bid, table_dir), checkpoint_dir)


LANDED_SCHEMA = T.StructType(schemas.LISTINGS.fields + [T.StructField("batch_id", T.LongType())])


def landed_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct listings landed so far (rows sharing a row_id are copies)."""
    landed = read_landed(spark, table_dir, LANDED_SCHEMA)
    return landed.select(*LISTING_COLUMNS).dropDuplicates(["row_id"])


def empty_listings(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.LISTINGS).select(*[F.col(c) for c in LISTING_COLUMNS])
