"""Keep the daily feature files current as new listing files arrive.

A table with one feature row for each listing stands behind the files.  A batch cleans only the texts of
listings that it brings.  Since the split quotas depend on all listings, a new one can move others between
splits; splits are decided again from the keys alone, and only rows whose split changes are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.functions.hashing import seeded_hash
from shelfsort.functions.image_names import image_path
from shelfsort.operators.images import TRAIN_FOLDER
from shelfsort.operators.labels import fit_label_map
from shelfsort.operators.sampling import split_by_quota
from shelfsort.plans.features import first_ascii_words, lemmatized_text, staged, write_feature_files
from shelfsort.plans.prepare import labeled_listing_keys
from shelfsort.streaming.keyed_table import KeyedTable
from shelfsort.streaming.landing import batch_folder, land_batch, run_available
from shelfsort.streaming.listings import listing_stream

ROW = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("image_path", T.StringType()),
    T.StructField("label", T.IntegerType()), T.StructField("prdtypecode", T.IntegerType()), T.StructField("split", T.StringType())])


def feature_table(spark: SparkSession, features_dir: str) -> KeyedTable:
    """The rows behind the feature files: one for each labeled listing received so far."""
    return KeyedTable(spark, f"{features_dir}/table", ["row_id"], ROW)


def new_features(listings: DataFrame, known: DataFrame, codes: DataFrame, lemmas: DataFrame, label_map: DataFrame) -> DataFrame:
    """Feature rows, without a split yet, of the labeled ``listings`` that are not ``known``."""
    unknown = listings.join(known.select("row_id"), "row_id", "left_anti")
    words = first_ascii_words(unknown, keep=("productid", "imageid")).dropDuplicates(["row_id"])
    paths = words.select("row_id", image_path(TRAIN_FOLDER, "imageid", "productid").alias("image_path"))
    return (labeled_listing_keys(words, codes, label_map).join(lemmatized_text(words, lemmas), "row_id").join(paths, "row_id")
            .withColumn("split", F.lit(None).cast("string")).select(ROW.fieldNames()))


def moved_rows(rows: DataFrame, t: int, v: int, seed: int) -> DataFrame:
    """The rows whose split is not what the quotas now say, with their new split."""
    keys = rows.select("row_id", "label", F.col("split").alias("was"))
    moved = split_by_quota(keys, ["label"], seeded_hash(seed, "row_id"), t, v).where(~F.col("split").eqNullSafe(F.col("was")))
    return rows.drop("split").join(moved.select("row_id", "split"), "row_id").select(ROW.fieldNames())


def refresh_on_arrival(spark: SparkSession, source_dir: str, codes: DataFrame, lemmas: DataFrame,
                       landed_dir: str, features_dir: str, checkpoint_dir: str, fmt: str = "csv",
                       t: int = 600, v: int = 50, seed: int = 42,
                       max_files_per_trigger: int | None = None) -> None:
    """Land the listing files that have arrived since the last run, then write the feature files.

    ``codes`` and the quotas have to stay the same for the life of the table.  The files are written at
    the end of every run, so one that stops early is made good by the next."""
    label_map, table = fit_label_map(codes), feature_table(spark, features_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, landed_dir)
        arrived, known = spark.read.parquet(batch_folder(landed_dir, batch_id)), table.read(before=batch_id)
        new = staged(new_features(arrived, known, codes, lemmas, label_map), f"{features_dir}/new/{batch_id}")
        table.upsert(moved_rows(known.union(new), t, v, seed), batch_id)

    stream = listing_stream(spark, source_dir, fmt, max_files_per_trigger, clean_nulls=False)
    run_available(stream, on_batch, checkpoint_dir)
    write_feature_files(table.read(), features_dir, label_map)
