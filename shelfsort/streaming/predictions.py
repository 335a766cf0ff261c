"""Predictions that stay current while text and image scores of listings arrive apart.

Whatever arrives first waits in the state of the stream's aggregation.  A listing is predicted once its text scores are
there, and again when its image scores follow; the later prediction replaces the earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort import schemas
from shelfsort.functions import vectors as V
from shelfsort.operators.labels import decode_labels, fit_label_map
from shelfsort.streaming.keyed_table import KeyedTable
from shelfsort.streaming.landing import run_available

PREDICTION = T.StructType([
    T.StructField("model_version", T.IntegerType()), T.StructField("row_id", T.LongType()), T.StructField("label", T.IntegerType()),
    T.StructField("category_code", T.StringType()), T.StructField("confidence", T.DoubleType()), T.StructField("has_image", T.BooleanType())])


def joined_halves(scores: DataFrame) -> DataFrame:
    """The text and image vectors of each version and listing as far as they are known."""
    halves = [F.last(F.when(F.col("modality") == half, F.col("probs")), ignorenulls=True).alias(f"{half}_probs") for half in ("text", "image")]
    return scores.groupBy("model_version", "row_id").agg(*halves)


def version_weights(runs: DataFrame) -> DataFrame:
    """The text weight of every completed version, from its latest run that has one."""
    weighted = runs.where((F.col("status") == "completed") & F.col("text_weight").isNotNull() & F.col("model_version").isNotNull())
    return weighted.groupBy("model_version").agg(F.max_by("text_weight", F.struct("training_date", "run_id")).alias("text_weight"))


def predictions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored predictions: one row for each model version and listing."""
    return KeyedTable(spark, folder, ["model_version", "row_id"], PREDICTION)


def predict_on_arrival(spark: SparkSession, source_dir: str, runs: DataFrame, codes: DataFrame, table_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Predict the listings whose scores have arrived in ``source_dir`` since the last run.

    Scores of versions without a text weight wait for nothing and are left out.  The state keeps two
    vectors for each listing; for large catalogs set ``spark.sql.streaming.stateStore.providerClass``
    to Spark's RocksDB store, which holds them on disk."""
    weights, label_map = version_weights(runs), fit_label_map(codes)
    table = predictions_table(spark, table_dir)
    reader = spark.readStream.schema(schemas.CLASS_SCORES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # One row for each version, joined before the state, so that other versions take no room there.
    scores = reader.parquet(source_dir).where(F.col("modality").isin("text", "image")).join(
        F.broadcast(weights.select("model_version")), "model_version")

    def store(changed: DataFrame, batch: int) -> None:
        blended = changed.where(F.col("text_probs").isNotNull()).join(F.broadcast(weights), "model_version").select(
            "model_version", "row_id", F.col("image_probs").isNotNull().alias("has_image"),
            V.blend_or_text("text_probs", "image_probs", F.col("text_weight")).alias("probs"))
        decoded = decode_labels(blended.withColumn("label", V.argmax("probs")), label_map)
        table.upsert(decoded.withColumn("confidence", V.prob_at("probs", "label")), batch)

    run_available(joined_halves(scores), store, checkpoint_dir, output_mode="update")
