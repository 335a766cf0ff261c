"""Predict and evaluate from stored class probabilities.

A model version is resolved once (one row of the run table); its blend
weight becomes a literal of the plan, so scoring is a single pass of
narrow expressions plus one equi-join of the two modalities and one join to
the label map (a table of K rows).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import vectors as V
from shelfsort.functions.hashing import seeded_hash
from shelfsort.operators import metrics as M
from shelfsort.operators.labels import decode_labels, fit_label_map, labeled_codes
from shelfsort.operators.runs import resolve_model_run
from shelfsort.operators.scores import align_scores, blend_probabilities
from shelfsort.session import new_run_folder


class ModelVersionError(ValueError):
    """The requested model version is missing or did not complete."""


def serving_run(runs: DataFrame, version: int | None = None) -> Row:
    """The run to serve, as one driver-side row; raises when there is none."""
    row = resolve_model_run(runs, version).first()
    if row is None:
        what = f"version {version}" if version is not None else "any version"
        raise ModelVersionError(f"no completed model run for {what}")
    return row


def predict_from_scores(scores: DataFrame, codes: DataFrame, run: Row,
                        label_map: DataFrame | None = None) -> DataFrame:
    """One prediction per row_id with a text vector of the run's version."""
    label_map = label_map if label_map is not None else fit_label_map(codes)
    version = int(run["model_version"])
    aligned = align_scores(scores.where(F.col("model_version") == version))
    blended = blend_probabilities(aligned, float(run["text_weight"]))
    picked = blended.select(
        "model_version", "row_id",
        V.argmax("probs").alias("label"),
        "probs",
        F.col("image_probs").isNotNull().alias("has_image"))
    decoded = decode_labels(picked, label_map)
    return decoded.select("model_version", "row_id", "label", "category_code",
                          V.prob_at("probs", "label").alias("confidence"), "has_image")


def publish_predictions(predictions: DataFrame, run_date: dt.datetime) -> DataFrame:
    """Prediction rows stamped with version and run date."""
    return predictions.select(F.col("model_version").alias("version"),
                              F.lit(run_date).cast("timestamp").alias("date"),
                              "row_id", "label", "category_code")


def write_predictions(spark: SparkSession, stamped: DataFrame, table_dir: str,
                      json_dir: str | None = None) -> None:
    """Append stamped predictions to the predictions table.

    The table is partitioned by version and exact time and each such folder is
    replaced as a whole, so publishing again under the same time leaves one copy
    and every other publish stays.  Optionally the same rows go to a
    JSON folder as well."""
    (stamped.withColumn("run_date", F.unix_micros("date"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version", "run_date").parquet(table_dir))
    if json_dir:
        stamped.write.mode("overwrite").json(json_dir)


def read_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    return (spark.read.parquet(table_dir)
            .select(F.col("version").cast("int"), "date", "row_id", "label", "category_code"))


def evaluation_candidates(scores: DataFrame, codes: DataFrame, version: int,
                          n: int | None = 1000, seed: int = 43) -> DataFrame:
    """row_ids with a text vector of the version and one code: the n with the
    smallest seeded hash (a distributed top-n), or all of them without n."""
    text_rows = (scores.where((F.col("model_version") == version) & (F.col("modality") == "text"))
                 .select("row_id").distinct())
    rows = text_rows.join(labeled_codes(codes), "row_id")
    if n is None:
        return rows
    return (rows.withColumn("_h", seeded_hash(seed, "row_id"))
            .orderBy("_h", "row_id").limit(n).drop("_h"))


def evaluation_pairs(scores: DataFrame, codes: DataFrame, run: Row, n: int | None = 1000,
                     seed: int = 43) -> DataFrame:
    """(model_version, row_id, truth, predicted, category_code) of the evaluation sample."""
    label_map = fit_label_map(codes)
    version = int(run["model_version"])
    sample = evaluation_candidates(scores, codes, version, n, seed)
    truth = sample.join(label_map.select("prdtypecode", F.col("label").alias("truth")), "prdtypecode")
    preds = predict_from_scores(scores.join(sample.select("row_id"), "row_id", "left_semi"), codes, run, label_map)
    return preds.join(truth.select("row_id", "truth"), "row_id").select(
        "model_version", "row_id", "truth", F.col("label").alias("predicted"), "category_code")


EVAL_METRICS = ["accuracy", "precision_macro", "recall_macro", "f1_macro", "sample_size"]


def evaluation_metrics(pairs: DataFrame) -> DataFrame:
    """One row per metric: accuracy, macro precision / recall / f1, sample size."""
    by = ["model_version"]
    acc = M.accuracy(pairs, by)
    macro = M.macro_metrics(M.class_stats(M.confusion_counts(pairs, by), by), by)
    wide = acc.join(macro, by).withColumn("sample_size", F.col("n_rows").cast("double"))
    return wide.unpivot(by, EVAL_METRICS, "metric", "value").select(
        F.col("model_version").cast("int"), "metric", F.col("value").cast("double"))


def run_evaluation(spark: SparkSession, scores: DataFrame, codes: DataFrame, runs: DataFrame,
                   log_dir: str, version: int | None = None, n: int | None = 1000, seed: int = 43,
                   now: dt.datetime | None = None) -> DataFrame:
    """Evaluate a version and append an evaluation record.

    The record holds the metrics as a map, the per-class F1 map and the total
    and mean inference time of the scoring pass, timed around the action
    that writes its predictions.  Returns the metric rows."""
    run = serving_run(runs, version)
    folder = new_run_folder(spark, "evaluated")
    pairs = evaluation_pairs(scores, codes, run, n, seed)
    started = time.perf_counter()
    pairs.write.parquet(folder)
    total_ms = (time.perf_counter() - started) * 1000.0
    pairs = spark.read.parquet(folder)
    n_rows = pairs.count()
    metrics = evaluation_metrics(pairs)
    by = ["model_version"]
    f1 = M.per_class_f1(M.class_stats(M.confusion_counts(pairs, by), by), by, fit_label_map(codes))
    f1_map = f1.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("label").cast("string"), F.col("f1")))).alias("per_class_f1"))
    metric_map = metrics.groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.struct("metric", "value"))).alias("metrics"))
    record = metric_map.join(f1_map, by).select(
        F.col("model_version").cast("int"),
        F.lit(now or dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("evaluation_date"),
        "metrics", "per_class_f1",
        F.struct(F.lit(total_ms / max(n_rows, 1)).alias("mean_inference_time_ms"),
                 F.lit(total_ms).alias("total_inference_time_ms"),
                 F.lit(n_rows).cast("bigint").alias("sample_size")).alias("inference_performance"))
    record.write.mode("append").parquet(log_dir)
    return metrics


def inference_timing(spark: SparkSession, scores: DataFrame, codes: DataFrame, runs: DataFrame,
                     log_dir: str) -> DataFrame:
    """Total and mean time in which each completed version predicts all its labeled listings.

    Each version is evaluated on all of them, and the times are read from the
    records that this appends to ``log_dir``, a new folder.  Versions without a
    text weight or without such listings have no row."""
    weighted = runs.where((F.col("status") == "completed") & F.col("text_weight").isNotNull())
    versions = [r[0] for r in weighted.select("model_version").distinct().orderBy("model_version").collect()]
    if not versions:
        return spark.createDataFrame([], "model_version int, sample_size long, total_inference_time_ms double, "
                                         "mean_inference_time_ms double")
    for version in versions:
        run_evaluation(spark, scores, codes, weighted, log_dir, version, n=None)
    timed = F.col("inference_performance")
    return spark.read.parquet(log_dir).select(
        "model_version", timed["sample_size"].alias("sample_size"),
        timed["total_inference_time_ms"].alias("total_inference_time_ms"),
        timed["mean_inference_time_ms"].alias("mean_inference_time_ms"))
