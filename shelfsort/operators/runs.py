"""Model runs and training histories: choose, publish, render, early stop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsort import schemas

RUN_COLUMNS = [f.name for f in schemas.MODEL_RUNS.fields]


def resolve_model_run(runs: DataFrame, version: int | None = None) -> DataFrame:
    """The completed run with ``version``, or without one the newest completed
    run (latest training_date, then larger version).  At most one row."""
    done = runs.where(F.col("status") == "completed")
    if version is not None:
        done = done.where(F.col("model_version") == int(version))
    return (done.orderBy(F.desc("training_date"), F.desc("model_version")).limit(1)
            .select("run_id", "model_version", "training_date", "text_weight", "image_weight"))


def register_model(spark: SparkSession, runs: DataFrame, run_id: str, text_weight: float,
                   accuracy: float | None, train_samples: int | None, val_samples: int | None,
                   training_date: dt.datetime) -> DataFrame:
    """The new completed run row: next version (1 + the largest so far, 1 if
    none) with image weight 1 - text weight."""
    nxt = runs.agg((F.coalesce(F.max("model_version"), F.lit(0)) + 1).cast("int").alias("model_version"))
    return nxt.select(
        F.lit(run_id).alias("run_id"), "model_version",
        F.lit(training_date).cast("timestamp").alias("training_date"),
        F.lit("completed").alias("status"),
        F.lit(float(text_weight)).alias("text_weight"),
        (F.lit(1.0) - F.lit(float(text_weight))).alias("image_weight"),
        F.lit(accuracy).cast("double").alias("accuracy"),
        F.lit(train_samples).cast("bigint").alias("train_samples"),
        F.lit(val_samples).cast("bigint").alias("val_samples"))


def publish_run(run: DataFrame, label_map: DataFrame, store: str) -> DataFrame:
    """Save the label map under the run's version, then append the run's one row to the run
    table of ``store``.  Returns the stored row."""
    version = run.first()["model_version"]
    label_map.write.mode("overwrite").parquet(f"{store}/models/version={version}/label_map")
    run.coalesce(1).write.mode("append").parquet(f"{store}/model_runs")
    stored = run.sparkSession.read.schema(schemas.MODEL_RUNS).parquet(f"{store}/model_runs")
    return stored.where(F.col("model_version") == version)


def iso_timestamp(ts) -> F.Column:
    """'yyyy-MM-ddTHH:mm:ss' in UTC, whatever the session's zone, with the
    microseconds appended only when non-zero, trailing zeros trimmed."""
    col = F.col(ts) if isinstance(ts, str) else ts
    base = F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(col), F.lit(1_000_000))
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(col.isNull(), F.lit(None)).when(micros == 0, base).otherwise(F.concat(base, F.lit("."), frac))


def run_history_json(runs: DataFrame) -> DataFrame:
    """Each run as a JSON object in column order, nulls omitted."""
    rec = F.struct(*[iso_timestamp("training_date").alias("training_date") if c == "training_date"
                     else F.col(c) for c in RUN_COLUMNS])
    return runs.select("run_id", F.to_json(rec, {"ignoreNullFields": "true"}).alias("record"))


# Steps per block of a run's history: a window partition holds at most this
# many rows however long one run's history is.
STEP_BLOCK = 4096


def select_best_checkpoint(steps: DataFrame, patience: int = 3, block: int = STEP_BLOCK) -> DataFrame:
    """Per (run_id, model): the best step before early stopping.

    A step improves when its val_loss is below every earlier one; training
    stops at the first step that completes ``patience`` non-improving steps
    in a row, and later steps are ignored.

    A history is cut into blocks of ``block`` step numbers (steps are
    distinct per run and model, so a block holds at most ``block`` rows).
    Running figures -- the lowest earlier loss, the row's position and the
    position of the latest improving row -- are a per-block aggregate,
    carried across blocks by a window over the block table, plus a window
    inside each block.  No run's whole history has to fit in one task.  The
    streak of non-improving rows is the distance to the latest improving
    row."""
    keys = ["run_id", "model"]
    s = (steps.dropDuplicates(["run_id", "model", "step"])
         .where(F.col("val_loss").isNotNull())
         .select(*keys, "step", "val_loss", F.floor(F.col("step") / block).alias("_blk")))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(*keys, "_blk").orderBy("step")
    upto_prev = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = in_block.rowsBetween(Window.unboundedPreceding, 0)

    per_block = s.groupBy(*keys, "_blk").agg(F.min("val_loss").alias("_m"), F.count(F.lit(1)).alias("_n"))
    carried = per_block.select(*keys, "_blk",
                               F.min("_m").over(earlier_blocks).alias("_min_before"),
                               F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_pos_before"))
    s = (s.join(carried, [*keys, "_blk"])
         .withColumn("_best_before", F.least(F.col("_min_before"), F.min("val_loss").over(upto_prev)))
         .withColumn("_pos", F.col("_pos_before") + F.row_number().over(in_block)))
    s = s.withColumn("_improves", F.col("_best_before").isNull() | (F.col("val_loss") < F.col("_best_before")))
    improving_pos = F.when(F.col("_improves"), F.col("_pos"))

    last_in_block = s.groupBy(*keys, "_blk").agg(F.max(improving_pos).alias("_li"))
    carried_imp = last_in_block.select(*keys, "_blk", F.max("_li").over(earlier_blocks).alias("_imp_before"))
    s = (s.join(carried_imp, [*keys, "_blk"])
         .withColumn("_streak", F.col("_pos") - F.greatest(F.col("_imp_before"),
                                                            F.max(improving_pos).over(upto_here))))
    stop = (s.where(F.col("_streak") == patience).groupBy(*keys)
            .agg(F.min("step").alias("_stop_at")))
    s = s.join(stop, keys, "left")
    kept = s.where(F.col("_stop_at").isNull() | (F.col("step") <= F.col("_stop_at")))
    out = kept.groupBy(*keys).agg(
        F.min(F.struct("val_loss", "step")).alias("_best"),
        F.max("step").alias("stop_step"),
        F.max("_stop_at").alias("_stop_at"))
    last = s.groupBy(*keys).agg(F.max("step").alias("_last"))
    return (out.join(last, keys).select(
        *keys,
        F.col("_best.step").cast("int").alias("best_step"),
        F.col("_best.val_loss").alias("best_val_loss"),
        F.col("stop_step").cast("int").alias("stop_step"),
        (F.col("_stop_at").isNotNull() & (F.col("_last") > F.col("_stop_at"))).alias("stopped_early")))
