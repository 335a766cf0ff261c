"""How confident a prediction must be to be accepted without a manual check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256  # ranges of confidence into which the predictions of one class are cut


def acceptance_thresholds(predicted: DataFrame, percent: int = 95) -> DataFrame:
    """For each ``label``, the smallest ``confidence`` from which at least ``percent`` of 100 predictions
    are ``correct``, with the rows at or above it and the right ones among them.

    The share is a running one from the most confident row down, equal confidences counted together.
    Each class is cut into ranges of about equal size whose sums are carried from one to the next,
    so a class that holds most of the rows is still spread over many tasks."""
    ends = predicted.groupBy("label").agg(
        F.percentile_approx("confidence", [k / RANGES for k in range(1, RANGES)]).alias("ends"))
    counted = predicted.groupBy("label", "confidence").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("right"))
    # One row for each class, like the label map.
    ranged = counted.join(F.broadcast(ends), "label").withColumn(
        "range", F.size(F.filter("ends", lambda end: end <= F.col("confidence")))).drop("ends")
    above = Window.partitionBy("label").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("label", "range").agg(F.sum("n").alias("n"), F.sum("right").alias("right")).select(
        "label", "range", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("n", "right")))
    down = Window.partitionBy("label", "range").orderBy(F.desc("confidence"))
    running = ranged.join(sums, ["label", "range"]).select(
        "label", "confidence", "n", (F.col("n_above") + F.sum("n").over(down)).alias("n_accepted"),
        (F.col("right_above") + F.sum("right").over(down)).alias("n_correct"))
    good = F.col("n_correct") * 100 >= F.col("n_accepted") * percent
    found = running.groupBy("label").agg(
        F.sum("n").alias("n_rows"), F.min(F.when(good, F.struct("confidence", "n_accepted", "n_correct"))).alias("t"))
    return found.select("label", "n_rows", F.col("t.confidence").alias("threshold"),
                        *(F.coalesce(F.col("t")[c], F.lit(0)).alias(c) for c in ("n_accepted", "n_correct")))
