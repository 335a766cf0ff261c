"""The text weight at which most blended predictions are right, found exactly.

A blend moves in a straight line from the image vector to the text vector, so the weights at which one
class comes first are a single interval.  Each row adds the two ends of its interval, and a running sum over
the weights gives the right predictions at every weight; no row is repeated for each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions import vectors as V

# Below this difference rounding may decide which of two classes comes first at any weight.
CLOSE = 1e-12


def winning_steps(text: Column, image: Column, truth: Column, steps: int) -> Column:
    """Where ``truth`` starts and stops to win: an array of (``at``, ``change``) over the weights
    ``at / steps``, empty when it never does.

    Ends are found by arithmetic and then judged, with their neighbours, by the blended vectors
    themselves, so rounding and ties (the first class wins) count as in a prediction."""
    own_text, own_image = V.prob_at(text, truth), V.prob_at(image, truth)
    # How far the true class leads each other one at weight 0, and by how much that grows up to weight 1.
    leads = F.filter(
        F.zip_with(text, image, lambda t, m: F.struct((own_image - m).alias("start"), ((own_text - t) - (own_image - m)).alias("rise"))),
        lambda x: (x["start"] != 0) | (x["rise"] != 0))
    crossing = lambda x: -x["start"] / x["rise"]
    lower = F.array_max(F.transform(F.filter(leads, lambda x: x["rise"] > 0), crossing))
    upper = F.array_min(F.transform(F.filter(leads, lambda x: x["rise"] < 0), crossing))
    close = F.exists(leads, lambda x: (F.abs(x["start"]) <= CLOSE) & (F.abs(x["start"] + x["rise"]) <= CLOSE))

    def wins(step: Column) -> Column:
        return V.argmax(V.blend(text, image, step.cast("double") * F.lit(1.0 / steps))) == truth

    first = F.floor(F.least(F.greatest(F.coalesce(lower, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)) * steps).cast("int")
    last = F.floor(F.least(F.greatest(F.coalesce(upper, F.lit(1.0)), F.lit(0.0)), F.lit(1.0)) * steps).cast("int")
    ends = F.array(*[end + k for end in (first, last) for k in (-1, 0, 1)])
    judged = F.filter(F.array_distinct(ends), lambda i: (i >= 0) & (i <= steps) & wins(i))
    # Between the judged ends the true class wins, or it wins nowhere.
    interval = F.when(F.size(judged) > 0, F.array(
        F.struct(F.array_min(judged).alias("at"), F.lit(1).alias("change")),
        F.struct((F.array_max(judged) + 1).alias("at"), F.lit(-1).alias("change")))).otherwise(F.array())
    singly = F.flatten(F.transform(F.filter(F.sequence(F.lit(0), F.lit(steps)), wins), lambda i: F.array(
        F.struct(i.alias("at"), F.lit(1).alias("change")), F.struct((i + 1).alias("at"), F.lit(-1).alias("change")))))
    return F.when(truth < F.size(text), F.when(close, singly).otherwise(interval)).otherwise(F.array())


def best_text_weight(rows: DataFrame, by: list[str], steps: int = 100) -> DataFrame:
    """For each group, the smallest text weight ``i / steps`` with the most right predictions.

    ``rows`` hold ``text_probs``, ``image_probs`` and ``truth``; columns besides ``by``: ``text_weight``,
    ``image_weight``, ``n_correct`` and ``n_rows``."""
    events = rows.select(*by, F.explode(F.concat(
        F.array(F.struct(F.lit(0).alias("at"), F.lit(0).alias("change"), F.lit(1).alias("row"))),
        F.transform(winning_steps(F.col("text_probs"), F.col("image_probs"), F.col("truth"), steps),
                    lambda e: F.struct(e["at"].alias("at"), e["change"].alias("change"), F.lit(0).alias("row"))))).alias("e"))
    at_step = events.where(F.col("e.at") <= steps).groupBy(*by, F.col("e.at").alias("at")).agg(
        F.sum("e.change").alias("change"), F.sum("e.row").alias("n"))
    upto = Window.partitionBy(*by).orderBy("at")  # at most one row for each step
    running = at_step.withColumn("right", F.sum("change").over(upto))
    best = running.groupBy(*by).agg(F.min(F.struct((-F.col("right")).alias("wrong"), "at")).alias("b"), F.sum("n").alias("n_rows"))
    weight = F.col("b.at").cast("double") * F.lit(1.0 / steps)
    return best.select(*by, weight.alias("text_weight"), (F.lit(1.0) - weight).alias("image_weight"),
                       (-F.col("b.wrong")).alias("n_correct"), "n_rows")


def tune_blend(rows: DataFrame, steps: int = 100) -> DataFrame:
    """Weights tuned on train and on validation rows of each model version, judged on its test rows.

    ``rows`` hold ``model_version``, ``split``, ``text_probs``, ``image_probs`` and ``truth``."""
    by = ["model_version", "tune_on"]
    tuned = best_text_weight(rows.where(F.col("split").isin("train", "validation")).withColumnRenamed("split", "tune_on"), by, steps)
    # Two rows for each version, so they go to the test rows.
    tested = rows.where(F.col("split") == "test").join(F.broadcast(tuned.select(*by, "text_weight")), "model_version")
    right = V.argmax(V.blend("text_probs", "image_probs", F.col("text_weight"))) == F.col("truth")
    tested = tested.groupBy(*by).agg(F.count(F.lit(1)).alias("n_test"), F.avg(right.cast("double")).alias("test_accuracy"))
    return tuned.join(tested, by, "left").select(
        *by, "text_weight", "image_weight", F.col("n_rows").alias("n_tuned"),
        (F.col("n_correct") / F.col("n_rows")).alias("tuned_accuracy"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"), "test_accuracy")
