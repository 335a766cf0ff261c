"""Classification quality from (truth, predicted) pairs.

Everything starts from the confusion counts, at most K x K rows per group,
so the macro and per-class figures never touch the scored rows again.
Macro means run over the classes that occur in the truth or in the
predictions; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions import vectors as V


def accuracy(pairs: DataFrame, by: list[str]) -> DataFrame:
    """n_rows and the share of rows whose prediction equals the truth."""
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("accuracy"))


def cross_entropy(scored: DataFrame, by: list[str], floor: float = 1e-7) -> DataFrame:
    """Mean of -ln(max(p, floor)), p the probability of the true class (0 when
    the label is not an index of the vector)."""
    p = F.coalesce(V.prob_at("probs", "truth"), F.lit(0.0))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(-F.ln(F.greatest(p, F.lit(floor)))).alias("loss"))


def confusion_counts(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Count of each (truth, predicted) pair that occurs."""
    return pairs.groupBy(*by, "truth", "predicted").agg(F.count(F.lit(1)).alias("n_rows"))


def top_confusions(confusion: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """The k most frequent wrong (truth, predicted) pairs per group, most
    frequent first, ties by (truth, predicted), with their share of the
    group's rows and of the true class's rows.

    The input is already one row per pair (at most K x K per group); the
    ranking filter is a window group limit, partial before its shuffle."""
    group_rows = confusion.groupBy(*by).agg(F.sum("n_rows").alias("_group_rows"))
    class_rows = confusion.groupBy(*by, "truth").agg(F.sum("n_rows").alias("_class_rows"))
    wrong = confusion.where(F.col("truth") != F.col("predicted"))
    order = Window.partitionBy(*by).orderBy(F.desc("n_rows"), "truth", "predicted")
    top = wrong.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return (top.join(group_rows, by).join(class_rows, [*by, "truth"])
            .select(*by, F.col("rank").cast("int").alias("rank"), "truth", "predicted", "n_rows",
                    (F.col("n_rows") / F.col("_group_rows")).alias("share_of_rows"),
                    (F.col("n_rows") / F.col("_class_rows")).alias("share_of_class")))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_stats(confusion: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class: tp, fp, fn, precision, recall and f1."""
    truth_side = confusion.groupBy(*by, F.col("truth").alias("label")).agg(
        F.sum("n_rows").alias("support"),
        F.sum(F.when(F.col("truth") == F.col("predicted"), F.col("n_rows")).otherwise(0)).alias("tp"))
    pred_side = confusion.groupBy(*by, F.col("predicted").alias("label")).agg(
        F.sum("n_rows").alias("n_predicted"))
    s = truth_side.join(pred_side, [*by, "label"], "full").select(
        *by, "label",
        F.coalesce("tp", F.lit(0)).alias("tp"),
        (F.coalesce("n_predicted", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fp"),
        (F.coalesce("support", F.lit(0)) - F.coalesce("tp", F.lit(0))).alias("fn"))
    return s.select(
        *by, "label", "tp", "fp", "fn",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"))


def macro_metrics(stats: DataFrame, by: list[str]) -> DataFrame:
    """Unweighted means of precision, recall and f1 over the classes present."""
    return stats.groupBy(*by).agg(
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"))


def per_class_f1(stats: DataFrame, by: list[str], label_map: DataFrame) -> DataFrame:
    """f1 of every label 0..K-1 per group, 0 for classes with no tp, fp or fn.

    K is the label map's size, read as a scalar subquery; the label range is
    generated per group row rather than joined."""
    k = label_map.select(F.count(F.lit(1))).scalar()
    groups = stats.select(*by).distinct().withColumn("_k", k)
    every = groups.select(*by, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("label"))
    return (every.join(stats.select(*by, "label", "f1"), [*by, "label"], "left")
            .select(*by, F.col("label").cast("int").alias("label"),
                    F.coalesce("f1", F.lit(0.0)).alias("f1")))
