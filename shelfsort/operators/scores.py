"""Stored class probabilities: pair modalities, blend, pick and decode classes.

Score tables hold one probability vector per (row_id, model_version,
modality).  Text and image vectors of a version are paired with an
equi-join on (model_version, row_id), never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions import vectors as V
from shelfsort.functions.hashing import seeded_hash
from shelfsort.operators.blending import best_text_weight
from shelfsort.operators.labels import labeled_rows
from shelfsort.operators.sampling import top_n_within


def align_scores(scores: DataFrame) -> DataFrame:
    """Per (model_version, row_id) with a text vector: text and image vectors
    (image null when the version has none for the row)."""
    text = scores.where(F.col("modality") == "text").select(
        "model_version", "row_id", F.col("probs").alias("text_probs"))
    image = scores.where(F.col("modality") == "image").select(
        "model_version", "row_id", F.col("probs").alias("image_probs"))
    return text.join(image, ["model_version", "row_id"], "left")


def blend_probabilities(aligned: DataFrame, text_weight: float | None = None) -> DataFrame:
    """``probs``: the blend of text and image vectors (the text vector alone
    without an image).  The weight is a constant or, when ``text_weight`` is
    None, the row's own ``text_weight`` column."""
    w = F.col("text_weight") if text_weight is None else F.lit(float(text_weight))
    return aligned.withColumn("probs", V.blend_or_text("text_probs", "image_probs", w))


def argmax_class(scores: DataFrame) -> DataFrame:
    """Index of the first maximum of each vector, and that maximum."""
    return scores.select("row_id", "model_version", "modality",
                         V.argmax("probs").alias("label"),
                         F.array_max("probs").alias("max_prob"))


def with_truth(scores: DataFrame, codes: DataFrame, label_map: DataFrame) -> DataFrame:
    """Score rows of labeled listings with the true label as ``truth``."""
    truth = labeled_rows(codes, label_map).select("row_id", F.col("label").alias("truth"))
    return scores.join(truth, "row_id")


def predictions_with_truth(scores: DataFrame, codes: DataFrame, label_map: DataFrame) -> DataFrame:
    """(model_version, modality, row_id, truth, predicted, probs) for labeled rows.

    The class is picked before the join to the labels, so a query that uses
    only the picked class (accuracy, confusion, macro metrics) has the
    vectors pruned away before the join and never shuffles them."""
    picked = scores.select("model_version", "modality", "row_id", V.argmax("probs").alias("predicted"), "probs")
    return (with_truth(picked, codes, label_map)
            .select("model_version", "modality", "row_id", "truth", "predicted", "probs"))


def blend_search_sample(scores: DataFrame, codes: DataFrame, label_map: DataFrame,
                        per_class: int = 50, seed: int = 42) -> DataFrame:
    """Rows of each version with both vectors and one code, at most
    ``per_class`` per (version, code) by the seeded hash, with their text and
    image vectors and true label.

    The draw runs on key columns only: (version, row_id) pairs that have a
    text and an image row, joined to the one-code listings.  The drawn keys
    (at most ``per_class`` x codes x versions rows) are then broadcast to
    pick their two vectors from the score table map-side, so probability
    vectors of undrawn rows are never shuffled."""
    keys = ["model_version", "row_id"]
    text_keys = scores.where(F.col("modality") == "text").select(*keys)
    image_keys = scores.where(F.col("modality") == "image").select(*keys)
    truth = labeled_rows(codes, label_map).select("row_id", "prdtypecode", F.col("label").alias("truth"))
    candidates = text_keys.join(image_keys, keys).join(truth, "row_id")
    drawn = F.broadcast(top_n_within(candidates, ["model_version", "prdtypecode"],
                                     seeded_hash(seed, "row_id"), per_class))

    def vectors(modality: str, name: str) -> DataFrame:
        return scores.where(F.col("modality") == modality).select(*keys, F.col("probs").alias(name))

    return (vectors("text", "text_probs").join(drawn, keys)
            .join(vectors("image", "image_probs").join(drawn.select(*keys), keys), keys)
            .select("model_version", "row_id", "text_probs", "image_probs", "prdtypecode", "truth"))


def search_blend_weights(sample: DataFrame, steps: int = 100) -> DataFrame:
    """Per version, the text weight ``i / steps`` (i in 0..steps) with the most correct blended
    predictions, the smallest weight on ties."""
    return best_text_weight(sample, ["model_version"], steps).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))
