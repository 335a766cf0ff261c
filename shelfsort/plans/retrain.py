"""Train on splits that were recorded for a model version, and predict its held-out listings.

Both classifiers learn from the recorded train rows and the blend weight from the validation rows, so
versions trained on the same splits can be compared.  The test rows are predicted by the published bundle,
read back as a service would."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import vectors as V
from shelfsort.operators import models as mdl
from shelfsort.operators.blending import best_text_weight
from shelfsort.operators.images import TRAIN_FOLDER
from shelfsort.operators.labels import fit_label_map, labeled_rows
from shelfsort.operators.publishing import load_published, publish_model
from shelfsort.operators.vocabulary import encode_tokens, fit_vocabulary
from shelfsort.plans.prepare import cleaned_listings
from shelfsort.plans.train import SEQUENCE_LENGTH, VOCAB_SIZE, linked_features, predict_catalog, score_modalities
from shelfsort.session import new_run_folder
from shelfsort.sources.tables import replace_table


class EmptySplitError(ValueError):
    """A split that training needs has no rows."""


def first_pictures(features: DataFrame) -> DataFrame:
    """Of the pictures with the same folder and ids, the one with the smallest path."""
    first = F.min_by(F.struct("path", "ok", "features"), "path").alias("f")
    return features.groupBy("origin", "productid", "imageid").agg(first).select("origin", "productid", "imageid", "f.*")


def fit_on_splits(spark: SparkSession, rows: DataFrame, features: DataFrame, label_map: DataFrame, work: str) -> tuple[mdl.ModelBundle, dict]:
    """Both classifiers and their blend from labeled rows (``row_id``, ``text``, ``productid``, ``imageid``,
    ``label``, ``split``), with the accuracy on validation rows and the number of rows of both splits.

    Every step is written under ``work`` and read back."""
    sizes = dict(rows.groupBy("split").count().collect())
    for split in ("train", "validation"):
        if not sizes.get(split):
            raise EmptySplitError(f"the {split} split has no rows")
    k, train = label_map.count(), F.col("split") == "train"
    vocabulary = replace_table(fit_vocabulary(rows.where(train), VOCAB_SIZE), f"{work}/vocabulary")
    encoded = replace_table(encode_tokens(rows, vocabulary, SEQUENCE_LENGTH, VOCAB_SIZE, keep=("split", "label")), f"{work}/encoded")
    pictured = replace_table(linked_features(rows.select("row_id", "split", "label", "productid", "imageid"), features, TRAIN_FOLDER),
                             f"{work}/pictured")
    text_model = mdl.train_text_classifier(encoded.where(train), VOCAB_SIZE)
    image_model = mdl.train_image_classifier(pictured.where(train), k)

    judged = mdl.text_probabilities(text_model, encoded.where(~train), k, keep=("label",)).select(
        "row_id", F.col("label").alias("truth"), F.col("probs").alias("text_probs"))
    if image_model is None:
        judged = judged.withColumn("image_probs", F.lit(None).cast("array<double>"))
    else:
        image = mdl.image_probabilities(image_model, pictured.where(~train), k).select("row_id", F.col("probs").alias("image_probs"))
        judged = judged.join(image, "row_id", "left")
    judged = replace_table(judged, f"{work}/judged")
    best = best_text_weight(judged.where(F.col("image_probs").isNotNull()), []).first()
    weight = float(best["text_weight"]) if best else 1.0
    right = V.argmax(V.blend_or_text("text_probs", "image_probs", weight)) == F.col("truth")
    accuracy = judged.agg(F.avg(right.cast("double"))).first()[0]
    bundle = mdl.ModelBundle(0, text_model, image_model, vocabulary, label_map, weight, 1.0 - weight)
    return bundle, {"accuracy": accuracy, "train_samples": sizes["train"], "val_samples": sizes["validation"]}


def retrain(spark: SparkSession, listings: DataFrame, codes: DataFrame, features: DataFrame, splits: DataFrame,
            store: str, now: dt.datetime | None = None) -> int:
    """Train on the listings that ``splits`` (``row_id``, ``split``) name and publish the next version.

    Only train and validation rows are read: those of the test split influence nothing."""
    now, work = now or dt.datetime.now(dt.timezone.utc), new_run_folder(spark, "retraining")
    label_map = replace_table(fit_label_map(codes), f"{work}/label_map")
    keys = labeled_rows(codes, label_map).join(splits.where(F.col("split") != "test").select("row_id", "split"), "row_id")
    keys = replace_table(keys.select("row_id", "label", "split"), f"{work}/keys")
    chosen = listings.join(keys.select("row_id"), "row_id", "left_semi")
    rows = replace_table(cleaned_listings(chosen).join(keys, "row_id"), f"{work}/rows")
    bundle, figures = fit_on_splits(spark, rows, first_pictures(features), label_map, work)
    return publish_model(spark, store, bundle, now.strftime("%Y%m%d_%H%M%S"), when=now, **figures)


def predict_test_rows(spark: SparkSession, store: str, version: int, listings: DataFrame, codes: DataFrame,
                      features: DataFrame, splits: DataFrame) -> DataFrame:
    """Each labeled test listing as the published version predicts it, from its text alone where it has no
    picture that can be decoded."""
    bundle = load_published(spark, store, version)
    tests = splits.where(F.col("split") == "test").select("row_id")
    truth = labeled_rows(codes, bundle.label_map).join(tests, "row_id").select("row_id", "label")
    scores = score_modalities(bundle, listings.join(truth, "row_id", "left_semi"), first_pictures(features), TRAIN_FOLDER)
    # Written, as each vector is used twice.
    scores = replace_table(scores, f"{new_run_folder(spark, 'tested')}/scores")
    predicted = predict_catalog(bundle, scores).select("row_id", F.col("label").alias("predicted"), "confidence", "has_image")
    return truth.join(predicted, "row_id").select(
        "row_id", "label", "predicted", F.least("confidence", F.lit(1.0)).alias("confidence"), "has_image")
