"""Train, score and predict with the two classifiers and their blend.

Training: prepared splits -> training vocabulary -> ten ids per row ->
text model (each step written under the version's training folder); linked decodable training images -> image model; the blend
weight is searched on a per-class sample of one split's rows scored by both
models; which rows those were is kept with the run; the bundle is
saved under the next version and the run is appended to the run table.
Prediction applies a bundle to any listings and their image features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.functions import text as TX
from shelfsort.functions import vectors as V
from shelfsort.operators import models as mdl
from shelfsort.operators import pixels as px
from shelfsort.operators.images import TRAIN_FOLDER, pictures_of
from shelfsort.operators.labels import decode_labels, fit_label_map
from shelfsort.operators.listings import per_listing
from shelfsort.operators.runs import register_model
from shelfsort.operators.scores import blend_search_sample, search_blend_weights
from shelfsort.operators.vocabulary import encode_tokens, fit_vocabulary
from shelfsort.plans.prepare import prepare_splits

VOCAB_SIZE = 10000
SEQUENCE_LENGTH = 10


def linked_features(rows: DataFrame, features: DataFrame, origin: str) -> DataFrame:
    """Rows joined to the features of their decodable image of ``origin``
    (the smallest path when several files carry the same ids)."""
    ok = (features.where((F.col("origin") == origin) & F.col("ok"))
          .groupBy("productid", "imageid").agg(F.min(F.struct("path", "features")).alias("f"))
          .select("productid", "imageid", F.col("f.features").alias("features")))
    return rows.join(ok, ["productid", "imageid"])


def _as_scores(probs: DataFrame, version: int, modality: str) -> DataFrame:
    return probs.select("row_id", F.lit(version).alias("model_version"), F.lit(modality).alias("modality"), "probs")


def train_models(spark: SparkSession, listings: DataFrame, codes: DataFrame, images: DataFrame,
                 features: DataFrame | None, runs: DataFrame, store: str, t: int = 600, v: int = 50,
                 seed: int = 42, now: dt.datetime | None = None, tune_on: str = "validation") -> DataFrame:
    """Fit both models and the blend, save the bundle and register the run.

    Without ``features`` they are computed here from the bytes in ``images``, for the
    pictures of the rows that the models and the blend learn from.

    The blend weight and the run's accuracy come from the split ``tune_on``.  Where it is
    empty, as in small catalogs, the weight is searched on training rows instead and the run
    states no accuracy.  The version's ``tuning`` table says which rows were used, the
    accuracy on them and whether there is an image model."""
    now = now or dt.datetime.now(dt.timezone.utc)
    version = runs.agg(F.coalesce(F.max("model_version"), F.lit(0))).first()[0] + 1
    work = f"{store}/training/version={version}"
    # The label map, the splits, the vocabulary and the ids are written under
    # the version's training folder and read back: every later step reads
    # files, and a lost executor recomputes from them, not from the catalog.
    fit_label_map(codes).write.mode("overwrite").parquet(f"{work}/label_map")
    label_map = spark.read.parquet(f"{work}/label_map")
    k = label_map.count()
    (prepare_splits(listings, codes, images, t, v, seed, label_map=label_map, with_code=True)
     .write.mode("overwrite").parquet(f"{work}/splits"))
    splits = spark.read.parquet(f"{work}/splits")
    train = splits.where(F.col("split") == "train")
    fit_vocabulary(train, VOCAB_SIZE).write.mode("overwrite").parquet(f"{work}/vocabulary")
    vocab = spark.read.parquet(f"{work}/vocabulary")
    tune_split = "train" if splits.where(F.col("split") == tune_on).isEmpty() else tune_on
    (encode_tokens(splits.where(F.col("split").isin("train", tune_split)), vocab, SEQUENCE_LENGTH, VOCAB_SIZE,
                   keep=("split", "label", "productid", "imageid"))
     .write.mode("overwrite").parquet(f"{work}/encoded"))
    encoded = spark.read.parquet(f"{work}/encoded")
    text_model = mdl.train_text_classifier(encoded.where(F.col("split") == "train"), VOCAB_SIZE)
    if features is None:
        features = px.extract_image_features(px.decode_images(spark, pictures_of(encoded, images)))
    (linked_features(encoded.drop("ids"), features, TRAIN_FOLDER)
     .write.mode("overwrite").parquet(f"{work}/with_images"))
    with_images = spark.read.parquet(f"{work}/with_images")
    image_model = mdl.train_image_classifier(with_images.where(F.col("split") == "train"), k)

    text_scores = _as_scores(mdl.text_probabilities(text_model, encoded.where(F.col("split") == tune_split), k),
                             version, "text")
    if image_model is not None:
        image_scores = _as_scores(mdl.image_probabilities(
            image_model, with_images.where(F.col("split") == tune_split), k), version, "image")
        sample = blend_search_sample(text_scores.unionByName(image_scores), codes, label_map, 50, seed)
        best = search_blend_weights(sample).first()
    else:
        best = None
    if best is not None:
        text_weight, accuracy = float(best["text_weight"]), float(best["accuracy"])
    else:
        text_weight = 1.0
        judged = text_scores.join(encoded.select("row_id", "label"), "row_id")
        accuracy = judged.agg(F.avg((V.argmax("probs") == F.col("label")).cast("double"))).first()[0]

    spark.createDataFrame([(version, tune_split, accuracy, image_model is not None)],
                          "model_version int, tuned_on string, accuracy double, has_image_model boolean") \
        .write.mode("overwrite").parquet(f"{work}/tuning")
    bundle = mdl.ModelBundle(version, text_model, image_model, vocab, label_map, text_weight, 1.0 - text_weight)
    mdl.save_bundle(spark, bundle, f"{store}/models/version={version}")
    n_train = train.count()
    n_val = splits.where(F.col("split") == "validation").count()
    run = register_model(spark, runs, now.strftime("%Y%m%d_%H%M%S"), text_weight,
                         accuracy if tune_split == tune_on else None,
                         n_train, n_val, now)
    run.write.mode("append").parquet(f"{store}/model_runs")
    return spark.read.parquet(f"{store}/model_runs").where(F.col("model_version") == version)


def score_modalities(bundle: mdl.ModelBundle, listings: DataFrame, features: DataFrame | None,
                     origin: str) -> DataFrame:
    """(row_id, model_version, modality, probs) for every distinct listing:
    a text vector always, an image vector when the listing has a decodable
    image and the bundle has an image model."""
    k = bundle.num_classes
    rows = per_listing(listings, "productid", "imageid",
                       TX.clean_text(F.coalesce(TX.merge_text("designation", "description"), F.lit(""))).alias("text"))
    encoded = encode_tokens(rows, bundle.vocabulary, SEQUENCE_LENGTH, VOCAB_SIZE)
    out = _as_scores(mdl.text_probabilities(bundle.text_model, encoded, k), bundle.version, "text")
    if bundle.image_model is not None and features is not None:
        linked = linked_features(rows.select("row_id", "productid", "imageid"), features, origin)
        out = out.unionByName(_as_scores(mdl.image_probabilities(bundle.image_model, linked, k),
                                         bundle.version, "image"))
    return out


def predict_catalog(bundle: mdl.ModelBundle, scores: DataFrame) -> DataFrame:
    """Blend a bundle's two vectors, pick the class and decode its code."""
    text = scores.where(F.col("modality") == "text").select("row_id", F.col("probs").alias("text_probs"))
    image = scores.where(F.col("modality") == "image").select("row_id", F.col("probs").alias("image_probs"))
    p = V.blend_or_text("text_probs", "image_probs", bundle.text_weight)
    picked = text.join(image, "row_id", "left").select(
        "row_id", p.alias("probs"), F.col("image_probs").isNotNull().alias("has_image"))
    picked = picked.select("row_id", V.argmax("probs").alias("label"), "probs", "has_image")
    decoded = decode_labels(picked, bundle.label_map)
    return decoded.select(F.lit(bundle.version).alias("model_version"), "row_id", "label", "category_code",
                          V.prob_at("probs", "label").alias("confidence"), "has_image")
