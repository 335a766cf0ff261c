"""Text and image classifiers on Spark MLlib, and the model bundle.

Text: the first ten word ids of a listing as a bag of ids (a sparse vector
over the id range, built by a fixed-vocabulary ``CountVectorizerModel``)
into a multinomial logistic regression.  Image: grid-pooled pixel features,
standardised, into a perceptron with one hidden layer of 256 units and a
softmax over the K classes.  MLlib fits both by distributed gradient
aggregation; the driver only holds coefficients.  Both models output K
probabilities per row, index = label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import CountVectorizerModel, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.operators.vocabulary import PAD_ID

# Rows per partition of a fitting input.  Iterative fitters run one Spark job
# per iteration with one task per input partition; the training split is
# bounded by the per-class quotas, so a few well-filled partitions keep each
# iteration's task overhead small while larger inputs still spread out.  A row
# costs the perceptron far more than the regression, so it gets fewer of them.
ROWS_PER_FIT_PARTITION = 20_000
PICTURES_PER_FIT_PARTITION = 1_000


def _compact_for_fit(data: DataFrame, rows_per_partition: int = ROWS_PER_FIT_PARTITION) -> tuple[DataFrame, int]:
    """Persist a fitting input once and narrow it to as many partitions as
    its row count needs; returns the narrowed frame and the row count.  The
    caller unpersists ``data`` after fitting."""
    n = data.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    return data.coalesce(parts), n


def id_tokens(ids: str = "ids") -> F.Column:
    """Non-padding ids as strings, the input of the bag-of-ids vectoriser."""
    return F.transform(F.filter(F.col(ids), lambda x: x != F.lit(PAD_ID)), lambda x: x.cast("string"))


def bag_of_ids(vocab_size: int) -> CountVectorizerModel:
    """Vectoriser whose index i is word id i, for ids 0..vocab_size-1."""
    return CountVectorizerModel.from_vocabulary([str(i) for i in range(vocab_size)],
                                                inputCol="id_tokens", outputCol="features")


def train_text_classifier(encoded: DataFrame, vocab_size: int = 10000, max_iter: int = 50,
                          reg_param: float = 0.01) -> PipelineModel:
    """Fit on (ids, label) rows; returns vectoriser + logistic regression."""
    data = encoded.select(id_tokens("ids").alias("id_tokens"),
                          F.col("label").cast("double").alias("label")).persist()
    try:
        compact, _ = _compact_for_fit(data)
        lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg_param,
                                featuresCol="features", labelCol="label")
        return Pipeline(stages=[bag_of_ids(vocab_size), lr]).fit(compact)
    finally:
        data.unpersist()


def text_probabilities(model: PipelineModel, encoded: DataFrame, k: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(row_id, *keep, probs) with K probabilities per row."""
    data = encoded.select("row_id", *keep, id_tokens("ids").alias("id_tokens"))
    return _probs(model.transform(data), k, ("row_id", *keep))


def train_image_classifier(rows: DataFrame, k: int, hidden: int = 256, max_iter: int = 100,
                           seed: int = 42) -> PipelineModel | None:
    """Fit on (features, label) rows of decodable images; None when fewer
    than two such rows exist."""
    data = rows.select(array_to_vector("features").alias("raw"),
                       F.col("label").cast("double").alias("label")).persist()
    try:
        compact, n = _compact_for_fit(data, PICTURES_PER_FIT_PARTITION)
        if n < 2:
            return None
        dim = data.select("raw").first()[0].size
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
        mlp = MultilayerPerceptronClassifier(layers=[dim, hidden, k], maxIter=max_iter, seed=seed,
                                             featuresCol="features", labelCol="label")
        return Pipeline(stages=[scaler, mlp]).fit(compact)
    finally:
        data.unpersist()


def image_probabilities(model: PipelineModel, rows: DataFrame, k: int, keep: tuple[str, ...] = ()) -> DataFrame:
    data = rows.select("row_id", *keep, array_to_vector("features").alias("raw"))
    return _probs(model.transform(data), k, ("row_id", *keep))


def _probs(scored: DataFrame, k: int, keep) -> DataFrame:
    p = vector_to_array("probability").cast("array<double>")
    n = F.size(p)
    padded = F.when(n >= k, F.slice(p, 1, k)).otherwise(
        F.concat(p, F.array_repeat(F.lit(0.0), F.greatest(F.lit(k) - n, F.lit(0)))))
    return scored.select(*keep, padded.alias("probs"))


@dataclass
class ModelBundle:
    """Everything prediction needs, saved and loaded as one unit."""
    version: int
    text_model: PipelineModel
    image_model: PipelineModel | None
    vocabulary: DataFrame
    label_map: DataFrame
    text_weight: float
    image_weight: float

    @property
    def num_classes(self) -> int:
        return self.label_map.count()


WEIGHTS_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()), T.StructField("text_weight", T.DoubleType()),
    T.StructField("image_weight", T.DoubleType()), T.StructField("has_image_model", T.BooleanType())])


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> None:
    """Write models, vocabulary, label map and weights under ``path``."""
    bundle.text_model.write().overwrite().save(f"{path}/text_model")
    if bundle.image_model is not None:
        bundle.image_model.write().overwrite().save(f"{path}/image_model")
    bundle.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
    bundle.label_map.write.mode("overwrite").parquet(f"{path}/label_map")
    spark.createDataFrame([(bundle.version, bundle.text_weight, bundle.image_weight,
                            bundle.image_model is not None)], WEIGHTS_SCHEMA) \
        .write.mode("overwrite").parquet(f"{path}/weights")


class IncompleteBundleError(FileNotFoundError):
    """A part of a model bundle is missing."""


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Read a bundle back; any missing part is an error."""
    from shelfsort.session import exists
    for part in ("text_model", "vocabulary", "label_map", "weights"):
        if not exists(spark, f"{path}/{part}"):
            raise IncompleteBundleError(f"model bundle at {path} lacks {part}")
    w = spark.read.parquet(f"{path}/weights").first()
    image_model = None
    if w["has_image_model"]:
        if not exists(spark, f"{path}/image_model"):
            raise IncompleteBundleError(f"model bundle at {path} lacks image_model")
        image_model = PipelineModel.load(f"{path}/image_model")
    return ModelBundle(int(w["version"]), PipelineModel.load(f"{path}/text_model"), image_model,
                       spark.read.parquet(f"{path}/vocabulary"), spark.read.parquet(f"{path}/label_map"),
                       float(w["text_weight"]), float(w["image_weight"]))
