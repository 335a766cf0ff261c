"""Catalog queries: text classifier.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import labels as lab
from shelfsort.operators import vocabulary as voc
from shelfsort.plans import prepare as prep
from shelfsort.queries.common import SPLIT_SEED, TRAIN_QUOTA, VALIDATION_QUOTA, catalog_tables
from shelfsort.queries.vocabulary import SEQUENCE_LENGTH, VOCAB_SIZE
from shelfsort.session import new_run_folder


def train_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text model fitted on the training split, applied to every prepared row.

    The prepared splits and then their ten ids per row are written once to a
    new run folder under the shared root and read back, so the vocabulary,
    the fit and the scoring pass read files instead of recomputing the
    split ranks, and a lost executor's work is recomputed from those files."""
    from shelfsort.operators import models as mdl

    tb = catalog_tables(spark, data_dir)
    run = new_run_folder(spark, "text-classifier")
    label_map = lab.fit_label_map(tb.listing_codes)
    k = label_map.select(F.count(F.lit(1))).first()[0]
    prepared = prep.prepare_splits(tb.product_listings, tb.listing_codes, tb.image_files,
                                   TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED, label_map=label_map)
    prepared.select("row_id", "split", "label", "text").write.mode("overwrite").parquet(f"{run}/prepared")
    rows = spark.read.parquet(f"{run}/prepared")
    vocab = voc.fit_vocabulary(rows.where(F.col("split") == "train"), VOCAB_SIZE)
    vocab.write.mode("overwrite").parquet(f"{run}/vocabulary")
    encoded = voc.encode_tokens(rows, spark.read.parquet(f"{run}/vocabulary"), SEQUENCE_LENGTH, VOCAB_SIZE,
                                keep=("split", "label"))
    encoded.write.mode("overwrite").parquet(f"{run}/encoded")
    encoded = spark.read.parquet(f"{run}/encoded")
    model = mdl.train_text_classifier(encoded.where(F.col("split") == "train"), VOCAB_SIZE)
    probs = mdl.text_probabilities(model, encoded, k, keep=("split", "label"))
    return probs.select("row_id", "split", "label",
                        (F.array_position("probs", F.array_max("probs")) - 1).cast("int").alias("predicted"),
                        F.array_max("probs").alias("max_prob"))
