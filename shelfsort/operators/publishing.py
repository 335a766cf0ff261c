"""Finished training runs as model versions that several writers may publish at once.

A version's number belongs to the writer that creates its claim file.  Its run row is written last, so a
version that can be found in the run table has a whole bundle.  A failed publication leaves only a number
that is never used."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort import schemas
from shelfsort.operators.models import ModelBundle, load_bundle, save_bundle
from shelfsort.session import create_new


def published_runs(spark: SparkSession, store: str) -> DataFrame:
    """The run table of a store: a folder of files, in which each publication has one of its own."""
    return spark.read.schema(schemas.MODEL_RUNS).option("recursiveFileLookup", "true").parquet(f"{store}/model_runs")


def claim_version(spark: SparkSession, store: str) -> int:
    """The next model version after all published and claimed ones, for this writer alone."""
    version = (published_runs(spark, store).agg(F.max("model_version")).first()[0] or 0) + 1
    while not create_new(spark, f"{store}/claims/version={version}"):
        version += 1
    return version


def publish_model(spark: SparkSession, store: str, bundle: ModelBundle, run_id: str, accuracy: float | None,
                  train_samples: int, val_samples: int, when: dt.datetime) -> int:
    """Save a bundle as the next version, then add its run to the run table; returns the version."""
    version = claim_version(spark, store)
    save_bundle(spark, replace(bundle, version=version), f"{store}/models/version={version}")
    run = (run_id, version, when, "completed", bundle.text_weight, bundle.image_weight, accuracy, train_samples, val_samples)
    # Writers that append to one folder would clear each other's unfinished files.
    spark.createDataFrame([run], schemas.MODEL_RUNS).coalesce(1).write.parquet(f"{store}/model_runs/published-{version}")
    return version


def load_published(spark: SparkSession, store: str, version: int) -> ModelBundle:
    """The bundle of a published version."""
    if published_runs(spark, store).where(F.col("model_version") == version).isEmpty():
        raise LookupError(f"no run is published as version {version}")
    return load_bundle(spark, f"{store}/models/version={version}")
