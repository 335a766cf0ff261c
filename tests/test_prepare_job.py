"""The prepare job's written files and its log, on the odd table set."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfsort.plans import prepare as prep
from shelfsort.sources.tables import CatalogTables


def test_prepare_job_writes_splits_images_and_log(spark, odd):
    tb = CatalogTables(spark, odd)
    store = tempfile.mkdtemp(prefix="shelfsort-prepare-")
    written = prep.run_prepare(spark, tb.product_listings, tb.listing_codes, tb.image_files, store)
    n = written.count()
    log = prep.read_prepare_log(spark, store).collect()
    assert len(log) == 1 and log[0].status == "completed" and log[0].error_message is None
    rec = log[0]
    present = {f"split={s}" for s in ("train", "validation", "test") if rec[s] > 0}
    assert present and present == {d for d in os.listdir(f"{store}/splits") if d.startswith("split=")}
    assert rec.total == n == rec.train + rec.validation + rec.test
    assert sum(rec.distribution.values()) == n
    per_class = written.groupBy("prdtypecode").count().where(F.col("count") < 650).collect()
    assert sorted(rec.undersized_classes) == sorted(r.prdtypecode for r in per_class)
    tagged = spark.read.parquet(f"{store}/split_images")
    assert tagged.count() == rec.images_train + rec.images_validation + rec.images_test
    assert spark.read.parquet(f"{store}/label_map").count() > 0

    prep.run_prepare(spark, tb.product_listings, tb.listing_codes, tb.image_files, store)
    assert spark.read.parquet(f"{store}/splits").count() == n
    assert prep.read_prepare_log(spark, store).count() == 2


def test_prepare_job_logs_a_failure(spark, odd):
    tb = CatalogTables(spark, odd)
    store = tempfile.mkdtemp(prefix="shelfsort-prepare-fail-")
    broken = tb.listing_codes.withColumnRenamed("prdtypecode", "code")
    with pytest.raises(Exception):
        prep.run_prepare(spark, tb.product_listings, broken, tb.image_files, store)
    log = prep.read_prepare_log(spark, store).collect()
    assert len(log) == 1 and log[0].status == "failed" and log[0].error_message
