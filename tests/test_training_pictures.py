"""Training decodes the pictures of the listings that it learns from."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsort import schemas
from shelfsort.operators.images import pictures_of
from shelfsort.plans.prepare import prepare_splits, training_rows
from shelfsort.plans.train import train_models
from test_models_pixels import build_image_folder


def test_only_files_with_both_ids_and_the_folder_are_taken(spark):
    rows = spark.createDataFrame([(1, 10), (2, 20), (2, 20)], "productid long, imageid long")
    wanted = ["/f/image_train/image_10_product_1.jpg", "/f/image_train/image_20_product_2_b.jpg"]
    others = ["/f/image_test/image_10_product_1.jpg", "/f/image_train/image_10_product_2.jpg", "/f/image_train/notes.txt"]
    images = spark.createDataFrame([(path, bytearray(b"x")) for path in wanted + others], "path string, content binary")
    found = pictures_of(rows, images)
    assert found.columns == images.columns and sorted(r.path for r in found.collect()) == wanted


def test_models_learn_from_the_bytes_of_the_image_table(spark, tmp_path):
    folder, labels = build_image_folder(12)
    listings = [(image, "livre roman" if label else "chaise bois", None, image + 4000, image) for image, label in labels.items()]
    listings = spark.createDataFrame(listings, schemas.LISTINGS)
    codes = spark.createDataFrame([(image, 10 + label) for image, label in labels.items()], schemas.CODES)
    images = spark.read.format("binaryFile").load(folder)
    runs = spark.createDataFrame([], schemas.MODEL_RUNS)
    run = train_models(spark, listings, codes, images, None, runs, str(tmp_path), t=8, v=2).first()
    assert (run.model_version, run.train_samples, run.val_samples) == (1, 16, 4)
    work = f"{tmp_path}/training/version=1"
    assert spark.read.parquet(f"{work}/tuning").first().has_image_model
    pictured = spark.read.parquet(f"{work}/with_images")
    assert dict(pictured.groupBy("split").count().collect()) == {"train": 16, "validation": 4}


def test_rows_of_both_learning_splits_equal_the_prepared_ones(spark):
    # Each class has more rows than both quotas, some listings are there twice and one has two codes.
    listings = [(k, f"<b>Titre</b> {'abc'[k % 3]}", None if k % 4 else "bois", k % 5, k) for k in range(30)]
    listings = spark.createDataFrame(listings + listings[:7], schemas.LISTINGS)
    codes = spark.createDataFrame([(k, 10 + k % 2) for k in range(30)] + [(3, 10)], schemas.CODES)
    images = spark.createDataFrame([], schemas.CATALOG_TABLES["image_files"])
    found = training_rows(listings, codes, 3, 2, splits=("train", "validation"))
    wanted = prepare_splits(listings, codes, images, 3, 2).where(F.col("split") != "test").select(found.columns)
    assert sorted(found.collect()) == sorted(wanted.collect())
    assert dict(found.groupBy("split").count().collect()) == {"train": 6, "validation": 4}
