"""Catalog CSV reading and the load job on built files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shelfsort.operators.quality import MissingInputError
from shelfsort.operators.runs import publish_run, register_model
from shelfsort.plans import load as ld
from shelfsort.queries.status import validate_dataset
from shelfsort.sources.tables import CatalogTables, replace_table


def test_catalog_csv_round_trips_awkward_text(spark):
    folder = tempfile.mkdtemp(prefix="shelfsort-csv-")
    path = os.path.join(folder, "listings.csv")
    # Made-up catalog file: unnamed first column, quoted commas, doubled quotes, a newline, missing values.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(',designation,description,productid,imageid\n')
        fh.write('7,"Lampe ""LED"", 2m","<p>ligne 1\nligne 2</p>",10,100\n')
        fh.write('8,Chaise,NA,11,101\n')
        fh.write('9,Table,,12,102\n')
    raw = {r.row_id: tuple(r) for r in ld.read_catalog_csv(spark, path).collect()}
    assert raw[7] == (7, 'Lampe "LED", 2m', "<p>ligne 1\nligne 2</p>", 10, 100)
    assert raw[8][2] == "NA" and raw[9][2] is None
    cleaned = {r.row_id: r.description for r in
               ld.read_catalog_csv(spark, path, null_tokens=("NA", "")).collect()}
    assert cleaned[8] is None and cleaned[9] is None and cleaned[7].startswith("<p>")


def test_load_job_logs_and_rejects(spark, odd):
    tb = CatalogTables(spark, odd)
    store = tempfile.mkdtemp(prefix="shelfsort-load-")
    summary = {r.target: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in
               ld.load_catalog(spark, tb.product_listings, tb.new_listings, tb.listing_codes,
                               tb.image_files, store).collect()}
    assert set(summary) == set(ld.TARGETS)
    assert all(read == loaded + rejected and loaded > 0 for read, loaded, rejected in summary.values())
    log = spark.read.parquet(f"{store}/load_log").collect()
    assert len(log) == 1 and log[0].status == "completed"
    with pytest.raises(FileNotFoundError):
        ld.load_catalog(spark, tb.product_listings, None, tb.listing_codes, tb.image_files, store)
    statuses = sorted(r.status for r in spark.read.parquet(f"{store}/load_log").collect())
    assert statuses == ["completed", "failed"]


def test_validation_stops_at_an_absent_column_or_table(spark, odd, tmp_path):
    tb = CatalogTables(spark, odd)
    for name in ("listing_codes", "new_listings", "image_files"):
        tb.read(name).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingInputError):
        validate_dataset(spark, str(tmp_path))
    tb.product_listings.drop("designation").write.parquet(f"{tmp_path}/product_listings.parquet")
    with pytest.raises(MissingInputError, match="designation"):
        validate_dataset(spark, str(tmp_path))


def test_only_jpg_names_are_loaded(spark):
    marker = bytes.fromhex("89504E47")
    files = spark.createDataFrame([(f"/d/image_train/image_1_product_2{end}", None, 4, marker) for end in (".jpg", "_b.png")],
                                  "path string, modification_time timestamp, length long, content binary")
    assert {r.filename[-4:]: r.status for r in ld.image_records(files).collect()} == {".jpg": "loaded", ".png": "bad_name"}


def test_publishing_a_run_keeps_the_earlier_ones_and_its_label_map(spark, odd, tmp_path):
    runs, store = CatalogTables(spark, odd).model_runs, str(tmp_path)
    replace_table(runs, f"{store}/model_runs")
    label_map = spark.createDataFrame([(10, 0)], "prdtypecode int, label int")
    at = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    stored = publish_run(register_model(spark, runs, "new", 0.5, None, 1, 1, at), label_map, store).collect()
    assert [r.run_id for r in stored] == ["new"]
    assert spark.read.parquet(f"{store}/model_runs").count() == runs.count() + 1
    assert spark.read.parquet(f"{store}/models/version={stored[0].model_version}/label_map").count() == 1
