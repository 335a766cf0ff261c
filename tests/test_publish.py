"""Publishing predictions keeps every earlier publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfsort.operators.runs import iso_timestamp
from shelfsort.plans.predict import publish_predictions, read_predictions, write_predictions


def test_every_publish_stays_and_a_repeat_leaves_one_copy(spark, tmp_path):
    rows = spark.createDataFrame([(4, 1, 0, "10"), (4, 2, 1, "20")], "model_version int, row_id long, label int, category_code string")
    first = dt.datetime(2026, 1, 2, 3, 4, 5, 100, tzinfo=dt.timezone.utc)
    for when in (first, first.replace(microsecond=200), first):
        write_predictions(spark, publish_predictions(rows, when), f"{tmp_path}/predictions")
    assert read_predictions(spark, f"{tmp_path}/predictions").count() == 4
    # A later overwrite of another table in this session still replaces all of it.
    for part in (["a", "b"], ["a"]):
        spark.createDataFrame([(p,) for p in part], "part string").withColumn("n", F.lit(1)).write.mode(
            "overwrite").partitionBy("part").parquet(f"{tmp_path}/splits")
    assert spark.read.parquet(f"{tmp_path}/splits").count() == 1


def test_record_times_are_utc_in_any_session_zone(spark):
    row = spark.createDataFrame([(dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc),)], "at timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert row.select(iso_timestamp("at")).first()[0] == "2026-07-01T12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
