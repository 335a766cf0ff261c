"""Predictions from scores that arrive in any order, with restarts and replays."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfsort import schemas
from shelfsort.plans.predict import predict_from_scores
from shelfsort.streaming.keyed_table import KeyedTable
from shelfsort.streaming.predictions import PREDICTION, joined_halves, predict_on_arrival, predictions_table

DAY = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
RUNS = [("a", 1, DAY, "completed", 0.1, 0.9, None, None, None), ("b", 1, DAY + dt.timedelta(1), "completed", 0.7, 0.3, None, None, None),
        ("c", 2, DAY, "completed", None, None, None, None, None), ("d", 3, DAY, "failed", 0.5, 0.5, None, None, None)]


def made_scores() -> list[tuple]:
    pick = random.Random(3)
    rows = []
    for row_id in range(60):
        for modality in ("text", "image") if row_id % 5 else (("text",) if row_id % 2 else ("image",)):
            rows.append((row_id, pick.choice([1, 1, 2, 3]) if row_id % 7 == 0 else 1, modality, [pick.randint(0, 5) / 5 for _ in range(3)]))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_order_and_restarts_do_not_change_the_predictions(spark, tmp_path, seed):
    rows = made_scores()
    scores = spark.createDataFrame(rows, schemas.CLASS_SCORES)
    runs = spark.createDataFrame(RUNS, schemas.MODEL_RUNS)
    codes = spark.createDataFrame([(1, 10), (2, 20)], schemas.CODES)
    random.Random(seed).shuffle(rows)
    for part in (rows[:35], rows[35:40], rows[40:] + rows[:10]):  # each run of the stream is a restart
        spark.createDataFrame(part, schemas.CLASS_SCORES).repartition(2).write.mode("append").parquet(f"{tmp_path}/drop")
        predict_on_arrival(spark, f"{tmp_path}/drop", runs, codes, f"{tmp_path}/table", f"{tmp_path}/checkpoint", 2)
    want = predict_from_scores(scores, codes, {"model_version": 1, "text_weight": 0.7}).collect()
    found = predictions_table(spark, f"{tmp_path}/table").read().collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, want)) and want


def test_vectors_are_joined_without_a_python_call_for_each_listing(spark):
    scores = spark.createDataFrame([(1, 1, "image", [0.5]), (1, 1, "text", [0.1]), (2, 1, "image", [0.2]), (1, 2, "text", [0.3])], schemas.CLASS_SCORES)
    halves = joined_halves(scores)
    assert sorted(map(tuple, halves.collect())) == [(1, 1, [0.1], [0.5]), (1, 2, None, [0.2]), (2, 1, [0.3], None)]
    assert "Pandas" not in halves._jdf.queryExecution().toString()


def test_a_replayed_batch_gives_the_same_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["model_version", "row_id"], PREDICTION, buckets=3)

    def rows(label: int, *ids: int):
        return spark.createDataFrame([(1, k, label, "x", 0.5, True) for k in ids], PREDICTION)

    def labels() -> dict[int, int]:
        return {r.row_id: r.label for r in table.read().collect()}

    assert labels() == {}
    table.upsert(rows(1, *range(9)), 0)
    table.upsert(rows(2, 3, 20), 1)
    want = {k: 1 for k in range(9)} | {3: 2, 20: 2}
    assert labels() == want
    table.upsert(rows(2, 3, 20), 1)
    assert labels() == want
    table.upsert(rows(3), 2)
    table.upsert(rows(4, 0), 3)
    assert labels() == want | {0: 4}
