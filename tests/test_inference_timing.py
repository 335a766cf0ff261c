"""Timing of predictions per model version, on made-up scores."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shelfsort import schemas
from shelfsort.plans.predict import inference_timing


def test_timing_covers_every_labeled_listing_of_completed_versions(spark):
    def table(name: str, rows: list[dict]):
        return spark.createDataFrame(rows, schemas.CATALOG_TABLES[name])

    scores = table("class_scores", [{"model_version": v, "row_id": r, "modality": "text", "probs": [0.9, 0.1]}
                                    for v, r in [(1, 0), (1, 1), (1, 2), (1, 3), (2, 0), (3, 1)]])
    # Row 2 has two codes and row 3 has none.
    codes = table("listing_codes", [{"row_id": r, "prdtypecode": c} for r, c in [(0, 10), (1, 20), (2, 10), (2, 20)]])
    runs = [(1, "completed", 0.8), (2, "failed", 0.8), (3, "completed", None), (4, "completed", 0.8)]
    runs = table("model_runs", [{"run_id": str(v), "model_version": v, "status": s, "text_weight": w,
                                 "training_date": dt.datetime(2026, 1, v)} for v, s, w in runs])
    log = f"{tempfile.mkdtemp(prefix='shelfsort-timing-')}/log"
    found = inference_timing(spark, scores, codes, runs, log).collect()
    assert [(r.model_version, r.sample_size) for r in found] == [(1, 2)]
    assert found[0].total_inference_time_ms > 0
    assert found[0].mean_inference_time_ms == pytest.approx(found[0].total_inference_time_ms / 2)
    assert inference_timing(spark, scores, codes, runs.where("model_version = 2"), f"{log}-none").count() == 0
