"""Blend tuning, acceptance thresholds and leakage against brute force on small rows with many ties."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfsort.operators import blending
from shelfsort.operators.acceptance import acceptance_thresholds
from shelfsort.operators.leakage import PAIRS, SHARED, split_leakage


def score_rows(seed: int) -> list[tuple]:
    """Vectors on a coarse grid, so that ties at grid weights, equal and nearly equal vectors are common."""
    pick = random.Random(seed)
    rows = []
    for _ in range(400):
        text, image = ([pick.randint(0, 4) / pick.choice([4, 10]) for _ in range(4)] for _ in range(2))
        if pick.random() < 0.2:
            image = [x + pick.choice([0, 1e-17, 1e-16, -1e-16]) for x in text]
        rows.append((pick.choice([1, 2]), text, image, pick.randint(0, 4)))
    return rows


@pytest.mark.parametrize("steps", [100, 7])
def test_best_text_weight_equals_trying_every_weight(spark, steps):
    rows = score_rows(steps)
    frame = spark.createDataFrame(rows, "v int, text_probs array<double>, image_probs array<double>, truth int")
    right: dict[int, Counter] = defaultdict(Counter)
    for v, text, image, truth in rows:
        for i in range(steps + 1):
            w = i * (1.0 / steps)
            p = [w * a + (1.0 - w) * b for a, b in zip(text, image, strict=True)]
            right[v][i] += truth < len(p) and p.index(max(p)) == truth
    changes = frame.select("v", F.explode(blending.winning_steps(F.col("text_probs"), F.col("image_probs"), F.col("truth"), steps)).alias("e"))
    found: dict[int, Counter] = defaultdict(Counter)
    for v, (at, change) in changes.collect():
        for i in range(at, steps + 1):
            found[v][i] += change
    assert {v: {i: n for i, n in c.items() if n} for v, c in found.items()} == {v: {i: n for i, n in c.items() if n} for v, c in right.items()}
    for row in blending.best_text_weight(frame, ["v"], steps).collect():
        best = max(range(steps + 1), key=lambda i: (right[row.v][i], -i))
        assert (row.text_weight, row.n_correct, row.n_rows) == (best * (1.0 / steps), right[row.v][best], sum(r[0] == row.v for r in rows))


def test_no_right_prediction_chooses_weight_zero(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], [1.0, 0.0], 1)], "v int, text_probs array<double>, image_probs array<double>, truth int")
    assert [tuple(r) for r in blending.best_text_weight(frame, ["v"]).collect()] == [(1, 0.0, 1.0, 0, 1)]


def test_acceptance_thresholds_equal_brute_force(spark):
    pick = random.Random(2)
    rows = [(pick.choice([0, 0, 0, 1, 2]), c := pick.randint(1, 600) / 600, pick.random() < 0.8 + c / 5) for _ in range(6000)]
    rows += [(3, 0.5, k > 0) for k in range(20)] + [(4, 0.5, k > 1) for k in range(20)]  # exactly 95%, and below
    want = {}
    for label in range(5):
        own = [(c, ok) for at, c, ok in rows if at == label]
        good = [t for t in {c for c, _ in own} if 100 * sum(ok for c, ok in own if c >= t) >= 95 * sum(c >= t for c, _ in own)]
        t = min(good, default=None)
        taken = [ok for c, ok in own if t is not None and c >= t]
        want[label] = (len(own), t, len(taken), sum(taken))
    found = acceptance_thresholds(spark.createDataFrame(rows, "label int, confidence double, correct boolean")).collect()
    assert {r.label: tuple(r)[1:] for r in found} == want


def test_split_leakage_equals_brute_force(spark):
    pick = random.Random(4)
    rows = [(k, pick.choice(["train", "test", "test", "validation"]), pick.choice([7, 7, 7, *range(40)]), pick.randint(0, 30),
             pick.choice(["", "a", *map(str, range(90))])) for k in range(150)]
    frame = spark.createDataFrame(rows, "row_id long, split string, productid long, imageid long, text string")
    key = {"listing": lambda r: r[0], "product": lambda r: r[2], "image": lambda r: r[2:4], "text": lambda r: r[4] or None}
    want = {}
    for overlap in (False, True):
        held = {s: [r for r in rows if r[1] == s or (overlap and (r[1], s) == ("validation", "test"))] for s in ("train", "validation", "test")}
        for a, b in PAIRS:
            for shared in SHARED:
                seen = {key[shared](r) for r in held[a]} - {None}
                want[overlap, a, b, shared] = (len(held[b]), sum(key[shared](r) in seen for r in held[b]))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in split_leakage(frame).collect()} == want
    assert {tuple(r)[4:] for r in split_leakage(frame.limit(0)).collect()} == {(0, 0)}
