"""Blending, argmax, metrics, the blend-weight search and checkpoint choice
against brute-force Python on built score rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict


from shelfsort.functions import vectors as V
from shelfsort.operators import metrics as met
from shelfsort.operators import runs as rns
from shelfsort.operators import scores as sc

K = 5


def first_argmax(p):
    return max(range(len(p)), key=lambda i: (p[i], -i))


def random_vector(rng):
    v = [rng.random() for _ in range(K)]
    s = sum(v)
    return [x / s for x in v]


def test_argmax_takes_first_of_ties_and_blend_mixes_elementwise(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4], [0.5, 0.1, 0.4]), ([0.25] * 4, None)],
                               "t array<double>, i array<double>")
    rows = df.select(V.argmax("t").alias("a"), V.blend_or_text("t", "i", 0.82).alias("b")).collect()
    assert rows[0].a == 1 and rows[1].a == 0
    assert all(math.isclose(x, 0.82 * a + 0.18 * b) for x, a, b in zip(rows[0].b, [0.2, 0.4, 0.4], [0.5, 0.1, 0.4]))
    assert rows[1].b == [0.25] * 4


def test_macro_metrics_and_per_class_f1_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for v in (1, 2):
        for _ in range(300):
            truth = rng.randrange(K - 1)          # class K-1 never true
            pred = truth if rng.random() < 0.6 else rng.randrange(K - 1)
            rows.append((v, truth, pred))
    pairs = spark.createDataFrame(rows, "model_version int, truth int, predicted int")
    stats = met.class_stats(met.confusion_counts(pairs, ["model_version"]), ["model_version"])
    macro = {r.model_version: r for r in met.macro_metrics(stats, ["model_version"]).collect()}
    label_map = spark.createDataFrame([(10 + i, i) for i in range(K)], "prdtypecode int, label int")
    f1 = {(r.model_version, r.label): r.f1 for r in met.per_class_f1(stats, ["model_version"], label_map).collect()}
    for v in (1, 2):
        mine = [(t, p) for vv, t, p in rows if vv == v]
        classes = sorted({t for t, _ in mine} | {p for _, p in mine})
        ps, rs, fs = [], [], []
        for c in classes:
            tp = sum(1 for t, p in mine if t == c and p == c)
            fp = sum(1 for t, p in mine if t != c and p == c)
            fn = sum(1 for t, p in mine if t == c and p != c)
            ps.append(tp / (tp + fp) if tp + fp else 0.0)
            rs.append(tp / (tp + fn) if tp + fn else 0.0)
            fs.append(2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0)
            assert math.isclose(f1[(v, c)], fs[-1])
        assert f1[(v, K - 1)] == 0.0
        assert math.isclose(macro[v].precision_macro, sum(ps) / len(ps))
        assert math.isclose(macro[v].recall_macro, sum(rs) / len(rs))
        assert math.isclose(macro[v].f1_macro, sum(fs) / len(fs))


def test_cross_entropy_floors_probabilities(spark):
    rows = [(1, 0, [0.5, 0.5]), (1, 1, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "model_version int, truth int, probs array<double>")
    got = met.cross_entropy(df, ["model_version"]).first()
    assert math.isclose(got.loss, (-math.log(0.5) - math.log(1e-7)) / 2)


def test_blend_weight_search_matches_brute_force_smallest_weight_on_ties(spark):
    rng = random.Random(5)
    rows = [(v, random_vector(rng), random_vector(rng), rng.randrange(K)) for v in (4, 5) for _ in range(60)]
    sample = spark.createDataFrame(rows, "model_version int, text_probs array<double>, "
                                         "image_probs array<double>, truth int")
    got = {r.model_version: r for r in sc.search_blend_weights(sample, 100).collect()}
    for v in (4, 5):
        best = None
        for i in range(101):
            w = i * 0.01
            ok = sum(1 for vv, t, im, y in rows if vv == v and
                     first_argmax([w * a + (1.0 - w) * b for a, b in zip(t, im)]) == y)
            if best is None or ok > best[1]:
                best = (i, ok)
        assert math.isclose(got[v].text_weight, best[0] * 0.01)
        assert got[v].n_correct == best[1] and got[v].n_rows == 60


def brute_best_checkpoint(steps, patience=3):
    out = {}
    by = defaultdict(dict)
    for run, model, step, val in steps:
        if val is not None:
            by[(run, model)][step] = val
    for key, hist in by.items():
        best, best_step, streak, stop = None, None, 0, None
        for step in sorted(hist):
            v = hist[step]
            if best is None or v < best:
                best, best_step, streak = v, step, 0
            else:
                streak += 1
                if streak == patience:
                    stop = step
                    break
        last = max(hist)
        out[key] = (best_step, best, stop if stop is not None else last, stop is not None and last > stop)
    return out


def test_best_checkpoint_with_patience_matches_brute_force(spark):
    rng = random.Random(11)
    steps = []
    for run in ("r1", "r2", "r3"):
        for model in ("text", "image"):
            loss = 2.0
            for step in range(rng.randrange(3, 25)):
                loss = loss * rng.uniform(0.85, 1.1)
                val = None if rng.random() < 0.05 else round(loss, 3)
                steps.append((run, model, step, val))
                if rng.random() < 0.1:
                    steps.append((run, model, step, val))   # logged twice
    df = spark.createDataFrame(steps, "run_id string, model string, step int, val_loss double")
    want = brute_best_checkpoint(steps, 3)
    for block in (4096, 5, 2, 1):
        got = {(r.run_id, r.model): (r.best_step, r.best_val_loss, r.stop_step, r.stopped_early)
               for r in rns.select_best_checkpoint(df, 3, block).collect()}
        assert got == want, block


def test_best_checkpoint_streaks_cross_blocks(spark):
    # made-up history: the only improvement is step 0, so the stop falls three
    # steps later whatever the block size; steps have gaps and a null loss
    steps = [("r", "text", 0, 1.0), ("r", "text", 3, 1.5), ("r", "text", 4, None),
             ("r", "text", 7, 1.2), ("r", "text", 8, 1.1), ("r", "text", 20, 0.5)]
    df = spark.createDataFrame(steps, "run_id string, model string, step int, val_loss double")
    want = brute_best_checkpoint(steps, 3)
    assert want[("r", "text")] == (0, 1.0, 8, True)
    for block in (1, 2, 3, 4096):
        got = {(r.run_id, r.model): (r.best_step, r.best_val_loss, r.stop_step, r.stopped_early)
               for r in rns.select_best_checkpoint(df, 3, block).collect()}
        assert got == want, block


def test_align_scores_keeps_text_rows_without_image(spark):
    rows = [(1, 4, "text", [0.1, 0.9]), (1, 4, "image", [0.8, 0.2]), (2, 4, "text", [0.6, 0.4])]
    df = spark.createDataFrame(rows, "row_id bigint, model_version int, modality string, probs array<double>")
    got = {r.row_id: (r.text_probs, r.image_probs) for r in sc.align_scores(df).collect()}
    assert got == {1: ([0.1, 0.9], [0.8, 0.2]), 2: ([0.6, 0.4], None)}
