"""Whitening and vector codes against plain NumPy, odd rows included."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from shelfsort.llm.queries import embedding_codes, whitened_embeddings
from shelfsort.llm.vector_codes import NODES, CoverTree, encode_vectors
from shelfsort.llm.whitening import leading_components, whiten
from shelfsort.session import new_run_folder

SCHEMA = "vec_id long, embedding array<float>, label int, code string"  # with a column that results also have
ODD = [None, [], [0.5] * 3, [None, *[0.1] * 15], [float("nan"), *[0.1] * 15], [float("inf"), *[0.1] * 15]]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = np.random.default_rng(5)
    centres = pick.normal(0, 0.3, (6, 16))
    good = [(centres[k % 6] + pick.normal(0, 0.02 + 0.1 * (k % 2), 16)).astype(np.float32).tolist() for k in range(700)]
    good += [good[3]] * 300  # one vector that a third of the rows repeat
    rows = [(7 * k % 1009, vector, None if k % 11 == 0 else k % 4, "x") for k, vector in enumerate(good)]
    return [*rows, *((2000 + k, vector, 1, "x") for k, vector in enumerate(ODD)), rows[5]]


def usable(rows) -> list[tuple]:
    return [row for row in rows if row[1] is not None and len(row[1]) == 16 and all(x is not None and np.isfinite(x) for x in row[1])]


@pytest.fixture(scope="module")
def folder(spark, rows) -> str:
    folder = new_run_folder(spark, "test")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.mark.parametrize(("length", "count"), [(5, 16), (64, 16), (250, 10)])
def test_components_match_a_dense_solver(length, count):
    pick = np.random.default_rng(length)
    sample = pick.normal(size=(3 * length, length)) * np.linspace(1, 1.5, length)
    matrix = sample.T @ sample / len(sample)
    values, vectors = leading_components(lambda block: matrix @ block, length, count)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_embeddings_match_a_dense_covariance(spark, rows, folder):
    kept = usable(rows)
    x = np.floor(64 * np.array([row[1] for row in kept])).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T - 1_000_000, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (x - total / n) @ vectors / np.sqrt(values)
    found = whitened_embeddings(spark, folder).toPandas()
    assert len(found) == 16 * len(kept)
    assert (found.n == n).all() and found.identity_error.max() < 1e-12
    deviation = {row[0]: int(d) for row, d in zip(kept, ((n * x - total) ** 2).sum(axis=1), strict=True)}
    assert found.deviation.tolist() == [deviation[key] for key in found.vec_id]
    for component, group in found.groupby("component"):
        assert group.explained.iloc[0] == pytest.approx(values[component - 1] / values.sum())
        place = {row[0]: want[k, component - 1] for k, row in enumerate(kept)}
        expected = group.vec_id.map(place)
        sign = np.sign((expected * group.whitened).sum())
        np.testing.assert_allclose(group.whitened, sign * expected, atol=1e-8)


def test_whitening_without_variance_or_rows(spark):
    same = [(1, [0.5, 0.25], 0, "x"), (2, [0.5, 0.25], 0, "x")]
    assert whiten(spark.createDataFrame(same, SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    flat = [*same, (3, [0.25, 0.25], 0, "x")]  # varies in one direction only
    assert {row.component for row in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.argmin(((points[:, None] - entries) ** 2).sum(axis=2), axis=1)


@pytest.mark.parametrize("spread", [0, 3, 500])
def test_cover_trees_keep_distances_and_find_the_nearest_entry(spread):
    pick = np.random.default_rng(spread)
    points = np.repeat(pick.integers(-900, 900, (40, 4)), 50, axis=0) + pick.integers(-spread, spread + 1, (2000, 4))
    tree, entries = CoverTree(points), points[::130]
    assert len(tree.centres) <= NODES and sorted(tree.order) == list(range(len(points)))
    for node, (begin, end) in enumerate(zip(tree.begins, tree.ends, strict=True)):
        assert np.linalg.norm(tree.points[begin:end] - tree.centres[node], axis=1).max() <= tree.radius[node] + 1e-9
    want = nearest(points, entries)
    assert (tree.nearest(entries) == want).all()
    count, total = tree.totals(entries)
    assert count.tolist() == np.bincount(want, minlength=len(entries)).tolist()
    assert (total == [points[want == k].sum(axis=0) for k in range(len(entries))]).all()
    if spread < 500:
        assert len(tree.assign(entries)[1]) < len(points) / 2  # most points were never compared


def test_embedding_codes_match_plain_rounds(spark, rows, folder):
    kept = sorted(usable(rows), key=lambda row: (row[0], row[1]))
    points = np.floor(4096 * np.array([row[1] for row in kept])).astype(np.int64)
    books, codes, error = [], [], 0
    for k in range(8):
        part = points[:, 2 * k:2 * k + 2]
        entries = part[:16].copy()
        for _ in range(6):
            chosen = nearest(part, entries)
            for entry in set(chosen):
                entries[entry] = part[chosen == entry].sum(axis=0) // (chosen == entry).sum()
        chosen = nearest(part, entries)
        books.append(entries)
        codes.append(chosen)
        error = error + ((part - entries[chosen]) ** 2).sum(axis=1)
    by_label: Counter = Counter()
    for row, lost in zip(kept, error, strict=True):
        by_label[row[2]] += int(lost)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = Counter((row[0], "".join(f"{code:02x}" for code in own), int(lost), by_label[row[2]], digest)
                   for row, own, lost in zip(kept, np.stack(codes, axis=1), error, strict=True))
    assert Counter(map(tuple, embedding_codes(spark, folder).collect())) == want


def test_codes_of_no_and_few_vectors(spark):
    codes, books = encode_vectors(spark.createDataFrame([(1, None, 0, "x")], SCHEMA), keep=("label",))
    assert codes.columns == ["vec_id", "label", "code", "error"] and codes.count() == 0 and books is None
    few, _ = encode_vectors(spark.createDataFrame([(2, [0.5] * 3, 0, "x"), (1, [0.1] * 3, 0, "x")], SCHEMA), parts=2)
    assert sorted(map(tuple, few.collect())) == [(1, "0000", 0), (2, "0101", 0)]
