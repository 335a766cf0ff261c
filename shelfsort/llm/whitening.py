"""Whitened vectors: projected on the leading components of their covariance, with unit variance.

The covariance matrix is never built.  Spark multiplies it with a few directions at a time, each time
in one pass over the rows, and a Jacobi-Davidson iteration finds the components from such products."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.vectors import as_matrix, on_grid, usable_vectors
from shelfsort.operators.components import stored_step
from shelfsort.session import new_run_folder, ship_package

Product = Callable[[np.ndarray], np.ndarray]

INNER_STEPS = 5  # MINRES steps for each correction; the search space corrects what they leave
LARGEST_SPACE = 160  # directions that the search keeps before it starts again from the best ones
_LOW = 24  # bits of a number's lower half, so that squares can be summed exactly


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column, all advanced by the same products."""
    safe = lambda x: np.where(x == 0, 1, x)
    size = np.linalg.norm(right, axis=0)
    last, now, rest = np.zeros_like(right), right / safe(size), size
    step_2, step_1, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos_0 = cos_1 = np.ones_like(size)
    sin_0 = sin_1 = beta = np.zeros_like(size)
    for _ in range(steps):
        image = product(now)
        alpha = np.sum(image * now, axis=0)
        image = image - alpha * now - beta * last
        after = np.linalg.norm(image, axis=0)
        delta = cos_1 * alpha - cos_0 * sin_1 * beta
        pivot = safe(np.hypot(delta, after))
        step_2, step_1 = step_1, (now - sin_0 * beta * step_2 - (sin_1 * alpha + cos_0 * cos_1 * beta) * step_1) / pivot
        cos_0, cos_1, sin_0, sin_1 = cos_1, delta / pivot, sin_1, after / pivot
        solution = solution + cos_1 * rest * step_1
        rest, last, now, beta = -sin_1 * rest, now, image / safe(after), after
    return solution


def _new_directions(found: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``found`` adds to the orthonormal ``known`` directions."""
    found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for held in known:
            found = found - held @ (held.T @ found)
        left, size, _ = np.linalg.svd(found, full_matrices=False)
        found = left[:, size > 1e-8]
    return found


def leading_components(product: Product, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix without
    negative eigenvalues, known only by its ``product`` with a block of directions.

    Pairs are locked from the largest on once their residual is at rounding level."""
    count = min(count, length)
    locked = np.zeros((length, 0))
    space = _new_directions(np.random.default_rng(0).standard_normal((length, min(length, count + 8))))
    image, scale = product(space), 0.0
    while True:
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        scale, open_pairs = max(scale, values[0]), count - locked.shape[1]
        residual = image[:, :open_pairs] - space[:, :open_pairs] * values[:open_pairs]
        residual -= locked @ (locked.T @ residual)
        settled = np.linalg.norm(residual, axis=0) <= 8 * np.sqrt(length) * np.finfo(float).eps * scale
        ready = open_pairs if settled.all() else int(np.argmin(settled))
        locked = np.hstack([locked, space[:, :ready]])
        if ready == open_pairs:
            break
        wanted, theta, residual = space[:, ready:open_pairs], values[ready:open_pairs], residual[:, ready:]
        if space.shape[1] > LARGEST_SPACE:
            space, image = space[:, :2 * count], image[:, :2 * count]
        space, image = space[:, ready:], image[:, ready:]
        aside = np.hstack([locked, wanted])

        def corrected(block: np.ndarray, aside: np.ndarray = aside, theta: np.ndarray = theta) -> np.ndarray:
            moved = product(block) - block * theta
            return moved - aside @ (aside.T @ moved)

        full = locked.shape[1] + space.shape[1] == length
        added = np.zeros((length, 0)) if full else _new_directions(_minres(corrected, -residual, INNER_STEPS), locked, space)
        if added.shape[1]:
            space, image = np.hstack([space, added]), np.hstack([image, product(added)])
        else:  # nothing is left to add, so only rounding in the images can be mended
            space = _new_directions(space, locked)
            image = product(space)
            scale *= 2
    values = np.sum(locked * product(locked), axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], locked[:, order]


class CentredRows:
    """Distinct rows of whole numbers, with products of their covariance (divisor: their number)."""

    def __init__(self, rows: DataFrame, length: int):
        self.rows, self.length = rows, length

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count, total = 0, np.zeros(length, np.int64)
            for batch in batches:
                count, total = count + batch.num_rows, total + as_matrix(batch.column("x"), length).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(length)), pa.array([count] * length), pa.array(total)],
                                             names=["place", "n", "total"])

        sums = (rows.select("x").mapInArrow(add, "place long, n long, total long").groupBy("place")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect())
        self.count = sums[0]["n"]
        # Rows are held against the nearest whole numbers to their means, so no digits are lost.
        self.origin = [(2 * row["total"] + self.count) // (2 * self.count) for row in sums]
        self.excess = [row["total"] - self.count * origin for row, origin in zip(sums, self.origin, strict=True)]
        self.mean = np.array([excess / self.count for excess in self.excess])
        self.variance = 0.0

    def product(self, directions: np.ndarray) -> np.ndarray:
        """The covariance times each column of ``directions``, from one pass over the rows."""
        length, origin, mean = self.length, np.array(self.origin), self.mean
        names = [f"c{k}" for k in range(directions.shape[1] + 1)]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((length, len(names)))
            for batch in batches:
                centred = (as_matrix(batch.column("x"), length) - origin) - mean
                total[:, :-1] += centred.T @ (centred @ directions)
                total[:, -1] += np.sum(centred * centred, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(length)), *map(pa.array, total.T)], names=["place", *names])

        found = (self.rows.select("x").mapInArrow(multiply, ", ".join(["place long", *(f"{name} double" for name in names)]))
                 .groupBy("place").agg(*(F.sum(name).alias(name) for name in names)).orderBy("place").collect())
        result = np.array([row[1:] for row in found]) / self.count
        self.variance = result[:, -1].sum()
        return result[:, :-1]


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", count: int = 16,
           steps: int = 64, origin: int = 0) -> DataFrame:
    """Each vector's coordinates on the leading ``count`` components, scaled to unit variance.

    Entries become whole numbers ``x = floor(steps * entry) + origin``.  Components are fitted to the
    distinct vectors ``x``, so copies weigh nothing.  One row for each vector and component: the key,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (the sum of
    (n * x - sum of x)^2, exact), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of all ``whitened`` is from the identity, at most).

    Vectors that are null, empty, of an uncommon length, or hold null or infinite entries have no rows.
    Components without variance are left out, so equal vectors alone give no rows.  Repeated rows give
    repeated results; other columns are not read."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable, length = usable_vectors(vectors.select(F.col(key).alias("key"), F.col(column).alias("vector")), "vector")
    rows = usable.select("key", F.transform(on_grid("vector", steps), lambda x: x + origin).alias("x"))
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, high long, middle long, low long, whitened double, explained double"
    values, error, n = np.zeros(0), 0.0, 0
    if length:
        fit = CentredRows(stored_step(rows.select("x").distinct(), f"{new_run_folder(spark, 'whitening')}/distinct"), length)
        values, components = leading_components(fit.product, length, count)
        held = values > length * np.finfo(float).eps * fit.variance
        values, scaled, n = values[held], components[:, held] / np.sqrt(values[held]), fit.count
        if len(values):
            error = float(np.abs(scaled.T @ fit.product(scaled) - np.eye(len(values))).max())
            shares, middle, mean, excess = values / fit.variance, np.array(fit.origin), fit.mean, np.array(fit.excess)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = as_matrix(batch.column("x"), length) - middle
            high, low = np.divmod(n * moved - excess, 1 << _LOW)
            squares = [(high * high).sum(axis=1), (2 * high * low).sum(axis=1), (low * low).sum(axis=1)]
            each = np.repeat(np.arange(len(moved)), len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(each)), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(moved))),
                 *(pa.array(part[each]) for part in squares), pa.array(((moved - mean) @ scaled).ravel()),
                 pa.array(np.tile(shares, len(moved)))],
                names=["key", "component", "high", "middle", "low", "whitened", "explained"])

    found = rows.mapInArrow(project, schema) if len(values) else spark.createDataFrame([], schema)
    wide = [F.col(part).cast("decimal(19,0)") * F.lit(1 << bits).cast(f"decimal({len(str(1 << bits))},0)")
            for part, bits in (("high", 2 * _LOW), ("middle", _LOW), ("low", 0))]
    return found.select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"),
                        (wide[0] + wide[1] + wide[2]).cast("decimal(38,0)").alias("deviation"),
                        "whitened", "explained", F.lit(error).alias("identity_error"))
