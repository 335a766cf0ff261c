"""Which rows of a table of vectors can be computed with."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector has only finite entries and the commonest length (the longest on ties),
    and that length; no usable rows give length 0."""
    vector = F.col(column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    usable = rows.where(vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False)))
    length = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (usable.where(F.size(vector) == length["length"]), length["length"]) if length else (usable, 0)


def on_grid(column: str, steps: int) -> Column:
    """Each entry in steps of 1 / ``steps``, rounded down to a whole number."""
    return F.transform(column, lambda x: F.floor(x.cast("double") * steps))


def as_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long lists of whole numbers as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
