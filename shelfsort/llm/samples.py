"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def sample_per_label(rows: DataFrame, label: str, key: str, about: int) -> DataFrame:
    """About ``about`` rows of each label (all of a rarer one), chosen by a hash of ``key``.

    The rows with a label are counted first, so nothing is sorted or shuffled to choose."""
    rows = rows.where(F.col(label).isNotNull())
    shares = {row[0]: about / row[1] for row in rows.groupBy(label).count().collect()}
    if not shares:
        return rows
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(_BUCKETS)) / _BUCKETS
    limits = F.create_map(*[F.lit(part) for pair in shares.items() for part in pair])
    return rows.where(place < limits[F.col(label)])
