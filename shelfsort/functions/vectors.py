"""Probability-vector expressions: blend, argmax, indexing, one-hot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(probs: Column | str) -> Column:
    """0-based index of the first maximum; null for a null or empty vector."""
    p = _col(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def blend(text: Column | str, image: Column | str, text_weight: Column | float) -> Column:
    """``w * text + (1 - w) * image`` element-wise."""
    w = text_weight if isinstance(text_weight, Column) else F.lit(float(text_weight))
    return F.zip_with(_col(text), _col(image), lambda a, b: w * a + (F.lit(1.0) - w) * b)


def blend_or_text(text: Column | str, image: Column | str, text_weight: Column | float) -> Column:
    """The blend when an image vector exists, else the text vector alone."""
    return F.when(_col(image).isNull(), _col(text)).otherwise(blend(text, image, text_weight))


def prob_at(probs: Column | str, label: Column | str) -> Column:
    """probs[label], null when the label is not an index of the vector."""
    return F.get(_col(probs), _col(label))


def one_hot(label: Column | str, k: int | Column) -> Column:
    """Indicator vector of length k with 1.0 at the label index."""
    kk = k if isinstance(k, Column) else F.lit(int(k))
    lab = _col(label)
    return F.transform(F.sequence(F.lit(0), kk - 1),
                       lambda i: F.when(i == lab, F.lit(1.0)).otherwise(F.lit(0.0)))
