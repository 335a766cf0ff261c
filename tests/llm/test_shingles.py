"""Shingle sets of many texts at once."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from shelfsort.llm.jaccard_join import shingle_sets


def _texts(count: int, words: int) -> list[str]:
    numbers = np.random.default_rng(3).integers(0, 5000, (count, words))
    return [" ".join(f"word{n}" for n in row) for row in numbers.tolist()]


def test_a_large_family_takes_little_more_memory_than_its_sets():
    texts = _texts(1000, 400)
    family = pa.array(texts, pa.large_string())
    shingle_sets(family.slice(0, 10), 5)
    tracemalloc.start()
    values, offsets, *_ = shingle_sets(family, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 * family.nbytes
    for k in (0, 499, 999):  # the same sets as each text has by itself
        assert values[offsets[k]:offsets[k + 1]].tolist() == shingle_sets(family.slice(k, 1), 5)[0].tolist()
    assert len(offsets) == len(texts) + 1 and offsets[-1] == len(values)
