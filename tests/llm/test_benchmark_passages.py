"""Benchmark passages in documents, against a scan of every window."""

from __future__ import annotations

import random
import re

import pytest

from shelfsort.llm.decontaminate import match_benchmark


def brute_force(text: str | None, items: list[tuple[int | None, str | None]], window: int) -> tuple:
    def words(t):
        return [(m.group().translate({c: c + 32 for c in range(65, 91)}), *m.span())
                for m in re.finditer("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))]

    own, hit, found = words(text), set(), set()
    for item, held in items:
        of = [w for w, *_ in words(held)]
        size = min(window, len(of))
        for k in range(len(of) - size + 1) if of else ():
            for at in range(len(own) - size + 1):
                if [w for w, *_ in own[at:at + size]] == of[k:k + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    starts = [k for k in sorted(hit) if k - 1 not in hit]
    ends = [k for k in sorted(hit) if k + 1 not in hit]
    return (len(own), len(hit), sorted(str(i) for i in found if i is not None),
            [(own[a][1], own[b][2]) for a, b in zip(starts, ends, strict=True)])


@pytest.mark.parametrize("window", [1, 4, 7])
@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_hits_equal_a_scan_of_every_window(spark, window, part_bytes):
    # Made-up texts of few different words, so that passages overlap, repeat and cross items.
    pick = random.Random(window)
    words = ["Who", "was", "é", "漢字", "it", "x1"]

    def text(least, most):
        return "".join(pick.choice(words) + pick.choice([" ", ", ", "\n"]) for _ in range(pick.randint(least, most)))

    items = [(k, text(1, 14)) for k in range(25)] + [(3, "was it"), (None, "it was who"), (90, None), (91, "?!")]
    docs = [(k, text(0, 60)) for k in range(40)] + [(None, text(20, 30)), (50, None), (51, ""), (7, "Who was")]
    docs += docs[:2]
    found = match_benchmark(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"), window, part_bytes).collect()
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in found]
    assert sorted(got, key=str) == sorted([(k, *brute_force(t, items, window)) for k, t in docs], key=str)
