"""Label map, labeled rows, conflicts and the seeded draws, against
brute-force Python on built rows (one class far larger than the others)."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict


from shelfsort.functions.hashing import seeded_hash
from shelfsort.operators import labels as lab
from shelfsort.operators import sampling as smp


def md5_order(seed, row_id):
    return (hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest(), row_id)


def codes_df(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, prdtypecode int")


def test_label_map_numbers_codes_by_first_appearance(spark):
    codes = codes_df(spark, [(5, 20), (3, 10), (9, 30), (4, 20), (7, None), (2, None)])
    got = {r.prdtypecode: r.label for r in lab.fit_label_map(codes).collect()}
    assert got == {10: 0, 20: 1, 30: 2}


def test_labeled_codes_keep_one_code_per_row(spark):
    codes = codes_df(spark, [(1, 10), (1, 10), (2, 10), (2, 20), (3, None), (4, 30), (4, None)])
    got = sorted(tuple(r) for r in lab.labeled_codes(codes).collect())
    assert got == [(1, 10), (4, 30)]
    kinds = {r.row_id: r.kind for r in lab.label_conflicts(codes).collect()}
    assert kinds == {1: "repeat", 2: "conflict", 3: "null", 4: "null"}


def skewed_labeled(spark):
    rows = [(i, 1) for i in range(1, 3001)] + [(i, 2) for i in range(5000, 5030)] \
        + [(i, 3) for i in range(7000, 7700)]
    return rows, codes_df(spark, rows)


def brute_ranks(rows, seed):
    by = defaultdict(list)
    for rid, c in rows:
        by[c].append(rid)
    out = {}
    for c, ids in by.items():
        for rank, rid in enumerate(sorted(ids, key=lambda r: md5_order(seed, r)), 1):
            out[rid] = rank
    return out


def test_stratified_split_is_exact_on_skewed_classes(spark):
    rows, df = skewed_labeled(spark)
    got = {r.row_id: (r.split, r["rank"]) for r in smp.stratified_split(df, 600, 50, 42).collect()}
    ranks = brute_ranks(rows, 42)
    want = {rid: ("train" if k <= 600 else "validation" if k <= 650 else "test", k) for rid, k in ranks.items()}
    assert got == want
    per = Counter((c, got[rid][0]) for rid, c in rows)
    assert per[(1, "train")] == 600 and per[(1, "validation")] == 50 and per[(1, "test")] == 2350
    assert per[(2, "train")] == 30 and per[(2, "validation")] == 0
    assert per[(3, "test")] == 50


def test_bucketed_rank_equals_plain_rank(spark):
    rows, df = skewed_labeled(spark)
    got = {r.row_id: r["rank"] for r in
           smp.rank_within(df, ["prdtypecode"], seeded_hash(9, "row_id"), prefix=1).collect()}
    assert got == brute_ranks(rows, 9)


def quota_split_want(rows, seed, t, v):
    return {rid: "train" if k <= t else "validation" if k <= t + v else "test"
            for rid, k in brute_ranks(rows, seed).items()}


def test_split_by_quota_equals_ranked_split(spark):
    # made-up classes: one hot class, classes of exactly t, t + v and t + 1 rows,
    # a single-row class, and one of t + v + 1 rows
    rows, _ = skewed_labeled(spark)
    base = 10_000
    for code, size in [(4, 600), (5, 650), (6, 601), (7, 1), (8, 651)]:
        rows += [(base + i, code) for i in range(size)]
        base += 1000
    df = codes_df(spark, rows)
    for prefix in (1, 2, 3):
        got = {r.row_id: r.split for r in
               smp.split_by_quota(df, ["prdtypecode"], seeded_hash(42, "row_id"), 600, 50, prefix=prefix).collect()}
        assert len(got) == len(rows)
        assert got == quota_split_want(rows, 42, 600, 50)


def test_split_by_quota_with_cuts_in_one_bucket(spark):
    # t and t + v fall in the same bucket with a one-character prefix
    rows = [(i, 1) for i in range(1, 401)]
    df = codes_df(spark, rows)
    got = {r.row_id: r.split for r in
           smp.split_by_quota(df, ["prdtypecode"], seeded_hash(3, "row_id"), 100, 5, prefix=1).collect()}
    assert got == quota_split_want(rows, 3, 100, 5)
    assert Counter(got.values()) == {"train": 100, "validation": 5, "test": 295}
    whole = {r.row_id: r.split for r in
             smp.split_by_quota(df, [], seeded_hash(3, "row_id"), 100, 5, prefix=1).collect()}
    assert whole == got


def test_sample_per_class_takes_min_of_n_and_class_size(spark):
    rows, df = skewed_labeled(spark)
    ranks = brute_ranks(rows, 42)
    for n in (50, 1500):
        got = sorted(r.row_id for r in smp.sample_per_class(df, n, 42).collect())
        assert got == sorted(rid for rid, k in ranks.items() if k <= n)
    rest = smp.remaining_rows(df, smp.sample_per_class(df, 50, 42))
    assert rest.count() == len(rows) - (50 + 30 + 50)


def test_shuffle_and_batches_are_permutations(spark):
    rows, df = skewed_labeled(spark)
    pos = {r.row_id: r.position for r in smp.shuffle_rows(df.select("row_id"), 7).collect()}
    order = sorted((rid for rid, _ in rows), key=lambda r: md5_order(7, r))
    assert pos == {rid: i for i, rid in enumerate(order)}
    batches = smp.assign_batches(df.select("row_id"), 32, 2, 100).collect()
    for epoch in (0, 1):
        sizes = Counter(r.batch for r in batches if r.epoch == epoch)
        assert sum(sizes.values()) == len(rows)
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(v == 32 for b, v in sizes.items() if b < len(sizes) - 1)
        assert sizes[len(sizes) - 1] == len(rows) - 32 * (len(sizes) - 1)


def test_capped_sample_and_undersized_classes(spark):
    rows, df = skewed_labeled(spark)
    got = sorted(r.row_id for r in smp.capped_sample(df, 100, 43).collect())
    want = sorted(sorted((rid for rid, _ in rows), key=lambda r: md5_order(43, r))[:100])
    assert got == want
    assert smp.capped_sample(df, 10_000, 43).count() == len(rows)
    small = {r.prdtypecode: (r.n_rows, r.missing) for r in smp.undersized_classes(df, 650).collect()}
    assert small == {2: (30, 620)}


def test_one_hot_and_decode(spark):
    codes = codes_df(spark, [(1, 10), (2, 20), (3, 30)])
    m = lab.fit_label_map(codes)
    vec = {r.row_id: r.vector for r in lab.one_hot_labels(codes, m).collect()}
    assert vec == {1: [1.0, 0.0, 0.0], 2: [0.0, 1.0, 0.0], 3: [0.0, 0.0, 1.0]}
    pred = spark.createDataFrame([(1, 0), (2, 2), (3, 7)], "row_id bigint, label int")
    got = {r.row_id: r.category_code for r in lab.decode_labels(pred, m).collect()}
    assert got == {1: "10", 2: "30", 3: "Unknown"}
