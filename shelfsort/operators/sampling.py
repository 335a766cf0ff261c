"""Reproducible, exact, skew-safe draws: ranks, splits, samples, batches.

Every draw orders rows by the seeded hash (``md5(seed:row_id)`` hex, then
row_id), so results do not depend on partitioning.  Exact ranks inside a
class would normally put the whole class into one task; one class may hold
a large share of the catalog, so ``rank_within`` splits each class into
hash-prefix buckets, counts the buckets, turns the counts into offsets (a
small table: classes x buckets) and ranks inside each bucket.  Bucket order
agrees with hash order because the bucket is a prefix of the hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsort.functions.hashing import seeded_hash

# Hex characters of the hash used as bucket: 16**3 = 4096 buckets per class.
BUCKET_PREFIX = 3
# Buckets for quota splits, where only the two cut buckets of a class are
# ranked: 16**4 = 65,536 per class keeps those buckets small even for a
# class that holds a large share of the catalog, while the bucket counts
# stay a map-side-combined table of at most classes x 65,536 rows.
QUOTA_BUCKET_PREFIX = 4


def rank_within(df: DataFrame, by: list[str], order_hash: Column, key: str = "row_id",
                rank_col: str = "rank", prefix: int = BUCKET_PREFIX) -> DataFrame:
    """Add the exact 1-based rank of each row within ``by`` by (hash, key)."""
    d = df.withColumn("_h", order_hash).withColumn("_b", F.substring("_h", 1, prefix))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*by, "_b").orderBy("_h", key)
    return (d.join(offsets, [*by, "_b"])
            .withColumn(rank_col, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
            .drop("_h", "_b", "_off"))


def split_by_quota(df: DataFrame, by: list[str], order_hash: Column, t: int, v: int,
                   key: str = "row_id", prefix: int = QUOTA_BUCKET_PREFIX) -> DataFrame:
    """Add ``split``: train for the t first rows of each group by (hash, key),
    validation for the next v, test for the rest -- the split of
    ``rank_within`` + ``split_of`` without ranking every row.

    Bucket counts give each hash-prefix bucket its offset in the group.  Per
    group, one row names the bucket that holds rank t and the one that holds
    rank t + v (a table of one row per group, broadcast like the label map).
    Rows of buckets before, between or after those two take their split
    with a narrow expression; only the rows of the two cut buckets are
    ranked, with a window over those buckets alone.  The group's other rows
    are never shuffled or sorted."""
    if not by:
        # One group: a constant key keeps the cut table an equi-join.
        return split_by_quota(df.withColumn("_all", F.lit(0)), ["_all"], order_hash, t, v, key, prefix).drop("_all")
    d = df.withColumn("_h", order_hash).withColumn("_b", F.substring("_h", 1, prefix))
    counts = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = counts.select(*by, "_b", "_n", F.sum("_n").over(upto).alias("_end"))

    def cut(rank: int) -> Column:
        """The first bucket whose running count reaches ``rank``, with its offset."""
        return F.min(F.when(F.col("_end") >= rank, F.struct("_b", (F.col("_end") - F.col("_n")).alias("_off"))))

    cuts = ends.groupBy(*by).agg(cut(t).alias("_ct"), cut(t + v).alias("_cv"))
    tagged = d.join(F.broadcast(cuts), by)
    b, bt, bv = F.col("_b"), F.col("_ct._b"), F.col("_cv._b")
    whole = (F.when(bt.isNull() | (b < bt), F.lit("train"))
             .when(b == bt, F.lit(None))
             .when(bv.isNull() | (b < bv), F.lit("validation"))
             .when(b == bv, F.lit(None))
             .otherwise(F.lit("test")))
    tagged = tagged.withColumn("_whole", whole)
    cols = df.columns
    settled = tagged.where(F.col("_whole").isNotNull()).select(*cols, F.col("_whole").alias("split"))
    inside = Window.partitionBy(*by, "_b").orderBy("_h", key)
    offset = F.when(b == bt, F.col("_ct._off")).otherwise(F.col("_cv._off"))
    ranked = (tagged.where(F.col("_whole").isNull())
              .withColumn("_rank", offset + F.row_number().over(inside))
              .select(*cols, split_of(F.col("_rank"), t, v).alias("split")))
    return settled.unionByName(ranked)


def top_n_within(df: DataFrame, by: list[str], order_hash: Column, n: int,
                 key: str = "row_id") -> DataFrame:
    """The n first rows of each group by (hash, key).

    A ``row_number() <= n`` filter lets Spark keep only n rows per group in
    each task before the shuffle (a partial window group limit), so a hot
    group sends at most n rows per task.  Beyond Spark's limit threshold the
    exact bucketed rank is used instead."""
    if n > 1000:
        return rank_within(df, by, order_hash, key, "_r").where(F.col("_r") <= n).drop("_r")
    w = Window.partitionBy(*by).orderBy("_h", key)
    return (df.withColumn("_h", order_hash)
            .withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= n).drop("_h", "_r"))


def split_of(rank: Column, t: int, v: int) -> Column:
    return (F.when(rank <= t, F.lit("train"))
            .when(rank <= t + v, F.lit("validation"))
            .otherwise(F.lit("test")))


def stratified_split(labeled: DataFrame, t: int = 600, v: int = 50, seed: int = 42,
                     overlap: bool = False, class_col: str = "prdtypecode",
                     with_rank: bool = True) -> DataFrame:
    """Assign each labeled row to train (rank <= t), validation (t < rank <=
    t + v) or test (the rest), ranking within its class.  With ``overlap``
    validation rows also appear as test rows.  Without ``with_rank`` the
    ``rank`` column is left out and only rows next to the quota cuts are
    ranked."""
    if with_rank:
        ranked = rank_within(labeled, [class_col], seeded_hash(seed, "row_id"))
        out = (ranked.withColumn("split", split_of(F.col("rank"), t, v))
               .withColumn("rank", F.col("rank").cast("int")))
    else:
        out = split_by_quota(labeled, [class_col], seeded_hash(seed, "row_id"), t, v)
    if overlap:
        out = out.unionByName(out.where(F.col("split") == "validation")
                              .withColumn("split", F.lit("test")))
    return out


def sample_per_class(labeled: DataFrame, n: int = 50, seed: int = 42,
                     class_col: str = "prdtypecode") -> DataFrame:
    """Exactly min(n, class size) rows per class, without replacement."""
    return top_n_within(labeled, [class_col], seeded_hash(seed, "row_id"), n)


def remaining_rows(labeled: DataFrame, sample: DataFrame) -> DataFrame:
    """Labeled rows not in the sample, removed by row_id (identity), not value."""
    return labeled.join(sample.select("row_id"), "row_id", "left_anti")


def shuffle_rows(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Seeded permutation: 0-based dense positions by (hash, row_id)."""
    ranked = rank_within(rows, [], seeded_hash(seed, "row_id"), rank_col="_pos")
    return ranked.withColumn("position", (F.col("_pos") - 1).cast("bigint")).drop("_pos")


def assign_batches(rows: DataFrame, batch_size: int = 32, epochs: int = 3,
                   base_seed: int = 100) -> DataFrame:
    """Per epoch e, positions as in ``shuffle_rows`` with seed base_seed + e,
    cut into batches of ``batch_size`` (the last one short)."""
    per_epoch = rows.select("row_id", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    ranked = rank_within(per_epoch, ["epoch"], seeded_hash(F.col("epoch") + base_seed, "row_id"),
                         rank_col="_pos")
    return ranked.select(F.col("epoch").cast("int"), "row_id",
                         F.floor((F.col("_pos") - 1) / batch_size).cast("bigint").alias("batch"))


def capped_sample(rows: DataFrame, n: int = 1000, seed: int = 43) -> DataFrame:
    """The min(n, count) rows with the smallest (hash, row_id): a distributed
    top-n, so no task holds more than n rows."""
    return (rows.withColumn("_h", seeded_hash(seed, "row_id"))
            .orderBy("_h", "row_id").limit(n).drop("_h"))


def undersized_classes(labeled: DataFrame, threshold: int = 650,
                       class_col: str = "prdtypecode") -> DataFrame:
    """Classes with fewer labeled rows than the quota, and how many are missing."""
    return (labeled.groupBy(class_col).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") < threshold)
            .select(class_col, "n_rows", (F.lit(threshold) - F.col("n_rows")).cast("bigint").alias("missing")))
