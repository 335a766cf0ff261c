"""What validation and test listings share with the splits before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.operators.images import SPLITS

PAIRS = (("train", "validation"), ("train", "test"), ("validation", "test"))
SHARED = ("listing", "product", "image", "text")


def split_leakage(rows: DataFrame) -> DataFrame:
    """Rows of each later split that have a value in common with an earlier one, for disjoint splits and
    for splits whose validation rows are test rows too.

    ``rows`` are labeled listings with their disjoint ``split``, ``row_id``, ``productid``, ``imageid`` and
    ``text``.  A single pass counts how many rows of each split hold a value; those counts are summed where
    the rows are, so a product with a large share of the listings is no large group.  Empty texts match
    nothing.  Always 24 rows."""
    def value(shared: str, a: Column, b: Column | None = None, c: Column | None = None) -> Column:
        return F.struct(F.lit(shared).alias("shared"), a.alias("a"),
                        (F.lit(0).cast("bigint") if b is None else b).alias("b"), (F.lit("") if c is None else c).alias("c"))

    values = F.array(
        value("listing", F.col("row_id")), value("product", F.col("productid")), value("image", F.col("productid"), F.col("imageid")),
        # Texts are compared by a digest, which spares sending them.
        value("text", F.lit(0).cast("bigint"), c=F.when(F.col("text") != "", F.sha2("text", 256))))
    held = rows.select("split", F.explode(values).alias("v")).groupBy("v").agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS))
    overlapping = F.when(F.col("overlap"), F.col("validation")).otherwise(0)
    count = {"train": F.col("train"), "validation": F.col("validation"), "test": F.col("test") + overlapping}
    both = held.select("v.shared", *SPLITS, F.col("v.c").isNotNull().alias("matches"),
                       F.explode(F.array(F.lit(False), F.lit(True))).alias("overlap"))
    sums = both.groupBy("overlap", "shared").agg(*(
        F.sum(F.when(have, count[b]).otherwise(0)).alias(f"{what}_{k}")
        for k, (a, b) in enumerate(PAIRS) for what, have in (("rows", F.lit(True)), ("leaked", F.col("matches") & (count[a] > 0)))))
    # Named in full, so that splits without rows have their zeros.
    names = rows.sparkSession.createDataFrame(
        [(overlap, shared) for overlap in (False, True) for shared in SHARED], "overlap boolean, shared string")
    pairs = F.explode(F.array(*(F.struct(
        F.lit(a).alias("split_a"), F.lit(b).alias("split_b"),
        F.coalesce(f"rows_{k}", F.lit(0)).alias("n_rows"), F.coalesce(f"leaked_{k}", F.lit(0)).alias("n_leaked"))
        for k, (a, b) in enumerate(PAIRS))))
    return names.join(sums, ["overlap", "shared"], "left").select("overlap", "shared", pairs.alias("p")).select(
        "overlap", "p.split_a", "p.split_b", "shared", "p.n_rows", "p.n_leaked")
