"""The document that follows each one in the order of ids, without one global sort."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_PER_RANGE, MOST_RANGES = 500, 2000


def in_id_ranges(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """``doc_id`` and ``text`` (null: empty) dealt into ranges of ids, with the window in which
    ``lead`` reads the next document; after the last one comes the first.

    The first row of each range is copied to the end of the range before it, and rows whose
    ``copied`` is true are to be dropped after reading them.  Ranges are cut at quantiles of the
    ids, so they are even whatever the ids are.  Null ids come first; rows of one id are
    ordered by a hash of their text."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(float(-(2**63)))).alias("place"))
    ranges = min(MOST_RANGES, rows.count() // ROWS_PER_RANGE + 1)
    marks = [k / ranges for k in range(ranges)]
    cuts = rows.agg(F.min("place"), F.percentile_approx("place", marks, 10 * ranges)).first()
    cuts = sorted({cuts[0], *cuts[1]}) if cuts[0] is not None else [0.0]
    if len(cuts) > 1:
        splits = [*cuts, float("inf")]
        rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows)
    else:
        rows = rows.withColumn("range", F.lit(0.0))

    def target(number: Column, copied: bool) -> Column:
        return F.struct(number.cast("int").alias("range"), F.lit(copied).alias("copied"))

    own = target(F.col("range"), False)
    before = target(F.pmod(F.col("range") - 1, F.lit(float(len(cuts)))), True)
    rows = rows.withColumn("to", F.explode(F.when(F.col("place").isin(cuts), F.array(own, before)).otherwise(F.array(own))))
    window = Window.partitionBy("range").orderBy("copied", "doc_id", "tie")
    return rows.select("doc_id", "text", "to.range", "to.copied", F.xxhash64("text").alias("tie")), window
