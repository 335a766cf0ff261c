"""Find few rows of a wide table by their keys without sending the whole table through a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 24  # bits of the filter that goes to every executor: two megabytes
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps


def with_listed(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: false only where ``key`` is certainly not in the one column of ``keys``.

    Keys are looked up by a hash in a bitmap of fixed size, whatever their number; a join of the listed
    rows then decides exactly.  A null key is looked up like any other."""
    def bit(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    own = bit(F.col(keys.columns[0]))
    bitmaps = keys.select(F.floor(own / _BUCKET).alias("_bucket"), (own % _BUCKET).alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    place = bit(key) % _BUCKET
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_bucket", F.floor(bit(key) / _BUCKET)).join(F.broadcast(bitmaps), "_bucket", "left")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return found.withColumn("listed", listed).drop("_bucket", "_bits")
