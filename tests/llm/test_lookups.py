"""The filter that finds rows by their keys never misses one."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsort.llm.lookups import with_listed


def test_every_listed_key_is_found_and_few_others(spark):
    rows = spark.range(20000).select(F.when(F.col("id") > 0, F.struct((F.col("id") * 7).alias("a"), F.lit("x").alias("b"))).alias("key"), "id")
    keys = rows.where("id % 100 = 0 or id < 2").select(F.col("key").alias("other"))
    found = {r.id for r in with_listed(rows, F.col("key"), keys).where("listed").collect()}
    wanted = {0, 1, *range(0, 20000, 100)}
    assert wanted <= found and len(found) < len(wanted) + 20
    assert with_listed(rows, F.col("key"), keys.limit(0)).where("listed").isEmpty()
