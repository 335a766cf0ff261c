"""Class codes for listings that training has to leave out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def propose_codes(listings: DataFrame, codes: DataFrame, blended: DataFrame, label_map: DataFrame) -> DataFrame:
    """The most probable code of every listing without exactly one code: ``row_id``, ``kind``,
    ``proposed_code``, ``confidence``.

    A listing without a code may get any code, one with contradictory codes only one of its own.
    ``blended`` has the listings' ``probs``; without them nothing is proposed."""
    own = codes.where(F.col("prdtypecode").isNotNull()).groupBy("row_id").agg(F.collect_set("prdtypecode").alias("own"))
    own = listings.select("row_id").distinct().join(own, "row_id", "left").withColumn("own", F.coalesce("own", F.array().cast("array<int>")))
    unclear = own.where(F.size("own") != 1).join(blended.select("row_id", "probs"), "row_id", "left")
    # One entry for each class.
    known = label_map.select(F.array_sort(F.collect_list(F.struct("label", "prdtypecode")))).scalar()
    options = F.filter("known", lambda c: (F.size("own") == 0) | F.array_contains("own", c["prdtypecode"]))
    best = F.array_max(F.transform(options, lambda c: F.struct(
        F.coalesce(F.get("probs", c["label"]), F.lit(0.0)).alias("p"), (-c["label"]).alias("first"), c["prdtypecode"].alias("code"))))
    found = unclear.withColumn("known", known).withColumn("best", F.when(F.col("probs").isNotNull(), best))
    return found.select("row_id", F.when(F.size("own") == 0, "missing").otherwise("conflict").alias("kind"),
                        F.col("best.code").alias("proposed_code"), F.col("best.p").alias("confidence"))
