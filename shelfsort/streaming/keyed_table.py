"""A stored table with one row for each key, whose rows arriving batches replace.

Rows lie in buckets by their key.  A batch rewrites only the buckets that it touches, each into the one of
two slots that is not being read, and then names the slots in use.  So a batch that fails changes nothing,
and one that is replayed gives the same table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsort.session import exists


@dataclass
class KeyedTable:
    """The table in ``folder`` with the columns of ``schema``; ``keys`` name its row.

    The number of ``buckets`` has to stay the same for the life of the table."""

    spark: SparkSession
    folder: str
    keys: list[str]
    schema: T.StructType
    buckets: int = 64

    def _slots(self, before: int | None = None) -> dict[int, int]:
        """The slot in use of every bucket, as the last batch (before that one) left them."""
        if not exists(self.spark, f"{self.folder}/slots"):
            return {}
        known = self.spark.read.schema("bucket int, slot int, batch long").parquet(f"{self.folder}/slots")
        known = known if before is None else known.where(F.col("batch") < before)
        last = known.agg(F.max("batch")).first()[0]
        return {row.bucket: row.slot for row in known.where(F.col("batch") == last).collect()} if last is not None else {}

    def _stored(self, slots: dict[int, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], self.schema).withColumns({"slot": F.lit(0), "bucket": F.lit(0)})
        fields = [*self.schema.fields, T.StructField("slot", T.IntegerType()), T.StructField("bucket", T.IntegerType())]
        rows = self.spark.read.schema(T.StructType(fields)).parquet(f"{self.folder}/rows")
        used = [[bucket for bucket, slot in slots.items() if slot == k] for k in (0, 1)]
        return rows.where(((F.col("slot") == 0) & F.col("bucket").isin(used[0])) | ((F.col("slot") == 1) & F.col("bucket").isin(used[1])))

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that the batch ``before``, the last one, starts from."""
        return self._stored(self._slots(before)).select(self.schema.fieldNames())

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Add ``rows`` (one for each key), in place of those with the same keys.

        Batches have rising numbers; one that comes again starts from the table as it was before it."""
        names, slots = self.schema.fieldNames(), self._slots(batch)
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows.select(*names, bucket.alias("bucket")).write.mode("overwrite").parquet(f"{self.folder}/arrived/{batch}")
        new = self.spark.read.parquet(f"{self.folder}/arrived/{batch}")
        touched = [row.bucket for row in new.select("bucket").distinct().collect()]
        if not touched:
            return
        kept = self._stored({k: slots[k] for k in touched if k in slots}).join(new.select(self.keys), self.keys, "left_anti")
        slots |= {k: 1 - slots.get(k, 1) for k in touched}
        slot = F.when(F.col("bucket").isin([k for k in touched if slots[k]]), 1).otherwise(0)
        (kept.select(*names, "bucket").union(new.select(*names, "bucket")).withColumn("slot", slot).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", "bucket").parquet(f"{self.folder}/rows"))
        # One small file, so the change is seen as a whole or not at all.
        (self.spark.createDataFrame(list(slots.items()), "bucket int, slot int").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/slots/batch={batch}"))
