"""Access to the catalog tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort import schemas
from shelfsort.session import exists


def replace_table(frame: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write ``frame`` as the whole table at ``path`` and return what is stored there."""
    frame.write.mode("overwrite").partitionBy(*partitions).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)


class CatalogTables:
    """The catalog tables under ``root``, each read with its declared schema.

    ``CatalogTables(spark, root).product_listings`` reads
    ``{root}/product_listings.parquet``.  Reads are lazy, so filters and
    column choices later in a plan reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        schema = schemas.CATALOG_TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.has(name) else None

    def as_stored(self, name: str) -> DataFrame | None:
        """The table with the columns that its files really hold, or None when it is absent.

        ``read`` fills a column that the files lack with nulls; checks of the input use this."""
        return self.spark.read.parquet(self.path(name)) if self.has(name) else None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.CATALOG_TABLES:
            raise AttributeError(name)
        return self.read(name)
