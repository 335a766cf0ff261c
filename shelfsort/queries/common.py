"""Settings and helpers shared by the catalog queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsort.operators import labels as lab
from shelfsort.plans import prepare as prep
from shelfsort.sources.tables import CatalogTables

# Split quotas per class and the seed of every split draw.
TRAIN_QUOTA = 600
VALIDATION_QUOTA = 50
SPLIT_SEED = 42


def catalog_tables(spark: SparkSession, data_dir: str) -> CatalogTables:
    return CatalogTables(spark, data_dir)


def labeled_codes(tb: CatalogTables) -> DataFrame:
    """Labeled row_ids of the codes file with code and label."""
    codes = tb.listing_codes
    return lab.labeled_rows(codes, lab.fit_label_map(codes))


def prepared_splits(tb: CatalogTables, with_code: bool = False) -> DataFrame:
    return prep.prepare_splits(tb.product_listings, tb.listing_codes, tb.image_files,
                               TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED, with_code=with_code)


def training_rows(tb: CatalogTables) -> DataFrame:
    """The training split's rows, cleaning only the training listings' text."""
    return prep.training_rows(tb.product_listings, tb.listing_codes, TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED)
