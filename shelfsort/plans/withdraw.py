"""Remove a withdrawn product from the whole catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.functions.image_names import parsed_productid
from shelfsort.sources.tables import CatalogTables, replace_table

LISTINGS = ("product_listings", "new_listings")
BY_LISTING = ("listing_codes", "class_scores", "version_splits")
IMAGES = ("image_files", "listing_pictures")


def withdraw_product(catalog: CatalogTables, productid: int, cleaned: CatalogTables) -> DataFrame:
    """Write all tables of ``catalog`` without the product to ``cleaned``: ``table_name``, ``n_removed``, ``n_left``.

    The two have to be different folders.  The catalog itself stays as it is, so after a failure the job can
    run again from the start.  Images whose names do not parse belong to no product and stay."""
    gone = catalog.product_listings.where(F.col("productid") == productid).select("row_id").distinct()
    kept = {name: catalog.read(name).where(F.col("productid") != productid) for name in LISTINGS}
    kept |= {name: catalog.read(name).join(gone, "row_id", "left_anti") for name in BY_LISTING}
    kept |= {name: catalog.read(name).where(~parsed_productid("path").eqNullSafe(F.lit(productid))) for name in IMAGES}
    counts = []
    for name, rows in kept.items():
        n_left = replace_table(rows.select(catalog.read(name).columns), cleaned.path(name)).count()
        counts.append((name, catalog.read(name).count() - n_left, n_left))
    return cleaned.spark.createDataFrame(counts, "table_name string, n_removed long, n_left long")
