"""Feature files that follow arriving listings equal those built from all listings at once."""

from __future__ import annotations

import random

from shelfsort import schemas
from shelfsort.plans.features import feature_file_rows, feature_rows
from shelfsort.streaming.refresh import feature_table, refresh_on_arrival

CSV = {"header": "true", "escape": '"', "quote": '"'}


def test_arriving_listings_give_the_same_files_as_a_full_build(spark, tmp_path):
    # Made-up listings in two classes, with quotas small enough for rows to change their split.  No title is
    # empty, since a CSV file cannot tell that from a missing one.
    pick = random.Random(8)
    rows = [(k, pick.choice(["Lampes LED", "Chaise, \"bois\"", None]), pick.choice([None, "<p>deux tables</p>", "NA"]), k % 7, k) for k in range(60)]
    listings = spark.createDataFrame(rows, schemas.LISTINGS)
    codes = spark.createDataFrame([(k, 10 + k % 2) for k in range(55)], schemas.CODES)
    lemmas = spark.createDataFrame([("lampes", "lampe"), ("tables", "table")], "token string, lemma string")
    drop, features = f"{tmp_path}/drop", f"{tmp_path}/features"

    def refresh(checkpoint: str) -> list:
        refresh_on_arrival(spark, drop, codes, lemmas, f"{tmp_path}/landed", features, f"{tmp_path}/{checkpoint}", t=8, v=4)
        return sorted(map(tuple, feature_file_rows(spark, features).collect()), key=str)

    for part in ("row_id % 3 = 0", "row_id % 3 = 1 or row_id < 9", "row_id % 3 = 2"):
        listings.where(part).write.mode("append").options(**CSV).csv(drop)
        found = refresh("checkpoint")
    want = sorted(map(tuple, feature_rows(listings, codes, lemmas, 8, 4).collect()), key=str)
    assert found == want and len(want) == 55
    assert refresh("checkpoint") == want
    assert feature_table(spark, features).read().count() == 55
