"""Catalog queries: how far splits, blend weights and predictions can be trusted.

Each query is a function of (spark, data_dir); the ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) after it states the same result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import labels as lab
from shelfsort.operators.acceptance import acceptance_thresholds as thresholds
from shelfsort.operators.blending import tune_blend
from shelfsort.operators.leakage import split_leakage as leakage
from shelfsort.operators.scores import align_scores
from shelfsort.plans import predict as pred
from shelfsort.plans.prepare import run_prepare
from shelfsort.queries.common import SPLIT_SEED, TRAIN_QUOTA, VALIDATION_QUOTA, catalog_tables, labeled_codes
from shelfsort.queries.sql_parts import ALIGN, LABELED, LABEL_MAP, PREDICT, SPLITS, TRUTH, argmax_sql, blend_sql
from shelfsort.session import new_run_folder
from shelfsort.sources.tables import CatalogTables, replace_table


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test listings that share a listing, product, image or text with an earlier split.

    The prepare job writes the splits."""
    tb = catalog_tables(spark, data_dir)
    rows = run_prepare(spark, tb.product_listings, tb.listing_codes, tb.image_files, new_run_folder(spark, "prepare"),
                       TRAIN_QUOTA, VALIDATION_QUOTA, SPLIT_SEED)
    return leakage(rows)


SPLIT_LEAKAGE_SQL = f"""
WITH s AS MATERIALIZED (SELECT split, row_id, productid, imageid, text FROM {SPLITS}),
     o AS (SELECT o.overlap, s.* FROM s CROSS JOIN (VALUES (false), (true)) o(overlap)
           UNION ALL SELECT true, 'test', row_id, productid, imageid, text FROM s WHERE split = 'validation'),
     v AS (SELECT overlap, split, k.shared,
                  CASE k.shared WHEN 'listing' THEN CAST(row_id AS VARCHAR) WHEN 'product' THEN CAST(productid AS VARCHAR)
                       WHEN 'image' THEN productid || '_' || imageid ELSE nullif(text, '') END AS value
           FROM o CROSS JOIN (VALUES ('listing'), ('product'), ('image'), ('text')) k(shared)),
     d AS (SELECT DISTINCT overlap, split, shared, value FROM v WHERE value IS NOT NULL),
     p AS (SELECT * FROM (VALUES ('train', 'validation'), ('train', 'test'), ('validation', 'test')) p(split_a, split_b)
           CROSS JOIN (VALUES (false), (true)) o(overlap)
           CROSS JOIN (VALUES ('listing'), ('product'), ('image'), ('text')) k(shared))
SELECT p.overlap, p.split_a, p.split_b, p.shared, count(v.split) AS n_rows, count(d.value) AS n_leaked
FROM p LEFT JOIN v ON v.overlap = p.overlap AND v.split = p.split_b AND v.shared = p.shared
LEFT JOIN d ON d.overlap = p.overlap AND d.split = p.split_a AND d.shared = p.shared AND d.value = v.value
GROUP BY ALL"""


def split_scores(tb: CatalogTables) -> DataFrame:
    """Text and image vectors of labeled listings with the split they had in the version's training."""
    truth = lab.labeled_rows(tb.listing_codes, lab.fit_label_map(tb.listing_codes)).select("row_id", F.col("label").alias("truth"))
    return (align_scores(tb.class_scores).join(tb.version_splits, ["model_version", "row_id"]).join(truth, "row_id"))


def tune_blend_on_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend weights tuned on training rows and on validation rows, judged on test rows; the weights are
    saved with the split they come from."""
    rows = split_scores(catalog_tables(spark, data_dir)).where(F.col("image_probs").isNotNull())
    return replace_table(tune_blend(rows), f"{new_run_folder(spark, 'model')}/weights")


_WEIGHT = "CAST(i.range AS DOUBLE) * CAST(0.01 AS DOUBLE)"

TUNE_BLEND_ON_SPLIT_SQL = f"""
WITH a AS (SELECT x.*, t.truth, s.split FROM {ALIGN} x JOIN {TRUTH} t USING (row_id)
           JOIN version_splits s USING (model_version, row_id) WHERE x.image_probs IS NOT NULL),
     g AS (SELECT a.model_version, a.split, i.range AS i, {_WEIGHT} AS w, count(*) AS n,
                  sum(CAST({argmax_sql(blend_sql('a.text_probs', 'a.image_probs', _WEIGHT))} = a.truth AS BIGINT)) AS n_right
           FROM a CROSS JOIN range(101) i GROUP BY ALL),
     b AS (SELECT * FROM g WHERE split IN ('train', 'validation')
           QUALIFY row_number() OVER (PARTITION BY model_version, split ORDER BY n_right DESC, i) = 1)
SELECT b.model_version, b.split AS tune_on, b.w AS text_weight, CAST(1.0 AS DOUBLE) - b.w AS image_weight, b.n AS n_tuned,
       b.n_right / b.n AS tuned_accuracy, coalesce(t.n, 0) AS n_test, t.n_right / t.n AS test_accuracy
FROM b LEFT JOIN g t ON t.model_version = b.model_version AND t.i = b.i AND t.split = 'test'"""


def acceptance_thresholds(spark: SparkSession, data_dir: str, version: int | None = None, percent: int = 95) -> DataFrame:
    """The confidence from which a class's predictions need no manual check, from listings that the
    version was not trained on."""
    tb = catalog_tables(spark, data_dir)
    run = pred.serving_run(tb.model_runs, version)
    truth = labeled_codes(tb).select("row_id", F.col("label").alias("truth"))
    held_out = tb.version_splits.where(F.col("split").isin("validation", "test")).select("model_version", "row_id")
    predicted = (pred.predict_from_scores(tb.class_scores, tb.listing_codes, run).select("model_version", "row_id", "label", "confidence")
                 .join(held_out, ["model_version", "row_id"]).join(truth, "row_id"))
    found = thresholds(predicted.withColumn("correct", F.col("label") == F.col("truth")), percent)
    return found.select(F.lit(int(run["model_version"])).alias("model_version"), "*")


ACCEPTANCE_THRESHOLDS_SQL = f"""
WITH p AS (SELECT p.model_version, p.row_id, {argmax_sql('p.p')} AS label, list_max(p.p) AS confidence,
                  {argmax_sql('p.p')} = t.truth AS correct
           FROM {PREDICT} p JOIN {TRUTH} t USING (row_id) JOIN version_splits s USING (model_version, row_id)
           WHERE s.split IN ('validation', 'test')),
     r AS (SELECT *, count(*) OVER w AS n, count(*) FILTER (WHERE correct) OVER w AS n_right
           FROM p WINDOW w AS (PARTITION BY label ORDER BY confidence DESC)),
     t AS (SELECT model_version, label, count(*) AS n_rows, min(confidence) FILTER (WHERE n_right * 100 >= n * 95) AS threshold
           FROM r GROUP BY ALL)
SELECT t.*, count(r.row_id) AS n_accepted, count(r.row_id) FILTER (WHERE r.correct) AS n_correct
FROM t LEFT JOIN r ON r.label = t.label AND r.confidence >= t.threshold GROUP BY ALL"""


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, whether the newest version beats the one before it on listings neither was trained on."""
    tb = catalog_tables(spark, data_dir)
    done = tb.model_runs.where((F.col("status") == "completed") & F.col("model_version").isNotNull() & F.col("text_weight").isNotNull())
    latest = done.groupBy("model_version").agg(F.max(F.struct("training_date", "run_id", "text_weight")).alias("run"))
    newest = latest.orderBy(F.desc("run.training_date"), F.desc("model_version")).select("model_version", "run.text_weight").limit(2).collect()
    if len(newest) < 2:
        return spark.createDataFrame([], COMPARED)
    codes, label_map = tb.listing_codes, lab.fit_label_map(tb.listing_codes)
    truth = lab.labeled_rows(codes, label_map).withColumnRenamed("label", "truth")
    tests = tb.version_splits.where(F.col("split") == "test").select("model_version", "row_id")

    def right(run, name: str) -> DataFrame:
        held_out = pred.predict_from_scores(tb.class_scores, codes, run, label_map).join(tests, ["model_version", "row_id"])
        return held_out.join(truth, "row_id").select("row_id", "truth", "prdtypecode", (F.col("label") == F.col("truth")).alias(name))

    new, old = right(newest[0], "new"), right(newest[1], "old")
    both = new.join(old.select("row_id", "old"), "row_id")
    return both.groupBy("truth", "prdtypecode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("old").alias("old_correct"), F.count_if("new").alias("new_correct"),
        F.count_if(F.col("new") & ~F.col("old")).alias("gained"), F.count_if(F.col("old") & ~F.col("new")).alias("lost")).select(
        F.lit(newest[1]["model_version"]).alias("old_version"), F.lit(newest[0]["model_version"]).alias("new_version"),
        F.col("truth").alias("label"), "prdtypecode", "n_rows", "old_correct", "new_correct", "gained", "lost")


COMPARED = ("old_version int, new_version int, label int, prdtypecode int, n_rows long, old_correct long, new_correct long, "
            "gained long, lost long")

COMPARE_VERSIONS_SQL = f"""
WITH v AS (SELECT model_version, text_weight, row_number() OVER (ORDER BY training_date DESC, model_version DESC) AS age
           FROM (SELECT * FROM model_runs WHERE status = 'completed' AND model_version IS NOT NULL AND text_weight IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY training_date DESC) = 1)),
     p AS (SELECT v.age, x.model_version, x.row_id, CASE WHEN x.image_probs IS NULL THEN x.text_probs
                  ELSE {blend_sql('x.text_probs', 'x.image_probs', 'v.text_weight')} END AS p
           FROM {ALIGN} x JOIN v USING (model_version) JOIN version_splits s USING (model_version, row_id)
           WHERE v.age <= 2 AND s.split = 'test'),
     r AS (SELECT p.age, p.model_version, p.row_id, l.prdtypecode, m.label, {argmax_sql('p.p')} = m.label AS ok
           FROM p JOIN {LABELED} l USING (row_id) JOIN {LABEL_MAP} m USING (prdtypecode))
SELECT o.model_version AS old_version, n.model_version AS new_version, n.label, n.prdtypecode, count(*) AS n_rows,
       count(*) FILTER (WHERE o.ok) AS old_correct, count(*) FILTER (WHERE n.ok) AS new_correct,
       count(*) FILTER (WHERE n.ok AND NOT o.ok) AS gained, count(*) FILTER (WHERE o.ok AND NOT n.ok) AS lost
FROM r n JOIN r o USING (row_id) WHERE n.age = 1 AND o.age = 2 GROUP BY ALL"""
