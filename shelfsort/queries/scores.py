"""Catalog queries: stored scores and metrics.

Each query is a function of (spark, data_dir) returning a lazy DataFrame;
where plain SQL can state its result, a ``*_SQL`` constant (DuckDB, over the
tables as views of their own names) follows the function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.operators import labels as lab
from shelfsort.operators import metrics as met
from shelfsort.operators import runs as rns
from shelfsort.operators import sampling as smp
from shelfsort.operators import scores as sc
from shelfsort.plans import predict as pred
from shelfsort.session import new_run_folder
from shelfsort.sources.tables import CatalogTables, replace_table
from shelfsort.queries.common import SPLIT_SEED, catalog_tables
from shelfsort.queries.sql_parts import (
    ALIGN, CONFUSION, LABELED, LABEL_MAP, PREDICT, SCORED, SERVING, STATS, TRUTH,
    argmax_sql, blend_sql, hash_sql,
)


SCORE_GROUP = ["model_version", "modality"]
SHIPPED_TEXT_WEIGHT = 0.82


def _scored(tb: CatalogTables) -> DataFrame:
    codes = tb.listing_codes
    return sc.predictions_with_truth(tb.class_scores, codes, lab.fit_label_map(codes))


def align_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and image vectors of each listing per model version."""
    return sc.align_scores(catalog_tables(spark, data_dir).class_scores)


ALIGN_SCORES_SQL = f"SELECT * FROM {ALIGN}"


def blend_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and image vectors mixed with the shipped text weight."""
    aligned = sc.align_scores(catalog_tables(spark, data_dir).class_scores)
    return sc.blend_probabilities(aligned, SHIPPED_TEXT_WEIGHT).select("model_version", "row_id", "probs")


BLEND_PROBABILITIES_SQL = f"""
SELECT model_version, row_id,
       CASE WHEN image_probs IS NULL THEN text_probs
            ELSE {blend_sql('text_probs', 'image_probs', 'CAST(0.82 AS DOUBLE)')} END AS probs
FROM {ALIGN}"""


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of every stored vector."""
    return sc.argmax_class(catalog_tables(spark, data_dir).class_scores)


ARGMAX_CLASS_SQL = f"""
SELECT row_id, model_version, modality, {argmax_sql('probs')} AS label, list_max(probs) AS max_prob
FROM class_scores"""


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class code of each text vector's most probable class."""
    tb = catalog_tables(spark, data_dir)
    text = sc.argmax_class(tb.class_scores.where(F.col("modality") == "text"))
    return lab.decode_labels(text, lab.fit_label_map(tb.listing_codes)).select(
        "row_id", "model_version", "label", "category_code")


DECODE_PREDICTIONS_SQL = f"""
SELECT s.row_id, s.model_version, {argmax_sql('s.probs')} AS label,
       coalesce(CAST(m.prdtypecode AS VARCHAR), 'Unknown') AS category_code
FROM class_scores s LEFT JOIN {LABEL_MAP} m ON m.label = {argmax_sql('s.probs')}
WHERE s.modality = 'text'"""


def accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per model version and modality."""
    return met.accuracy(_scored(catalog_tables(spark, data_dir)), SCORE_GROUP)


ACCURACY_BY_VERSION_SQL = f"""
SELECT model_version, modality, count(*) AS n_rows, avg(CAST(predicted = truth AS DOUBLE)) AS accuracy
FROM {SCORED} GROUP BY ALL"""


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss of the true class per model version and modality."""
    return met.cross_entropy(_scored(catalog_tables(spark, data_dir)), SCORE_GROUP)


CROSS_ENTROPY_SQL = f"""
SELECT model_version, modality, count(*) AS n_rows,
       avg(-ln(greatest(coalesce(probs[truth + 1], 0), 1e-7))) AS loss
FROM {SCORED} GROUP BY ALL"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(true, predicted) counts per model version and modality."""
    c = met.confusion_counts(_scored(catalog_tables(spark, data_dir)), SCORE_GROUP)
    return c.select(*SCORE_GROUP, F.col("truth").alias("label"), "predicted", "n_rows")


CONFUSION_COUNTS_SQL = f"SELECT model_version, modality, truth AS label, predicted, n AS n_rows FROM {CONFUSION}"


def confused_class_pairs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent wrong (true class, predicted class) pairs per model
    version and modality, with class codes and shares, for reviewing which
    classes a model mixes up."""
    tb = catalog_tables(spark, data_dir)
    label_map = lab.fit_label_map(tb.listing_codes)
    c = met.confusion_counts(_scored(tb), SCORE_GROUP)
    top = met.top_confusions(c, SCORE_GROUP, k)
    codes = label_map.select("label", "prdtypecode")
    return (top.join(codes.withColumnsRenamed({"label": "truth", "prdtypecode": "true_code"}), "truth")
            .join(codes.withColumnsRenamed({"label": "predicted", "prdtypecode": "predicted_code"}), "predicted")
            .select(*SCORE_GROUP, "rank", F.col("truth").alias("label"), "true_code", "predicted",
                    "predicted_code", "n_rows", "share_of_rows", "share_of_class"))


CONFUSED_CLASS_PAIRS_SQL = f"""
WITH c AS {CONFUSION},
     g AS (SELECT model_version, modality, sum(n) AS group_rows FROM c GROUP BY ALL),
     t AS (SELECT model_version, modality, truth, sum(n) AS class_rows FROM c GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY model_version, modality
                                        ORDER BY n DESC, truth, predicted) AS rank
           FROM c WHERE truth <> predicted)
SELECT r.model_version, r.modality, CAST(r.rank AS INTEGER) AS rank, r.truth AS label, a.prdtypecode AS true_code,
       r.predicted, b.prdtypecode AS predicted_code, r.n AS n_rows,
       r.n / g.group_rows AS share_of_rows, r.n / t.class_rows AS share_of_class
FROM r JOIN g USING (model_version, modality) JOIN t USING (model_version, modality, truth)
JOIN {LABEL_MAP} a ON a.label = r.truth JOIN {LABEL_MAP} b ON b.label = r.predicted
WHERE r.rank <= 10"""


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro precision, recall and F1 per model version and modality."""
    conf = met.confusion_counts(_scored(catalog_tables(spark, data_dir)), SCORE_GROUP)
    return met.macro_metrics(met.class_stats(conf, SCORE_GROUP), SCORE_GROUP)


MACRO_METRICS_SQL = f"""
SELECT model_version, modality, avg(precision) AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro
FROM {STATS} GROUP BY ALL"""


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of every class index per model version and modality."""
    tb = catalog_tables(spark, data_dir)
    conf = met.confusion_counts(_scored(tb), SCORE_GROUP)
    return met.per_class_f1(met.class_stats(conf, SCORE_GROUP), SCORE_GROUP,
                            lab.fit_label_map(tb.listing_codes))


PER_CLASS_F1_SQL = f"""
WITH g AS (SELECT DISTINCT model_version, modality FROM {SCORED}),
     k AS (SELECT CAST(range AS INTEGER) AS label FROM range((SELECT count(*) FROM {LABEL_MAP})))
SELECT g.model_version, g.modality, k.label, coalesce(s.f1, 0) AS f1
FROM g CROSS JOIN k LEFT JOIN {STATS} s
  ON s.model_version = g.model_version AND s.modality = g.modality AND s.label = k.label"""


def search_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best text weight per model version on a 50-per-class sample, saved for blending."""
    tb = catalog_tables(spark, data_dir)
    codes = tb.listing_codes
    sample = sc.blend_search_sample(tb.class_scores, codes, lab.fit_label_map(codes), 50, SPLIT_SEED)
    return replace_table(sc.search_blend_weights(sample, 100), f"{new_run_folder(spark, 'model')}/weights")


SEARCH_BLEND_WEIGHTS_SQL = f"""
WITH a AS (SELECT x.*, t.truth, l.prdtypecode FROM {ALIGN} x JOIN {TRUTH} t USING (row_id)
           JOIN {LABELED} l USING (row_id) WHERE x.image_probs IS NOT NULL),
     s AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY model_version, prdtypecode
                                                       ORDER BY {hash_sql("'42'")}, row_id) <= 50),
     g AS (SELECT s.model_version, i.range AS i,
                  sum(CAST({argmax_sql(blend_sql('s.text_probs', 's.image_probs', 'CAST(i.range AS DOUBLE) * CAST(0.01 AS DOUBLE)'))} = s.truth AS BIGINT)) AS n_correct,
                  count(*) AS n_rows
           FROM s CROSS JOIN range(101) i GROUP BY ALL),
     b AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY n_correct DESC, i) = 1)
SELECT model_version, CAST(i AS DOUBLE) * CAST(0.01 AS DOUBLE) AS text_weight,
       CAST(1.0 AS DOUBLE) - CAST(i AS DOUBLE) * CAST(0.01 AS DOUBLE) AS image_weight,
       n_correct, n_rows, n_correct / n_rows AS accuracy FROM b"""


def predict_from_scores(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Blended predictions of a model version (default: newest completed), also appended
    to a predictions table with version and run date."""
    tb = catalog_tables(spark, data_dir)
    run = pred.serving_run(tb.model_runs, version)
    store = new_run_folder(spark, "predictions")
    predicted = replace_table(pred.predict_from_scores(tb.class_scores, tb.listing_codes, run), f"{store}/predicted")
    stamped = pred.publish_predictions(predicted, dt.datetime.now(dt.timezone.utc))
    pred.write_predictions(spark, stamped, f"{store}/predictions")
    return predicted


PREDICT_FROM_SCORES_SQL = f"""
SELECT p.model_version, p.row_id, {argmax_sql('p.p')} AS label,
       coalesce(CAST(m.prdtypecode AS VARCHAR), 'Unknown') AS category_code,
       p.p[{argmax_sql('p.p')} + 1] AS confidence, p.has_image
FROM {PREDICT} p LEFT JOIN {LABEL_MAP} m ON m.label = {argmax_sql('p.p')}"""


def evaluate_model_version(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Macro metrics of a version's blended predictions on a seeded sample;
    the evaluation record (metrics, per-class F1, inference time) is
    appended to a new evaluation log."""
    tb = catalog_tables(spark, data_dir)
    log_dir = f"{new_run_folder(spark, 'evaluation')}/evaluation_log"
    return pred.run_evaluation(spark, tb.class_scores, tb.listing_codes, tb.model_runs, log_dir, version)


EVALUATE_MODEL_VERSION_SQL = f"""
WITH cand AS (SELECT DISTINCT s.row_id FROM class_scores s JOIN {SERVING} r ON r.model_version = s.model_version
              WHERE s.modality = 'text' AND s.row_id IN (SELECT row_id FROM {LABELED})),
     smp AS (SELECT row_id FROM cand ORDER BY {hash_sql(chr(39) + '43' + chr(39))}, row_id LIMIT 1000),
     pr AS (SELECT p.model_version, p.row_id, {argmax_sql('p.p')} AS predicted, t.truth
            FROM {PREDICT} p JOIN smp USING (row_id) JOIN {TRUTH} t USING (row_id)),
     c AS (SELECT model_version, truth, predicted, count(*) AS n FROM pr GROUP BY ALL),
     cls AS (SELECT model_version, truth AS label FROM c UNION SELECT model_version, predicted FROM c),
     st AS (SELECT k.model_version, k.label,
                   coalesce(sum(c.n) FILTER (WHERE c.truth = k.label AND c.predicted = k.label), 0) AS tp,
                   coalesce(sum(c.n) FILTER (WHERE c.predicted = k.label AND c.truth <> k.label), 0) AS fp,
                   coalesce(sum(c.n) FILTER (WHERE c.truth = k.label AND c.predicted <> k.label), 0) AS fn
            FROM cls k JOIN c USING (model_version) GROUP BY ALL),
     m AS (SELECT model_version,
                  avg(CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END) AS precision_macro,
                  avg(CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END) AS recall_macro,
                  avg(CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END) AS f1_macro
           FROM st GROUP BY model_version),
     a AS (SELECT model_version, avg(CAST(predicted = truth AS DOUBLE)) AS accuracy,
                  CAST(count(*) AS DOUBLE) AS sample_size FROM pr GROUP BY model_version)
SELECT model_version, metric, value FROM (SELECT * FROM a JOIN m USING (model_version))
UNPIVOT (value FOR metric IN (accuracy, precision_macro, recall_macro, f1_macro, sample_size))"""


def inference_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each completed version takes to predict its labeled listings,
    in total and per listing."""
    tb = catalog_tables(spark, data_dir)
    log_dir = f"{new_run_folder(spark, 'timing')}/evaluation_log"
    return pred.inference_timing(spark, tb.class_scores, tb.listing_codes, tb.model_runs, log_dir)


def resolve_model_run(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """The model run to serve."""
    return rns.resolve_model_run(catalog_tables(spark, data_dir).model_runs, version)


RESOLVE_MODEL_RUN_SQL = f"SELECT run_id, model_version, training_date, text_weight, image_weight FROM {SERVING}"


def run_history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model run as a JSON record."""
    return rns.run_history_json(catalog_tables(spark, data_dir).model_runs)


def select_best_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best step per run and model under early stopping with patience 3."""
    return rns.select_best_checkpoint(catalog_tables(spark, data_dir).training_steps, 3)


SELECT_BEST_CHECKPOINT_SQL = """
WITH s AS (SELECT DISTINCT run_id, model, step, val_loss FROM training_steps WHERE val_loss IS NOT NULL),
     b AS (SELECT *, min(val_loss) OVER (PARTITION BY run_id, model ORDER BY step
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before FROM s),
     i AS (SELECT *, CAST(best_before IS NULL OR val_loss < best_before AS INTEGER) AS imp FROM b),
     g AS (SELECT *, sum(imp) OVER (PARTITION BY run_id, model ORDER BY step) AS grp FROM i),
     k AS (SELECT *, row_number() OVER (PARTITION BY run_id, model, grp ORDER BY step) - 1 AS streak FROM g),
     stop AS (SELECT run_id, model, min(step) AS stop_at FROM k WHERE streak = 3 GROUP BY ALL),
     kept AS (SELECT k.* FROM k LEFT JOIN stop USING (run_id, model) WHERE stop.stop_at IS NULL OR k.step <= stop.stop_at)
SELECT kept.run_id, kept.model, arg_min(kept.step, (kept.val_loss, kept.step)) AS best_step,
       min(kept.val_loss) AS best_val_loss, max(kept.step) AS stop_step,
       coalesce(max(stop.stop_at) IS NOT NULL AND (SELECT max(step) FROM s WHERE s.run_id = kept.run_id
                AND s.model = kept.model) > max(stop.stop_at), false) AS stopped_early
FROM kept LEFT JOIN stop USING (run_id, model) GROUP BY kept.run_id, kept.model"""
