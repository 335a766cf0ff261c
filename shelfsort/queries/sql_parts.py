"""SQL pieces shared by the reference SQL of the catalog queries.

Each constant is one query's expected result, written independently of the
Spark code in plain SQL over the catalog tables registered as views under
their own names.  The tests run both and compare.  Shared pieces (the text
cleaner, the label map, labeled rows, parsed image names) are SQL
fragments composed into the constants below.

Entity decoding: SQL has no HTML decoder, so the fragment decodes the
named and numeric entities the listing texts use, ``&amp;`` last so that a
double-encoded entity is decoded once, as the Spark cleaner does.

The pieces here are relations and expressions (listings, labeled
rows, the label map, parsed image names, splits, stored scores) that
each query's own constant, beside its function, builds on.
"""

from __future__ import annotations

from shelfsort.functions.stopwords import FRENCH_STOP_WORDS
from shelfsort.functions.text import HTML_MARKUP, WORD

# HTML entities the SQL statement of the text cleaner decodes, in the order it replaces them.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " "),
            ("&eacute;", "é"), ("&middot;", "·"), ("&copy;", "©"), ("&amp;", "&")]

STOP = "[" + ", ".join(f"'{w}'" for w in FRENCH_STOP_WORDS) + "]"

VOCAB_SPLIT_RE = r"[\s!-/:-@\[-`{-~]+"

def strip_sql(x: str) -> str:
    s = f"regexp_replace(coalesce({x}, ''), '{HTML_MARKUP}', '', 'g')"
    for ent, ch in ENTITIES:
        s = f"replace({s}, '{ent}', '{ch}')"
    return s

def words_sql(x: str) -> str:
    return f"regexp_extract_all(lower(coalesce({x}, '')), '{WORD}')"

def nostop_sql(arr: str) -> str:
    return f"list_filter({arr}, lambda w: NOT list_contains({STOP}, w))"

def clean_sql(x: str) -> str:
    return f"array_to_string({nostop_sql(words_sql(strip_sql(x)))}, ' ')"

def ascii_words_sql(x: str) -> str:
    return nostop_sql(f"list_transform(regexp_extract_all({strip_sql(x)}, '[a-zA-Z]+'), lambda w: lower(w))")

def hash_sql(seed: str, key: str = "row_id") -> str:
    return f"md5(concat({seed}, ':', CAST({key} AS VARCHAR)))"

LISTINGS = "(SELECT DISTINCT row_id, designation, description, productid, imageid FROM product_listings)"

NEW_LISTINGS = "(SELECT DISTINCT row_id, designation, description, productid, imageid FROM new_listings)"

LABELED = ("(SELECT row_id, min(prdtypecode) AS prdtypecode FROM listing_codes GROUP BY row_id "
           "HAVING min(prdtypecode) = max(prdtypecode))")

LABEL_MAP = ("(SELECT prdtypecode, CAST(row_number() OVER (ORDER BY min(row_id), prdtypecode) - 1 AS INTEGER) "
             "AS label, min(row_id) AS first_row_id, count(*) AS n_rows FROM listing_codes "
             "WHERE prdtypecode IS NOT NULL GROUP BY prdtypecode)")

PARTS = ("(SELECT path, length, regexp_extract(path, '([^/]*)/[^/]*$', 1) AS origin, "
         "string_split(replace(regexp_extract(path, '[^/]*$'), '.jpg', ''), '_') AS parts FROM image_files)")

PARSED_ALL = (f"(SELECT path, length, origin, CASE WHEN len(parts) >= 4 AND try_cast(parts[2] AS BIGINT) IS NOT NULL "
              f"AND try_cast(parts[4] AS BIGINT) IS NOT NULL THEN try_cast(parts[2] AS BIGINT) END AS imageid, "
              f"CASE WHEN len(parts) >= 4 AND try_cast(parts[2] AS BIGINT) IS NOT NULL "
              f"AND try_cast(parts[4] AS BIGINT) IS NOT NULL THEN try_cast(parts[4] AS BIGINT) END AS productid "
              f"FROM {PARTS})")

PARSED = f"(SELECT * FROM {PARSED_ALL} WHERE imageid IS NOT NULL)"

TRAIN_IMAGES = ("(SELECT productid, imageid, min(path) AS image_path, count(*) AS n_matches "
                f"FROM {PARSED} WHERE origin = 'image_train' GROUP BY productid, imageid)")

SPLITS = f"""(
  WITH k AS (SELECT l.row_id, c.prdtypecode, m.label FROM {LISTINGS} l JOIN {LABELED} c USING (row_id)
             JOIN {LABEL_MAP} m USING (prdtypecode)),
       r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {hash_sql("'42'")}, row_id) AS rnk FROM k)
  SELECT CASE WHEN r.rnk <= 600 THEN 'train' WHEN r.rnk <= 650 THEN 'validation' ELSE 'test' END AS split,
         r.row_id, {clean_sql("l.designation || coalesce(l.description, '')")} AS text,
         l.productid, l.imageid, i.image_path, r.label, r.prdtypecode, r.rnk
  FROM r JOIN {LISTINGS} l USING (row_id)
  LEFT JOIN {TRAIN_IMAGES} i ON i.productid = l.productid AND i.imageid = l.imageid)"""

STRATIFIED = f"""(
  SELECT row_id, prdtypecode,
         row_number() OVER (PARTITION BY prdtypecode ORDER BY {hash_sql("'42'")}, row_id) AS rnk
  FROM {LABELED})"""

def null_profile_part(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND regexp_full_match({column}, '[\\s\\p{{Z}}]*')) AS n_blank "
            f"FROM {table}")

SCAN = f"""(
  SELECT sha256(p.origin || '/' || regexp_extract(p.path, '[^/]*$')) AS file_id, p.path, p.origin, p.imageid,
         p.productid, p.length,
         CASE WHEN p.imageid IS NULL THEN 'bad_name'
              WHEN starts_with(hex(f.content), 'FFD8FF') OR starts_with(hex(f.content), '89504E47') THEN 'loaded'
              ELSE 'unreadable' END AS status
  FROM {PARSED_ALL} p JOIN image_files f USING (path)
  WHERE ends_with(regexp_extract(p.path, '[^/]*$'), '.jpg'))"""

TAG = f"""(
  SELECT s.split, s.row_id, s.label, s.productid, s.imageid, p.path AS original_path,
         s.split || '/' || s.productid || '_' || s.imageid || '.jpg' AS filename
  FROM {SPLITS} s JOIN {PARSED} p ON p.origin = 'image_train' AND p.productid = s.productid AND p.imageid = s.imageid)"""

TRUTH = f"(SELECT l.row_id, m.label AS truth FROM {LABELED} l JOIN {LABEL_MAP} m USING (prdtypecode))"

SCORED = f"""(
  SELECT s.model_version, s.modality, s.row_id, t.truth,
         CAST(list_position(s.probs, list_max(s.probs)) - 1 AS INTEGER) AS predicted, s.probs
  FROM class_scores s JOIN {TRUTH} t USING (row_id))"""

ALIGN = """(
  SELECT t.model_version, t.row_id, t.probs AS text_probs, i.probs AS image_probs
  FROM (SELECT * FROM class_scores WHERE modality = 'text') t
  LEFT JOIN (SELECT * FROM class_scores WHERE modality = 'image') i
  ON i.model_version = t.model_version AND i.row_id = t.row_id)"""

def blend_sql(text: str, image: str, w: str) -> str:
    return (f"list_transform(range(1, len({text}) + 1), "
            f"lambda j: {w} * {text}[j] + (CAST(1.0 AS DOUBLE) - {w}) * {image}[j])")

def argmax_sql(p: str) -> str:
    return f"CAST(list_position({p}, list_max({p})) - 1 AS INTEGER)"

CONFUSION = f"(SELECT model_version, modality, truth, predicted, count(*) AS n FROM {SCORED} GROUP BY ALL)"

STATS = f"""(
  WITH c AS {CONFUSION},
  cls AS (SELECT model_version, modality, truth AS label FROM c UNION SELECT model_version, modality, predicted FROM c),
  s AS (SELECT k.model_version, k.modality, k.label,
               coalesce(sum(c.n) FILTER (WHERE c.truth = k.label AND c.predicted = k.label), 0) AS tp,
               coalesce(sum(c.n) FILTER (WHERE c.predicted = k.label AND c.truth <> k.label), 0) AS fp,
               coalesce(sum(c.n) FILTER (WHERE c.truth = k.label AND c.predicted <> k.label), 0) AS fn
        FROM cls k JOIN c ON c.model_version = k.model_version AND c.modality = k.modality
        GROUP BY k.model_version, k.modality, k.label)
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
            CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM s)"""

SERVING = ("(SELECT * FROM model_runs WHERE status = 'completed' "
           "ORDER BY training_date DESC, model_version DESC LIMIT 1)")

PREDICT = f"""(
  SELECT x.model_version, x.row_id,
         CASE WHEN x.image_probs IS NULL THEN x.text_probs
              ELSE {blend_sql('x.text_probs', 'x.image_probs', 'r.text_weight')} END AS p,
         x.image_probs IS NOT NULL AS has_image
  FROM {ALIGN} x JOIN {SERVING} r ON r.model_version = x.model_version)"""

OCC = f"""(
  SELECT row_id, unnest(w) AS token, generate_subscripts(w, 1) AS pos
  FROM (SELECT row_id, list_filter(string_split_regex(text, '{VOCAB_SPLIT_RE}'), lambda x: x <> '') AS w
        FROM {SPLITS} WHERE split = 'train'))"""

VOCAB = f"""(
  WITH d AS (SELECT row_id, token, count(*) AS n, min(pos) AS pos FROM {OCC} GROUP BY ALL),
       t AS (SELECT token, sum(n) AS term_count, count(*) AS doc_count, min((row_id, pos)) AS f FROM d GROUP BY token)
  SELECT token, CAST(row_number() OVER (ORDER BY term_count DESC, f) + 1 AS INTEGER) AS token_id,
         CAST(term_count AS BIGINT) AS term_count, doc_count
  FROM t QUALIFY token_id < 10000)"""

def lemmatized_sql(words_relation: str) -> str:
    """(row_id, lemmas) from a relation of (row_id, w) word lists."""
    return f"""(
  WITH e AS (SELECT row_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM {words_relation}),
       m AS (SELECT e.row_id, list(coalesce(p.lemma, e.word) ORDER BY e.pos) AS lemmas
             FROM e LEFT JOIN lemma_pairs p ON p.token = e.word GROUP BY e.row_id)
  SELECT r.row_id, coalesce(m.lemmas, []) AS lemmas FROM {words_relation} r LEFT JOIN m USING (row_id))"""

_MERGED = "designation || coalesce(description, '')"

ASCII_WORDS = f"(SELECT row_id, {ascii_words_sql(_MERGED)}[1:10] AS w FROM {LISTINGS})"

ASCII_TEXT = f"(SELECT row_id, array_to_string(lemmas, ' ') AS text FROM {lemmatized_sql(ASCII_WORDS)})"

FEATURES = f"""(
  SELECT s.split, s.row_id, a.text, 'image_train/image_' || l.imageid || '_product_' || l.productid || '.jpg' AS image_path,
         s.label, s.prdtypecode
  FROM {SPLITS} s JOIN {ASCII_TEXT} a USING (row_id) JOIN {LISTINGS} l USING (row_id))"""

COUNTS = """(
  SELECT 'products_train' AS item, (SELECT count(*) FROM product_listings) AS count
  UNION ALL SELECT 'products_test', (SELECT count(*) FROM new_listings)
  UNION ALL SELECT 'targets', (SELECT count(*) FROM listing_codes)
  UNION ALL SELECT 'images_train', (SELECT count(*) FROM image_files
                                     WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'image_train')
  UNION ALL SELECT 'images_test', (SELECT count(*) FROM image_files
                                    WHERE regexp_extract(path, '([^/]*)/[^/]*$', 1) = 'image_test'))"""

NULL_TEXTS = "('', 'NA', 'N/A', 'null', 'None', 'nan')"
