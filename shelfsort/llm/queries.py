"""Corpus queries over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Each applies one operator to its whole table and adds the digest columns by which two
runs can be compared without keeping the texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsort.llm.archives import read_archives, write_archives
from shelfsort.llm.decontaminate import match_benchmark
from shelfsort.llm.fingerprints import fingerprint, fingerprint_text, likeness
from shelfsort.llm.jaccard_join import similar_groups
from shelfsort.llm.language import fit_languages, identify_languages
from shelfsort.llm.neighbours import in_id_ranges
from shelfsort.llm.packing import pack_documents
from shelfsort.llm.repeats import remove_repeats
from shelfsort.llm.secret_scan import (
    ACCESS, ASSIGN, HEX, RANDOM, count_kind, fit_randomness, labelled_strings, secret_spans, span_list)
from shelfsort.llm.token_counts import count_tokens
from shelfsort.llm.toxicity import fit_toxicity, score_toxicity
from shelfsort.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, page_links
from shelfsort.llm.vector_codes import encode_vectors
from shelfsort.llm.whitening import whiten
from shelfsort.operators.components import stored_step
from shelfsort.session import new_run_folder

URL_RULES = (
    UrlRule("com", "/", ALLOW),
    UrlRule("example.com", "/en/", BLOCK),
    UrlRule("www.example.com", "/en/", ALLOW),
    UrlRule("net", "/es/", BLOCK),
    UrlRule("net", "/fr/", BLOCK),
)
VOCABULARY = "byte_bpe_50k.json"
WINDOW = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of the training sequences of all documents, with a checksum of each piece's ids."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_file(), WINDOW).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a training sequence."""
    return count_tokens(_table(spark, data_dir, "documents"), vocabulary_file()).withColumn(
        "over_limit", F.col("n_tokens") > WINDOW)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item, or the whole of a shorter one."""
    found = match_benchmark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    model = fit_languages(docs.where(_fold(5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(_fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_direct", "n_misspelled", "n_quoted")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind, with their places."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = fit_randomness(labelled_strings(docs))
    found = docs.select("doc_id", secret_spans(F.col("text"), ratios).alias("found"))
    fixed = F.filter("found", lambda s: s["kind"] != RANDOM)
    return found.select(
        "doc_id", *(count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)),
        F.sha2(span_list(fixed), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is replaced by
    the start of the next document, and how near the edited and the next text are to it."""
    rows, order = in_id_ranges(_table(spark, data_dir, "documents"))
    rows = rows.withColumn("next_text", F.lead("text").over(order)).withColumn("own", fingerprint(F.col("text")))
    rows = rows.withColumn("next", F.lead("own").over(order)).where(~F.col("copied"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).withColumn("changed", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("own")).alias("fingerprint"), fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word shingles."""
    return similar_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by its own rule or by those of its aliases."""
    pages = _table(spark, data_dir, "pages")
    return judge_urls(pages, page_links(pages), URL_RULES)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages as they are read back from WARC archives; repeated payloads are stored once."""
    folder = f"{new_run_folder(spark, 'pages')}/archives"
    write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url", "intact")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components; a deviation that no long can hold is null."""
    return whiten(_table(spark, data_dir, "embeddings"), origin=1_000_000).withColumn(
        "deviation", F.col("deviation").try_cast("long"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of eight bytes for every embedding, and how much each label loses by them."""
    codes, books = encode_vectors(_table(spark, data_dir, "embeddings"), keep=("label",))
    codes = stored_step(codes, f"{new_run_folder(spark, 'codes')}/codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).alias("codebooks_sha256"))
