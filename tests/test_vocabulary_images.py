"""Word index, token ids, lemmas, corpus counts and image-name parsing on
built rows, against brute-force Python."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from shelfsort.functions import image_names as names
from shelfsort.operators import images as img
from shelfsort.operators import vocabulary as voc


def texts_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, 1)), "row_id bigint, text string")


def test_vocabulary_ranks_by_count_then_first_appearance(spark):
    rows = texts_df(spark, ["y x x", "z y", "x w", "", None])
    got = {r.token: (r.token_id, r.term_count, r.doc_count) for r in voc.fit_vocabulary(rows, 10).collect()}
    assert got == {"<OOV>": (1, None, None), "x": (2, 3, 2), "y": (3, 2, 2), "z": (4, 1, 1), "w": (5, 1, 1)}
    capped = {r.token for r in voc.fit_vocabulary(rows, 4).collect()}
    assert capped == {"<OOV>", "x", "y"}


def test_encode_tokens_pads_and_marks_unknown_words(spark):
    train = texts_df(spark, ["a b c", "a b", "a"])
    vocab = voc.fit_vocabulary(train, 4)
    rows = texts_df(spark, ["a c q b a b a b a b a b", "", "q"])
    got = {r.row_id: r.ids for r in voc.encode_tokens(rows, vocab, 10, 4).collect()}
    assert got == {1: [2, 1, 1, 3, 2, 3, 2, 3, 2, 3], 2: [0] * 10, 3: [1] + [0] * 9}


def test_lemmatize_keeps_order_length_and_unlisted_words(spark):
    rows = spark.createDataFrame([(1, ["chairs", "red", "chairs"]), (2, []), (3, None)],
                                 "row_id bigint, words array<string>")
    lemmas = spark.createDataFrame([("chairs", "chair"), ("tables", "table")], "token string, lemma string")
    got = {r.row_id: r.lemmas for r in voc.lemmatize(rows, "words", lemmas).collect()}
    assert got[1] == ["chair", "red", "chair"]
    assert got[2] == [] and got[3] == []


def test_word_counts_are_exact_top_k(spark):
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(1.2)) % 300}" for _ in range(5000)]
    rows = spark.createDataFrame([(i, words[i:i + 50]) for i in range(0, 5000, 50)],
                                 "row_id bigint, words array<string>")
    got = [(r.token, r.est_count) for r in voc.word_counts(rows, "words", 20).collect()]
    want = sorted(Counter(words).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert got == want


PATHS = [
    "file:/data/catalog/image_train/image_12_product_34.jpg",
    "file:/data/catalog/image_test/image_5_product_6.jpg",
    "file:/data/catalog/image_train/image_1_product_2_extra.jpg",
    "file:/data/catalog/image_train/image_12.jpg",
    "file:/data/catalog/image_train/IMG_5.JPG",
    "file:/data/catalog/image_train/thumb_3.png",
    "file:/data/catalog/image_train/notes_4.txt",
    "file:/data/catalog/image_train/image_ab_product_3.jpg",
    "file:/data/catalog/image_train/image__product_3.jpg",
]


def test_image_names_parse_only_the_catalog_pattern(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    got = [tuple(r) for r in df.select(names.folder_name("path"), names.parsed_imageid("path"),
                                      names.parsed_productid("path")).collect()]
    assert got == [("image_train", 12, 34), ("image_test", 5, 6), ("image_train", 1, 2)] + \
        [("image_train", None, None)] * 6
    built = df.select(names.image_path("image_train", F.lit(12), F.lit(34))).first()[0]
    assert built == "image_train/image_12_product_34.jpg"


def test_link_scan_and_orphans(spark):
    # Made-up file bytes: a JPEG marker, a PNG marker and junk with no marker.
    jpeg, png, junk = bytes.fromhex("FFD8FFE0") + b"x", bytes.fromhex("89504E47") + b"y", b"zzzz"
    files = spark.createDataFrame([
        ("file:/c/image_train/image_12_product_34.jpg", 5, jpeg),
        ("file:/c/image_test/image_12_product_34.jpg", 5, png),
        ("file:/c/image_train/image_13_product_34.jpg", 4, junk),
        ("file:/c/image_train/image_99_product_98.jpg", 5, jpeg),
        ("file:/c/image_train/IMG_5.JPG", 5, jpeg),
        ("file:/c/image_train/image_7.jpg", 5, jpeg),
    ], "path string, length bigint, content binary")
    listings = spark.createDataFrame([(1, 34, 12), (2, 34, 13), (3, 50, 51)],
                                     "row_id bigint, productid bigint, imageid bigint")
    linked = {r.row_id: (r.image_path, r.n_matches) for r in img.link_images(listings, files).collect()}
    assert linked == {1: ("file:/c/image_train/image_12_product_34.jpg", 1),
                      2: ("file:/c/image_train/image_13_product_34.jpg", 1), 3: (None, 0)}
    status = {r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1]: r.status
              for r in img.scan_images(files).collect()}
    assert status == {"image_train/image_12_product_34.jpg": "loaded", "image_test/image_12_product_34.jpg": "loaded",
                      "image_train/image_13_product_34.jpg": "unreadable",
                      "image_train/image_99_product_98.jpg": "loaded", "image_train/image_7.jpg": "bad_name"}
    orphans = {(r.path.rsplit("/", 1)[-1], r.reason) for r in
               img.orphan_images(files, {"image_train": listings}).collect()}
    assert orphans == {("image_99_product_98.jpg", "no_listing"), ("IMG_5.JPG", "bad_name"),
                       ("image_7.jpg", "bad_name"), ("image_12_product_34.jpg", "no_listing")}
    missing = {r.row_id for r in img.missing_images(listings, files, "image_train").collect()}
    assert missing == {3}
