"""Pixel pipeline and both classifiers on data the tests build: tiny PNG
files of two colour classes, and word-id rows whose ids depend on the class.
Accuracy is measured on held-out rows."""

from __future__ import annotations

import os
import random
import struct
import tempfile
import zlib

import numpy as np

from shelfsort.operators import models as mdl
from shelfsort.operators.vocabulary import VOCAB_SCHEMA


def png_bytes(pixels: np.ndarray) -> bytes:
    """A minimal RGB PNG of an (h, w, 3) uint8 array."""
    h, w, _ = pixels.shape
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def build_image_folder(n_per_class=30, seed=1):
    rng = np.random.default_rng(seed)
    folder = os.path.join(tempfile.mkdtemp(prefix="shelfsort-images-"), "image_train")
    os.makedirs(folder)
    labels = {}
    for i in range(2 * n_per_class):
        label = i % 2
        base = np.array([200, 40, 40] if label == 0 else [40, 40, 200], dtype=np.int16)
        h, w = rng.integers(8, 40, size=2)
        arr = np.clip(base + rng.integers(-30, 30, size=(h, w, 3)), 0, 255).astype(np.uint8)
        name = f"image_{1000 + i}_product_{5000 + i}.jpg"
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(png_bytes(arr))
        labels[1000 + i] = label
    # A deliberately unreadable file with a JPEG marker, made up for the test.
    with open(os.path.join(folder, "image_77_product_78.jpg"), "wb") as fh:
        fh.write(b"\xff\xd8\xff not a picture")
    return folder, labels


def coded_rows(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = i % 3
        ids = [2 + 10 * label + rng.randrange(10) if rng.random() < 0.7 else rng.randrange(2, 60)
               for _ in range(rng.randrange(1, 11))]
        rows.append((i, ids + [0] * (10 - len(ids)), label))
    return spark.createDataFrame(rows, "row_id bigint, ids array<int>, label int")


def test_text_classifier_held_out_accuracy_and_bundle_round_trip(spark):
    train, held = coded_rows(spark, 600, 1), coded_rows(spark, 150, 2)
    model = mdl.train_text_classifier(train, vocab_size=60, max_iter=50)
    scored = mdl.text_probabilities(model, held, 3, keep=("label",)).collect()
    right = sum(1 for r in scored if int(np.argmax(r.probs)) == r.label)
    assert right / len(scored) >= 0.85
    assert all(len(r.probs) == 3 and abs(sum(r.probs) - 1) < 1e-6 for r in scored)

    vocab = spark.createDataFrame([("a", 2, 1, 1)], VOCAB_SCHEMA)
    label_map = spark.createDataFrame([(10, 0), (20, 1), (30, 2)], "prdtypecode int, label int")
    bundle = mdl.ModelBundle(3, model, None, vocab, label_map, 1.0, 0.0)
    path = os.path.join(tempfile.mkdtemp(prefix="shelfsort-bundle-"), "version=3")
    mdl.save_bundle(spark, bundle, path)
    again = mdl.load_bundle(spark, path)
    assert again.version == 3 and again.image_model is None and again.num_classes == 3
    before = [r.probs for r in mdl.text_probabilities(model, held, 3).orderBy("row_id").collect()]
    after = [r.probs for r in mdl.text_probabilities(again.text_model, held, 3).orderBy("row_id").collect()]
    assert np.allclose(before, after)
