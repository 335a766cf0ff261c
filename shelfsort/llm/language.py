"""Language identification by the nearest of several centroids per language.

A text is a normalised TF-IDF vector of hashed letter n-grams.  Each language is described
by a few cluster centres of its own texts, the closest centre by cosine gives the language,
and a text further from it than the labelled texts around that centre is rejected."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsort.llm.blocks import text_blocks, utf8
from shelfsort.llm.samples import sample_per_label
from shelfsort.session import ship_package

SIZE = 1 << 12
UNKNOWN = "und"
# Letters of ASCII in lower case and every byte beyond it; 0 for all that separates words.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)


def ngram_weights(text: pa.Array) -> np.ndarray:
    """Square roots of the counts of hashed byte bigrams and trigrams, a row per text.

    Grams may reach over a word's edge, but one of their first two bytes is a letter."""
    data, offsets = utf8(text)
    last = offsets[1:][offsets[1:] > 0] - 1

    def following(values: np.ndarray) -> np.ndarray:
        moved = np.append(values[1:], np.uint32(0))
        moved[last] = 0
        return moved

    one = _LETTER[data].astype(np.uint32)
    if not len(one):
        return np.zeros((len(text), SIZE))
    two = following(one)
    pairs = one << np.uint32(8) | two
    codes = np.stack([pairs, (pairs << np.uint32(8) | following(two)) + np.uint32(1 << 24)])[:, pairs > 0]
    buckets = (codes * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64)
    cells = np.repeat(np.arange(len(text)) * SIZE, np.diff(offsets))[pairs > 0] + buckets
    return np.sqrt(np.bincount(cells.ravel(), minlength=len(text) * SIZE)).reshape(len(text), SIZE)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Centres of unit vectors by spherical k-means.

    It starts from vectors evenly spread by their closeness to the mean, without the farthest
    quarter, so the result is repeatable and odd texts get no centre of their own."""
    order = np.argsort(-(vectors @ vectors.mean(0)), kind="stable")
    centres = vectors[order[np.linspace(0, 0.75 * (len(order) - 1), min(clusters, len(order))).astype(int)]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = _unit(np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centres[k]
                                  for k in range(len(centres))]))
    return centres


def reach(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The least similarity with which a text still belongs to each centre.

    Each unit vector is compared with the centre that the others around its own would have, since
    a text is always close to a centre it helped to make.  Copies count once; a centre of a single
    text has no reach of its own (NaN)."""
    nearest, least = (vectors @ centres.T).argmax(1), np.full(len(centres), np.nan)
    for k in range(len(centres)):
        own = np.unique(vectors[nearest == k], axis=0)
        if len(own) > 1:
            least[k] = (own * _unit(own.sum(0) - own)).sum(1).min()
    return least


@dataclass
class LanguageModel:
    """Inverse document frequencies, the centres, and the language and the reach of each centre."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    reach: np.ndarray


def fit_languages(labelled: DataFrame, key: str = "doc_id", per_language: int = 400,
                  clusters: int = 4) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of about ``per_language`` labelled rows of each language.

    Rows without text or language are ignored.  Each language is clustered in a task of its
    own; only its centres come back.  Without any labelled row the model knows no language."""
    ship_package(labelled.sparkSession)
    rows = sample_per_label(labelled.where("text is not null").select(key, "text", "lang"), "lang", key, per_language)

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = np.zeros(SIZE), 0
        for _, text in text_blocks(batches, rows=256):
            held += (ngram_weights(text) > 0).sum(0)
            count += len(text)
        yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([held.tolist()])], names=["n", "held"])

    sums = rows.select("text").mapInArrow(presence, "n long, held array<double>").toPandas()
    held, count = np.sum([np.array(h) for h in sums["held"]], axis=0) if len(sums) else np.zeros(SIZE), sums["n"].sum()
    idf = np.log((1 + count) / (1 + held)) + 0.1

    def centres(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.RecordBatch.from_pandas(group[["text"]])
        vectors = np.concatenate([_unit(ngram_weights(t) * idf) for _, t in text_blocks(iter([texts]), rows=256)])
        made = cluster(vectors[vectors.any(1)], clusters) if vectors.any() else np.empty((0, SIZE))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(made), "reach": reach(vectors[vectors.any(1)], made)})

    found = rows.groupBy("lang").applyInPandas(centres, "lang string, centre array<double>, reach double").toPandas()
    found = found.sort_values("lang", kind="stable")
    # Centres of one text or of near copies reach as far as the middle one, not less.
    middle = found["reach"].median() if found["reach"].notna().any() else 0.0
    return LanguageModel(idf, np.array(found["centre"].tolist()).reshape(-1, SIZE), found["lang"].tolist(),
                         found["reach"].fillna(middle).clip(upper=middle).to_numpy(float))


def identify_languages(docs: DataFrame, model: LanguageModel, min_similarity: float = 0.05) -> DataFrame:
    """The nearest language of every whole text.

    Columns: ``doc_id``, ``lang_pred`` (``und`` if the text is null or has no letter, or if no
    language was learned), ``score`` (cosine with the nearest centre, 0 to 1) and ``accepted``
    (false for ``und`` and where the score is under ``min_similarity`` or the centre's reach).  Equal distances go to
    the language that sorts first.  Repeated rows give repeated results; other columns are not
    read."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights = (model.centres * model.idf).T.astype(np.float32)
        least = model.reach if len(model.reach) else np.zeros(1)
        for rows, text in text_blocks(batches, rows=256):
            counts = ngram_weights(text)
            length = np.maximum(np.linalg.norm(counts * model.idf, axis=1), 1e-12)
            near = counts.astype(np.float32) @ weights / length[:, None]
            known = np.array([any(map(str.isalpha, t)) for t in text.to_pylist()], bool) & (len(model.languages) > 0)
            best = near.argmax(1) if len(model.languages) else np.zeros(len(text), int)
            score = np.where(known, np.clip(near.max(1, initial=0), 0, 1), 0).astype(float)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                 pa.array(known & (score >= np.maximum(min_similarity, least[best])))], names=["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")
