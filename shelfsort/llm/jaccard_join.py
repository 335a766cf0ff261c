"""Documents whose word shingles overlap enough, and the groups that such links form.

Two sets that are alike share one of their rarest shingles.  Those prefixes are enough to
gather possible partners into families; inside a family length, positional and suffix filters
leave few pairs to verify, each once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfsort.llm.blocks import BYTE_CODES, mix, ragged, running_hash, span_hash, text_blocks, utf8, word_spans
from shelfsort.llm.lookups import with_listed
from shelfsort.operators.components import connected_components, release_finished_steps
from shelfsort.session import new_run_folder, ship_package

BLOCK_ROWS = 1000  # texts of a family that are compared with as many others at a time
COMMON = 1 << 17  # how many of the most frequent words, and of shingles, are ranked by frequency
FEW = 32  # documents that may share a shingle for their pairs to be weighed one by one
COUNTED = 1 << 22  # hashes that a task counts at a time to find frequent ones
HASHED_BYTES = 1 << 18  # text that is hashed at a time, which takes many times its size in memory
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Frequencies:
    """What is known of the most frequent words and shingles: hash and count, sorted by hash."""

    def __init__(self, words: pd.DataFrame, shingles: pd.DataFrame):
        self.words, self.shingles = words.sort_values("token"), shingles.sort_values("token")

    @staticmethod
    def _look_up(table: pd.DataFrame, hashes: np.ndarray) -> np.ndarray:
        held = table["token"].to_numpy(np.int64)
        if not len(held):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(held, hashes), len(held) - 1)
        return np.where(held[at] == hashes, table["count"].to_numpy(np.int64)[at], 0)

    def of_words(self, hashes: np.ndarray) -> np.ndarray:
        """Whole-number logarithms, so that sums do not depend on their order."""
        return np.rint(16 * np.log2(1 + self._look_up(self.words, hashes))).astype(np.int64)

    def of_shingles(self, hashes: np.ndarray) -> np.ndarray:
        return self._look_up(self.shingles, hashes)


def shingle_sets(text: pa.Array, words: int, common: Frequencies | None = None) -> tuple[np.ndarray, ...]:
    """Distinct hashes of every run of ``words`` words of each text (a shorter text is one run),
    sorted by document and hash, each document's offset into them, how frequent each is expected
    to be (0 without ``common``), and the hashes of all words.

    Texts are hashed ``HASHED_BYTES`` at a time: a large family of texts is one call."""
    rows = pa.RecordBatch.from_arrays([text], names=["text"])
    parts = [_hashed_sets(part, words, common) for _, part in text_blocks(iter([rows]), limit=HASHED_BYTES)]
    if len(parts) < 2:
        return parts[0] if parts else _hashed_sets(text, words, common)
    values, offsets, expected, all_words = zip(*parts, strict=True)
    ends = np.cumsum(np.concatenate([np.diff(part) for part in offsets]))
    return np.concatenate(values), np.concatenate([[0], ends]), np.concatenate(expected), np.concatenate(all_words)


def _hashed_sets(text: pa.Array, words: int, common: Frequencies | None) -> tuple[np.ndarray, ...]:
    data, offsets = utf8(text)
    starts, ends, at = word_spans(~_SPACE[data], offsets)
    hashes = span_hash(running_hash(BYTE_CODES[_LOWER[data]]), starts, ends)
    # A shingle is hashed from its words' hashes in their order; each document's runs start at its words.
    sums, counts = running_hash(hashes), np.diff(at)
    runs = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    begins = ragged(at[:-1], runs)
    document = np.repeat(np.arange(len(text)), runs)
    values = span_hash(sums, begins, np.minimum(begins + words, at[1:][document])).view(np.int64)
    expected = np.zeros(len(values))
    if common:
        total = np.concatenate([[0], np.cumsum(common.of_words(hashes.view(np.int64)))])
        expected = total[np.minimum(begins + words, at[1:][document])] - total[begins]
    order = np.lexsort((values, document))
    document, values, expected = document[order], values[order], expected[order]
    new = np.ones(len(values), bool)
    new[1:] = (document[1:] != document[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(document[new], np.arange(len(text) + 1)), expected[new], hashes.view(np.int64)


def set_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each whole set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values.view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def needed(size: int | np.ndarray, percent: int):
    """Shingles that a set of this size must share with any set it links to."""
    return -(-percent * size // 100)


def find_links(values: np.ndarray, offsets: np.ndarray, copies: np.ndarray, sides: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Every set's number of links to documents with other sets, and the first set it is connected to.

    Two sets are linked if they are alike by ``percent``; a set stands for ``copies`` documents.
    If there are two ``sides``, only pairs of sets from different ones are compared."""
    count, sizes = len(offsets) - 1, np.diff(offsets)
    _, number, often = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    owner = np.repeat(np.arange(count), sizes)
    places = np.sort(owner * len(often) + rank[number])  # by set, then from rare to frequent
    ranked = places - owner * len(often)

    prefix = ragged(offsets[:-1], np.where(sizes > 0, sizes - needed(sizes, percent) + 1, 0))
    prefix = prefix[np.argsort(ranked[prefix], kind="stable")]
    begins = np.searchsorted(ranked[prefix], np.arange(len(often) + 1))
    turn = np.empty(count, np.int64)
    turn[np.argsort(sizes, kind="stable")] = np.arange(count)
    apart = len(np.unique(sides)) > 1
    links, group = np.zeros(count, np.int64), np.arange(count)
    held, first = np.zeros(len(often), bool), np.empty(count, np.int64)

    for x in range(count):
        own, size = ranked[offsets[x]:offsets[x + 1]], int(sizes[x])
        tokens = own[:size - needed(size, percent) + 1]
        many = begins[tokens + 1] - begins[tokens]
        at = prefix[ragged(begins[tokens], many)]
        allowed = (turn[owner[at]] < turn[x]) & (sizes[owner[at]] >= needed(size, percent))
        if apart:
            allowed &= sides[owner[at]] != sides[x]
        at, i = at[allowed], np.repeat(np.arange(len(tokens)), many)[allowed]
        if not len(at):
            continue
        # Each partner once, at the first token that both prefixes share.
        first[owner[at[::-1]]] = np.arange(len(at))[::-1]
        once = first[owner[at]] == np.arange(len(at))
        at, i = at[once], i[once]
        y = owner[at]
        j, least = at - offsets[y], -(-percent * (size + sizes[y]) // (100 + percent))
        near = np.minimum(size - i, sizes[y] - j) >= least
        y, i, j, least = y[near], i[near], j[near], least[near]
        near = 1 + _shareable(own, places, offsets, y, i + 1, j + 1, len(often)) >= least
        y, least = y[near], least[near]
        if not len(y):
            continue
        held[own] = True
        shared = np.add.reduceat(held[ranked[ragged(offsets[y], sizes[y])]], np.cumsum(sizes[y]) - sizes[y], dtype=np.int64)
        held[own] = False
        y = y[shared >= least]
        if len(y):
            links[x] += copies[y].sum()
            links[y] += copies[x]
            joined = np.unique(group[[x, *y]])
            group[np.isin(group, joined)] = joined[0]
    return links, group


def _shareable(own: np.ndarray, places: np.ndarray, offsets: np.ndarray, others: np.ndarray, i: np.ndarray,
               j: np.ndarray, width: int) -> np.ndarray:
    """An upper bound of what the suffix of one sorted set from ``i`` on shares with those of
    ``others`` from ``j`` on: all are split at the same tokens, and no part can share more than
    its shorter side."""
    bound, a, b = np.zeros(len(others), np.int64), i, j
    for cut in (len(own) // 4, len(own) // 2, 3 * len(own) // 4):
        next_a = np.maximum(cut, i)
        next_b = np.maximum(np.searchsorted(places, others * width + own[cut]) - offsets[others], j)
        bound += np.minimum(next_a - a, next_b - b)
        a, b = next_a, next_b
    return bound + np.minimum(len(own) - a, offsets[others + 1] - offsets[others] - b)


_COMMON_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("token", pa.int64()), ("count", pa.int64())]))


def _profile_rows(ids: pa.Array, sizes: np.ndarray, keys: np.ndarray, common: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes), pa.array(keys), pa.array([common, *[[]] * (len(ids) - 1)], _COMMON_TYPE)],
        names=["doc_id", "n_shingles", "key", "common"])


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Size and key of every document's set; some rows also carry the counts of words and
    shingles that are frequent in their task, a few of them (of size -1) nothing else."""
    def frequent(kept: dict[str, list[np.ndarray]]) -> list[dict]:
        rows = []
        for kind, least in (("word", 200), ("shingle", 3)):
            hashes, kept[kind] = np.concatenate(kept[kind]), []
            hashes.sort()
            # In order, a hash that occurs so often equals the one that many places further on.
            found = np.unique(hashes[least - 1:][hashes[least - 1:] == hashes[:max(len(hashes) - least + 1, 0)]])
            often = np.searchsorted(hashes, found, "right") - np.searchsorted(hashes, found)
            rows += [{"kind": kind, "token": t, "count": n} for t, n in zip(found.tolist(), often.tolist(), strict=True)]
        return rows

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, list[np.ndarray]] = {"word": [], "shingle": []}
        for rows, text in text_blocks(batches):
            values, offsets, _, all_words = shingle_sets(text, words)
            kept["word"].append(all_words)
            kept["shingle"].append(values)
            full = sum(map(len, kept["shingle"])) >= COUNTED
            yield _profile_rows(rows.column("doc_id"), np.diff(offsets), set_keys(values, offsets), frequent(kept) if full else [])
        if kept["word"]:
            yield _profile_rows(pa.nulls(1, id_type), np.array([-1]), np.array([0]), frequent(kept))

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        profile, f"doc_id {kind}, n_shingles long, key long, common array<struct<kind:string,token:long,count:long>>")


def _with_keys(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``text`` with the ``key`` of the text's set, as ids may stand on several texts."""
    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_blocks(batches):
            values, offsets, *_ = shingle_sets(text, words)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), text.cast(pa.string()), pa.array(set_keys(values, offsets))],
                                             names=["doc_id", "text", "key"])

    return docs.select("doc_id", "text").mapInArrow(
        add_key, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, key long")


def _prefixes(docs: DataFrame, words: int, percent: int, common: Frequencies) -> DataFrame:
    """The rarest shingles of every set, as many as any linked set must share one of.

    Shingles are ordered by their own frequency where it is known, then by that of their words,
    then by hash.  The order decides how much work there is, not what is found."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for _, text in text_blocks(batches):
            values, offsets, expected, _ = shingle_sets(text, words, common)
            sizes = np.diff(offsets)
            document = np.repeat(np.arange(len(text)), sizes)
            order = np.lexsort((values, expected, common.of_shingles(values), document))
            take = order[ragged(offsets[:-1], np.where(sizes > 0, sizes - needed(sizes, percent) + 1, 0))]
            keys = set_keys(values, offsets)[document[take]]
            for k in range(0, len(take), 1 << 16):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[take[k:k + (1 << 16)]]), pa.array(keys[k:k + (1 << 16)]),
                     pa.array(sizes[document[take[k:k + (1 << 16)]]])], names=["token", "key", "size"])

    return docs.select("text").mapInArrow(prefix, "token long, key long, size long")


def _possible_pairs(prefixes: DataFrame, percent: int, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Pairs of keys that connect all sets which may be linked.

    Sets with one last prefix shingle before the other's can share at most what their prefixes
    share and the rest of the first one.  Pairs around a shingle of up to ``FEW`` sets are held
    to that bound; a more frequent shingle ties its sets to the first of them."""
    same = Window.partitionBy("token")
    counted = prefixes.withColumns({"first": F.min("key").over(same), "last": F.max("key").over(same), "wide": F.count("*").over(same) > FEW})
    shared = stored(counted.where("first < last").drop("last"), "shared")
    wide = shared.where("wide").groupBy("key").agg(F.count_distinct("token").alias("more"))
    group = F.sort_array(F.collect_set(F.struct("key", "size")))
    pair = shared.where("not wide").groupBy("token").agg(group.alias("sets")).select(
        "sets", F.posexplode("sets").alias("at", "a")).select(
        "a", F.explode(F.slice("sets", F.col("at") + 2, F.size("sets"))).alias("b"))
    small, large = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    counted = (pair.where(small * 100 >= large * percent)
               .groupBy(F.col("a.key").alias("src"), F.col("b.key").alias("dst"),
                        (F.ceil((small + large) * percent / (100 + percent)) - F.ceil(large * percent / 100) + 1).alias("least"))
               .count().join(wide, F.col("src") == F.col("key"), "left"))
    return counted.where(F.col("count") + F.coalesce("more", F.lit(0)) >= F.col("least")).select("src", "dst").union(
        shared.where("wide and key <> first").select("key", "first").distinct())


def _in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Members of families (``family``, ``size``) with their ``place`` and all places whose sets they may
    link to, ``others``.

    A family of up to ``BLOCK_ROWS`` sets is one place.  A larger one is cut by size into levels, so that
    linked sets are at most one level apart, and each level into blocks."""
    ratio = 1.0001 * 100 / percent  # a little more than linked sizes differ by, as logarithms are rounded
    large = members.groupBy("family").count().where(F.col("count") > BLOCK_ROWS).select("family", F.lit(True).alias("large"))
    levelled = members.join(large, "family", "left").withColumn(
        "level", F.when(F.col("large"), F.floor(F.log("size") / float(np.log(ratio)))).otherwise(0)).drop("large")
    levels = levelled.groupBy("family", "level").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    # A family has few levels, whatever its size.
    blocks = levels.groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("level", "blocks"))).alias("blocks"))

    def place(level: Column, block: Column) -> Column:
        return level * (1 << 32) + block

    def places(level: Column) -> Column:
        count = F.coalesce(F.try_element_at("blocks", level), F.lit(0).cast("long"))
        return F.when(count > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(count, F.lit(1)) - 1), lambda b: place(level, b))
                      ).otherwise(F.array().cast("array<long>"))

    own = place(F.col("level"), F.pmod(F.xxhash64("key"), F.element_at("blocks", F.col("level"))))
    others = F.concat(*(places(F.col("level") + k) for k in (-1, 0, 1)))
    return levelled.join(blocks, "family").withColumns({"place": own, "others": others}).drop("level", "blocks", "size")


def _compare(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each family of ``rows`` (``family``, ``place``, ``others``, ``key``, ``text``,
    ``copies``), every pair of places apart: a key, one it is connected to, and its links."""
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key").sort_values("key")
        values, offsets, *_ = shingle_sets(pa.array(group["text"], pa.large_string()), words)
        keys = group["key"].to_numpy()
        one_side = (group["low"] == group["high"]).to_numpy()
        sides = np.where(one_side, 0, group["place"].to_numpy())
        if not one_side.all() and len(np.unique(sides)) < 2:
            return pd.DataFrame({"src": [], "dst": [], "links": []}, dtype="int64")
        links, joined = find_links(values, offsets, group["copies"].to_numpy(), sides, percent)
        return pd.DataFrame({"src": keys, "dst": keys[joined], "links": links})[links > 0]

    return (rows.select("family", "place", "key", "text", "copies", F.explode("others").alias("other"))
            .select("family", F.least("place", "other").alias("low"), F.greatest("place", "other").alias("high"),
                    "place", "key", "text", "copies")
            .groupBy("family", "low", "high").applyInPandas(compare, "src long, dst long, links long"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard likeness of at least ``percent`` / 100.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words), ``component_id`` (the
    smallest id that links lead to, the document's own included) and ``n_links`` (how many other
    documents are linked to it directly, copies included).  Words are separated by
    ASCII white space, and A-Z count as a-z.  A text of fewer words is one shingle; a null text
    or one without words has none and links to nothing.  Equal texts are always linked.
    Repeated rows give repeated results; other columns are not read.

    Families of more than ``BLOCK_ROWS`` texts are compared in blocks, each with itself and with
    every other one that holds sets of about its size."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "similar")
    ship_package(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        release_finished_steps(spark)
        return spark.read.parquet(f"{folder}/{name}")

    profiles = stored(_profiles(docs, words), "profiles")
    counts = profiles.select(F.explode("common").alias("c")).groupBy("c.kind", "c.token").agg(F.sum("c.count").alias("count"))
    common = Frequencies(*(counts.where(F.col("kind") == kind).orderBy(F.desc("count"), "token").limit(COMMON)
                           .select("token", "count").toPandas() for kind in ("word", "shingle")))
    profiles = profiles.where("n_shingles >= 0")
    keys = stored(profiles.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.max("n_shingles").alias("size")), "keys")
    # One text of each set is enough to find partners: copies would make its shingles look common,
    # and common shingles draw unrelated sets into one family.
    single = with_listed(docs.select("doc_id", "text"), F.col("doc_id"), keys.select("first_id")).where("listed")
    pairs = stored(_possible_pairs(_prefixes(single, words, percent, common), percent, stored), "pairs")
    families = connected_components(pairs)

    members = families.join(keys, F.col("node") == F.col("key")).select(
        "key", "first_id", F.col("component").alias("family"), "copies", "size")
    members = stored(_in_blocks(stored(members, "members"), percent), "families")
    possible = with_listed(docs.select("doc_id", "text"), F.col("doc_id"), members.select("first_id")).where("listed")
    texts = _with_keys(possible, words)
    members = texts.join(members, (texts["key"] == members["key"]) & texts["doc_id"].eqNullSafe(members["first_id"])).drop(texts["key"])
    links = stored(_compare(members, words, percent), "links")

    groups = connected_components(links)
    linked = links.groupBy(F.col("src").alias("key")).agg(F.sum("links").alias("links"))
    smallest = keys.join(groups, F.col("key") == F.col("node"), "left").join(linked, "key", "left").select(
        "key", "first_id", F.coalesce("component", "key").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    lowest = smallest.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = smallest.join(lowest, "component").select("key", "component_id", "n_links")
    return profiles.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links"))
