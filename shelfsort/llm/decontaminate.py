"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Texts are normalised to lower-case words.  The automaton holds stretches of item words that every
possible passage must contain, each document is scanned once, and what stands around a hit is looked
up in a table of all passages.  Hits are mapped back to code-point offsets in the original text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.blocks import mix, ragged, running_hash, span_hash, text_blocks
from shelfsort.session import ship_package

# Words are runs of ASCII letters and digits and of anything beyond ASCII; only A-Z change case.
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))
_RUNS = "array<struct<first:long,last:long,start:long,end:long>>"


def normalise(text: str) -> list[bytes]:
    """The lower-case words of a text, as UTF-8."""
    return text.encode().translate(_NORMAL).split()


class PassageIndex:
    """Finds every run of ``window`` item words, and every shorter item as a whole.

    Each window of an item holds one of the stretches of half a window that follow one another from the
    item's start.  Only those go into the automaton, as numbers of words: about one state for each item
    word, where all windows as characters would take sixty.  ``items`` are pairs of id and text."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int) -> None:
        import ahocorasick

        self.window, self.numbers = window, {}
        held: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in normalise(text or ""))
            if words:
                held.setdefault(words, set()).add(item)
        whole = {words: names for words, names in held.items() if len(words) < window}
        long = [words for words in held if len(words) >= window]
        half = (window + 1) // 2
        seeds = {words[k:k + half] for words in long for k in range(0, len(words) - half + 1, half)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key in seeds | whole.keys():
            self.automaton.add_word(key, (len(key), key in seeds, whole.get(key, ())))
        if held:
            self.automaton.make_automaton()
        self.names = [held[words] for words in long]
        self.words = np.fromiter((number for words in long for number in words), np.int64)
        lengths = np.array([len(words) for words in long], np.int64)
        self.ends = np.cumsum(lengths)
        starts = ragged(self.ends - lengths, lengths - window + 1)
        hashes = self._hashes(self.words, starts)
        order = np.argsort(hashes)
        self.hashes, self.starts = hashes[order], starts[order]

    def _hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return span_hash(running_hash(mix(words.astype(np.uint64))), starts, starts + self.window)

    def match(self, text: str) -> tuple[int, list[str], list[dict[str, int]]]:
        """Number of words, ids of the items found, and the unbroken runs of hit words."""
        words = normalise(text)
        if not self.numbers or not words:
            return len(words), [], []
        numbers = tuple(self.numbers.get(word, 0) for word in words)
        change, near, items = np.zeros(len(words) + 1, np.int64), np.zeros(len(words) + 1, np.int64), set()
        for end, (length, is_seed, names) in self.automaton.iter(numbers):
            first = end - length + 1
            if names:
                change[first] += 1
                change[end + 1] -= 1
                items.update(names)
            if is_seed:  # windows that hold this stretch
                near[max(0, end + 1 - self.window)] += 1
                near[first + 1] -= 1
        starts = np.flatnonzero(np.cumsum(near)[:max(0, len(words) - self.window + 1)])
        if len(starts):
            seen = np.array(numbers)
            hashes = self._hashes(seen, starts)
            low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
            starts, low, high = starts[low < high], low[low < high], high[low < high]
            step = np.arange(self.window)
            same = (self.words[self.starts[low][:, None] + step] == seen[starts[:, None] + step]).all(1)
            np.add.at(change, starts[same], 1)
            np.add.at(change, starts[same] + self.window, -1)
            low, once = np.unique(low[same], return_index=True)
            places = self.starts[ragged(low, high[same][once] - low)]
            for k in np.unique(np.searchsorted(self.ends, places, "right")).tolist():
                items.update(self.names[k])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(change[:-1]) > 0, [0]]))).reshape(-1, 2).tolist()
        if not edges:
            return len(words), [], []
        spans = [m.span() for m in _WORD.finditer(text)]
        return len(words), sorted(i for i in items if i is not None), [
            {"first": a, "last": b, "start": spans[a][0], "end": spans[b - 1][1]} for a, b in edges]


def _scan(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``hash``, ``n_words``, ``items`` and ``runs`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast([tuple(row) for row in items.collect()])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(shared.value, window)
        run = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])
        for rows, text in text_blocks(batches):
            found = [index.match(t) for t in text.to_pylist()]
            columns = [pa.array([f[k] for f in found], kind)
                       for k, kind in enumerate((pa.int64(), pa.list_(pa.string()), pa.list_(run)))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("hash"), *columns],
                                             names=["doc_id", "hash", "n_words", "items", "runs"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, hash long, n_words long, items array<string>, runs {_RUNS}")


def _joined(runs: Column) -> Column:
    """Runs in order, those that overlap or touch as one."""
    def add(held: Column, run: Column) -> Column:
        last = F.try_element_at(held, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(run["first"] <= last["last"], F.concat(F.slice(held, 1, F.size(held) - 1), F.array(longer))).otherwise(
            F.concat(held, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast(_RUNS), add)


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 8 << 20) -> DataFrame:
    """Words of each document that stand in a window of ``window`` words of a benchmark item.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (ids, as strings, of the items with
    a window in the document, sorted) and ``spans`` (``start``, ``end`` in code points of the
    original text, one for each unbroken run of hit words).  An item with fewer words than the
    window is one window; one without words matches nothing.  A null or empty text has no
    words.  Repeated rows give repeated results, repeated items count once, and items without
    an id match but are not listed.

    The items' texts go to every executor.  A benchmark with more than ``part_bytes`` of text is
    matched in parts of about that size, each in tasks of its own, and their hits are joined."""
    ship_package(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    place = F.pmod(F.xxhash64("text"), F.lit(parts))
    found, *others = [_scan(rows, items.where(place == part), window) for part in range(parts)]
    if others:
        more = reduce(DataFrame.union, others).where(F.size("runs") > 0).groupBy(
            F.col("doc_id").alias("id"), F.col("hash").alias("text_hash")).agg(
            F.flatten(F.collect_set("items")).alias("more_items"), F.flatten(F.collect_set("runs")).alias("more_runs"))
        found = found.join(more, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash")), "left").select(
            "doc_id", "n_words", F.array_sort(F.array_union("items", F.coalesce("more_items", F.array()))).alias("items"),
            _joined(F.concat("runs", F.coalesce("more_runs", F.array().cast(_RUNS)))).alias("runs"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda held, run: held + run["last"] - run["first"])
    spans = F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", spans.alias("spans"))
