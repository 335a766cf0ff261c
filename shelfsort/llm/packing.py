"""Pack tokenized documents into training sequences with next to no padding.

Full windows of a long document are sequences of their own.  What is left of each
document has a length below the window; a non-negative least squares fit decides how
often each shallow combination of lengths that fills the window is used, so most
documents stay in one piece.  Leftovers of the rounding are packed greedily, the
longest first, and cut where a window is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfsort.llm.blocks import ragged, text_blocks
from shelfsort.llm.pretokens import SPACE, PretokenTable, character_classes, special_strings, split_block
from shelfsort.session import ship_package

GROUP_TOKENS = 4_000_000
BATCH_PIECES = 256  # pieces of up to a window of ids that are handed on at a time
ENCODED_BYTES = 1 << 18  # text that is encoded at a time
BLANK = "\u0120"  # how byte-level vocabularies write a blank


@lru_cache(maxsize=4)
def fill_patterns(window: int) -> np.ndarray:
    """Combinations of two to four lengths that fill the window: every pair, and every
    length taken two or three times beside the one that fits the rest.  A row per
    combination, padded with 0."""
    short = np.arange(1, window)
    pairs = np.stack([short, window - short], 1)[:window // 2]
    rows = [np.pad(pairs, ((0, 0), (0, 2)))]
    for times in (2, 3):
        part = short[short * times < window]
        rows.append(np.stack([*[part] * times, window - times * part, *[0 * part] * (3 - times)], 1))
    return np.unique(np.sort(np.concatenate(rows), 1)[:, ::-1], axis=0)


def solve_repeats(histogram: np.ndarray, patterns: np.ndarray, steps: int = 60) -> np.ndarray:
    """Whole repeat counts of each pattern that use no length more often than it occurs.

    Non-negative least squares by projected gradient steps with momentum, then rounding
    down, then taking back what still overdraws a length."""
    uses = patterns > 0
    def used(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns[uses], np.repeat(x, uses.sum(1)), len(histogram))
    # The largest eigenvalue of A'A is at most the largest row sum times the largest column sum.
    step = 1 / (np.bincount(patterns[uses], minlength=len(histogram)).max() * uses.sum(1).max())
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        residual = used(ahead) - histogram
        residual[0] = 0
        new = np.maximum(0, ahead - step * np.where(uses, residual[patterns], 0).sum(1))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / next_pace * (new - x), new, next_pace
    counts, left = np.floor(x + 0.5).astype(np.int64), histogram.copy()
    for i in np.argsort(-x, kind="stable"):
        lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        counts[i] = min(counts[i], int((left[lengths] // times).min()))
        left[lengths] -= counts[i] * times
    return counts


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut documents of the given lengths into pieces and lay them into sequences.

    Returns five arrays with an entry per piece: document, start in it, length, sequence
    and offset in that.  Every sequence is full but for at most one run of leftovers, which
    is cut into sequences whose lengths are powers of two, so nothing is padded."""
    full, rest = lengths // window, lengths % window
    doc = np.repeat(np.arange(len(lengths)), full)
    start = ragged(np.zeros(len(lengths), np.int64), full) * window
    pieces = [(doc, start, np.full(len(doc), window), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    sequence = len(doc)

    order = np.argsort(rest, kind="stable")
    order = order[rest[order] > 0]
    histogram = np.bincount(rest[order], minlength=window)
    patterns = fill_patterns(window)
    counts = solve_repeats(histogram, patterns)
    # The documents of one length are handed out to the patterns in turn.
    slots = np.repeat(patterns, counts, axis=0)
    row, column = np.nonzero(slots)
    size = slots[row, column]
    by_size = np.argsort(size, kind="stable")
    sizes = size[by_size]
    begins = np.cumsum(np.bincount(sizes, minlength=window)) - np.bincount(sizes, minlength=window)
    where = (np.cumsum(histogram) - histogram)[sizes] + np.arange(len(sizes)) - begins[sizes]
    doc = order[where]
    offset = np.cumsum(slots, 1) - slots
    pieces.append((doc, full[doc] * window, sizes, sequence + row[by_size], offset[row, column][by_size]))
    sequence += len(slots)

    taken = np.zeros(len(order), bool)
    taken[where] = True
    doc = order[~taken][::-1]
    pieces.append(_fill_in_turn(doc, full[doc] * window, rest[doc], sequence, window))
    return tuple(np.concatenate(part) for part in zip(*pieces, strict=True))


def _fill_in_turn(doc: np.ndarray, start: np.ndarray, length: np.ndarray, sequence: int,
                  window: int) -> tuple[np.ndarray, ...]:
    """Lay stretches end to end and cut them where a sequence ends."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    tail = [1 << bit for bit in range(window.bit_length(), -1, -1) if (total % window) >> bit & 1]
    stops = np.concatenate([np.arange(0, total - total % window + 1, window),
                            total - total % window + np.cumsum(np.array(tail, np.int64))])
    cuts = np.union1d(ends - length, stops[:-1])
    at = np.searchsorted(ends, cuts, "right")
    place = np.searchsorted(stops, cuts, "right") - 1
    return (doc[at], start[at] + cuts - (ends - length)[at], np.diff(np.append(cuts, total)),
            sequence + place, cuts - stops[place])


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Token sequences of at most ``window`` ids, a row per piece of a document.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (binary, little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence.  Each document ends with ``end_id``; a null or empty text is that id
    alone, and repeated rows are packed each for itself.  Other columns are not read.

    Each task packs the documents it reads, about four million ids at a time, so nothing is
    shuffled and memory is bounded; ``sequence_id`` holds the task's number above bit 40.
    A sequence shorter than the window has a power of two as its length."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(
        (model, character_classes(tokenizer_file), special_strings(tokenizer_file)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        model, kinds, special = shared.value
        encoder = TokenEncoder(Tokenizer.from_str(model), np.frombuffer(kinds, np.uint8), special, end_id)
        first = TaskContext.get().partitionId() << 40
        group: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        for rows, text in text_blocks(batches, limit=ENCODED_BYTES):
            group.append((rows.column("doc_id"), *encoder.encode(text)))
            if sum(len(ids) for _, ids, _ in group) >= GROUP_TOKENS:
                made = _pieces(group, window, first)
                first, group = first + made[1], []
                yield from made[0]
        if group:
            yield from _pieces(group, window, first)[0]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class TokenEncoder:
    """Ids of whole texts; the tokenizer is asked once for each distinct pre-token."""

    def __init__(self, tokenizer, kinds: np.ndarray, special: dict[str, int], end_id: int):
        self.tokenizer, self.kinds, self.special, self.end_id = tokenizer, kinds, special, end_id
        self.table = PretokenTable(1 << 18)
        self.leads = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        self.leads[[number for piece, number in tokenizer.get_vocab().items() if piece[0] == BLANK]] = True
        self._forget()

    def _forget(self) -> None:
        self.table.clear()
        self.ids, self.begins = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, string: str) -> list[int]:
        return self.tokenizer.encode(string, add_special_tokens=False).ids

    def encode(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, each text's followed by the end id, and their number per text."""
        if self.table.full:
            self._forget()
        tokens = split_block(text, self.kinds, self.special)
        numbers, fresh = self.table.number(tokens.hashes)
        if len(fresh):
            # Words that start with a blank come apart again when the tokenizer gets them in one
            # string, which spares a call's overhead for each.
            at = tokens.starts[fresh]
            second = tokens.characters[np.minimum(at + 1, len(tokens.characters) - 1)]
            leading = ((tokens.characters[at] == 0x20) & (tokens.starts[fresh + 1] > at + 1)
                       & (self.kinds[second] != SPACE))
            order = np.concatenate([np.flatnonzero(leading), np.flatnonzero(~leading)])
            words, others = tokens.strings(fresh[leading]), tokens.strings(fresh[~leading])
            made = np.array(self._encode("".join(words)), np.uint32)
            begins = np.flatnonzero(self.leads[made])
            made_others = [self._encode(string) for string in others]
            ids = np.concatenate([made, *[np.array(i, np.uint32) for i in made_others]])
            lengths = np.concatenate([np.diff(np.append(begins, len(made))), [len(i) for i in made_others]]).astype(np.int64)
            back = np.argsort(order)
            self.ids = np.concatenate([self.ids, ids[ragged((np.cumsum(lengths) - lengths)[back], lengths[back])]])
            self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(lengths[back]))
        lengths = np.diff(self.begins)[numbers]
        sums = np.concatenate([[0], np.cumsum(lengths)])[tokens.offsets]
        return np.insert(self.ids[ragged(self.begins[numbers], lengths)], sums[1:], self.end_id), np.diff(sums) + 1


def _pieces(group: list, window: int, first: int) -> tuple[Iterator[pa.RecordBatch], int]:
    """The rows of one group of documents, and how many sequences they fill."""
    keys = pa.concat_arrays([g[0] for g in group])
    ids = np.concatenate([g[1] for g in group])
    lengths = np.concatenate([g[2] for g in group])
    doc, start, length, sequence, offset = pack_lengths(lengths, window)
    at = (np.cumsum(lengths) - lengths)[doc] + start

    def batches() -> Iterator[pa.RecordBatch]:
        for k in range(0, len(doc), BATCH_PIECES):
            part = slice(k, k + BATCH_PIECES)
            ends = np.concatenate([[0], np.cumsum(length[part])]).astype(np.int32) * 4
            data = ids[ragged(at[part], length[part])].astype("<u4")
            binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1,
                                           [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(doc[part])), pa.array(start[part]), pa.array(length[part]), binary,
                 pa.array(lengths[doc[part]]), pa.array(first + sequence[part]), pa.array(offset[part])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return batches(), int(sequence.max(initial=-1)) + 1
