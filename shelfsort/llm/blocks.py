"""Shared array helpers for operators that read whole texts in Arrow batches.

Texts are handled in blocks of about a megabyte: one flat array of bytes or
code points with an offset per document.  Hashes of any stretch of a block come
from one running sum, so a word, a shingle or a 200-byte window costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES, rows: int = 8192) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with at most ``rows`` rows and ``limit`` bytes of text each (a
    longer text makes a slice of its own), with the text column; a null is empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        at = 0
        while at < len(text):
            to = max(at + 1, min(at + rows, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1))
            yield batch.slice(at, to - at), text.slice(at, to - at)
            at = to
        # Workers outlive their tasks, so Arrow gives back here what it keeps for later.
        pa.default_memory_pool().release_unused()


def utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text array, and each document's offset into them (one more at the end)."""
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = text.buffers()[2]
    if data is None or ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _grow(size: int) -> None:
    base, inverse = _BASE | 1, pow(_BASE | 1, -1, 1 << 64)
    for k, factor in enumerate((base, inverse)):
        held = _powers[k]
        while len(held) < size:
            held = np.concatenate([held, held * np.uint64(pow(factor, len(held), 1 << 64))])
        _powers[k] = held


def running_hash(values: np.ndarray) -> np.ndarray:
    """Running sums (one more than ``values``) from which ``span_hash`` reads any stretch;
    ``values`` are 64-bit random codes of the symbols."""
    _grow(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][:len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch [start, end), the same wherever the stretch stands."""
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (one-to-one)."""
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def word_spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of word symbols that stays within one document, and each
    document's offset into those runs."""
    size = len(is_word)
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = is_word[:-1], is_word[1:]
    starts = np.flatnonzero(is_word & (~before | edge[:-1]))
    ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every stretch, one stretch after the other."""
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return np.arange(total) + shift


def sum_per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; empty documents give 0."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
