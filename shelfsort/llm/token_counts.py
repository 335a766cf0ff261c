"""Token counts of whole texts under a byte-level BPE vocabulary.

Distinct pre-tokens are held together as one ragged array of symbols.  In every
step each sequence applies its own lowest-rank pair, all of its occurrences at
once, and the symbols that survive when no pair is left are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfsort.llm.blocks import sum_per_document, text_blocks, utf8
from shelfsort.llm.pretokens import PretokenTable, character_classes, special_strings, split_block
from shelfsort.session import ship_package

_NONE = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The printable character that a byte-level vocabulary writes for each byte: printable
    Latin-1 bytes as themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class MergeTable:
    """The merges of a vocabulary file as sorted arrays: pair of symbols, rank and result."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(ids.values()) + 1
        self.byte_symbols = np.array([ids[letter] for letter in _byte_letters()], np.int64)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.results = np.array([ids[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; the largest integer where they don't merge."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NONE)


def count_symbols(strings: list[str], merges: MergeTable) -> np.ndarray:
    """How many symbols each string has left after all merges."""
    encoded = [s.encode() for s in strings]
    lengths = np.array([len(e) for e in encoded], np.int64)
    symbols = merges.byte_symbols[np.frombuffer(b"".join(encoded), np.uint8)]
    sequence = np.repeat(np.arange(len(strings)), lengths)
    counts = lengths.copy()
    while len(symbols) > 1:
        ranks = np.append(np.where(sequence[:-1] == sequence[1:], merges.rank(symbols[:-1], symbols[1:]), _NONE), _NONE)
        begins = np.flatnonzero(np.diff(sequence, prepend=-1))
        lowest = np.minimum.reduceat(ranks, begins)
        sizes = np.diff(np.append(begins, len(symbols)))
        chosen = (ranks == np.repeat(lowest, sizes)) & (ranks < _NONE)
        at = np.flatnonzero(chosen)
        if not len(at):
            break
        # In a run such as "aaa" every second occurrence merges, from the left.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[place % 2 == 0]
        symbols[at] = merges.results[ranks[at]]
        np.subtract.at(counts, sequence[at], 1)
        keep = np.repeat(lowest < _NONE, sizes)  # finished sequences leave the arrays
        keep[at + 1] = False
        symbols, sequence = symbols[keep], sequence[keep]
    return counts


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    One row per input row, repeated rows included; a null text counts as empty and has
    no tokens.  Special strings inside a text count as one token, as the tokenizer's own
    default has it.  Other columns of ``docs`` are not read.  The vocabulary file is read
    once, where the job is started."""
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((MergeTable(tokenizer_file), character_classes(tokenizer_file),
                                special_strings(tokenizer_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, kinds, special = shared.value
        kinds = np.frombuffer(kinds, np.uint8)
        table, known = PretokenTable(), np.empty(0, np.int64)
        for rows, text in text_blocks(batches):
            if table.full:
                table.clear()
                known = np.empty(0, np.int64)
            tokens = split_block(text, kinds, special)
            numbers, fresh = table.number(tokens.hashes)
            if len(fresh):
                strings = tokens.strings(fresh)
                counts = count_symbols(strings, merges)
                counts[[i for i, s in enumerate(strings) if s in special]] = 1
                known = np.concatenate([known, counts])
            _, ends = utf8(text)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(ends)),
                 pa.array(sum_per_document(known[numbers], tokens.offsets))],
                names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
