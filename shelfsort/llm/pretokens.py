"""Pre-tokens of byte-level BPE tokenizers, found for a whole block of texts at once.

A byte-level tokenizer first cuts a text into contractions, words, numbers,
punctuation and white space; merges never cross those cuts.  Most pre-tokens
repeat, so callers work out each distinct one once and keep the result in a
``PretokenTable``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfsort.llm.blocks import mix, running_hash, span_hash

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
# Blocks whose characters are all letters in every Unicode version in use; the
# tokenizer need not be asked about each of them.
_IDEOGRAPHS = ((0x3400, 0x4DC0), (0x4E00, 0x9FA6), (0xAC00, 0xD7A4), (0x20000, 0x2A6D7))
_UNASSIGNED = ((0xD800, 0xF900), (0x2A6D7, 0x110000))


def character_classes(tokenizer_file: str) -> bytes:
    """The class of every code point, as the tokenizer's own splitter sees it.

    Raises ValueError when the file's splitter is not the plain byte-level one."""
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    splitter = spec["pre_tokenizer"] or {}
    if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    classes = np.full(0x110000, SPACE, np.uint8)
    asked = np.ones(0x110000, bool)
    for start, end in _IDEOGRAPHS:
        classes[start:end], asked[start:end] = LETTER, False
    for start, end in _UNASSIGNED:
        classes[start:end], asked[start:end] = OTHER, False
    points = np.flatnonzero(asked)
    split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
    for kind, sample in ((LETTER, "x"), (NUMBER, "1"), (OTHER, "!")):
        # A character that continues a run of the sample is of the sample's class.
        text = "".join(sample + chr(point) for point in points)
        begins = np.zeros(len(text) + 1, bool)
        begins[[start for _, (start, _) in split(text)]] = True
        classes[points[~begins[1::2][:len(points)]]] = kind
    return classes.tobytes()


def special_strings(tokenizer_file: str) -> dict[str, int]:
    """Strings that the tokenizer takes as one token wherever they stand in a text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@dataclass
class Pretokens:
    """Pre-tokens of a block: ``characters[starts[i]:starts[i + 1]]``, hashed, and each
    document's offset into them."""

    characters: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def strings(self, which: np.ndarray) -> list[str]:
        return [self.characters[a:b].tobytes().decode("utf-32-le")
                for a, b in zip(self.starts[which].tolist(), self.starts[which + 1].tolist(), strict=True)]


def split_block(text: pa.Array, classes: np.ndarray, special: dict[str, int]) -> Pretokens:
    """Cut every text of a block.  Special strings become pre-tokens of their own."""
    texts = text.to_pylist()
    joined = "".join(texts)
    characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    size = len(characters)
    documents = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
    first = np.zeros(size + 1, bool)
    first[documents] = True
    marked = []
    for string in sorted(special, key=len, reverse=True):
        at = joined.find(string)
        while at >= 0:
            if not first[at + 1:at + len(string)].any():
                first[at] = first[at + len(string)] = True
                marked.append((at, at + len(string)))
            at = joined.find(string, at + len(string))
    starts = _starts(characters, classes[characters], first)
    for start, end in marked:
        starts[start + 1:end] = False
    at = np.append(np.flatnonzero(starts), size)
    sums = running_hash(mix(characters.astype(np.uint64) + np.uint64(1)))
    return Pretokens(characters, at, span_hash(sums, at[:-1], at[1:]), np.searchsorted(at, documents))


def _starts(characters: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where a pre-token starts.  ``first`` marks starts of texts, which nothing crosses."""
    if not len(characters):
        return np.zeros(0, bool)
    before = np.concatenate([kinds[:1], kinds[:-1]])
    blank = np.concatenate([[False], characters[:-1] == 0x20])
    space = kinds == SPACE
    # The last white space before a word stands alone, or leads the word if it is a blank.
    last = space & ~first[1:] & np.concatenate([kinds[1:] != SPACE, [False]])
    starts = np.where(space, (before != SPACE) | last, (before != kinds) & ~blank) | first[:-1]
    quotes = np.flatnonzero((characters == ord("'")) & starts)
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        fits = quotes[quotes + len(ending) < len(characters)]
        for k, letter in enumerate(ending, 1):
            fits = fits[(characters[fits + k] == ord(letter)) & ~first[fits + k]]
        starts[fits + 1] = False
        after = fits + len(ending) + 1
        starts[after[after < len(characters)]] = True
    return starts


class PretokenTable:
    """A hash table from pre-token hash to a running number, filled as new ones come.

    It is emptied when it holds ``limit`` entries, so a task's memory stays bounded."""

    def __init__(self, limit: int = 1 << 20):
        self.limit, self.bits = limit, (4 * limit - 1).bit_length()
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.numbers = np.full(1 << self.bits, -1, np.int32)
        self.size = 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        found = np.where(self.keys[slots] == hashes, self.numbers[slots], -1)
        left = np.flatnonzero((found < 0) & (self.numbers[slots] >= 0))
        at = slots[left]
        while len(left):
            at = (at + 1) & ((1 << self.bits) - 1)
            same = self.keys[at] == hashes[left]
            found[left[same]] = self.numbers[at[same]]
            go_on = ~same & (self.numbers[at] >= 0)
            left, at = left[go_on], at[go_on]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number new, distinct hashes from ``size`` on."""
        left, at = np.arange(len(hashes)), (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(left):
            free = np.flatnonzero(self.numbers[at] < 0)
            _, one = np.unique(at[free], return_index=True)
            put = free[one]
            self.keys[at[put]], self.numbers[at[put]] = hashes[left[put]], self.size + left[put]
            rest = np.ones(len(left), bool)
            rest[put] = False
            left, at = left[rest], (at[rest] + 1) & ((1 << self.bits) - 1)
        self.size += len(hashes)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every hash of a block, and where the new ones stand in the block, in
        the order of their numbers.  Callers check ``full`` before a block."""
        found = self.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            fresh, one = np.unique(hashes[missing], return_index=True)
            self.add(fresh)
            found[missing] = self.size - len(fresh) + np.searchsorted(fresh, hashes[missing])
            return found, missing[one]
        return found, missing

    @property
    def full(self) -> bool:
        return self.size >= self.limit
