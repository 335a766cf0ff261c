"""Remove long byte strings that occur more than once, by prefix doubling over positions.

The rank of a position says which string of a certain length starts there.  Ranks of twice the
length come from pairs of ranks at a growing offset, and positions whose rank is unique drop
out.  Neighbouring strings that hold the same smallest rank of half their length are handled as
one stretch: equal stretches repeat as a whole, and single positions are only compared where
different stretches share that rank, once for each different stretch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.blocks import BYTE_CODES, mix, ragged, running_hash, span_hash, text_blocks, utf8
from shelfsort.operators.components import release_finished_steps, remove_step
from shelfsort.session import new_run_folder, ship_package

FILTER_BITS, CHUNK_BITS = 28, 18
SENT_ROWS = 1 << 16


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """The minimum of every ``count`` neighbouring values, by doubling their number."""
    reach = 1
    while reach < count:
        step = min(reach, count - reach)
        values, reach = np.minimum(values[:-step], values[step:]), reach + step
    return values


def _stretches(text: pa.Array, half: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of twice ``half`` bytes with their smallest rank at one place.

    For each run: its text, the place of its first string there, how many strings it has, their
    smallest rank of ``half`` bytes, and a hash of all bytes that the run covers."""
    data, offsets = utf8(text)
    if len(data) < 2 * half:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    sums, starts = running_hash(BYTE_CODES[data]), np.arange(len(data) - half + 1)
    ranks = span_hash(sums, starts, starts + half)
    low = _smallest(ranks, half + 1)
    document = np.repeat(np.arange(len(text)), np.diff(offsets))[:len(low)]
    inside = starts[:len(low)] + 2 * half <= offsets[document + 1]
    new = np.ones(len(low), bool)
    # The leftmost smallest rank is left behind once it stands at a string's own start.
    new[1:] = ((low[1:] != low[:-1]) | (ranks[:len(low) - 1] == low[:-1])
               | (document[1:] != document[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    width = np.diff(np.append(first, len(low)))
    first, width = first[inside[first]], width[inside[first]]
    return (document[first], first - offsets[document[first]], width, mix(low[first]),
            span_hash(sums, first, first + width - 1 + 2 * half))


def _repeated_filter(ranks: DataFrame) -> np.ndarray:
    """A bit for every value that the ranks' leading bits take, 32 MB however many there are."""
    def fill(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << CHUNK_BITS, bool)
        bits[group["bit"]] = True
        return pd.DataFrame({"chunk": group["chunk"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    place = F.shiftrightunsigned("rank", 64 - FILTER_BITS)
    parts = ranks.select(F.shiftright(place, CHUNK_BITS).alias("chunk"), (place % (1 << CHUNK_BITS)).alias("bit")).distinct()
    size = 1 << CHUNK_BITS - 3
    held = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in parts.groupBy("chunk").applyInPandas(fill, "chunk long, bits binary").toLocalIterator():
        held[row[0] * size:(row[0] + 1) * size] = np.frombuffer(row[1], np.uint8)
    return held


def _sent(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The columns as batches of bounded size."""
    for k in range(0, len(next(iter(columns.values()))), SENT_ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[k:k + SENT_ROWS]) for c in columns.values()], names=list(columns))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each text without the bytes of strings of ``length`` (an even number of) bytes that also
    start somewhere else, in the same text or another.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs) and
    ``kept`` (binary, the other bytes).  All strings are judged on the input.  A null text counts
    as empty; repeated rows repeat each other's strings.  Other columns are not read."""
    spark, half, folder = docs.sparkSession, length // 2, new_run_folder(docs.sparkSession, "repeats")
    ship_package(spark)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        release_finished_steps(spark)
        return spark.read.parquet(f"{folder}/{name}")

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in text_blocks(batches):
            yield from _sent(rank=_stretches(text, half)[3].view(np.int64))

    often = keyed.select("text").mapInArrow(smallest, "rank long").groupBy("rank").count().where("count > 1")
    shared = spark.sparkContext.broadcast(_repeated_filter(often))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_blocks(batches):
            document, first, width, rank, content = _stretches(text, half)
            place = (rank >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            left = np.flatnonzero(shared.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
            yield from _sent(
                rank=rank[left].view(np.int64), content=content[left].view(np.int64),
                row=rows.column("row").to_numpy(zero_copy_only=False)[document[left]],
                first=first[left].astype(np.int32), width=width[left].astype(np.int32))

    stretches = stored(keyed.select("row", "text").mapInArrow(
        candidates, "rank long, content long, row long, first int, width int"), "stretches")
    different = stored(stretches.groupBy("rank", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "width")).alias("one")), "different")
    whole = stored(stretches.join(different.where("n > 1").select("rank", "content"), ["rank", "content"])
                   .select("row", "first", "width"), "whole")
    # Each table goes once what is made of it is written, so that the disk never holds all of them.
    remove_step(spark, folder, "stretches")
    unlike = different.groupBy("rank").count().where("count > 1").select("rank")
    compared = stored(different.join(unlike, "rank").groupBy("one.row").agg(
        F.collect_list(F.struct("one.first", "one.width")).alias("parts")), "compared")
    remove_step(spark, folder, "different")

    def double(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_blocks(batches):
            data, offsets = utf8(text)
            parts = rows.column("parts")
            first, width = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in parts.flatten().flatten())
            document = np.repeat(np.arange(len(text)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
            sums, at = running_hash(BYTE_CODES[data]), ragged(offsets[document] + first, width)
            pairs = mix(span_hash(sums, at, at + half) * np.uint64(3) + mix(span_hash(sums, at + half, at + length)))
            yield from _sent(
                rank=pairs.view(np.int64), row=np.repeat(rows.column("row").to_numpy(zero_copy_only=False)[document], width),
                first=ragged(first, width).astype(np.int32))

    places = stored(keyed.join(compared, "row").select("row", "text", "parts").mapInArrow(
        double, "rank long, row long, first int"), "places")
    remove_step(spark, folder, "compared")
    # Written one by one, so that the shuffle files of one step are gone before the next begins.
    twice = stored(places.groupBy("rank").count().where("count > 1").select("rank"), "twice")
    repeated = whole.union(places.join(twice, "rank").select("row", "first", F.lit(1)))
    repeated = stored(repeated.groupBy("row").agg(F.collect_set(F.struct("first", "width")).alias("parts")), "repeated")
    remove_step(spark, folder, "places", "twice", "whole")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text in text_blocks(batches):
            out = []
            for content, parts in zip(text, rows.column("parts"), strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if parts.is_valid:
                    first, width = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in parts.values.flatten())
                    np.add.at(change, first, 1)
                    np.subtract.at(change, first + width - 1 + length, 1)
                gone = np.cumsum(change[:-1]) > 0
                out.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array([o[k] for o in out], pa.binary() if k == 3 else pa.int64()) for k in range(4))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(repeated, "row", "left").select("doc_id", "text", "parts").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
