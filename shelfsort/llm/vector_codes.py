"""Short codes for vectors: each part is replaced by the nearest entry of a small codebook.

Codebooks are refined by Lloyd's rounds.  Vectors are kept in blocks with a cover tree for each part, so
that a round assigns whole subtrees at once: where one entry is nearer to a node than any other by more
than twice the node's radius, it is the nearest for everything below.  Only other nodes are opened."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsort.llm.vectors import as_matrix, on_grid, usable_vectors
from shelfsort.operators.components import stored_step
from shelfsort.session import new_run_folder, ship_package

BLOCK_ROWS = 4096  # vectors under one set of trees
NODES = 192  # nodes of a tree; vectors beyond that stay in the bucket of their nearest node


class CoverTree:
    """A cover tree over the rows of ``points`` (whole numbers), cut off after ``NODES`` nodes.

    Nodes are chosen farthest first.  So the nodes of a level 2^i lie more than 2^i apart, and cover all
    points within 2^i; each hangs from the node of the level above that is nearest to it.
    Points are in the tree's order: below each node they are one range, its own bucket first, and
    sums over ranges are differences of running sums."""

    def __init__(self, points: np.ndarray):
        count = len(points)
        near, parent_of = np.zeros(count, np.int64), np.zeros(count, np.int64)
        real = points.astype(float)
        norm = np.sum(real * real, axis=1)

        def squares_to(k: int) -> np.ndarray:
            return np.maximum(norm + norm[k] - 2 * (real @ real[k]), 0) * (points != points[k]).any(axis=1)

        square = squares_to(0)
        chosen, parents, reach = [0], [-1], 4.0 ** np.ceil(np.log2(max(square.max(), 1)) / 2)
        while len(chosen) < NODES and (far := int(np.argmax(square))) >= 0 and square[far]:
            if square[far] <= reach:
                while square[far] <= reach:
                    reach /= 4
                parent_of = near.copy()
            distance = squares_to(far)
            nearer = distance < square
            near[nearer], square[nearer] = len(chosen), distance[nearer]
            parents.append(int(parent_of[far]))
            chosen.append(far)
        self.parents = np.array(parents)
        # Below a node lie its bucket and its children's ranges, in the order of the walk.
        sizes = np.bincount(near, minlength=len(chosen))
        below = sizes.copy()
        for node in range(len(chosen) - 1, 0, -1):
            below[parents[node]] += below[node]
        begins, free = np.zeros(len(chosen), np.int64), sizes.copy()
        for node in range(1, len(chosen)):
            begins[node] = begins[parents[node]] + free[parents[node]]
            free[parents[node]] += below[node]
        self.begins, self.own_ends, self.ends = begins, begins + sizes, begins + below
        self.order = np.empty(count, np.int64)
        by_node = np.argsort(near, kind="stable")
        self.order[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(count)] = by_node
        self.points, self.centres = points[self.order], points[chosen]
        self._add_sums()
        self.radius = np.zeros(len(chosen))
        for node, (begin, end) in enumerate(zip(self.begins, self.ends, strict=True)):
            self.radius[node] = np.sqrt(np.sum((self.points[begin:end] - self.centres[node]) ** 2, axis=1).max())

    def _add_sums(self) -> None:
        self.sums = np.concatenate([np.zeros((1, self.points.shape[1]), np.int64), np.cumsum(self.points, axis=0)])

    def __getstate__(self) -> dict:
        """What a table of trees holds: no sums, and points in as few bytes as they need."""
        state = {name: value for name, value in self.__dict__.items() if name != "sums"}
        widest = np.result_type(np.min_scalar_type(self.points.min()), np.min_scalar_type(-1 - self.points.max()))
        return state | {"points": self.points.astype(widest), "order": self.order.astype(np.min_scalar_type(len(self.order)))}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state | {name: state[name].astype(np.int64) for name in ("points", "order")})
        self._add_sums()

    def assign(self, entries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Ranges of points (``begin``, ``end``, ``entry``) that go to one entry as a whole, and the
        points of all others with their entry: the nearest one, the first on ties."""
        whole, single, active = [], [], np.zeros(1, np.int64)
        while len(active):
            distance = np.sqrt(_squares(self.centres[active], entries))
            best = np.argmin(distance, axis=1)
            others = distance.copy()
            others[np.arange(len(active)), best] = np.inf
            # A little more than twice the radius, as square roots are rounded.
            sure = distance.min(axis=1) + 2 * self.radius[active] + 1e-6 * (1 + distance.max(axis=1)) < others.min(axis=1)
            whole.append(np.stack([self.begins[active], self.ends[active], best], axis=1)[sure])
            opened = active[~sure]
            single += [np.arange(b, e) for b, e in zip(self.begins[opened], self.own_ends[opened], strict=True)]
            active = np.flatnonzero(np.isin(self.parents, opened))
        places = np.concatenate([np.empty(0, np.int64), *single])
        nearest = np.argmin(_squares(self.points[places], entries), axis=1) if len(places) else places
        return np.concatenate(whole), np.stack([places, nearest], axis=1)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points that go to each entry."""
        ranges, single = self.assign(entries)
        count, total = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        np.add.at(count, ranges[:, 2], ranges[:, 1] - ranges[:, 0])
        np.add.at(total, ranges[:, 2], self.sums[ranges[:, 1]] - self.sums[ranges[:, 0]])
        np.add.at(count, single[:, 1], 1)
        np.add.at(total, single[:, 1], self.points[single[:, 0]])
        return count, total

    def nearest(self, entries: np.ndarray) -> np.ndarray:
        """The entry of each point, in the order in which the points were given."""
        ranges, single = self.assign(entries)
        found = np.empty(len(self.points), np.int64)
        for begin, end, entry in ranges:
            found[self.order[begin:end]] = entry
        found[self.order[single[:, 0]]] = single[:, 1]
        return found


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    return (points * points).sum(axis=1)[:, None] - 2 * points @ entries.T + (entries * entries).sum(axis=1)


class Codebooks:
    """Entries of whole numbers for every part of a vector."""

    def __init__(self, vectors: list[list[int]], parts: int):
        cuts = [len(piece) for piece in np.array_split(np.arange(len(vectors[0])), parts)]
        self.ends = np.cumsum(cuts).tolist()
        self.entries = [[list(vector[end - size:end]) for vector in vectors] for end, size in zip(self.ends, cuts, strict=True)]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.split(vectors, self.ends[:-1], axis=1)

    def replace(self, part: int, entry: int, count: int, total: list[int]) -> None:
        """Move an entry to the mean of its vectors, rounded down."""
        self.entries[part][entry] = [value // count for value in total]

    def sha256(self) -> str:
        numbers = [str(x) for part in self.entries for entry in part for x in entry]
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _blocks(rows: DataFrame, length: int, books: Codebooks, keep: list[str]) -> DataFrame:
    """Vectors in blocks: their other columns as one Arrow table, and a pickled tree for each part."""
    def block(table: pa.Table) -> pa.RecordBatch:
        trees = [CoverTree(part) for part in books.split(as_matrix(table.column("x").combine_chunks(), length))]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.select(keep).schema) as stream:
            stream.write_table(table.select(keep))
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()]), pa.array([pickle.dumps(trees)])], names=["rows", "trees"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                held.append(batch.slice(start, BLOCK_ROWS))
                count += held[-1].num_rows
                if count >= BLOCK_ROWS:
                    table = pa.Table.from_batches(held)
                    yield block(table.slice(0, BLOCK_ROWS))
                    held, count = table.slice(BLOCK_ROWS).to_batches(), count - BLOCK_ROWS
        if count:
            yield block(pa.Table.from_batches(held))

    return rows.mapInArrow(build, "rows binary, trees binary")


def _refine(blocks: DataFrame, books: Codebooks) -> None:
    """One round: every entry moves to the mean of the vectors that are nearest to it."""
    entries = [np.array(part, np.int64) for part in books.entries]
    widest = max(part.shape[1] for part in entries)
    sums = [f"s{k}" for k in range(widest)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((len(entries), len(entries[0])), np.int64)
        total = np.zeros((*count.shape, widest), np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(trees.as_py())):
                    found = tree.totals(entries[part])
                    count[part] += found[0]
                    total[part, :, :found[1].shape[1]] += found[1]
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), *map(pa.array, total[part, entry].T)],
                                         names=["part", "entry", "n", *sums])

    names = ["part", "entry", "n", *sums]
    found = blocks.select("trees").mapInArrow(add, ", ".join(f"{name} long" for name in names)).groupBy("part", "entry").agg(
        *(F.sum(name).alias(name) for name in names[2:]))
    for part, entry, count, *total in found.collect():
        books.replace(part, entry, count, total[:entries[part].shape[1]])


def encode_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", keep: tuple[str, ...] = (),
                   parts: int = 8, size: int = 16, rounds: int = 6, steps: int = 4096) -> tuple[DataFrame, Codebooks | None]:
    """Codes for all vectors, and the codebooks that decode them.

    Entries become whole numbers ``floor(steps * entry)``, vectors are cut into ``parts`` (the first ones a
    place longer if they can't be equal), and each part gets the number of the nearest of its ``size`` (at
    most 256) codebook entries.  Entries start as the vectors with the smallest keys, fewer if there are
    fewer vectors; ``rounds`` times they move to the mean of their vectors, rounded down.

    Columns: the key, the columns of ``keep``, ``code`` (two hex digits for each part) and ``error`` (the
    squared distance between the whole numbers and what the code stands for).  Vectors that are null,
    empty, of an uncommon length, or hold null or infinite entries have no rows; without any others there
    are no codebooks.  Repeated rows count as often as they occur; other columns are not read."""
    spark, names = vectors.sparkSession, [key, *keep]
    ship_package(spark)
    usable, length = usable_vectors(vectors.select(*names, F.col(column).alias("x")), "x")
    kinds = {name: vectors.schema[name].dataType.simpleString() for name in names}
    schema = ", ".join([*(f"`{name}` {kind}" for name, kind in kinds.items()), "code string, error long"])
    if not length:
        return spark.createDataFrame([], schema), None
    rows = usable.withColumn("x", on_grid("x", steps))
    books = Codebooks([row["x"] for row in rows.orderBy(key, "x").limit(size).select("x").collect()], parts)
    blocks = stored_step(_blocks(rows, length, books, names), f"{new_run_folder(spark, 'vector-codes')}/blocks")
    for _ in range(rounds):
        _refine(blocks, books)
    entries = [np.array(part, np.int64) for part in books.entries]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kept, trees in zip(batch.column("rows"), batch.column("trees"), strict=True):
                table = pa.ipc.open_stream(kept.as_buffer()).read_all().combine_chunks()
                codes, error = [], np.zeros(table.num_rows, np.int64)
                for tree, part in zip(pickle.loads(trees.as_py()), entries, strict=True):
                    codes.append(tree.nearest(part))
                    error[tree.order] += np.sum((tree.points - part[codes[-1][tree.order]]) ** 2, axis=1)
                text = [code.tobytes().hex() for code in np.stack(codes, axis=1).astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [*(table.column(name).combine_chunks() for name in names), pa.array(text, pa.string()), pa.array(error)],
                    names=[*names, "code", "error"])

    return blocks.mapInArrow(encode, schema), books
