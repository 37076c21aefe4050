"""Near-duplicate embeddings: the exact join on cosine similarity.

Angles between vectors are a metric. Some vectors serve as pivots, and each
vector belongs to the cell of its nearest pivot. If two vectors are at most
``LIMIT`` apart, the triangle inequality bounds how much farther from a cell's
pivot than from its own a partner can be, and how far outside the cell's
radius. Vectors within these bounds are copied to the cell, which then needs no
other data. Cells are joined in blocks, each pair of blocks by itself. Where no
cell can be ruled out, each vector travels once per block, so blocks are large
and vectors keep the precision they came with.

A block pair reports for each vector how many others it links with and one
vector that links lead to, never the links themselves. Null and zero vectors
and those with null or non-finite components link with nothing; vectors of
different length don't link. Each row is a vector, also under a repeated id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from adlens.operators.graph import connected_components
from adlens.session import saved

SIMILAR = 0.9
LIMIT = math.acos(SIMILAR) + 1e-6
# Vectors in a cell on average, and half of what a block holds at most; cells have pivots of their own up to a bound.
BLOCK = 32768
MOST_PIVOTS = 1024
# Fewer vectors make smaller cells, up to this many, so that there is work for all tasks.
FEW_CELLS = 8
# A task compares so many vectors with as many others at a time.
AT_ONCE = 4096
ROWS_AT_ONCE = 1024


def unit_vectors(packed: list[bytes], kind: str) -> np.ndarray:
    """Packed vectors of one length as rows of length one, in double precision. ``kind`` is their number type."""
    rows = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _number_type(vectors: DataFrame) -> str:
    return "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"


def _valid_vectors(vectors: DataFrame, kind: str) -> DataFrame:
    """Number the rows and pack each vector that can link with others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("embedding"):
                values = vector.values
                row = None if values is None or values.null_count else values.to_numpy(
                    zero_copy_only=False).astype(kind)
                packed.append(row.tobytes() if row is not None and np.isfinite(row).all() and row.any() else None)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "vec_id")), pa.array(packed, pa.binary())],
                                             names=["row", "vec_id", "vector"])

    return (vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding")
            .mapInArrow(run, "row long, vec_id long, vector binary"))


class Cells:
    """Pivots, and after ``measure`` each cell's radius and number of blocks."""

    def __init__(self, pivots: list[bytes], kind: str):
        self.kind = kind
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in {len(p) for p in pivots}:
            cells = [i for i, p in enumerate(pivots) if len(p) == size]
            self.by_size[size] = np.array(cells), unit_vectors([pivots[i] for i in cells], kind)
        self.radius = np.full(len(pivots), -np.inf)
        self.blocks = np.zeros(len(pivots), np.int64)

    def angles(self, packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The cells for vectors of this length, and the angle of each vector to their pivots."""
        cells, pivots = self.by_size[len(packed[0])]
        return cells, np.arccos(np.clip(unit_vectors(packed, self.kind) @ pivots.T, -1, 1))

    def neighbours(self) -> np.ndarray:
        """Whether vectors of two cells can be near each other at all."""
        near = np.zeros((len(self.radius),) * 2, bool)
        for cells, pivots in self.by_size.values():
            apart = np.arccos(np.clip(pivots @ pivots.T, -1, 1))
            near[np.ix_(cells, cells)] = apart <= self.radius[cells][:, None] + self.radius[cells] + LIMIT
        return near


def cell_count(vectors: int) -> int:
    """How many cells so many vectors are divided into."""
    return min(MOST_PIVOTS, max(-(-vectors // BLOCK), min(FEW_CELLS, -(-vectors // AT_ONCE))))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The rows of a batch and their packed vectors, vectors of one length at a time."""
    packed = batch.column("vector").to_pylist()
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, [packed[i] for i in rows]


def _measure(valid: DataFrame, cells: Cells) -> None:
    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, packed in _by_length(batch):
                of, angles = cells.angles(packed)
                yield pa.RecordBatch.from_arrays([pa.array(of[angles.argmin(axis=1)]), pa.array(angles.min(axis=1))],
                                                 names=["cell", "angle"])

    for row in (valid.select("vector").mapInArrow(homes, "cell long, angle double").groupBy("cell")
                .agg(F.max("angle").alias("radius"), F.count("*").alias("vectors")).collect()):
        cells.radius[row.cell] = row.radius
        cells.blocks[row.cell] = -(-row.vectors // (2 * BLOCK))


def _deal(valid: DataFrame, cells: Cells) -> DataFrame:
    """Send each vector to all pairs of blocks that need it; the second of a pair are the guests."""
    near = cells.neighbours()
    first_block = np.append(0, np.cumsum(cells.blocks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, packed in _by_length(batch):
                of, angles = cells.angles(packed)
                own = angles.argmin(axis=1)
                nearest = angles.min(axis=1)
                row_ids = batch.column("row").to_numpy()[rows]
                home = of[own]
                block = first_block[home] + row_ids * 2654435761 % 2 ** 32 % cells.blocks[home]
                for k, cell in enumerate(of.tolist()):
                    guest = ((cell < home) & (angles[:, k] <= nearest + 2 * LIMIT)
                             & (angles[:, k] <= cells.radius[cell] + LIMIT))
                    host = (cell > home) & near[home, cell]
                    for other in range(first_block[cell], first_block[cell + 1]):
                        sent = np.flatnonzero(guest | host | (cell == home))
                        if len(sent):
                            a, b = np.minimum(block[sent], other), np.maximum(block[sent], other)
                            chosen = pa.array(rows[sent])
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(a), pa.array(b), pa.array(block[sent] == a),
                                 *(batch.column(c).take(chosen) for c in ("row", "vec_id", "vector"))],
                                names=["a", "b", "hosts", "row", "vec_id", "vector"])

    return valid.mapInArrow(run, "a long, b long, hosts boolean, row long, vec_id long, vector binary")


def reachable(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the connected parts of a two-sided graph, for its rows and its columns; 0 is unlinked."""
    rows, columns = np.zeros(near.shape[0], np.int64), np.zeros(near.shape[1], np.int64)
    for part, seed in enumerate(np.flatnonzero(near.any(axis=1)), 1):
        frontier = np.array([seed] if not rows[seed] else [], np.int64)
        while len(frontier):
            rows[frontier] = part
            found = np.flatnonzero(near[frontier].any(axis=0) & (columns == 0))
            columns[found] = part
            frontier = np.flatnonzero(near[:, found].any(axis=1) & (rows == 0))
    return rows, columns


def _linked(left: np.ndarray, right: np.ndarray, ids: list[np.ndarray], same: bool) -> list[tuple[np.ndarray, ...]]:
    """For each side, the linked vectors, how many others each links with, and the smallest id that links lead to.

    ``ids`` holds those of both sides. With ``same``, both are the same vectors and count once.
    """
    near = np.concatenate([left[i:i + ROWS_AT_ONCE] @ right.T >= SIMILAR for i in range(0, len(left), ROWS_AT_ONCE)])
    if same:
        np.fill_diagonal(near, False)
    if not near.any():
        return []
    parts = reachable(near)
    smallest = np.full(parts[0].max() + 1, np.iinfo(np.int64).max)
    for of, part in zip(ids, parts, strict=True):
        np.minimum.at(smallest, part, of)
    return [(np.flatnonzero(part), links[part > 0], smallest[part[part > 0]])
            for part, links in zip(parts, (near.sum(axis=1), near.sum(axis=0)), strict=True)][:1 if same else 2]


def _join_blocks(table: pa.Table, kind: str) -> pa.Table:
    same = table.column("a")[0] == table.column("b")[0]
    hosts = table.column("hosts").to_numpy()
    sides = [np.flatnonzero(hosts), np.flatnonzero(hosts if same else ~hosts)]
    row, vec_id = table.column("row").to_numpy(), table.column("vec_id").to_numpy(zero_copy_only=False)
    found = [(np.zeros(0, np.int64),) * 3]
    if len(sides[0]) and len(sides[1]):
        left = unit_vectors(table.column("vector").take(pa.array(sides[0])).to_pylist(), kind)
        right = left if same else unit_vectors(table.column("vector").take(pa.array(sides[1])).to_pylist(), kind)
        for i in range(0, len(left), AT_ONCE):
            for j in range(i if same else 0, len(right), AT_ONCE):
                some = [sides[0][i:i + AT_ONCE], sides[1][j:j + AT_ONCE]]
                linked = _linked(left[i:i + AT_ONCE], right[j:j + AT_ONCE], [vec_id[s] for s in some], same and i == j)
                found += [(side[at], links, other) for side, (at, links, other) in zip(some, linked)]
    at, links, other = (np.concatenate(c) for c in zip(*found, strict=True))
    return pa.table([pa.array(row[at]), pa.array(vec_id[at].astype(np.int64)), pa.array(links.astype(np.int64)),
                     pa.array(other.astype(np.int64))], names=["row", "vec_id", "links", "other"])


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``. ``component_id`` is the
    smallest ``vec_id`` that links lead to, and ``kept`` marks that vector.
    """
    kind = _number_type(vectors)
    everything = saved(_valid_vectors(vectors, kind), "packed-vectors")
    valid = everything.where("vector is not null and vec_id is not null")
    sizes = valid.groupBy(F.length("vector").alias("size")).agg(
        F.count("*").alias("vectors"), F.min_by("vector", F.xxhash64("row")).alias("pivot")).collect()
    wanted = cell_count(sum(r.vectors for r in sizes))
    drawn = valid.orderBy(F.xxhash64("row")).select("vector").limit(wanted).collect()
    cells = Cells([bytes(p) for p in dict.fromkeys([*(bytes(r.vector) for r in drawn), *(bytes(r.pivot) for r in sizes)])],
                  kind)
    if cells.by_size:
        _measure(valid, cells)
    found = saved(_deal(valid, cells).groupBy("a", "b")
                  .applyInArrow(lambda table: _join_blocks(table, kind), "row long, vec_id long, links long, other long"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    labels = connected_components(found.select(F.col("vec_id").alias("src"), F.col("other").alias("dst")))
    component = F.coalesce("component", "vec_id")
    return (everything.select("row", "vec_id").join(counts, "row", "left")
            .join(labels, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
