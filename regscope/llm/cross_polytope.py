"""Nearest neighbours by inner product, found with cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns a unit vector, and the nearest signed axis is its hash. Several tables
hash every vector into one cell each, and a query probes the cells of the axes
that are nearest to it. What lies in them is compared exactly.

Inner products of vectors of any length become those of unit vectors by one
more component, which candidates fill up to the greatest length and queries
leave at 0. How many axes make up a cell follows from the number of vectors, so
that cells stay small; a small table is one cell. How many cells a query probes
follows from a bounded sample, compared with brute force.

Equal vectors are compared once, whatever their number. Vectors go to a task by
their cell; a query goes to each task once, and a crowded cell is split over
several tasks. A task holds its candidates and streams the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

#: Vectors that a cell should hold, about.
CELL = 1000
#: Candidates of one task, and the share of all vectors above which a cell is split.
GROUP_ROWS, CROWD_SHARE = 16_384, 1e-5
#: Distinct vectors on which the number of probes is chosen.
SAMPLE = 2048
MAX_PROBES = 4096
#: Queries that are compared at once.
BLOCK = 512


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows, whose length is a power of two."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return x / math.sqrt(size)


@dataclass
class Polytopes:
    """``tables`` hash functions that each join the nearest signed axes of ``axes`` rotations."""
    size: int
    longest: float
    axes: int
    tables: int
    seed: int
    probes: int = 1
    _signs: np.ndarray | None = field(default=None, repr=False)

    def _rotated(self, x: np.ndarray, table: int, axis: int) -> np.ndarray:
        """Closeness to each signed axis."""
        if self._signs is None:
            self._signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], (self.tables, max(1, self.axes), 3, x.shape[1]))
        for signs in self._signs[table, axis]:
            x = hadamard(x * signs)
        return np.concatenate([x, -x], axis=1)

    def _unit(self, x: np.ndarray, queries: bool) -> np.ndarray:
        out = np.zeros((len(x), 1 << (self.size).bit_length()))
        out[:, :self.size] = x / (np.linalg.norm(x, axis=1)[:, None] if queries else self.longest)
        if not queries:
            out[:, self.size] = np.sqrt(np.maximum(0, 1 - (out ** 2).sum(axis=1)))
        return out

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each candidate in each table. Cells of different tables have different numbers."""
        unit = self._unit(x, queries=False)
        cells = np.tile(np.arange(self.tables), (len(x), 1))
        for t in range(self.tables):
            for a in range(self.axes):
                near = self._rotated(unit, t, a)
                cells[:, t] = cells[:, t] * near.shape[1] + near.argmax(axis=1)
        return cells

    def probed(self, x: np.ndarray, table: int, probes: int) -> np.ndarray:
        """The ``probes`` likeliest cells of each query in one table, likeliest first."""
        unit = self._unit(x, queries=True)
        cells, cost = np.full((len(x), 1), table), np.zeros((len(x), 1))
        for a in range(self.axes):
            near = self._rotated(unit, table, a)
            axes = np.argsort(-near, axis=1)[:, :probes]
            behind = (near.max(axis=1)[:, None] - np.take_along_axis(near, axes, axis=1)) ** 2
            cost = (cost[:, :, None] + behind[:, None, :]).reshape(len(x), -1)
            cells = (cells[:, :, None] * near.shape[1] + axes[:, None, :]).reshape(len(x), -1)
            best = np.argsort(cost, axis=1, kind="stable")[:, :probes]
            cost, cells = np.take_along_axis(cost, best, axis=1), np.take_along_axis(cells, best, axis=1)
        return cells


def fit_probes(sample: np.ndarray, longest: float, vectors: int, k: int, recall: float, tables: int, seed: int) -> Polytopes:
    """Hash functions for so many vectors, with the fewest probes that find ``recall`` of the sample's neighbours.

    Neighbours in a sample are further away than those in the whole table, so they are harder to find.
    """
    size = sample.shape[1]
    signed_axes = 2 << size.bit_length()
    scores = sample @ sample.T
    np.fill_diagonal(scores, -np.inf)
    top = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    for axes in range(round(math.log(max(1.0, vectors / CELL)) / math.log(signed_axes) + 0.25), 0, -1):
        hashes = Polytopes(size, longest, axes, tables, seed)
        cells, most = hashes.cells(sample), min(MAX_PROBES, signed_axes ** axes)
        rank = np.full(top.shape, most)
        for t in range(tables):
            for begin in range(0, len(sample), 256):
                part = slice(begin, begin + 256)
                probed = hashes.probed(sample[part], t, most)
                for i, (row, theirs) in enumerate(zip(probed, cells[top[part], t]), begin):
                    order = np.argsort(row)
                    at = order[np.minimum(np.searchsorted(row, theirs, sorter=order), len(row) - 1)]
                    rank[i] = np.minimum(rank[i], np.where(row[at] == theirs, at, most))
        needed = np.sort(rank, axis=None)[min(rank.size - 1, math.ceil(recall * rank.size))] + 1
        if needed <= most:
            hashes.probes = int(needed)
            return hashes
    return Polytopes(size, longest, 0, 1, seed)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _group_of(cells: np.ndarray, block: np.ndarray | int, groups: int) -> np.ndarray:
    mixed = (cells.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (np.asarray(block, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(groups)).astype(np.int64)


def _count_cells(batches: Iterator[pa.RecordBatch], hashes: Polytopes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, n = np.unique(hashes.cells(_matrix(batch.column("v"), hashes.size)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])


def _deal(batches: Iterator[pa.RecordBatch], hashes: Polytopes, groups: int, crowds: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Each vector once per table as a candidate, and each query once per group that holds a cell it probes."""
    def rows(batch: pa.RecordBatch, at: np.ndarray, group: np.ndarray, asks: bool, cells: pa.Array) -> pa.RecordBatch:
        taken = batch.take(pa.array(at))
        return pa.RecordBatch.from_arrays(
            [pa.array(group), pa.array(np.full(len(at), asks)), cells, *(taken.column(c) for c in ("key", "ids", "v"))],
            ["group", "asks", "cells", "key", "ids", "v"])

    for batch in batches:
        x = _matrix(batch.column("v"), hashes.size)
        number = np.arange(len(x))
        for cells in hashes.cells(x).T:
            blocks = np.array([crowds.get(c, 1) for c in cells.tolist()])
            yield rows(batch, number, _group_of(cells, number % blocks, groups), False,
                       pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1), pa.int32()), pa.array(cells)))
        asking = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
        for begin in range(0, len(asking), BLOCK):
            at = asking[begin:begin + BLOCK]
            probed = np.concatenate([hashes.probed(x[at], t, hashes.probes) for t in range(hashes.tables)], axis=1)
            query, cells = np.repeat(np.arange(len(at)), probed.shape[1]), probed.ravel()
            blocks = np.array([crowds.get(c, 1) for c in cells.tolist()])
            block = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            query, cells = np.repeat(query, blocks), np.repeat(cells, blocks)
            found = np.unique(np.stack([query, _group_of(cells, block, groups), cells]), axis=1)
            starts = np.flatnonzero(np.append(True, (np.diff(found[:2]) != 0).any(axis=0)))
            yield rows(batch, at[found[0, starts]], found[1, starts], True,
                       pa.ListArray.from_arrays(pa.array(np.append(starts, found.shape[1]), pa.int32()), pa.array(found[2])))


def _best(queries: pa.RecordBatch, candidates: pa.Table, size: int, k: int) -> pa.RecordBatch:
    """(key, id, score): the ``k`` nearest ids of each query among the candidates in its cells."""
    x, y = _matrix(queries.column("v"), size), _matrix(candidates["v"].combine_chunks(), size)
    cell_of = candidates["cells"].combine_chunks().flatten().to_numpy()
    order = np.argsort(cell_of, kind="stable")
    asked = queries.column("cells")
    query, cells = np.repeat(np.arange(len(x)), np.diff(asked.offsets.to_numpy())), asked.flatten().to_numpy()
    by_cell = np.argsort(cells, kind="stable")
    found: list[np.ndarray] = []
    values, starts = np.unique(cells[by_cell], return_index=True)
    for cell, a, b in zip(values, starts, np.append(starts[1:], len(cells))):
        there = order[np.searchsorted(cell_of, cell, sorter=order):np.searchsorted(cell_of, cell, side="right", sorter=order)]
        for begin in range(a, b if len(there) else a, BLOCK):
            now = query[by_cell[begin:min(b, begin + BLOCK)]]
            scores = x[now] @ y[there].T
            if len(there) > k:
                # Sums may differ in their last bits from the exact ones below.
                least = np.partition(scores, len(there) - k, axis=1)[:, len(there) - k]
                i, j = np.nonzero(scores >= (least - 1e-9 * np.abs(least))[:, None])
            else:
                i, j = np.indices(scores.shape).reshape(2, -1)
            found.append(np.stack([now[i], there[j]]))
    i, j = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), dtype=np.int64)
    score = np.concatenate([(x[i[n:n + 65_536]] * y[j[n:n + 65_536]]).sum(axis=1) for n in range(0, len(i), 65_536)] or [np.zeros(0)])
    ids = candidates["ids"].combine_chunks().take(pa.array(j))
    each = np.repeat(np.arange(len(i)), np.diff(ids.offsets.to_numpy()))
    i, score, ids = i[each], score[each], ids.flatten().to_numpy()
    order = np.lexsort((ids, -score, i))
    i, score, ids = i[order], score[order], ids[order]
    first = np.searchsorted(i, i)
    kept = np.arange(len(i)) - first < k
    return pa.RecordBatch.from_arrays([queries.column("key").take(pa.array(i[kept])), pa.array(ids[kept]), pa.array(score[kept])],
                                      ["key", "id", "score"])


def _search(batches: Iterator[pa.RecordBatch], size: int, k: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group, candidates first, which are held while the group's queries stream by."""
    group, held = None, []
    for batch in batches:
        groups, asks = batch.column("group").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, (groups[1:] != groups[:-1]) | (asks[1:] != asks[:-1]))) if len(groups) else []
        for a, b in zip(starts, np.append(starts[1:], len(groups))):
            part = batch.slice(a, b - a)
            if groups[a] != group:
                group, held = groups[a], []
            if not asks[a]:
                held.append(part)
            elif held:
                held = [pa.Table.from_batches(held).combine_chunks()] if isinstance(held[0], pa.RecordBatch) else held
                for n in range(0, part.num_rows, 4 * BLOCK):
                    rows = part.slice(n, 4 * BLOCK)
                    yield _best(rows.take(pa.array(np.arange(rows.num_rows))), held[0], size, k)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, recall: float = 0.97, tables: int = 2, seed: int = 13,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest others of each vector that meets the condition ``queries``.

    The score is the inner product in double precision; ties go to the smaller
    id. Vectors that are null, empty or zero, or have null or non-finite
    components, take no part, and neither do rows without an id. A shorter vector counts as if it ended in zeros.
    An id is one vector: of repeated rows with different content, the smallest
    counts. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    v = F.col(vector_col)
    finite = F.forall(v, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists(v, lambda e: e != 0)
    rows = (vectors.where(F.col(id_col).isNotNull() & v.isNotNull()).select(F.col(id_col).cast("long").alias("id"), v.alias("v"), queries.alias("asks"), finite.alias("good"))
            .where("good").groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks"))
            .withColumn("key", F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(seed), "v").alias("b"))).checkpoint())
    # Of equal vectors, no more than k others can be among the nearest.
    order = Window.partitionBy("key", "asks").orderBy("id")
    few = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    points = few.groupBy("key").agg(F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids"),
                                    F.max("asks").alias("asks"), F.first("v").alias("v")).checkpoint()
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, e: s + e.cast("double") * e.cast("double")))
    count, size, longest = points.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(length)).first()
    sample = points.orderBy("key").limit(SAMPLE).select("v").toArrow()["v"].combine_chunks() if count else None
    hashes = (fit_probes(_matrix(sample, size), longest * (1 + 1e-9), count, k, recall, tables, seed) if count
              else Polytopes(1, 1.0, 0, 1, seed))
    groups = max(1, math.ceil(hashes.tables * count / GROUP_ROWS))
    # At most one in CROWD_SHARE of the cells of each table is crowded, so their number is bounded.
    crowd = max(GROUP_ROWS // 4, CROWD_SHARE * count)
    counted = points.select("v").mapInArrow(lambda b: _count_cells(b, hashes), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    crowds = {r["cell"]: math.ceil(r["n"] / crowd) for r in counted.where(F.col("n") > crowd).collect()}
    kind = points.schema["v"].dataType.simpleString()
    dealt = points.mapInArrow(lambda b: _deal(b, hashes, groups, crowds),
                              f"group long, asks boolean, cells array<long>, key struct<a:long,b:long>, ids array<long>, v {kind}")
    found = (dealt.repartition("group").sortWithinPartitions("group", "asks")
             .mapInArrow(lambda b: _search(b, hashes.size, k + 1), "key struct<a:long,b:long>, id long, score double").distinct())
    best = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    lists = (found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "score"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    answered = rows.where("asks").select(F.col("id").alias("query_id"), "key").join(lists, "key")
    return answered.select("query_id", F.posexplode(others).alias("at", "n")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("n.id").alias(id_col), F.col("n.score").alias("score"))
