"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1 and projected on random directions. Each of
several tables cuts ``width``-wide steps out of some of the projections, and
vectors that fall into the same steps share a cell. Within a cell, all cosines
are computed exactly, in blocks. A pair that shares cells of several tables is
counted in the first of them only, so link counts need no list of pairs.

Equal vectors are merged first and their number kept, so copies cost nothing here.

The number of projections grows with the logarithm of the number of vectors,
which keeps cells small, and the number of tables follows from the recall
wanted at the threshold. A crowded cell is dealt out as pairs of blocks, so no
task gets more than two blocks of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..operators.components import connected_components
from ..session import shared_dir
from .groups import join_links, key_starts, whole_groups

WIDTH = 3.0
#: Vectors of one cell that are compared in one block.
BLOCK = 2048


def collision_chance(cosine: float, width: float = WIDTH) -> float:
    """Chance that one quantised projection agrees for two unit vectors."""
    c = width / math.sqrt(max(1e-12, 2 - 2 * cosine))
    return math.erf(c / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * c) * (1 - math.exp(-c * c / 2))


def table_shape(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, and tables, to find pairs at ``cosine`` with chance ``recall``."""
    projections = max(4, math.ceil(math.log2(max(2, vectors)) - 6))
    found = collision_chance(cosine) ** projections
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - found))


def _usable(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray | None]:
    """Vectors in double precision, None for those that can't be scaled to length 1."""
    out = []
    for v in column.to_pylist():
        x = np.array([np.nan if e is None else e for e in v or []], dtype=np.float64)
        top = np.abs(x).max() if len(x) else 0.0
        out.append(x if np.isfinite(top) and top > 0 else None)
    return out


def _units(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` scaled to length 1. Dividing by the largest component first keeps squares in range."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _cells(batches: Iterator[pa.RecordBatch], projections: int, tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The rows with ``cells``: one cell number per table. Vectors that can't be scaled are left out."""
    planes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for batch in batches:
        usable = _usable(batch.column("v"))
        for size in {len(u) for u in usable if u is not None}:
            if size not in planes:
                rng = np.random.default_rng([seed, size])
                planes[size] = (rng.normal(size=(size, tables * projections)), rng.uniform(0, WIDTH, tables * projections),
                                rng.integers(1, 1 << 62, projections, dtype=np.int64) | 1)
            at = [i for i, u in enumerate(usable) if u is not None and len(u) == size]
            directions, shift, mix = planes[size]
            steps = np.floor((_units(np.stack([usable[i] for i in at])) @ directions + shift) / WIDTH)
            cells = (steps.astype(np.int64).reshape(len(at), tables, projections) * mix).sum(axis=2) * 31 + size
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * tables, pa.int32()), pa.array(cells.ravel()))
            rows = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "cells"])


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """(id, n, root): new links of each vector in a pair of blocks, and the smallest id they connect it to."""
    keys = ["label", "t", "cell", "one", "two"]
    for table in whole_groups(batches, keys, rows=8192):
        table = table.combine_chunks()
        ids, blocks, starts = table["id"].to_numpy(), table["block"].to_numpy(), key_starts(table, keys)
        copies = table["copies"].to_numpy()
        heads = {k: table[k].to_numpy()[starts] for k in ("t", "one", "two")}
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for k, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(ids)))):
            if b - a < 2:
                continue
            part = table.slice(a, b - a)
            x = _units(np.stack(part["v"].to_numpy()).astype(np.float64))
            earlier = np.stack(part["earlier"].to_numpy())
            near = x @ x.T >= threshold
            for t in range(heads["t"][k]):
                near &= earlier[:, t, None] != earlier[None, :, t]
            if heads["one"][k] != heads["two"][k]:
                near &= blocks[a:b, None] != blocks[None, a:b]
            np.fill_diagonal(near, False)
            linked = near.any(axis=1)
            if linked.any():
                order = np.argsort(ids[a:b], kind="stable")
                i, j = np.nonzero(np.triu(near[np.ix_(order, order)]))
                roots = np.empty(b - a, dtype=np.int64)
                roots[order] = ids[a:b][order][join_links(b - a, i, j)]
                out.append((ids[a:b][linked], np.array([copies[a:b][row].sum() for row in near[linked]]), roots[linked]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["id", "n", "root"])


def near_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, seed: int = 5,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) of each vector.

    Vectors are compared if their labels are equal and not null, and linked at a
    cosine of ``threshold`` or more. Vectors that are null, empty or zero, or have null
    or non-finite components, have no links. An id is one vector: of repeated
    rows with different content, the smallest counts. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    rows = (vectors.groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("v"))).alias("r"))
            .select("id", F.when(F.col("id").isNotNull(), F.col("r.label")).alias("label"), "r.v"))
    # Equal vectors are told by 128 bits.
    content = [F.xxhash64("v").alias("h1"), F.xxhash64(F.lit(1), "v").alias("h2")]
    same = ["label", "h1", "h2"]
    ids = rows.select("id", "label", *content).checkpoint()
    projections, tables = table_shape(ids.count(), threshold, recall)
    distinct = rows.where("label is not null and v is not null").select("*", *content).groupBy(*same).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("v").alias("v")).select("id", "label", "copies", "v")
    hashed = distinct.mapInArrow(lambda b: _cells(b, projections, tables, seed), StructType([*distinct.schema.fields, StructField("cells", ArrayType(LongType()))])).checkpoint()

    # Where a vector has company is found out without moving the vectors.
    keys = hashed.select("id", "label", F.posexplode("cells").alias("t", "cell"))
    sizes = (keys.groupBy("label", "t", "cell").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
             .select("label", "t", "cell", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    places = keys.join(sizes, ["label", "t", "cell"]).groupBy("id").agg(F.collect_list(F.struct("t", "blocks")).alias("places"))
    placed = (hashed.join(places, "id").select("id", "label", "copies", "v", "cells", F.inline("places"))
              .withColumns({"cell": F.get("cells", F.col("t")), "earlier": F.slice("cells", F.lit(1), F.col("t")),
                            "block": F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")})
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")}))
    links = (placed.select("id", "label", "t", "cell", "one", "two", "block", "copies", "v", "earlier")
             .repartition("label", "t", "cell", "one", "two").sortWithinPartitions("label", "t", "cell", "one", "two")
             .mapInArrow(lambda b: _compare(b, threshold), "id long, n long, root long").checkpoint())
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("id", "root")).withColumnRenamed("node", "id")
    found = hashed.select("id", "label", "copies", *content).join(counts, "id", "left").join(groups, "id", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return ids.join(found, same, "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
