"""Mixing sources to target weights by capped water-filling.

Each source should give words in proportion to its weight, but no more than
``max_epochs`` times what it has; what a capped source can't give is shared
among the others by weight until no target is above its cap.

A source's documents are then all taken as often as its target holds it whole,
and the rest of the target is filled with one more copy of documents in the
order of a seeded hash. A few last documents, each the closest in size to what
is still missing, close the gap. A document's copies depend only on its id, its
source and one row of settings per source, so the texts themselves are never
shuffled, and reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_dir

#: Ranges of the hash, in which sizes are summed before the one that holds a source's limit is searched.
RANGE_BITS = 12
#: Documents that close a source's gap at most, and the share of its target that is near enough.
CLOSING, TOLERANCE = 5, 0.002
_SOURCE = [("source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("whole", pa.int32())]
PLANNED = pa.schema([*_SOURCE, ("need", pa.float64())])
CUT = pa.schema([*_SOURCE, ("cut", pa.int64()), ("last", pa.list_(pa.int64())), ("gap", pa.float64())])


def water_fill(sizes: list[int], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Targets that add up to ``total`` by weight, none above ``max_epochs`` times its size.

    If all sources together can't reach ``total``, each gets its cap.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        capped = {i for i in open_ if left * weights[i] > max_epochs * sizes[i] * weight}
        for i in capped or open_:
            targets[i] = float(max_epochs * sizes[i]) if capped else left * weights[i] / weight
        if not capped:
            break
        open_ -= capped
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
    return targets


def cyclic_weights(n: int) -> list[float]:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return [1.0 + i % 3 for i in range(n)]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def mix_plan(docs: DataFrame, weights: Callable[[int], list[float]] = cyclic_weights, max_epochs: int = 3,
             share: float = 1.0, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """One row per source: its size, target, and which of its documents are taken how often.

    ``weights`` gives the weights of n sources in code-point order, a null
    source last. The plan has as many rows as there are sources, and only such
    rows reach the driver.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        _order(F.col(id_col), seed).alias("h")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["n"] for r in totals]
    targets = water_fill(sizes, weights(len(sizes)), share * sum(sizes), max_epochs)
    plan = []
    for r, target in zip(totals, targets):
        whole = min(max_epochs, int(target // r["n"])) if r["n"] else 0
        plan.append((r["source"], r["n"], target, whole, target - whole * r["n"]))
    planned = _table(spark, plan, PLANNED)

    # The hash range in which one more copy of each document reaches the need.
    at = F.shiftright("h", 64 - RANGE_BITS)
    upto = Window.partitionBy("source").orderBy("at")
    sums = (sized.groupBy("source", at.alias("at")).agg(F.sum("size").alias("n"))
            .withColumn("before", F.sum("n").over(upto) - F.col("n")))
    # Sizes are whole numbers, so a need below 1 takes no document.
    edge = _with_plan(sums, planned).where("need >= 1 and before <= need and before + n > need").select("source", "at", "before", "need")
    # Within it, documents in the order of their hash as long as they fit.
    inside = sized.withColumn("at", at).join(
        F.broadcast(edge.withColumnsRenamed({"source": "s", "at": "e"})), F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("e")))
    run = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("h"))
    taken = inside.withColumn("taken", run).groupBy("source").agg(
        F.max(F.when(F.col("taken") <= F.col("need"), F.col("h"))).alias("h"),
        F.coalesce(F.max(F.when(F.col("taken") <= F.col("need"), F.col("taken"))), F.first("before")).alias("taken"),
        F.first("at").alias("at"))
    top, bottom = (1 << 63) - 1, -(1 << 63)
    # If no document of the range fits, the limit is where the range begins.
    cuts = {r["source"]: (max(bottom, (r["at"] << 64 - RANGE_BITS) - 1) if r["h"] is None else r["h"], r["taken"]) for r in taken.collect()}
    rows = []
    for source, n, target, whole, need in plan:
        limit, have = cuts.get(source, (top if need >= n > 0 else bottom, 0))
        rows.append((source, n, target, whole, limit, [], need - have))
    for _ in range(CLOSING):
        planned = _table(spark, rows, CUT)
        off = F.abs(F.col("gap") - F.col("size"))
        best = (_with_plan(sized, planned).where((F.col("gap") > TOLERANCE * F.col("target")) & (off < F.col("gap")))
                .where((F.col("h") > F.col("cut")) & ~F.array_contains("last", F.col("h")))
                .groupBy("source").agg(F.min(F.struct(off.alias("off"), "h", "size")).alias("m")).collect())
        found = {r["source"]: r["m"] for r in best}
        if not found:
            break
        rows = [(*r[:5], r[5] + [found[r[0]]["h"]], r[6] - found[r[0]]["size"]) if r[0] in found else r for r in rows]
    return _table(spark, rows, CUT).drop("gap")


def _table(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A small table made in the driver. Rows handed over as Arrow need no Python workers to unpickle them."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema))


def _order(id_: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the plan of their ``source``; the plan has one row per source and is broadcast."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def _copies(hash_: Column) -> Column:
    once = (hash_ <= F.col("cut")) | F.array_contains("last", hash_)
    return F.col("whole") + once.cast("int")


def mixed_sizes(docs: DataFrame, max_epochs: int = 3, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """(id, size, source_size, target, taken) of each document, in words.

    ``taken`` counts repeats. Null and empty texts have size 0. Repeated rows
    are documents of their own and are taken alike. Other columns are ignored.
    """
    plan = mix_plan(docs, max_epochs=max_epochs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    return _with_plan(rows, plan).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * _copies(_order(F.col("id"), seed))).alias("taken"))


def mix(docs: DataFrame, max_epochs: int = 3, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with all its columns."""
    plan = mix_plan(docs, max_epochs=max_epochs, seed=seed, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, F.col(source_col).alias("source"), _order(F.col(id_col), seed).alias("h"))
    copies = _with_plan(rows, plan).select("row", _copies(F.col("h")).alias("n")).where("n > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("row.*")
