"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; two documents are near copies if their fingerprints
differ in at most ``max_bits`` bits. To find such pairs, the distinct
fingerprints are dealt into cells that share some bit positions: of
``max_bits + 1`` blocks of bits, at least one is equal in any such pair. In a
cell, the fingerprints form a binary trie, which is joined with itself: pairs
of nodes go down together, add up the bits they differ in, and are dropped once
these exceed ``max_bits``. Crowded cells are first split again by blocks of the
remaining bits, so that no task gets more than ``CELL_ROWS`` fingerprints of
one cell, whatever the data.

A cell reports a spanning forest of its links instead of all pairs, and
connected components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import shared_dir
from .groups import join_links, key_starts, whole_groups

CELL_ROWS = 16_384
ALL_BITS = (1 << 64) - 1
#: Shingle hashes whose bits are added up at once.
HASHES = 65_536
#: Node pairs of the trie join that are extended at once.
PAIRS = 2_000_000


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, unsigned.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased. Each shingle, repeats included, is hashed with XXH64; a bit is
    set if over half of the hashes have it. A text with fewer words is one
    shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    hash_of, n = xxhash.xxh64_intdigest, max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n], ends[-n:].tolist())
    ones = np.zeros(64, dtype=np.int64)
    for _ in range(0, n, HASHES):
        hashes = np.array([hash_of(joined[a:b], seed) for a, b in islice(spans, HASHES)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = 3, seed: int = 42) -> Column:
    """The fingerprint of a text column as a BIGINT with the same 64 bits."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words, seed) for t in texts], dtype=np.uint64).view(np.int64))
    return of(text)


def trie_join(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in one cell whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` (uint64) is sorted within each cell, and ``starts`` has the
    first position of each cell. A trie node is a range of positions, so a
    bit splits it where its ones begin. A node is also paired with itself.
    """
    n = len(prints)
    ends = np.append(starts[1:], n)
    stack = [(63, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        a0, a1, b0, b1, bits = pairs
        pairs = pairs[:, ~((a0 == b0) & (a1 - a0 < 2))]
        a0, a1, b0, b1, bits = pairs
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():
            i, j = a0[leaves], b0[leaves]
            near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
            yield i[near], j[near]
            pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > PAIRS:
            stack += [(bit, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        a0, a1, b0, b1, bits = pairs
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        below = np.concatenate([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]), np.stack([a0, am, bm, b1, bits + 1]),
            np.stack([am, a1, b0, bm, bits + 1])[:, other]], axis=1)
        stack.append((bit - 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]))


def _forest(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["mask", "cell"]):
        prints = table.column("fp").to_numpy().view(np.uint64)
        starts = key_starts(table, ["mask", "cell"])
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(prints))))
        prints = prints[np.lexsort((prints, group))]
        roots = np.arange(len(prints))
        for i, j in trie_join(prints, starts, max_bits):
            roots = join_links(len(prints), np.concatenate([np.arange(len(prints)), i]), np.concatenate([roots, j]))
        moved = roots != np.arange(len(prints))
        yield pa.RecordBatch.from_arrays([prints[moved].view(np.int64), prints[roots[moved]].view(np.int64)], ["a", "b"])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _masks(fixed: int, blocks: int) -> list[int]:
    """``fixed`` with each of ``blocks`` blocks of the other bit positions."""
    free = [b for b in range(64) if not fixed >> b & 1]
    return [fixed | sum(1 << b for b in part.tolist()) for part in np.array_split(free, blocks)]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct fingerprints in a column ``fp``.
    """
    fixed, rows, found = [0], prints.select("fp", F.lit(0).cast("long").alias("mask")), None
    while True:
        masks = {m: _masks(m, max_bits + 1) for m in fixed}
        deeper = F.create_map(*[x for m, below in masks.items() for x in (
            F.lit(_signed(m)).cast("long"), F.array(*[F.lit(_signed(b)).cast("long") for b in below]))])
        rows = rows.select("fp", F.explode(deeper[F.col("mask")]).alias("mask")).withColumn(
            "cell", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = rows.join(sizes, ["mask", "cell"]).checkpoint()
        links = (sized.where(F.col("n") <= CELL_ROWS).select("fp", "mask", "cell")
                 .repartition("mask", "cell").sortWithinPartitions("mask", "cell")
                 .mapInArrow(lambda batches: _forest(batches, max_bits), "a long, b long"))
        found = links if found is None else found.union(links)
        rows = sized.where(F.col("n") > CELL_ROWS).select("fp", "mask")
        if rows.isEmpty():
            return found
        fixed = [m for below in masks.values() for m in below]


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 2, seed: int = 42) -> DataFrame:
    """(id, fingerprint, component_id) of each document.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the document's own included. Null and empty texts
    have fingerprint 0 and are linked like others; a repeated row is returned
    as often as it comes; rows without an id are only grouped with others, and
    have a null component if none of it has an id. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words, seed).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    near = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    grouped = distinct.join(near.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    It is the one with the smallest id, those without an id last. Among
    documents that share this id, a digest of their texts decides; of repeated
    rows, one stays.
    """
    # An id can be missing or stand for several texts; with the digest, it names one group.
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), digest.alias("digest"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    groups = simhash_groups(rows.select("key", F.col("doc")[text_col].alias("text")), "key", "text", **options)
    kept = groups.where(F.col("key") == F.col("component_id")).select("key").distinct()
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
