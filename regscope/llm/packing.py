"""Packing documents into training sequences of a fixed length.

A document's tokens fill whole sequences first; its rest shares a sequence with
other rests. A task gathers a pool of rests and divides it into windows of
nearly equal size by Karmarkar-Karp differencing: every partial solution is a
tuple of window sums, and the two most uneven ones are merged, the largest
window of one with the smallest of the other, until one is left. If a window
then exceeds the sequence length, the pool is divided again into one more.

Tokens are read once, in the partition their text is in; nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .tokens import encoding, share_vocabulary

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Rests divided together. More make fuller windows.
POOL = 2048
#: A rest is cut into pieces of at most this share of a sequence, as few large pieces can't be balanced.
CUT = 4


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Karmarkar-Karp: the window of each item, and the sum of each window."""
    parent = np.arange(len(sizes))
    heap = []
    for i, size in enumerate(sizes.tolist()):
        sums, slots = np.zeros(windows, dtype=np.int64), np.full(windows, -1)
        sums[-1], slots[-1] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, slots = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        others = others[::-1]
        both = (slots >= 0) & (others >= 0)
        parent[others[both]] = slots[both]
        sums, slots = sums + more[::-1], np.where(slots >= 0, slots, others)
        order = np.argsort(sums, kind="stable")
        sums, slots = sums[order], slots[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), i, sums, slots))
    while (parent[parent] != parent).any():
        parent = parent[parent]
    _, _, sums, slots = heap[0]
    window = np.zeros(len(sizes), dtype=np.int64)
    window[slots[slots >= 0]] = np.flatnonzero(slots >= 0)
    return window[parent], sums


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item, with as few windows as differencing can fill within ``capacity``."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        window, sums = difference(sizes, windows)
        if sums.max() <= capacity:
            return window
        windows += 1


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: bytes, length: int, end_id: int, schema: pa.Schema):
    encode = encoding(vocabulary).encode_ordinary
    sequence = TaskContext.get().partitionId() << 32
    rests: list[tuple] = []

    def out(pieces: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), schema.types)], schema=schema)

    def pooled() -> list[tuple]:
        nonlocal sequence, rests
        filled: dict[int, int] = {}
        pieces = []
        for (id_, start, ids, total), w in zip(rests, near_equal_windows(np.array([len(r[2]) for r in rests]), length).tolist()):
            pieces.append((id_, start, len(ids), ids.tobytes(), total, sequence + w, filled.get(w, 0)))
            filled[w] = filled.get(w, 0) + len(ids)
        sequence, rests = sequence + max(filled) + 1, []
        return pieces

    pieces, cut = [], max(1, length // CUT)
    for batch in batches:
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.array([*encode(text or ""), end_id], dtype="<u4")
            whole = len(ids) - len(ids) % length
            for k in range(0, whole, length):
                pieces.append((id_, k, length, ids[k:k + length].tobytes(), len(ids), sequence, 0))
                sequence += 1
            rests += [(id_, k, ids[k:min(k + cut, len(ids))], len(ids)) for k in range(whole, len(ids), cut)]
            if len(rests) >= POOL:
                pieces += pooled()
            if len(pieces) >= POOL:
                yield out(pieces)
                pieces = []
    if rests:
        pieces += pooled()
    if pieces:
        yield out(pieces)


def pack_documents(docs: DataFrame, length: int = 1024, end_id: int = 0, ranks_path: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``length`` tokens.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit numbers;
    ``start`` is its place in the document, ``offset`` in the sequence. Each
    document ends with ``end_id``, so a null or empty text has that token only.
    A repeated row is packed as often as it comes. Other columns are ignored.
    """
    vocabulary = share_vocabulary(docs.sparkSession, ranks_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    packed = rows.mapInArrow(lambda batches: _pack(batches, vocabulary.value, length, end_id, schema), f"id {kind}, {PIECES}")
    return packed.withColumnRenamed("id", id_col)
