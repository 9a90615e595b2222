"""Reading a sorted partition group by group, with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions where a new key begins in rows sorted by ``keys`` (without nulls)."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 50_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group of equal ``keys``.

    The batches must be sorted by ``keys``; memory is bounded by ``rows`` and
    the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            last = int(key_starts(table, keys)[-1])
            if last:
                yield table.slice(0, last)
            held = table.slice(last).combine_chunks().to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def join_links(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, the smallest item that the links (i, j) connect it to."""
    root = np.arange(n)
    while len(i):
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        i, j, low, high = i[apart], j[apart], low[apart], high[apart]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root
