"""Rearranges documents for fill-in-the-middle training, and takes them apart again.

A document is cut into units, each a word with the white space before it. Two
cuts give a prefix, a middle and a suffix, which are put into another order
behind the marks ``<P>``, ``<M>`` and ``<S>``. The document never has to be put
together in memory: it is emitted as pieces of some hundred units keyed by
document and output position, and a secondary sort brings each document's pieces
into one partition in that order. Readers stream them, for example into a digest.
Restoring sorts the same partition again, by the order that the marks give, so
texts are shuffled once only.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Units in one piece.
PIECE_UNITS = 1024
#: Code points handed on at once.
BATCH_CHARS = 4_000_000

#: ``digest`` tells texts with the same id apart; ``copies`` counts equal rows, of which one is kept.
PIECES = "digest binary, position long, units long, form string, copies long, piece string"
_RESTORED = "digest binary, part int, position long, units long, form string, copies long, piece string"
_DIGESTS = "units long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"


def choose_form(id_, text: str, units: int, share: int, spm_share: int, seed: int) -> tuple[str, int, int]:
    """(form, units of the prefix, units before the suffix), drawn by a hash of the id.

    ``share`` percent of the documents are rearranged, ``spm_share`` percent of
    these with the suffix first. Empty texts and those with a mark stay plain.
    """
    drawn = hashlib.sha256(f"{seed}:{'' if id_ is None else id_}".encode()).hexdigest()
    h = [int(drawn[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(m in text for m in MARKS) or h[2] % 100 >= share:
        return "plain", 0, 0
    return "spm" if h[3] % 100 < spm_share else "psm", *sorted((h[0] % (units + 1), h[1] % (units + 1)))


def output_pieces(text: str, ends: np.ndarray, form: str, first: int, second: int) -> Iterator[str]:
    """The pieces of the rearranged text, each mark at the start of one. ``ends`` has where each unit ends."""
    spans = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(ends)), "": (0, len(ends))}
    at = lambda unit: int(ends[unit - 1]) if unit else 0
    for mark in ORDERS.get(form, ("",)):
        begin, end = spans[mark]
        yield mark + text[at(begin):at(min(begin + PIECE_UNITS, end))]
        for k in range(begin + PIECE_UNITS, end, PIECE_UNITS):
            yield text[at(k):at(min(k + PIECE_UNITS, end))]


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; a row's last value is its text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 200 + len(row[-1] or "")
        if chars >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _cut(batches: Iterator[pa.RecordBatch], share: int, spm_share: int, seed: int) -> Iterator[tuple]:
    for batch in batches:
        rows = Counter(zip(batch.column(0).to_pylist(), (t or "" for t in batch.column(1).to_pylist())))
        for (id_, text), copies in rows.items():
            ends = np.fromiter((m.end() for m in UNIT.finditer(text)), dtype=np.int64)
            form, first, second = choose_form(id_, text, len(ends), share, spm_share, seed)
            digest = hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            for position, piece in enumerate(output_pieces(text, ends, form, first, second)):
                yield id_, digest, position, len(ends), form, copies, piece


def _documents(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int, Iterator[tuple]]]:
    """(key, copies, rows) of each document; of equal rows of the table, each place in the document comes once.

    ``copies`` is a list that is complete once the rows are read.
    """
    for key, pieces in groupby(rows, itemgetter(0, 1)):
        copies = [0]

        def once() -> Iterator[tuple]:
            for k, (_, same) in enumerate(groupby(pieces, itemgetter(2))):
                row = next(same)
                counted = row[-2] + sum(r[-2] for r in same)
                copies[0] = copies[0] if k else counted
                yield row
        yield key, copies, once()


def rearrange(docs: DataFrame, share: int = 50, spm_share: int = 80, seed: int = 42,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rearranged documents as pieces: (id, digest, position, units, form, copies, piece).

    Each document lies in one partition with its pieces in order, and joined they
    are its training text. A null text counts as an empty one, which has one
    empty piece. Equal rows are kept once and counted in ``copies``. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _schema(rows, PIECES)
    cut = rows.mapInArrow(lambda b: _in_batches(_cut(b, share, spm_share, seed), schema), f"id {_kind(rows)}, {PIECES}")
    sorted_ = cut.repartition("id", "digest").sortWithinPartitions("id", "digest", "position")
    return sorted_.withColumnRenamed("id", id_col)


def join_pieces(pieces: DataFrame) -> DataFrame:
    """(id, form, text): the training text of each document, as often as its row came."""
    id_col, rows = pieces.columns[0], pieces.withColumnRenamed(pieces.columns[0], "id")
    schema = _schema(rows, "form string, text string")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (id_, _), copies, parts in _documents(_rows(batches)):
            parts = [(r[4], r[-1]) for r in parts]
            yield from [(id_, parts[0][0], "".join(p for _, p in parts))] * copies[0]

    return rows.mapInArrow(lambda b: _in_batches(joined(b), schema), f"id {_kind(rows)}, form string, text string").withColumnRenamed("id", id_col)


def _read_output(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Pieces with their part of the original text instead of a mark, after a row with the output's digest."""
    for (id_, digest), copies, pieces in _documents(_rows(batches)):
        sha, part = hashlib.sha256(), 0
        for _, _, position, units, form, _, piece in pieces:
            sha.update(piece.encode("utf-8", "surrogatepass"))
            if form != "plain" and piece[:3] in MARKS:
                part, piece = MARKS.index(piece[:3]), piece[3:]
            yield id_, digest, part, position, units, form, 1, piece
        yield id_, digest, -1, 0, units, form, copies[0], sha.hexdigest()


def _read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for (id_, _), pieces in groupby(_rows(batches), itemgetter(0, 1)):
        *_, units, form, copies, output = next(pieces)
        sha, chars = hashlib.sha256(), [0, 0, 0]
        for _, _, part, *_, piece in pieces:
            sha.update(piece.encode("utf-8", "surrogatepass"))
            chars[part] += len(piece)
        lengths = (None, None) if form == "plain" else chars[:2]
        yield from [(id_, units, form, *lengths, output, sha.hexdigest())] * copies


def restore(pieces: DataFrame) -> DataFrame:
    """The original texts, read back from the output of ``rearrange`` alone.

    Pieces are in their first order again; before those of each document comes a
    row with ``part`` -1 that holds the SHA-256 digest of the rearranged text.
    """
    id_col, rows = pieces.columns[0], pieces.withColumnRenamed(pieces.columns[0], "id")
    schema = _schema(rows, _RESTORED)
    read = rows.mapInArrow(lambda b: _in_batches(_read_output(b), schema), f"id {_kind(rows)}, {_RESTORED}")
    # Documents are still whole within their partitions.
    return read.sortWithinPartitions("id", "digest", "part", "position").withColumnRenamed("id", id_col)


def digests(restored: DataFrame) -> DataFrame:
    """(id, units, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of each document."""
    id_col, rows = restored.columns[0], restored.withColumnRenamed(restored.columns[0], "id")
    schema = _schema(rows, _DIGESTS)
    return rows.mapInArrow(lambda b: _in_batches(_read_restored(b), schema), f"id {_kind(rows)}, {_DIGESTS}").withColumnRenamed("id", id_col)


def _kind(rows: DataFrame) -> str:
    return rows.schema["id"].dataType.simpleString()


def _schema(rows: DataFrame, columns: str) -> pa.Schema:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = (c.split() for c in columns.split(", "))
    return pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)), *((name, kinds[kind]) for name, kind in fields)])
