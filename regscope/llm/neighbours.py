"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is a vector of terms: pairs of adjacent characters (in classes), the share
of its words and of its lines that repeat earlier ones. The labelled sample's
weighted term matrix gives the latent directions. The sample's vectors in that
space are broadcast; each document is compared with all of them, a block of
documents at a time, and its most similar neighbours vote with their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = 64
TERMS = CLASSES * CLASSES + 2
DIRECTIONS, NEIGHBOURS = 32, 15
#: Documents compared at once, and bytes of a text counted at once.
BLOCK, BYTES = 256, 1 << 20


def _class_of(byte: int) -> int:
    """Letters without case, digits as one, blanks, line breaks; other bytes share the rest."""
    char = chr(byte)
    if char.isascii() and char.isalpha():
        return ord(char.lower()) - ord("a")
    if char.isascii() and char.isdigit():
        return 26
    if char in " \n":
        return 27 + (char == "\n")
    return 29 + byte % 32 if byte < 128 else 61 + byte % 3


BYTE_CLASS = np.array([_class_of(b) for b in range(256)], dtype=np.int16)


def _repeats(items: list[str]) -> float:
    return 1 - len(set(items)) / len(items) if items else 0.0


def term_counts(text: str | None) -> np.ndarray:
    """The term vector of a whole text, before weighting."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(TERMS, dtype=np.float32)
    for k in range(0, len(data) - 1, BYTES):
        classes = BYTE_CLASS[data[k:k + BYTES + 1]]
        counts[:-2] += np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=TERMS - 2)
    counts[-2:] = _repeats(text.split()) ** 2, _repeats([line for line in text.split("\n") if line.strip()])
    return counts


@dataclass
class NeighbourModel:
    """``directions`` map weighted terms to the latent space; ``vectors`` and ``labels`` are the sample."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(weighted(counts, self.weights) @ self.directions)

    def vote(self, texts: list[str | None]) -> np.ndarray:
        """Scores of a few texts: the neighbours' labels, weighted by cosine."""
        cosines = self.project(np.stack([term_counts(t) for t in texts])) @ self.vectors.T
        nearest = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.clip(np.take_along_axis(cosines, nearest, axis=1), 0, None).astype(np.float64)
        total = weight.sum(axis=1)
        votes = (weight * self.labels[nearest]).sum(axis=1)
        return np.clip(np.where(total > 0, votes / np.where(total > 0, total, 1), self.labels.mean()), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit rows of damped character pairs by rarity, with the repetition terms beside them."""
    return _unit(np.hstack([_unit(np.log1p(counts[:, :-2]) * weights), counts[:, -2:]]))


def latent_model(counts: np.ndarray, labels: np.ndarray) -> NeighbourModel:
    """Latent directions of the sample's term matrix, by its Gram matrix."""
    seen = np.maximum((counts[:, :-2] > 0).mean(axis=0), 1 / len(counts))
    weights = (0.1 - np.log(seen)).astype(np.float32)
    terms = weighted(counts, weights)
    _, vectors = np.linalg.eigh((terms @ terms.T).astype(np.float64))
    directions = np.linalg.qr(terms.T @ vectors[:, -DIRECTIONS:])[0].astype(np.float32)
    return NeighbourModel(weights, directions, _unit(terms @ directions), labels)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 2000, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "quality") -> NeighbourModel | None:
    """Learn from about ``max_labelled`` labelled documents at most, picked by a hash of the id.

    Rows without a label are ignored. None if there is no labelled document.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    share = min(1.0, max_labelled / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_000)) < 1_000_000 * share)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                part = batch.slice(k, BLOCK)
                terms = [term_counts(t).tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), part.column("label")], ["terms", "label"])

    # The ids of the sample are bounded by its size.
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
              .select("text", "label").mapInArrow(counted, "terms binary, label double").toPandas())
    if sample.empty:
        return None
    counts = np.stack([np.frombuffer(t, dtype=np.float32) for t in sample["terms"]])
    order = np.lexsort((sample["label"], sample["terms"]))
    return latent_model(counts[order], sample["label"].to_numpy()[order])


def quality(docs: DataFrame, model: NeighbourModel | None, text: Column | str) -> Column:
    """The score of a text column, 0 to 1; 0.5 without a model.

    Null and empty texts resemble nothing and get the share of label 1 in the sample.
    """
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        scores = [shared.value.vote(texts.iloc[k:k + BLOCK].tolist()) for k in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate(scores) if scores else [], dtype="float64")
    return of(text)
