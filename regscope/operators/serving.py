"""Answers to single requests from the published search tables.

They equal what the registry itself would answer, but read only the rows of one
criteria combination, or of one short text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.criteria import MASK_BITS, normalize_criteria
from .suggest import GRAM, suggest

SUGGESTION = ("field", "query", "value", "score", "rank")


def counts_from_cube(cube: DataFrame, criteria: Mapping[str, str | None] | None) -> DataFrame:
    """(year, count) for exact criteria, from the yearly counts of every criteria combination."""
    filled = normalize_criteria(criteria)
    rows = cube.where(F.col("mask") == sum(MASK_BITS[a] for a in filled))
    for attribute, value in filled.items():
        rows = rows.where(F.col(attribute) == value)
    return rows.select("year", "count").orderBy(F.asc_nulls_last("year"))


def suggestions_from_index(index: DataFrame, value_counts: DataFrame, field: str, query: str) -> DataFrame:
    """Up to ten suggestions: from the index for short texts, and from the catalog's values for longer ones."""
    if field not in ATTRIBUTES:
        raise ValueError(f"unknown search attribute: {field}")
    # Lower-casing can change a text's length, so Spark does it here as it did for the index.
    lowered = index.sparkSession.range(1).select(F.lower(F.lit(query or "")).alias("q")).first()["q"]
    if not 0 < len(lowered) <= GRAM:
        return suggest(value_counts.select("field", "value"), field, query)
    found = index.where((F.col("field") == field) & (F.col("query") == lowered))
    return found.withColumn("query", F.lit(query)).select(*SUGGESTION).orderBy("rank")
