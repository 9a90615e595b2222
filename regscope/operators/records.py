"""Registry records: de-duplication, filtering and yearly counts.

A record is one distinct ``record_id``; re-delivered rows are exact copies
and collapse to one. ``year`` is the calendar year of ``verified_on`` and a
NULL date is a NULL year, its own group. Filters run before the
de-duplication so that exact criteria reach the Parquet scan and only the
matching rows are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.criteria import MASK_BITS, criteria_predicate, normalize_criteria

#: Up to this many repeated record ids are broadcast.
REPEATED_IDS = 4 << 20

RECORD_COLUMNS = ["record_id", *ATTRIBUTES, "year", "verified_on", "loaded_at"]


def year_of(date_col: str = "verified_on"):
    return F.year(F.col(date_col)).cast("int")


def ingest_records(raw: DataFrame) -> DataFrame:
    """One row per record_id with attributes as stored and the derived year."""
    return _as_records(raw.dropDuplicates(["record_id"]))


def _as_records(rows: DataFrame) -> DataFrame:
    return rows.select("record_id", *ATTRIBUTES, year_of().alias("year"), "verified_on", "loaded_at")


def ingest_registry(raw: DataFrame, repeated_ids: int = REPEATED_IDS) -> DataFrame:
    """``ingest_records`` for jobs over the whole registry, whose rows rarely have copies.

    Only ids are shuffled to find the repeated ones, and then only rows that have
    copies. With more than ``repeated_ids`` of them, all rows are shuffled.
    """
    repeated = raw.groupBy("record_id").count().where("count > 1 and record_id is not null").select("record_id").checkpoint()
    if repeated.count() > repeated_ids:
        return ingest_records(raw)
    ids = F.broadcast(repeated)
    single = raw.where(F.col("record_id").isNotNull()).join(ids, "record_id", "left_anti")
    copied = raw.join(ids, "record_id", "left_semi").union(raw.where(F.col("record_id").isNull()))
    return _as_records(single).union(ingest_records(copied))


def filter_records(raw: DataFrame, criteria: Mapping[str, str | None] | None, match: str = "exact",
                   year: int | None = None) -> DataFrame:
    """Records satisfying every non-blank criterion (and, if given, of that year)."""
    crit = normalize_criteria(criteria)
    pred = criteria_predicate(crit, match)
    rows = raw.where(pred) if pred is not None else raw
    if year is not None:
        # A date range rather than year(verified_on) so the bound reaches the scan.
        rows = rows.where((F.col("verified_on") >= F.lit(dt.date(year, 1, 1)))
                          & (F.col("verified_on") < F.lit(dt.date(year + 1, 1, 1))))
    return ingest_records(rows)


def count_by_year(records: DataFrame) -> DataFrame:
    """(year, count) per year present, year ascending with NULL last."""
    return (records.groupBy("year").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_last("year")))


def yearly_counts(raw: DataFrame, criteria: Mapping[str, str | None] | None, match: str = "exact",
                  year: int | None = None) -> DataFrame:
    """The statistics request: filter, de-duplicate, count per year."""
    return count_by_year(filter_records(raw, criteria, match, year).select("record_id", "year"))


def attribute_combinations(records: DataFrame, attrs=ATTRIBUTES, by=("year",)) -> DataFrame:
    """Records pre-aggregated to (attrs, by, n), with '' turned to NULL.

    This is the small table the cube and the batch answers are built from.
    """
    return (records.select(*[F.nullif(F.col(a), F.lit("")).alias(a) for a in attrs], *by)
            .groupBy(*attrs, *by).agg(F.count(F.lit(1)).alias("n")))


def yearly_count_cube(records: DataFrame, attrs=ATTRIBUTES, masks=range(16)) -> DataFrame:
    """Yearly counts for every combination of values of every attribute subset.

    Each ``mask`` selects attributes by their bits; masked attributes are
    non-NULL and not '', unmasked ones are NULL.
    """
    combos = attribute_combinations(records, attrs)
    sets = [[F.col(a) for a in attrs if m & MASK_BITS[a]] + [F.col("year")] for m in masks]
    cube = combos.groupingSets(sets, *attrs, "year").agg(
        F.sum("n").alias("count"),
        *[F.grouping(a).alias(f"_g_{a}") for a in attrs])
    mask = sum((1 - F.col(f"_g_{a}")) * MASK_BITS[a] for a in attrs).cast("int")
    kept = cube.where(F.lit(True) if not attrs else
                      _all([(F.col(f"_g_{a}") == 1) | F.col(a).isNotNull() for a in attrs]))
    return kept.select(mask.alias("mask"), *attrs, "year", F.col("count").cast("long").alias("count"))


def _all(terms):
    out = terms[0]
    for t in terms[1:]:
        out = out & t
    return out


def label_counts(counts: DataFrame, search_fields: DataFrame) -> DataFrame:
    """Yearly counts as the page shows them: result columns in display order under their labels.

    ``search_fields`` is the small, fixed configuration table of the form
    (one row per input or result column); only its labels reach the driver.
    """
    cols = (search_fields.where(F.col("result_pos").isNotNull() & F.col("name").isin(*counts.columns))
            .orderBy("result_pos").select("name", "label").collect())
    return counts.select(*[F.col(r["name"]).alias(r["label"]) for r in cols])
