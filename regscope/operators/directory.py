"""Registered types: their directory, and records completed from others of their type.

Both work on the value combinations of records with their counts, so a type that
holds a large share of the registry is added up before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.text import has_text, without_spaces_and_dashes

#: The attributes that name a type. A type has several modifications.
TYPE_ATTRIBUTES = ("mit_number", "mit_title", "mit_notation")
#: Records that lack the same value are spread over this many tasks.
SALTS = 16


def _most_frequent(value: Column) -> Column:
    """Of values counted in ``n``, the one with the largest count; ties go to the smallest in binary order."""
    return F.min(F.when(value.isNotNull(), F.struct(-F.col("n"), value.alias("value"))))["value"]


def type_directory(records: DataFrame) -> DataFrame:
    """Each type with its usual number, title and designation, its modifications, records and years.

    Numbers that differ only by white space and dashes are spellings of one type.
    Records without a number are left out, and blank values are never the usual ones.
    """
    kind = without_spaces_and_dashes(F.col("mit_number"))
    values = (records.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
              .select(kind.alias("type"), *ATTRIBUTES, "n", "first", "last").where(F.col("type") != "")
              .unpivot(["type", "n", "first", "last"], list(ATTRIBUTES), "field", "value").where(has_text(F.col("value")))
              .groupBy("type", "field", "value").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    of = lambda attribute, column: F.when(F.col("field") == attribute, F.col(column))
    # Every record of a type has a number, so its numbers cover all records and years.
    return values.groupBy("type").agg(
        *[_most_frequent(of(a, "value")).alias(a) for a in TYPE_ATTRIBUTES],
        F.array_sort(F.collect_set(of("mi_modification", "value"))).alias("modifications"), F.sum(of("mit_number", "n")).alias("records"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year")).drop("type")


def fill_missing_attributes(records: DataFrame) -> DataFrame:
    """Records with the one value they lack of their type's number, title and designation.

    It is the value found on most records with the same other two. ``filled``
    names the attribute. Records that lack more, or for which no other record has
    a value, stay as stored. Only stored values count, never filled ones.
    """
    others = lambda a: F.array(*[F.col(o) for o in TYPE_ATTRIBUTES if o != a])
    lacks = {a: ~F.coalesce(has_text(F.col(a)), F.lit(False)) for a in TYPE_ATTRIBUTES}
    lacking = sum(c.cast("int") for c in lacks.values())

    complete = records.groupBy(*TYPE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("n")).where(lacking == 0)
    offers = (complete.select("n", F.inline(F.array(*[
        F.struct(F.lit(a).alias("gap"), others(a).alias("others"), F.col(a).alias("value")) for a in TYPE_ATTRIBUTES])))
        .groupBy("gap", "others").agg(_most_frequent(F.col("value")).alias("value"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))

    only = lambda per_attribute: F.when(lacking == 1, F.coalesce(*[F.when(lacks[a], per_attribute(a)) for a in TYPE_ATTRIBUTES]))
    # Records without a gap match nothing, and their ids spread them over all tasks.
    spread = F.xxhash64("record_id")
    rows = records.select("record_id", *ATTRIBUTES, "year", only(F.lit).alias("gap"), only(others).alias("others")).withColumn(
        "salt", F.when(F.col("gap").isNull(), spread).otherwise(F.pmod(spread, F.lit(SALTS))))
    found = F.col("value").isNotNull()
    return rows.join(offers, ["gap", "others", "salt"], "left").select(
        "record_id", *[F.when(found & (F.col("gap") == a), F.col("value")).otherwise(F.col(a)).alias(a) for a in TYPE_ATTRIBUTES],
        "mi_modification", "year", F.when(found, F.col("gap")).alias("filled"))
