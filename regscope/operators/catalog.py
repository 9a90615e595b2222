"""The value catalog: distinct non-blank values of each search attribute.

NULL and '' are left out; ' ' and other white-space values, case and
Unicode are kept, so spelling variants are separate values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import ATTRIBUTES


def attribute_values(df: DataFrame, attrs=ATTRIBUTES, keep=()) -> DataFrame:
    """Unpivot ``attrs`` into (field, value) rows without NULL or '' values."""
    long = df.select(*keep, *attrs).unpivot(list(keep), list(attrs), "field", "value")
    return long.where(F.col("value").isNotNull() & (F.col("value") != ""))


def value_catalog(raw: DataFrame, attrs=ATTRIBUTES) -> DataFrame:
    """(field, value) for every distinct catalog value; repeated records do not matter."""
    return attribute_values(raw, attrs).distinct()


def value_year_counts(records: DataFrame, attrs=ATTRIBUTES) -> DataFrame:
    """(field, value, year, records) from de-duplicated records."""
    return (attribute_values(records, attrs, keep=("year",))
            .groupBy("field", "value", "year").agg(F.count(F.lit(1)).alias("records")))


def catalog_value_counts(records: DataFrame, attrs=ATTRIBUTES) -> DataFrame:
    """Per catalog value: records, first_year, last_year and distinct years.

    Aggregates per (field, value, year) first, so a value carried by a large
    share of the records is combined map-side before any shuffle.
    """
    per_year = value_year_counts(records, attrs)
    return per_year.groupBy("field", "value").agg(
        F.sum("records").cast("long").alias("records"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
        F.count("year").cast("int").alias("years"))
