"""Profiles of the registry: copies, field quality, trends and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.text import is_blank_only, is_padded, normalize_title
from .catalog import attribute_values

QUALITY_COLUMNS = (*ATTRIBUTES, "mi_serial")


def duplicate_records(raw: DataFrame) -> DataFrame:
    """(record_id, copies) for record_ids delivered more than once."""
    return (raw.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def record_field_quality(raw: DataFrame, columns=QUALITY_COLUMNS) -> DataFrame:
    """Per column: records, NULLs, '' values, white-space-only and padded values.

    One aggregate over the de-duplicated records computes every count.
    """
    recs = raw.select("record_id", *columns).dropDuplicates(["record_id"])
    aggs = [F.count(F.lit(1)).alias("records")]
    for c in columns:
        col = F.col(c)
        aggs += [F.sum(col.isNull().cast("long")).alias(f"{c}__nulls"),
                 F.sum((col == "").cast("long")).alias(f"{c}__empties"),
                 F.sum(F.coalesce(is_blank_only(col), F.lit(False)).cast("long")).alias(f"{c}__blank_only"),
                 F.sum(F.coalesce(is_padded(col), F.lit(False)).cast("long")).alias(f"{c}__padded")]
    totals = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"),
                              *[F.coalesce(F.col(f"{c}__{m}"), F.lit(0)).cast("long").alias(m)
                                for m in ("nulls", "empties", "blank_only", "padded")]) for c in columns])
    return totals.select(F.col("records").cast("long").alias("records"), F.inline(rows)).select(
        "column", "records", "nulls", "empties", "blank_only", "padded")


def _type_year_counts(records: DataFrame) -> DataFrame:
    return (records.where(F.col("mit_number").isNotNull() & (F.col("mit_number") != "") & F.col("year").isNotNull())
            .groupBy("mit_number", "year").agg(F.count(F.lit(1)).alias("count")))


def year_over_year_counts(records: DataFrame) -> DataFrame:
    """Per type and year: count, the previous calendar year's count (0 if none) and the change."""
    counts = _type_year_counts(records)
    w = Window.partitionBy("mit_number").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("count").over(w)).otherwise(F.lit(0))
    return (counts.withColumn("prev_count", prev.cast("long"))
            .select("mit_number", "year", F.col("count").cast("long"), "prev_count",
                    (F.col("count") - F.col("prev_count")).cast("long").alias("change")))


def top_types_per_year(records: DataFrame, k: int = 10) -> DataFrame:
    """The k type numbers with most records per year (ties by mit_number)."""
    counts = _type_year_counts(records)
    w = Window.partitionBy("year").orderBy(F.desc("count"), "mit_number")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("year", "rank", "mit_number", F.col("count").cast("long")))


def new_values_per_year(raw: DataFrame) -> DataFrame:
    """Per field and year, the values whose earliest verification year it is."""
    vals = attribute_values(raw.withColumn("_y", F.year("verified_on")), keep=("_y",))
    first = vals.groupBy("field", "value").agg(F.min("_y").alias("year")).where(F.col("year").isNotNull())
    return first.groupBy("field", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("new_values"))


def title_spelling_variants(records: DataFrame) -> DataFrame:
    """Normalised titles stored in two or more raw spellings."""
    titles = (records.where(F.col("mit_title").isNotNull() & (F.col("mit_title") != ""))
              .groupBy("mit_title").agg(F.count(F.lit(1)).alias("n")))
    grouped = titles.groupBy(normalize_title(F.col("mit_title")).alias("norm_title")).agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.sum("n").cast("long").alias("records"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("mit_title").alias("t"))).alias("_top"))
    return grouped.where(F.col("variants") >= 2).select("norm_title", "variants", "records",
                                                         F.col("_top.t").alias("top_variant"))


def approx_distinct_values_per_field(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-blank values per attribute."""
    return (attribute_values(raw).groupBy("field")
            .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_values")))
