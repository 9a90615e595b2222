"""Streaming and incremental jobs over the registry and the request log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..operators.catalog import attribute_values
from ..operators.records import year_of
from ..operators.requests import LOOKUP, answerable_lookups
from ..operators.suggest import batch_suggest, nest_suggestions
from ..sources.tables import committed_versions, path_exists, read_table, write_table


MERGED = "load_date date, record_id long, field string, value string, records long, first_year int, last_year int"


def _merged(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = [f"{table_dir}/merged/{v}" for v in committed_versions(spark, f"{table_dir}/merged")]
    return spark.read.schema(MERGED).parquet(*versions) if versions else spark.createDataFrame([], MERGED)


def catalog_as_of(spark: SparkSession, table_dir: str, day: dt.date | None = None) -> DataFrame:
    """The merged catalog (field, value, records, first_year, last_year) as it stood after ``day``; now by default."""
    changes = _merged(spark, table_dir).where(F.col("field").isNotNull())
    if day is not None:
        changes = changes.where(F.col("load_date") <= F.lit(day))
    return changes.groupBy("field", "value").agg(
        F.sum("records").alias("records"), F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))


def upsert_value_catalog(raw: DataFrame, table_dir: str, through: dt.date | None = None) -> DataFrame:
    """Merge registry rows that are not merged yet, and return the catalog.

    Every merge adds one committed version below ``table_dir``. It holds the
    record_ids it merged and what they change in the catalog on each UTC load
    date, so both count or neither does: a merge that was cut off is done again,
    and merging the same rows again changes nothing. Rows may come late to a date
    that was merged before. All waiting dates are merged in one job, and
    ``catalog_as_of`` gives the state after any of them. ``through`` leaves later
    load dates for another time.
    """
    spark = raw.sparkSession
    loaded = raw.withColumn("load_date", F.to_date("loaded_at"))
    if through is not None:
        loaded = loaded.where(F.col("load_date") <= F.lit(through))
    done = _merged(spark, table_dir).where(F.col("record_id").isNotNull()).select("record_id")
    kept = ["load_date", "loaded_at", "verified_on", *ATTRIBUTES]
    fresh = (loaded.join(done, "record_id", "left_anti").groupBy("record_id").agg(F.min(F.struct(*kept)).alias("r"))
             .select("record_id", "r.*").withColumn("year", year_of()))
    changes = (attribute_values(fresh, keep=("load_date", "year")).groupBy("load_date", "field", "value")
               .agg(F.count(F.lit(1)).alias("records"), F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year")))
    write_table(fresh.select("load_date", "record_id").unionByName(changes, allowMissingColumns=True), f"{table_dir}/merged")
    return catalog_as_of(spark, table_dir)
