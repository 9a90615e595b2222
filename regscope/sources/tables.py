"""Reading the input tables and publishing result tables.

Inputs are Parquet files named ``<table>.parquet`` inside one folder.

Results are published as versions: each write goes to a new sub-folder
``v-<time>-<id>`` and readers take the newest committed one. A rerun thus
replaces the table for its readers without deleting anything it did not
create itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType, TimestampType

from .. import ATTRIBUTES

from .schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_input_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of one input table with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(tables_dir, name)
    if path_exists(spark, path) and not _is_dir(spark, path):
        # A single-file table: stream the folder, keeping only that file.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Folder names of the finished versions of a table, oldest first."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, label: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version folder.

    Versions sort by ``label`` (default: the UTC time of the write).
    """
    stamp = label or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    version = f"{path.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder name of the newest committed version, or None."""
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of the table at ``path``."""
    versions = committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def has_table(spark: SparkSession, path: str) -> bool:
    return bool(committed_versions(spark, path))


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version and return the written table."""
    version = write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(version)


def replace_parts(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` into the table at ``path``, which is divided by ``column``, and return the table.

    Values of ``column`` that ``df`` has are replaced, all others stay. Nothing is
    deleted: each write has a folder of its own, and readers take every part from
    the newest finished one that has it.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    df.write.mode("errorifexists").partitionBy(column).parquet(f"{path.rstrip('/')}/write={stamp}-{uuid.uuid4().hex[:8]}")
    return read_parts(df.sparkSession, path, df.schema)


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table that ``replace_parts`` keeps at ``path``."""
    fs, jpath = _fs(spark, path)
    writes = [s.getPath() for s in fs.listStatus(jpath) if fs.exists(s.getPath().suffix("/_SUCCESS"))]
    newest = {}
    for write in sorted(writes, key=lambda w: w.getName()):
        for part in fs.listStatus(write):
            if part.isDirectory():
                newest[part.getPath().getName()] = part.getPath().toString()
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*newest.values()).select(*schema.names)


def read_records(spark: SparkSession, path: str, columns: dict[str, str], date_col: str | None = None,
                 format: str = "parquet", schema=None) -> DataFrame:
    """Load a table of any layout as searchable records: the four attributes and ``year``.

    ``columns`` maps attributes to the columns that supply them, and one column may
    supply several. An attribute that isn't mapped is NULL. Text stays as stored,
    and whole numbers become plain digits. ``year`` is the calendar year of
    ``date_col`` as stored, whatever the session's time zone. Every row gives one record.
    """
    unknown = sorted(set(columns) - set(ATTRIBUTES))
    if unknown:
        raise ValueError(f"unknown search attribute(s): {', '.join(unknown)}")
    reader = spark.read.format(format)
    table = (reader.schema(schema) if schema is not None else reader).load(path)
    attrs = [_as_text(table, columns[a]) if a in columns else F.lit(None).cast("string") for a in ATTRIBUTES]
    year = F.lit(None) if date_col is None else F.year(_stored_date(table, date_col))
    return table.select(*[c.alias(a) for c, a in zip(attrs, ATTRIBUTES)], year.cast("int").alias("year"))


def _as_text(table: DataFrame, name: str) -> Column:
    value = table[name]
    if isinstance(table.schema[name].dataType, FractionalType):
        whole = (value == F.floor(value)) & (F.abs(value) < 1e18)
        return F.when(whole, value.cast("decimal(38,0)").cast("string")).otherwise(value.cast("string"))
    return value.cast("string")


def _stored_date(table: DataFrame, name: str) -> Column:
    """The date of a column; that of a timestamp with a time zone is its date in UTC."""
    value = table[name]
    if isinstance(table.schema[name].dataType, TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_micros(value) / F.lit(86_400_000_000)).cast("int"))
    return value.cast("date")
