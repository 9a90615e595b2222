"""Several tables that are published together.

A set lies in a folder of its own, one sub-folder per table. It counts as
published once it has its marker file, which is created last and in one step.
Readers pick a set once and read all their tables from it, so they never mix
two sets, and a build that stops half-way leaves the set before it in use.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .tables import _fs

MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class TableSet:
    """The tables of one set, whether published already or still being built."""
    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


@dataclass(frozen=True)
class Build:
    """How one table of a set is made from those before it, and the columns that its files are divided by."""
    make: Callable[[TableSet], DataFrame]
    partition_by: tuple[str, ...] = ()


def publish_set(spark: SparkSession, path: str, builds: Mapping[str, Build]) -> TableSet:
    """Build all tables in order under ``path``, then publish them at once."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    built = TableSet(spark, f"{path.rstrip('/')}/set-{stamp}-{uuid.uuid4().hex[:8]}")
    for name, build in builds.items():
        build.make(built).write.mode("errorifexists").partitionBy(*build.partition_by).parquet(f"{built.path}/{name}")
    fs, marker = _fs(spark, f"{built.path}/{MARKER}")
    if not fs.createNewFile(marker):
        raise FileExistsError(f"{built.path} is published already")
    return built


def latest_set(spark: SparkSession, path: str) -> TableSet:
    """The newest published set under ``path``."""
    fs, folder = _fs(spark, path)
    found = fs.listStatus(folder) if fs.exists(folder) else []
    names = [s.getPath().getName() for s in found if s.isDirectory() and fs.exists(s.getPath().suffix(f"/{MARKER}"))]
    if not names:
        raise FileNotFoundError(f"no published set at {path}")
    return TableSet(spark, f"{path.rstrip('/')}/{max(names)}")
