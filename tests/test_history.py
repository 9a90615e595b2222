"""Counts as of earlier moments, on hand-made rows and against plain SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from regscope.operators.records import ingest_records
from regscope.operators.requests import parse_count_requests
from regscope.plans import requests

from .conftest import at_ms
from .oracle import diff

DAY = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (requests.stale_or_wrong_counts, requests.STALE_OR_WRONG_COUNTS_SQL),
    (requests.new_matches_since_last_search, requests.NEW_MATCHES_SINCE_LAST_SEARCH_SQL),
    ])
def test_jobs_equal_plain_sql(spark, data_root, folder, job, sql):
    assert diff(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql) is None


def _loaded_minutes_apart(spark, n):
    loaded = F.timestamp_micros(F.unix_micros(F.lit(at_ms(DAY))) + F.col("id") * 60_000_000)
    text = lambda value, *names: [F.lit(value).alias(c) for c in names]
    return spark.range(n).select(F.col("id").alias("record_id"), *text("a", "mit_number", "mit_title", "mit_notation", "mi_modification"),
                                 F.lit(dt.date(2020, 5, 1)).alias("verified_on"), loaded.alias("loaded_at"))
