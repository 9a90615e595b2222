"""One spelling per value, against plain SQL and on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from regscope.functions.text import normalize_title
from regscope.operators import records as rec
from regscope.operators import spellings
from regscope.plans import registry

from .fixtures import records_df
from .oracle import diff

#: Made-up values: spellings of one number and title, a tie, blanks, and a letter that only looks alike.
ROWS = [(1, "A-1", "Счётчик"), (2, "A-1", "счетчик "), (3, "a-1", "счетчик "), (4, " a-1", "СЧЁТЧИК"), (5, "", None), (6, " ", " "),
        (7, "b", "Cчётчик"), (8, "B", "Счет чик"), (9, None, "Счет  чик")]
ATTRS = ["mit_number", "mit_title"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_plain_sql(spark, data_root, scratch, folder):
    out = registry.standardize_record_spellings(spark, f"{data_root}/{folder}", scratch)
    assert diff(out, f"{data_root}/{folder}", registry.STANDARDIZE_RECORD_SPELLINGS_SQL) is None


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_standard_is_the_most_frequent_spelling(spark, broadcast_bytes):
    records = spark.createDataFrame([(*r, 2020) for r in ROWS], "record_id long, mit_number string, mit_title string, year int")
    run = lambda rows: spellings.standardize_records(rows, spellings.standard_spellings(rows, ATTRS), ATTRS, broadcast_bytes)
    once = run(records)
    got = {r["record_id"]: (r["mit_number"], r["mit_title"], r["changed"]) for r in once.collect()}
    assert got == {1: ("A-1", "счетчик ", 1), 2: ("A-1", "счетчик ", 0), 3: ("A-1", "счетчик ", 1), 4: ("A-1", "счетчик ", 2), 5: ("", None, 0),
                   6: (" ", " ", 0), 7: ("B", "Cчётчик", 1), 8: ("B", "Счет чик", 0), 9: (None, "Счет чик", 1)}
    assert run(once).where("changed > 0").isEmpty()
    norms = once.select("mit_title", normalize_title(F.col("mit_title")).alias("norm")).where("norm != ''").distinct()
    assert norms.count() == norms.select("norm").distinct().count()


def test_job_moves_only_records_with_copies(spark, scratch, monkeypatch):
    records_df(spark).write.parquet(f"{scratch}/registry_records.parquet")
    moved, ingest = [], rec.ingest_records
    monkeypatch.setattr(rec, "ingest_records", lambda rows: (moved.append(rows.count()), ingest(rows))[1])
    assert registry.standardize_record_spellings(spark, scratch, f"{scratch}/out").count() == 9 and moved == [2]


def test_large_dictionary_is_not_broadcast(spark, scratch, capsys):
    """Only the titles' dictionary is over the limit; the written table is small enough for Spark to broadcast it unasked."""
    records = spark.createDataFrame([(*r, 2020) for r in ROWS], "record_id long, mit_number string, mit_title string, year int")
    spellings.standard_spellings(records, ATTRS).write.parquet(f"{scratch}/spellings")
    known = spark.read.parquet(f"{scratch}/spellings")
    sizes = {r["field"]: r["n"] for r in known.groupBy("field").agg(F.sum(F.octet_length("value") + F.octet_length("standard") + 64).alias("n")).collect()}
    assert sizes["mit_number"] < sizes["mit_title"]
    spellings.standardize_records(records, known, ATTRS, sizes["mit_number"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 1
