import datetime as dt
import os

from regscope.operators import catalog as cat
from regscope.operators.records import ingest_records
from regscope.sources.schemas import INPUT_EVENTS
from regscope.streaming import registry as reg_streams

from .conftest import T0, at_ms
from .fixtures import  records_df


def ms(ts):
    return int((ts - T0) / dt.timedelta(milliseconds=1))


def write_batch(spark, df, folder, name):
    df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, name))
    # Move the part file up so the folder holds plain Parquet files for the stream.
    part = [f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, name, part), os.path.join(folder, f"{name}.parquet"))


def heartbeat(spark, ms_at):
    # An empty edit far after the others: it moves the watermark and emits nothing.
    return spark.createDataFrame([(-1, -1, 0, at_ms(ms_at), at_ms(ms_at), "mit_title", "")], INPUT_EVENTS)


def test_upsert_catalog_is_idempotent_and_resumes(spark, scratch):
    raw = records_df(spark)
    table = os.path.join(scratch, "cat")
    reg_streams.upsert_value_catalog(raw, table, through=dt.date(2024, 1, 4))
    reg_streams.upsert_value_catalog(raw, table, through=dt.date(2024, 1, 4))
    final = reg_streams.upsert_value_catalog(raw, table)
    again = reg_streams.upsert_value_catalog(raw, table)
    exp = cat.catalog_value_counts(ingest_records(raw)).drop("years")
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, final.collect()), key=str)


def test_catalog_merge_takes_rows_that_come_late_to_a_merged_date(spark, scratch):
    raw, table = records_df(spark), os.path.join(scratch, "cat")
    ids = sorted(r["record_id"] for r in raw.select("record_id").distinct().collect())
    reg_streams.upsert_value_catalog(raw.where(raw.record_id != ids[0]), table)
    final = reg_streams.upsert_value_catalog(raw, table)
    exp = cat.catalog_value_counts(ingest_records(raw)).drop("years")
    assert sorted(map(tuple, final.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)
    day = raw.agg({"loaded_at": "min"}).first()[0].date()
    early = raw.where(raw.loaded_at < dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    exp = cat.catalog_value_counts(ingest_records(early)).drop("years")
    got = reg_streams.catalog_as_of(spark, table, day)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)
