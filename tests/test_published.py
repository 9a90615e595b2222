"""Sets of tables that appear together or not at all, and the answers read from them."""

import pytest

from regscope.operators import records, serving, suggest
from regscope.operators.catalog import value_catalog
from regscope.plans.suggestions import SEARCH_TABLES, batch_suggest, publish_search_tables
from regscope.sources.published import Build, latest_set, publish_set

from .fixtures import records_df


def test_a_build_that_stops_leaves_the_old_set_in_use(spark, scratch):
    def publish(n, broken=None):
        def make(name):
            def rows(tables):
                if name == broken:
                    raise RuntimeError("stopped")
                return spark.range(n)
            return Build(rows)
        return publish_set(spark, scratch, {name: make(name) for name in ("a", "b", "c")})

    sizes = lambda: [latest_set(spark, scratch)[name].count() for name in ("a", "b", "c")]
    with pytest.raises(FileNotFoundError):
        latest_set(spark, scratch)
    publish(3)
    for broken in ("a", "b", "c"):
        with pytest.raises(RuntimeError):
            publish(5, broken)
        assert sizes() == [3, 3, 3]
    held = latest_set(spark, scratch)
    publish(7)
    assert sizes() == [7, 7, 7]
    # A reader keeps the set it began with.
    assert held["b"].count() == 3


def test_published_tables_answer_like_the_registry(spark, scratch):
    raw = records_df(spark)
    raw.write.parquet(f"{scratch}/registry_records.parquet")
    counts = {r["table_name"]: r["row_count"] for r in publish_search_tables(spark, scratch, scratch).collect()}
    assert counts["records"] == 9 and set(counts) == {"records", *SEARCH_TABLES}
    # The same rows in another order and with more copies give the same tables.
    raw.union(raw).orderBy("record_id", ascending=False).write.parquet(f"{scratch}/again/registry_records.parquet")
    assert {r["table_name"]: r["row_count"] for r in publish_search_tables(spark, f"{scratch}/again", scratch).collect()} == counts
    tables = latest_set(spark, f"{scratch}/search")
    for criteria in ({}, {"mit_title": "Манометр"}, {"mit_number": "100-01", "mi_modification": "М2"}, {"mit_title": "нет"}, {"mit_title": ""}):
        assert serving.counts_from_cube(tables["yearly_counts"], criteria).collect() == records.yearly_counts(raw, criteria).collect()
    for field, query in (("mit_title", "М"), ("mit_title", "ман"), ("mit_title", "метр"), ("mit_notation", "_"), ("mit_title", ""), ("mit_number", "zz")):
        served = serving.suggestions_from_index(tables["short_text_suggestions"], tables["value_counts"], field, query)
        assert served.collect() == suggest.suggest(value_catalog(raw), field, query).orderBy("rank").collect()


def test_lookups_are_answered_alike_from_published_tables(spark, data_root, scratch):
    publish_search_tables(spark, f"{data_root}/odd", scratch)
    served = batch_suggest(spark, f"{data_root}/odd", search_dir=scratch)
    assert sorted(map(tuple, served.collect())) == sorted(map(tuple, batch_suggest(spark, f"{data_root}/odd").collect()))
