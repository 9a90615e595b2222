import pytest
from pyspark.sql import functions as F

from regscope.operators import records as rec
from regscope.plans import registry
from regscope.plans.sqltext import render
from regscope.session import shared_dir

from .fixtures import records_df
from .oracle import diff


def counts(df):
    return [[r["year"], r["count"]] for r in df.collect()]


@pytest.mark.parametrize("criteria, options, expected", [
    ({"mit_title": ""}, {}, [[2020, 3], [2021, 3], [2023, 2], [None, 1]]),
    ({"mit_title": "Манометр"}, {}, [[2020, 2], [2021, 1]]),
    ({"mit_title": "Манометр", "mi_modification": "М2"}, {}, [[2021, 1]]),
    ({"mit_title": "манометр"}, {}, []),
    ({"mit_title": "манометр"}, {"match": "contains"}, [[2020, 2], [2021, 2]]),
    ({"mit_notation": "СВ-15"}, {}, [[2023, 1], [None, 1]]),
    ({"mit_title": " "}, {}, []),
    ({"mi_modification": "М1"}, {"year": 2020}, [[2020, 2]]),
    ({"mit_number": None, "mit_title": "Термометр"}, {}, [[2021, 1], [2023, 1]]),
    ({"mit_notation": "_"}, {"match": "contains"}, [[2021, 1]]),
])
def test_yearly_counts_fixture(spark, criteria, options, expected):
    assert counts(rec.yearly_counts(records_df(spark), criteria, **options)) == expected


def test_blank_criteria_count_every_distinct_record(spark):
    total = sum(c for _, c in counts(rec.yearly_counts(records_df(spark), {})))
    assert total == records_df(spark).select("record_id").distinct().count()


def test_unknown_criterion_fails_before_reading(spark):
    with pytest.raises(ValueError):
        registry.yearly_counts(spark, "/nonexistent-folder", {"year": "2020"})


def test_filter_records_collapses_copies(spark):
    out = rec.filter_records(records_df(spark), {"mit_title": "Манометр", "mi_modification": "М1"})
    assert sorted(r["record_id"] for r in out.collect()) == [1, 2]


def test_cube_rows_equal_yearly_counts(spark):
    raw = records_df(spark)
    cube = rec.yearly_count_cube(rec.ingest_records(raw))
    got = cube.where((F.col("mask") == 10) & (F.col("mit_title") == "Манометр") & (F.col("mi_modification") == "М1"))
    assert [[r["year"], r["count"]] for r in got.collect()] == [[2020, 2]]
    assert cube.where(F.col("mask") == 0).agg(F.sum("count")).first()[0] == 9
    # '' and NULL values never appear under a mask that includes them
    assert cube.where((F.col("mask").bitwiseAND(8) > 0) & (F.col("mi_modification") == "")).count() == 0


def test_exact_filter_reaches_the_scan(spark, sf01):
    plan = registry.yearly_counts(spark, sf01, {"mit_title": "Манометр"})._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(mit_title), EqualTo(mit_title,Манометр)]" in plan
    assert "mi_serial" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name, job, sql", [
    ("ingest_records", lambda s, d: registry.ingest_records(s, d), registry.INGEST_RECORDS_SQL),
    ("yearly_counts", lambda s, d: registry.yearly_counts(s, d, {"mit_title": "Манометр"}),
     render(registry.YEARLY_COUNTS_SQL, {"mit_title": "Манометр"})),
    ("yearly_counts_contains", lambda s, d: registry.yearly_counts_contains(s, d, {"mit_title": "манометр"}),
     render(registry.YEARLY_COUNTS_CONTAINS_SQL, {"mit_title": "манометр"})),
    ("yearly_counts_for_year", lambda s, d: registry.yearly_counts_for_year(s, d, {"mi_modification": "М1"}, 2020),
     render(registry.YEARLY_COUNTS_FOR_YEAR_SQL, {"mi_modification": "М1"}, year=2020)),
    ("filter_records", lambda s, d: registry.filter_records(s, d, {"mit_title": "Манометр", "mi_modification": "М2"}),
     render(registry.FILTER_RECORDS_SQL, {"mit_title": "Манометр", "mi_modification": "М2"})),
    ("filter_records_contains", lambda s, d: registry.filter_records_contains(s, d, {"mit_notation": "_"}),
     render(registry.FILTER_RECORDS_CONTAINS_SQL, {"mit_notation": "_"})),
    ("count_by_year", registry.count_by_year, registry.COUNT_BY_YEAR_SQL),
    ("yearly_count_cube", lambda s, d: registry.yearly_count_cube(s, d), registry.YEARLY_COUNT_CUBE_SQL),
    ("duplicate_records", registry.duplicate_records, registry.DUPLICATE_RECORDS_SQL),
    ("year_over_year_counts", registry.year_over_year_counts, registry.YEAR_OVER_YEAR_COUNTS_SQL),
    ("top_types_per_year", registry.top_types_per_year, registry.TOP_TYPES_PER_YEAR_SQL),
    ("new_values_per_year", registry.new_values_per_year, registry.NEW_VALUES_PER_YEAR_SQL),
])
def test_registry_jobs_match_sql(spark, data_root, name, job, sql):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert diff(job(spark, d), d, sql) is None, (name, folder)


def test_profiles_on_fixture(spark):
    from regscope.operators import profile
    raw = records_df(spark)
    assert {r["record_id"]: r["copies"] for r in profile.duplicate_records(raw).collect()} == {1: 2}
    q = {r["column"]: r for r in profile.record_field_quality(raw).collect()}
    assert q["mi_modification"]["nulls"] == 2 and q["mi_modification"]["empties"] == 1
    assert q["mit_title"]["records"] == 9
    v = {r["norm_title"]: r for r in profile.title_spelling_variants(rec.ingest_records(raw)).collect()}
    assert v["счетчик воды"]["variants"] == 2 and v["счетчик воды"]["top_variant"] == "Счетчик воды"
    assert "манометр" not in v


def test_approx_distinct_within_five_percent(spark, sf01):
    from regscope.operators.catalog import value_catalog
    from regscope.sources.tables import read_input
    raw = read_input(spark, sf01, "registry_records")
    exact = {r["field"]: r["count"] for r in value_catalog(raw).groupBy("field").count().collect()}
    approx = {r["field"]: r["distinct_values"] for r in registry.approx_distinct_values_per_field(spark, sf01).collect()}
    for f, n in exact.items():
        assert abs(approx[f] - n) <= 0.05 * n


def test_label_counts(spark, sf01):
    out = registry.label_counts(spark, sf01, {"mit_title": "Манометр"})
    assert out.columns == ["Число записей", "Год поверки"]
    base = registry.yearly_counts(spark, sf01, {"mit_title": "Манометр"}).collect()
    assert [tuple(r) for r in out.collect()] == [(r["count"], r["year"]) for r in base]


def test_unicode_white_space(spark):
    from regscope.functions.text import is_blank_only, is_padded, normalize_title
    # Invented texts: NBSP, ideographic space and a zero-width space (not white space).
    df = spark.createDataFrame([(" ",), ("​",), ("　x",), ("Ёж    ёлка ",)], "t string")
    got = [(r[0], r[1], r[2]) for r in df.select(is_blank_only(df.t), is_padded(df.t), normalize_title(df.t)).collect()]
    assert got == [(True, False, ""), (False, False, "​"), (False, True, "x"), (False, True, "еж елка")]


@pytest.mark.parametrize("most, moved", [(1, 4), (0, 12)])
def test_only_rows_with_copies_are_moved_to_drop_these(spark, monkeypatch, most, moved):
    # Made-up rows without an id, which count as one record.
    raw = records_df(spark)
    raw = raw.union(raw.limit(2).withColumn("record_id", F.lit(None).cast("long")))
    seen, ingest = [], rec.ingest_records
    shared_dir(spark)
    monkeypatch.setattr(rec, "ingest_records", lambda rows: (seen.append(rows.count()), ingest(rows))[1])
    got = rec.ingest_registry(raw, most)
    assert sorted(got.collect(), key=str) == sorted(ingest(raw).collect(), key=str) and seen == [moved]
