import pytest

from regscope.operators import catalog as cat
from regscope.operators import suggest as sg
from regscope.operators.requests import parse_lookup_requests
from regscope.plans import suggestions
from regscope.plans.sqltext import render
from regscope.sources.tables import read_input

from .fixtures import records_df
from .oracle import diff


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(values, query, mode, limit=10):
    q = query.lower()
    if mode == "contains":
        hits = [(v, v.lower().find(q) + 1) for v in values if q and q in v.lower()]
    else:
        hits = [(v, lev(v.lower(), q)) for v in values if q and lev(v.lower(), q) <= 2]
    hits.sort(key=lambda h: (h[1], h[0].encode("utf-8")))
    return [[v, s] for v, s in hits[:limit]]


@pytest.mark.parametrize("field, query, mode, expected", [
    ("mit_title", "МЕТР", "contains", [["Манометр", 5], ["манометр цифровой", 5], ["Термометр", 6]]),
    ("mit_title", "счет", "contains", [["Счетчик воды", 1]]),
    ("mit_title", " ", "contains", [["Счетчик воды", 8], ["Счётчик воды", 8], ["манометр цифровой", 9]]),
    ("mit_title", "", "contains", []),
    ("mit_notation", "_", "contains", [["ТЛ_4", 3]]),
    ("mi_modification", "%", "contains", [["50%", 3]]),
    ("mit_title", "манметр", "fuzzy", [["Манометр", 1]]),
    ("mit_title", "счетчик воды", "fuzzy", [["Счетчик воды", 0], ["Счётчик воды", 1]]),
])
def test_suggest_fixture(spark, field, query, mode, expected):
    catalog = cat.value_catalog(records_df(spark))
    got = sg.suggest(catalog, field, query, mode=mode).collect()
    assert [[r["value"], r["score"]] for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    batch = (sg.batch_suggest if mode == "contains" else sg.batch_suggest_fuzzy)(
        catalog, spark.createDataFrame([(field, query)], "field string, query string")).collect()
    assert [[r["value"], r["score"]] for r in sorted(batch, key=lambda r: r["rank"])] == expected


@pytest.mark.parametrize("mode", ["contains", "fuzzy"])
def test_batch_equals_brute_force(spark, sf001, mode):
    raw = read_input(spark, sf001, "registry_records")
    catalog = cat.value_catalog(raw)
    values = {}
    for r in catalog.collect():
        values.setdefault(r["field"], []).append(r["value"])
    lookups = parse_lookup_requests(read_input(spark, sf001, "api_requests")).select("field", "query").distinct()
    # Odd lookups made up for the test: one- and two-character texts, upper case, a long one.
    extra = spark.createDataFrame([("mit_title", "М"), ("mit_title", "ТР"), ("mit_number", "1000"),
                                   ("mit_title", "манометр показывающий"), ("mit_notation", "мп")],
                                  "field string, query string")
    lookups = lookups.unionByName(extra).distinct()
    run = sg.batch_suggest if mode == "contains" else sg.batch_suggest_fuzzy
    got = {}
    for r in run(catalog, lookups).collect():
        got.setdefault((r["field"], r["query"]), []).append((r["rank"], r["value"], r["score"]))
    for lk in lookups.collect():
        if lk["field"] not in values:
            continue
        exp = brute(values[lk["field"]], lk["query"], mode)
        mine = [[v, s] for _, v, s in sorted(got.get((lk["field"], lk["query"]), []))]
        assert mine == exp, (lk["field"], lk["query"])


def test_short_query_index_equals_suggest(spark):
    catalog = cat.value_catalog(records_df(spark))
    index = sg.short_query_index(catalog).collect()
    values = {}
    for r in catalog.collect():
        values.setdefault(r["field"], []).append(r["value"])
    keys = {(r["field"], r["query"]) for r in index}
    expected_keys = {(f, v.lower()[i:i + n]) for f, vs in values.items() for v in vs
                     for n in (1, 2, 3) for i in range(len(v) - n + 1)}
    assert keys == expected_keys
    for f, q in keys:
        mine = [[r["value"], r["score"]] for r in sorted((r for r in index if r["field"] == f and r["query"] == q),
                                                          key=lambda r: r["rank"])]
        assert mine == brute(values[f], q, "contains")


def test_nest_and_fallback(spark):
    catalog = cat.value_catalog(records_df(spark))
    lookups = spark.createDataFrame([("mit_title", "метр"), ("mit_title", "манмтр"), ("mit_title", "zzz")],
                                    "field string, query string")
    import json
    bodies = {r["query"]: json.loads(r["body"]) for r in sg.nest_suggestions(lookups, sg.batch_suggest(catalog, lookups)).collect()}
    assert bodies["метр"] == {"mit_title": ["Манометр", "манометр цифровой", "Термометр"]}
    assert bodies["zzz"] == {"mit_title": []}
    fb = sg.suggest_with_fuzzy_fallback(catalog, lookups).collect()
    modes = {(r["query"], r["mode"]) for r in fb}
    assert modes == {("метр", "contains"), ("манмтр", "fuzzy")}


def test_catalog_and_suggest_match_sql(spark, sf01):
    assert diff(suggestions.value_catalog(spark, sf01), sf01, suggestions.VALUE_CATALOG_SQL) is None
    assert diff(suggestions.suggest(spark, sf01, "mit_title", "метр"), sf01,
                render(suggestions.SUGGEST_SQL, field="mit_title", query="метр")) is None


def test_batch_jobs_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert diff(suggestions.batch_suggest(spark, d), d, suggestions.BATCH_SUGGEST_SQL) is None
        assert diff(suggestions.batch_counts_for_suggestions(spark, d), d,
                    suggestions.BATCH_COUNTS_FOR_SUGGESTIONS_SQL) is None


def test_counts_for_suggestions_have_rows(spark, sf01):
    out = suggestions.counts_for_suggestions(spark, sf01, "mit_title", "манометр", {}).collect()
    top = suggestions.suggest(spark, sf01, "mit_title", "манометр").collect()
    assert {r["value"] for r in out} == {r["value"] for r in top}


def test_suggestion_joins_are_equi_joins(spark, sf01):
    plan = suggestions.batch_suggest_fuzzy(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("matches", [sg.contains_matches, sg.fuzzy_matches])
def test_index_of_the_catalog_is_not_broadcast(spark, capsys, matches):
    catalog = spark.createDataFrame([("mit_title", "Манометр")], "field string, value string")
    matches(catalog, catalog.withColumnRenamed("value", "query")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_the_asked_part_of_the_index_is_moved(spark, capsys):
    catalog = cat.value_catalog(records_df(spark))
    # Made-up lookups: shorter and longer texts, other case, empty ones and copies, and a text or field that nothing matches.
    asked = [("mit_title", "МЕТР"), ("mit_title", "м"), ("mit_title", "м"), ("mit_title", ""), ("mit_title", None), (None, "м"),
             ("mi_modification", "%"), ("mit_notation", "нет такого"), ("other", "м")]
    lookups = spark.createDataFrame(asked, "field string, query string")
    got = sg.contains_matches(catalog, lookups, stored=True)
    rows = sorted(map(tuple, got.collect()))
    assert rows == sorted(map(tuple, sg.contains_matches(catalog, lookups).collect())) and len(rows) == 7
    got.explain("simple")
    plan = capsys.readouterr().out.rpartition("== Initial Plan ==")[2]
    # A plan is printed from its last step to its first.
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(field") < plan.index("LeftSemi")


def test_only_fuzzy_matches_are_moved_to_drop_repeated_ones(spark, capsys):
    catalog = spark.createDataFrame([("mit_title", "Манометр")], "field string, value string")
    sg.fuzzy_matches(catalog, catalog.withColumnRenamed("value", "query")).explain()
    plan = capsys.readouterr().out
    # A plan is printed from its last step to its first.
    assert plan.index("HashAggregate") < plan.index("levenshtein")


def test_ranked_matches_do_not_grow_with_the_catalog(spark, monkeypatch):
    values = [f"Манометр {i:04}" for i in range(3000)]
    catalog = spark.createDataFrame([("mit_title", v) for v in values], "field string, value string")
    lookups = spark.createDataFrame([("mit_title", q) for q in ("М", "метр", "манометр 29")], "field string, query string")
    ranked, rank = [], sg._rank
    monkeypatch.setattr(sg, "_rank", lambda rows, *args: (ranked.append(rows.count()), rank(rows, *args))[1])
    got = {}
    for r in sg.batch_suggest(catalog, lookups).orderBy("rank").collect():
        got.setdefault(r["query"], []).append([r["value"], r["score"]])
    assert got == {q: brute(values, q, "contains") for q in ("М", "метр", "манометр 29")}
    assert ranked[0] <= 3 * 10 * sg.PARTS
