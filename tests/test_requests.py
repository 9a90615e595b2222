import pytest
from pyspark.sql import functions as F
from regscope.operators import requests as rq
from regscope.operators.records import ingest_records
from regscope.plans import requests

from .fixtures import requests_df, responses_df
from .oracle import diff

S, L = "/statistics", "/imreciseSearch"


def test_count_request_bodies(spark):
    reqs = requests_df(spark, [
        (1, 10, 0, S, '{"mit_number":"","mit_title":"Манометр","mit_notation":"","mi_modification":""}'),
        (1, 10, 0, S, '{"mit_number":"","mit_title":"Манометр","mit_notation":"","mi_modification":""}'),
        (2, 10, 5, S, "oops"),
        (3, 10, 6, S, '{"mit_title":"\\u041c\\u0430","mit_number":null}'),
        (4, 10, 7, S, '{"mit_number":1000123,"mit_title":" Весы","extra":1}'),
        (5, 10, 8, S, "[]"),
        (6, 10, 9, S, "null"),
        (7, 10, 9, S, '{"mit_title'),
    ])
    usable, unusable = rq.split_count_requests(reqs)
    got = {r["request_id"]: tuple(r[a] for a in ("mit_number", "mit_title", "mit_notation", "mi_modification"))
           for r in usable.collect()}
    assert got == {1: ("", "Манометр", "", ""), 3: ("", "Ма", "", ""), 4: ("1000123", " Весы", "", "")}
    assert sorted(r["request_id"] for r in unusable.collect()) == [2, 5, 6, 7]


def test_lookup_bodies_and_reasons(spark):
    reqs = requests_df(spark, [
        (1, 1, 0, L, '{"mit_title":"ман"}'),
        (2, 1, 0, L, '{"mit_title":"ман","mit_number":"1"}'),
        (3, 1, 0, L, '{"year":"2020"}'),
        (4, 1, 0, L, '{"mit_title":""}'),
        (5, 1, 0, L, '{"mit_title":5}'),
        (6, 1, 0, L, "oops"),
        (7, 1, 0, S, '{"mit_title":"x"}'),
        (8, 1, 0, S, '{"mit_number":"","mit_title":"x","mit_notation":"","mi_modification":"","year":1}'),
        (9, 1, 0, S, '{"mit_number":null,"mit_title":"x","mit_notation":"","mi_modification":""}'),
        (10, 1, 0, S, '{"mit_number":"","mit_title":"x","mit_notation":"","mi_modification":""}'),
    ])
    lk = {(r["request_id"], r["field"]): r["query"] for r in rq.parse_lookup_requests(reqs).collect()}
    assert lk == {(1, "mit_title"): "ман", (2, "mit_title"): "ман", (2, "mit_number"): "1",
                  (4, "mit_title"): "", (5, "mit_title"): "5"}
    reasons = {r["request_id"]: r["reason"] for r in rq.malformed_request_bodies(reqs).collect()}
    assert reasons == {2: "key_count", 3: "unknown_key", 4: "empty", 5: "not_string", 6: "not_object",
                       7: "missing_key", 8: "unknown_key", 9: "not_string"}
    good, rest = rq.answerable_lookups(reqs)
    assert sorted(r["request_id"] for r in good.collect()) == [1]


def test_count_response_bodies_parse(spark):
    resp = responses_df(spark, [
        (1, 0, 200, '[{"count":2,"year":2020,"extra":1},{"count":1,"year":null}]'),
        (2, 0, 200, '[{"count":2,"year":"2020"}]'),
        (3, 0, 500, '{"error":"boom"}'),
        (4, 0, 200, "[]"),
        (5, 0, 504, ""),
        (6, 0, 200, '[{"count":"x","year":2020},{"year":2021},{"count":3,"year":"20x"},5]'),
    ])
    got = sorted((r["request_id"], r["year"] or 0, r["count"]) for r in rq.parse_count_responses(resp).collect())
    assert got == [(1, 0, 1), (1, 2020, 2), (2, 2020, 2), (6, 0, 3)]


def test_flatten_suggestions(spark):
    resp = responses_df(spark, [
        (1, 0, 200, '{"b":["x","y"],"a":["x"]}'),
        (2, 0, 200, '{"a":["x"],"b":null}'),
        (3, 0, 200, '{"a":[1,null]}'),
        (4, 0, 200, '{"a":"xy"}'),
        (5, 0, 200, "{}"),
        (6, 0, 200, "oops"),
    ])
    got = sorted((r["request_id"], r["pos"], r["value"]) for r in rq.flatten_suggestions(resp).collect())
    assert got == [(1, 0, "x"), (1, 1, "y"), (1, 2, "x"), (2, 0, "x"), (3, 0, "1"), (3, 1, None)]


def test_request_jobs_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert diff(requests.parse_count_requests(spark, d), d, requests.PARSE_COUNT_REQUESTS_SQL) is None
        assert diff(requests.criteria_mask_usage(spark, d), d, requests.CRITERIA_MASK_USAGE_SQL) is None
        assert diff(requests.batch_yearly_counts(spark, d), d, requests.BATCH_YEARLY_COUNTS_SQL) is None
        assert diff(requests.unanswered_requests(spark, d), d, requests.UNANSWERED_REQUESTS_SQL) is None
        assert diff(requests.failed_responses_by_day(spark, d), d, requests.FAILED_RESPONSES_BY_DAY_SQL) is None


def test_batch_plan_has_no_nested_loop_over_records(spark, sf01):
    plan = requests.count_response_bodies(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_quantiles_rank_error(spark, sf01):
    from regscope.sources.tables import read_input
    q = {r["endpoint"]: r for r in requests.response_time_quantiles(spark, sf01).collect()}
    reqs = read_input(spark, sf01, "api_requests").dropDuplicates(["request_id"])
    ms = (read_input(spark, sf01, "api_responses").join(reqs, "request_id")
          .select("endpoint", ((F.unix_micros("responded_at") - F.unix_micros("received_at")) / 1000.0).alias("ms")))
    for ep, row in q.items():
        xs = sorted(r["ms"] for r in ms.where(F.col("endpoint") == ep).collect())
        assert row["samples"] == len(xs)
        for p, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            rank = sum(1 for x in xs if x <= row[col])
            assert abs(rank - p * len(xs)) <= 0.01 * len(xs) + 1


def test_frequent_requests_and_catalog_counts_match_sql(spark, data_root):
    from regscope.plans import suggestions
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert diff(requests.frequent_count_requests(spark, d), d, requests.FREQUENT_COUNT_REQUESTS_SQL) is None
        assert diff(suggestions.catalog_value_counts(spark, d), d, suggestions.CATALOG_VALUE_COUNTS_SQL) is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_zero_results_equal_plain_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert diff(requests.zero_result_count_requests(spark, d), d, requests.ZERO_RESULT_COUNT_REQUESTS_SQL) is None


def test_request_bodies_are_parsed_once(spark, data_root, capsys):
    requests.zero_result_count_requests(spark, f"{data_root}/sf0.001").explain()
    assert "from_json" not in capsys.readouterr().out


def test_matches_are_counted_where_they_are_found(spark, data_root, capsys):
    requests.zero_result_count_requests(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "instr(" in plan and "hashpartitioning(field" not in plan and "hashpartitioning(value" not in plan
