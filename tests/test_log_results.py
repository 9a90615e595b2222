"""Results that combine several logs, on small hand-made rows. All bodies are invented for the tests."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from regscope.operators import logs
from regscope.plans import suggestions

from regscope.operators.requests import parse_count_requests
from regscope.sources.tables import read_input

from .fixtures import records_df, requests_df, responses_df


def lookup(id_, client, ms, field, text):
    return id_, client, ms, "/imreciseSearch", json.dumps({field: text})


def statistics(id_, client, ms, **criteria):
    return id_, client, ms, "/statistics", json.dumps(criteria)


def test_pick_rate_takes_the_first_request_within_five_minutes(spark):
    requests = requests_df(spark, [
        lookup(1, 1, 0, "mit_title", "ман"), statistics(2, 1, 1_000, mit_title="Манометр"),
        # Exactly five minutes later still counts, a millisecond more doesn't.
        lookup(3, 2, 0, "mit_title", "ман"), statistics(4, 2, 300_000, mit_title="Манометр"),
        lookup(5, 3, 0, "mit_title", "ман"), statistics(6, 3, 300_001, mit_title="Манометр"),
        # Only the first request after the lookup counts.
        lookup(7, 4, 0, "mit_number", "100"), statistics(8, 4, 10, mit_number="7"), statistics(9, 4, 20, mit_number="100-01"),
        # Without a successful response, or by another client, nothing is picked.
        lookup(10, 5, 0, "mit_notation", "мп"), statistics(11, 5, 10, mit_notation="МП-100"),
        lookup(12, 6, 0, "mit_title", "ман"), statistics(13, 7, 10, mit_title="Манометр"),
    ])
    titles = json.dumps({"mit_title": ["Манометр", "манометр цифровой"]})
    responses = responses_df(spark, [
        *[(id_, 5, 200, titles) for id_ in (1, 3, 5, 12)], (7, 5, 200, json.dumps({"mit_number": ["100-01"]})), (10, 5, 500, "")])
    got = {tuple(r) for r in logs.suggestion_pick_rate(requests, responses).collect()}
    assert got == {("mit_title", 4, 2, 0.5), ("mit_number", 1, 0, 0.0)}


def test_counts_for_suggestions_keep_the_other_criteria(spark, scratch):
    records_df(spark).write.parquet(f"{scratch}/registry_records.parquet")
    count = lambda criteria: {(r["value"], r["rank"], r["year"], r["count"]) for r in suggestions.counts_for_suggestions(
        spark, scratch, "mit_title", "манометр", criteria).collect()}
    assert count({"mi_modification": "М1"}) == {("Манометр", 1, 2020, 2)}
    # The field's own criterion is what the suggestion replaces.
    assert count({"mit_title": "Термометр"}) == {
        ("Манометр", 1, 2020, 2), ("Манометр", 1, 2021, 1), ("манометр цифровой", 2, 2021, 1)}


def test_merged_days_keep_the_error_bound_of_latencies(spark, data_root):
    asked = parse_count_requests(read_input(spark, f"{data_root}/sf0.1", "api_requests")).cache()
    answered = read_input(spark, f"{data_root}/sf0.1", "api_responses")
    times = defaultdict(list)
    criteria = {r[0]: (r[2], sum(bit * (text != "") for bit, text in zip((1, 2, 4, 8), r[3:]))) for r in asked.collect()}
    for r in answered.select("request_id", "responded_at").collect():
        if r[0] in criteria:
            start, mask = criteria[r[0]]
            times[mask].append((r[1] - start).total_seconds() * 1000)
    daily = logs.daily_latency(asked, answered)
    assert daily.select("day").distinct().count() > 300
    got = {r["mask"]: r for r in logs.latency_by_mask(daily).collect()}
    assert set(got) == set(times)
    for mask, sample in times.items():
        sample.sort()
        n, row = len(sample), got[mask]
        assert row["samples"] == n and abs(row["mean_ms"] - sum(sample) / n) < 1e-6 and abs(row["max_ms"] - sample[-1]) < 1e-6
        for p, value in ((0.5, row["p50_ms"]), (0.95, row["p95_ms"])):
            assert sample[0] - 1e-6 <= value <= sample[-1] + 1e-6
            assert bisect_right(sample, value + 1e-6) >= p * n - (1 + 0.01 * n) and bisect_left(sample, value - 1e-6) <= p * n + 1 + 0.01 * n
