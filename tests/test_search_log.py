"""The log of searches, match kinds and cache sizes against plain Python over the same rows."""

import datetime as dt
import json
import random
from collections import Counter, OrderedDict, defaultdict

import pytest

from regscope import ATTRIBUTES
from regscope.operators import cache, logs
from regscope.operators.catalog import value_catalog
from regscope.operators.requests import flatten_suggestions, parse_count_requests, parse_count_responses
from regscope.plans import requests
from regscope.sources.tables import read_input, read_parts, replace_parts

from .conftest import at_ms
from .fixtures import requests_df, responses_df

FOLDERS = ["sf0.001", "odd"]


def hits_by_playing(asked, switches, sizes):
    """Hits of least-recently-used caches that are really kept; ``asked`` has (time, id, what)."""
    hits = dict.fromkeys(sizes, 0)
    for size in sizes:
        held, period = OrderedDict(), None
        for at, _, what in sorted(asked, key=lambda a: a[:2]):
            now = max((s for s in switches if s <= at), default=None)
            if now != period:
                held, period = OrderedDict(), now
            hits[size] += what in held
            held[what] = None
            held.move_to_end(what)
            if len(held) > size:
                held.popitem(last=False)
    return hits


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.01"])
def test_cache_hits_equal_kept_caches(spark, data_root, folder):
    asked = [(r["received_at"], r["request_id"], tuple(r[a] for a in ATTRIBUTES)) for r in parse_count_requests(
        read_input(spark, f"{data_root}/{folder}", "api_requests")).collect()]
    switches = [r["live_from"] for r in read_input(spark, f"{data_root}/{folder}", "snapshot_switches").collect()]
    expected = hits_by_playing(asked, switches, cache.CACHE_SIZES)
    got = requests.answer_cache_whatif(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in got} == {(s, len(asked), n, n / len(asked)) for s, n in expected.items()}


def test_small_caches_and_requests_at_a_switch(spark):
    # Made-up requests for seven titles, many at equal times and some at the very moment of a switch.
    rng = random.Random(3)
    rows = [(k, 1, k // 3 * 10, "/statistics", json.dumps({"mit_title": str(rng.choice([1, 1, 2, 3, 4, 5, 6, 7]))})) for k in range(400)]
    asked = parse_count_requests(requests_df(spark, rows))
    switches = spark.createDataFrame([(1, at_ms(300)), (2, at_ms(990)), (3, at_ms(990))], "switch_id long, live_from timestamp")
    expected = hits_by_playing([(at_ms(ms), k, body) for k, _, ms, _, body in rows], [at_ms(300), at_ms(990)], range(1, 9))
    assert {r["cache_size"]: r["hits"] for r in cache.answer_cache_whatif(asked, switches, range(1, 9)).collect()} == expected
    nothing = cache.answer_cache_whatif(asked.where("false"), switches, [5]).collect()
    assert [tuple(r) for r in nothing] == [(5, 0, 0, None)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_search_log_equals_a_walk_over_both_logs(spark, data_root, folder):
    asked, answered = (read_input(spark, f"{data_root}/{folder}", t) for t in ("api_requests", "api_responses"))
    usable = {r["request_id"]: tuple(r[a] for a in ATTRIBUTES) for r in parse_count_requests(asked.replace("/imreciseSearch", "/statistics", "endpoint")).collect()}
    by_request = defaultdict(list)
    for r in answered.collect():
        by_request[r["request_id"]].append((r["responded_at"], r["body"].encode(), r["status"]))
    latest = responses_df(spark, []).union(spark.createDataFrame([(i, *(lambda a: (a[0], a[2], a[1].decode()))(max(found))) for i, found in by_request.items()], answered.schema))
    sizes = {e: Counter(r["request_id"] for r in parse(latest).collect()) for e, parse in (("/statistics", parse_count_responses), ("/imreciseSearch", flatten_suggestions))}
    expected = set()
    for r in {r["request_id"]: r for r in asked.collect()}.values():
        i, found = r["request_id"], by_request.get(r["request_id"])
        at, _, status = max(found) if found else (None, None, None)
        expected.add((i, r["client_id"], r["received_at"], r["received_at"].date(), r["endpoint"], i in usable, *usable.get(i, (None,) * 4), len(found or []),
                      status, found and (at - r["received_at"]) / dt.timedelta(milliseconds=1), found and sizes[r["endpoint"]][i]))
    got = requests.build_search_log(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_a_rerun_replaces_the_days_it_covers(spark, scratch):
    day = lambda d, *values: spark.createDataFrame([(v, dt.date(2024, 1, d)) for v in values], "v long, day date")
    replace_parts(day(1, 1, 2).union(day(2, 3)), scratch, "day")
    got = replace_parts(day(2, 4, 5).union(day(3, 6)), scratch, "day")
    assert sorted(r["v"] for r in got.collect()) == [1, 2, 4, 5, 6]
    assert replace_parts(day(9), scratch, "day").count() == 5
    # A write that stopped half-way isn't read.
    day(1, 7).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("day").parquet(f"{scratch}/write=9")
    again = read_parts(spark, scratch, got.schema)
    assert again.columns == ["v", "day"] and again.where("day = date'2024-01-01'").count() == 2


def edits(a, b):
    """Edit distance by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_kinds_equal_plain_python(spark, data_root, folder):
    asked, answered, raw = (read_input(spark, f"{data_root}/{folder}", t) for t in ("api_requests", "api_responses", "registry_records"))
    known = {tuple(r) for r in value_catalog(raw).collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in logs.answered_lookups(asked, answered).collect():
        text = r["query"].lower()
        for value in r["suggested"] or []:
            if value is not None:
                v = value.lower()
                kind = "prefix" if v.startswith(text) else "contains" if text in v else "fuzzy" if edits(v, text) <= 2 else "other"
                expected[r["field"], kind][0] += 1
                expected[r["field"], kind][1] += (r["field"], value) in known
    got = requests.suggestion_match_kinds(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in got} == {(*k, *n) for k, n in expected.items()}
