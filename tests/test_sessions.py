"""Client sessions against a plain walk over each client's actions."""

from collections import defaultdict

import pytest

from regscope.operators import sessions
from regscope.operators.logs import lookup_followups
from regscope.plans.requests import lookup_to_count_funnel
from regscope.sources.tables import read_input

from .conftest import T0, at_ms
from .fixtures import edits_df, requests_df, responses_df

MINUTE = 60_000


def walk(events, requests, picked):
    """Sessions of distinct (client, time, kind, request_id) actions."""
    line = defaultdict(list)
    for r in {r["event_id"]: r for r in events}.values():
        line[r["client_id"]].append((r["ts"], "edit", None))
    for r in {r["request_id"]: r for r in requests}.values():
        line[r["client_id"]].append((r["received_at"], "search" if r["endpoint"] == "/statistics" else "lookup", r["request_id"]))
    out = set()
    for client, acts in line.items():
        acts.sort(key=lambda a: a[0])
        cuts = [0, *(k for k in range(1, len(acts)) if (acts[k][0] - acts[k - 1][0]).total_seconds() > 300), len(acts)]
        for part in (acts[a:b] for a, b in zip(cuts, cuts[1:])):
            typed = [t for t, kind, _ in part if kind != "search"]
            searched = [t for t, kind, _ in part if kind == "search"]
            kinds = [kind for _, kind, _ in part]
            out.add((client, part[0][0], kinds.count("edit"), kinds.count("lookup"), sum(i in picked for *_, i in part),
                     sum(bool(typed) and t > min(typed) for t in searched), bool(typed) and any(t > max(typed) for t in searched)))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sessions_equal_a_walk_over_the_logs(spark, data_root, folder):
    tables = [read_input(spark, f"{data_root}/{folder}", t) for t in ("input_events", "api_requests", "api_responses")]
    picked = {r["request_id"] for r in lookup_followups(*tables[1:]).where("picked is not null").select("request_id").collect()}
    got = lookup_to_count_funnel(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in got} == walk(tables[0].collect(), tables[1].collect(), picked)
    assert len({(r["client_id"], r["session_start"]) for r in got}) == len(got)


def test_pauses_and_searches_at_the_edges(spark):
    # A session over three hours with gaps of exactly five minutes, then one a millisecond later than that. Made up for the test.
    edits = [(1, k, k * 5 * MINUTE, "mit_title", "а") for k in range(30)] + [(1, 99, 29 * 5 * MINUTE + 5 * MINUTE + 1, None, None)]
    asked = [(1, 1, 29 * 5 * MINUTE, "/statistics", "{}"), (2, 1, 0, "/statistics", "{}"), (3, 2, 5, "/statistics", "oops"), (4, 1, 71 * MINUTE, "/statistics", "")]
    got = {tuple(r) for r in sessions.lookup_to_count_funnel(edits_df(spark, edits), requests_df(spark, asked), responses_df(spark, [])).collect()}
    assert got == {(1, T0, 30, 0, 0, 2, False), (1, at_ms(150 * MINUTE + 1), 1, 0, 0, 0, False), (2, at_ms(5), 0, 0, 0, 0, False)}


def test_edits_are_not_joined_on_the_request_that_they_lack(spark, data_root, monkeypatch):
    frame = type(spark.range(1))
    joined, join = [], frame.join

    def seen(self, other, on=None, how=None):
        if isinstance(on, str) and on == "request_id" and how == "left" and "kind" in self.columns:
            joined.append(self.where("request_id is null").count())
        return join(self, other, on, how)
    monkeypatch.setattr(frame, "join", seen)
    sessions.lookup_to_count_funnel(*[read_input(spark, f"{data_root}/sf0.001", t) for t in ("input_events", "api_requests", "api_responses")])
    assert joined == [0]
