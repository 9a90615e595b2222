"""Jobs over the request and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import answers, cache, history, learn, logs, requests, sessions
from ..operators.records import ingest_registry
from ..operators.catalog import catalog_value_counts, value_catalog
from ..operators.suggest import contains_matches
from ..session import run_dir, shared_dir
from ..sources.tables import publish, read_input, replace_parts

# Usable /statistics requests as DuckDB SQL (one row per request_id).
PARSE_COUNT_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = '/statistics'),
j AS (SELECT request_id, client_id, received_at, CAST(body AS JSON) AS b FROM r
      WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT')
SELECT request_id, client_id, received_at,
       CASE WHEN coalesce(json_type(b, '$.mit_number'), 'NULL') = 'NULL' THEN ''
            WHEN json_type(b, '$.mit_number') = 'VARCHAR' THEN b->>'$.mit_number'
            ELSE CAST(b->'$.mit_number' AS VARCHAR) END AS mit_number,
       CASE WHEN coalesce(json_type(b, '$.mit_title'), 'NULL') = 'NULL' THEN ''
            WHEN json_type(b, '$.mit_title') = 'VARCHAR' THEN b->>'$.mit_title'
            ELSE CAST(b->'$.mit_title' AS VARCHAR) END AS mit_title,
       CASE WHEN coalesce(json_type(b, '$.mit_notation'), 'NULL') = 'NULL' THEN ''
            WHEN json_type(b, '$.mit_notation') = 'VARCHAR' THEN b->>'$.mit_notation'
            ELSE CAST(b->'$.mit_notation' AS VARCHAR) END AS mit_notation,
       CASE WHEN coalesce(json_type(b, '$.mi_modification'), 'NULL') = 'NULL' THEN ''
            WHEN json_type(b, '$.mi_modification') = 'VARCHAR' THEN b->>'$.mi_modification'
            ELSE CAST(b->'$.mi_modification' AS VARCHAR) END AS mi_modification
FROM j
"""

CRITERIA_MASK_USAGE_SQL = f"""
WITH p AS ({PARSE_COUNT_REQUESTS_SQL})
SELECT CAST((CASE WHEN mit_number <> '' THEN 1 ELSE 0 END) + (CASE WHEN mit_title <> '' THEN 2 ELSE 0 END)
          + (CASE WHEN mit_notation <> '' THEN 4 ELSE 0 END) + (CASE WHEN mi_modification <> '' THEN 8 ELSE 0 END)
          AS INTEGER) AS mask,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT client_id) AS BIGINT) AS clients
FROM p GROUP BY 1
"""

# Yearly counts of every usable request, joined on the plain criteria condition.
BATCH_YEARLY_COUNTS_SQL = f"""
WITH p AS ({PARSE_COUNT_REQUESTS_SQL}),
r AS (SELECT DISTINCT record_id, mit_number, mit_title, mit_notation, mi_modification,
             CAST(year(verified_on) AS INTEGER) AS year FROM registry_records)
SELECT p.request_id, r.year, CAST(count(*) AS BIGINT) AS count
FROM p JOIN r ON (p.mit_number = '' OR p.mit_number = r.mit_number) AND (p.mit_title = '' OR p.mit_title = r.mit_title)
             AND (p.mit_notation = '' OR p.mit_notation = r.mit_notation)
             AND (p.mi_modification = '' OR p.mi_modification = r.mi_modification)
GROUP BY ALL
"""

FREQUENT_COUNT_REQUESTS_SQL = f"""
WITH p AS ({PARSE_COUNT_REQUESTS_SQL}),
g AS (SELECT mit_number, mit_title, mit_notation, mi_modification, count(*) AS requests,
             count(DISTINCT client_id) AS clients FROM p GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, mit_number COLLATE C, mit_title COLLATE C,
                                        mit_notation COLLATE C, mi_modification COLLATE C) AS INTEGER) AS rank,
       mit_number, mit_title, mit_notation, mi_modification, CAST(requests AS BIGINT) AS requests,
       CAST(clients AS BIGINT) AS clients
FROM g QUALIFY rank <= 100
"""

UNANSWERED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests)
SELECT endpoint, CAST(received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE request_id NOT IN (SELECT request_id FROM api_responses)) AS BIGINT) AS unanswered
FROM r GROUP BY ALL
"""

FAILED_RESPONSES_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint FROM api_requests)
SELECT endpoint, CAST(responded_at AS DATE) AS day, status, CAST(count(*) AS BIGINT) AS responses
FROM api_responses JOIN r USING (request_id) GROUP BY ALL
"""

# Counts as of the snapshot that answered, joined on the plain conditions.
STALE_OR_WRONG_COUNTS_SQL = f"""
WITH p AS ({PARSE_COUNT_REQUESTS_SQL}),
ok AS (SELECT request_id, responded_at, body FROM api_responses WHERE status = 200
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY responded_at DESC, body COLLATE C DESC) = 1),
a AS (SELECT p.*, ok.responded_at, ok.body FROM p JOIN ok USING (request_id)),
e AS (SELECT request_id, unnest(CAST(CAST(body AS JSON) AS JSON[])) AS e FROM a
      WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'),
l AS (SELECT request_id, TRY_CAST(e->>'$.year' AS INTEGER) AS year, sum(TRY_CAST(e->>'$.count' AS BIGINT)) AS n FROM e
      WHERE TRY_CAST(e->>'$.count' AS BIGINT) IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT * FROM registry_records),
m AS (SELECT a.request_id, CAST(year(r.verified_on) AS INTEGER) AS year, r.loaded_at,
             (SELECT max_by(loaded_until, (live_from, switch_id)) FROM snapshot_switches WHERE live_from <= a.responded_at) AS until
      FROM a JOIN r ON (a.mit_number = '' OR a.mit_number = r.mit_number) AND (a.mit_title = '' OR a.mit_title = r.mit_title)
                   AND (a.mit_notation = '' OR a.mit_notation = r.mit_notation)
                   AND (a.mi_modification = '' OR a.mi_modification = r.mi_modification)),
c AS (SELECT request_id, year, count(*) AS n, count(*) FILTER (WHERE loaded_at < until) AS then_n FROM m GROUP BY ALL),
d AS (SELECT coalesce(l.request_id, c.request_id) AS request_id, CASE WHEN l.request_id IS NULL THEN c.year ELSE l.year END AS year,
             coalesce(l.n, 0) AS logged, coalesce(c.n, 0) AS now_n, coalesce(c.then_n, 0) AS then_n
      FROM l FULL JOIN c ON l.request_id = c.request_id AND l.year IS NOT DISTINCT FROM c.year)
SELECT d.request_id, d.year, CAST(logged AS BIGINT) AS logged_count, CAST(now_n AS BIGINT) AS recomputed_count,
       CAST(CASE WHEN f.first <= a.responded_at THEN then_n END AS BIGINT) AS snapshot_count,
       CASE WHEN f.first > a.responded_at THEN 'unknown' WHEN logged = then_n THEN 'stale' ELSE 'wrong' END AS verdict
FROM d JOIN a USING (request_id), (SELECT min(live_from) AS first FROM snapshot_switches) f WHERE logged <> now_n
"""

NEW_MATCHES_SINCE_LAST_SEARCH_SQL = f"""
WITH p AS ({PARSE_COUNT_REQUESTS_SQL}),
s AS (SELECT client_id, mit_number, mit_title, mit_notation, mi_modification, max(received_at) AS last_asked FROM p GROUP BY ALL),
r AS (SELECT DISTINCT * FROM registry_records)
SELECT s.client_id, s.mit_number, s.mit_title, s.mit_notation, s.mi_modification, s.last_asked,
       CAST(year(r.verified_on) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS new_records
FROM s JOIN r ON r.loaded_at > s.last_asked AND (s.mit_number = '' OR s.mit_number = r.mit_number)
             AND (s.mit_title = '' OR s.mit_title = r.mit_title) AND (s.mit_notation = '' OR s.mit_notation = r.mit_notation)
             AND (s.mi_modification = '' OR s.mi_modification = r.mi_modification)
GROUP BY ALL
"""

# Requests without an exact match, tried on every record as substrings.
ZERO_RESULT_COUNT_REQUESTS_SQL = f"""
WITH p AS ({PARSE_COUNT_REQUESTS_SQL}), r AS (SELECT DISTINCT * FROM registry_records),
m AS (SELECT p.request_id, count(*) AS n, bool_or((p.mit_number IN ('', r.mit_number)) AND (p.mit_title IN ('', r.mit_title))
             AND (p.mit_notation IN ('', r.mit_notation)) AND (p.mi_modification IN ('', r.mi_modification))) AS exact
      FROM p JOIN r ON (p.mit_number = '' OR contains(lower(r.mit_number), lower(p.mit_number))) AND (p.mit_title = '' OR contains(lower(r.mit_title), lower(p.mit_title)))
                   AND (p.mit_notation = '' OR contains(lower(r.mit_notation), lower(p.mit_notation)))
                   AND (p.mi_modification = '' OR contains(lower(r.mi_modification), lower(p.mi_modification))) GROUP BY ALL)
SELECT request_id, mit_number, mit_title, mit_notation, mi_modification, CAST(coalesce(n, 0) AS BIGINT) AS contains_count
FROM p LEFT JOIN m USING (request_id) WHERE exact IS NOT TRUE
"""


def _stats_requests(spark, tables_dir, out_dir=None, job="count_requests"):
    usable, unusable = requests.split_count_requests(read_input(spark, tables_dir, "api_requests"))
    out = out_dir or run_dir(spark, job)
    publish(unusable, f"{out}/quarantine")
    return usable, out


def parse_count_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Usable /statistics requests as criteria rows; unusable bodies are written aside."""
    return _stats_requests(spark, tables_dir, out_dir, "parse_count_requests")[0]


def parse_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_lookup_requests(read_input(spark, tables_dir, "api_requests"))


def malformed_request_bodies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request bodies that break the page's shape, with a reason, written as their own table."""
    out = out_dir or run_dir(spark, "malformed_request_bodies")
    bad = requests.malformed_request_bodies(read_input(spark, tables_dir, "api_requests"))
    return publish(bad, f"{out}/quarantine")


def _records(spark, tables_dir):
    shared_dir(spark)
    return ingest_registry(read_input(spark, tables_dir, "registry_records"))


def batch_yearly_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly counts of every logged /statistics request, written keyed by request_id."""
    usable, out = _stats_requests(spark, tables_dir, out_dir, "batch_yearly_counts")
    result = answers.batch_yearly_counts(_records(spark, tables_dir), usable)
    return publish(result.repartition("request_id").sortWithinPartitions("request_id", "year"), f"{out}/answers")


def parse_count_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_count_responses(read_input(spark, tables_dir, "api_responses"))


def count_response_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return answers.count_response_bodies(_records(spark, tables_dir), usable)


def recheck_logged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return answers.recheck_logged_counts(_records(spark, tables_dir), usable,
                                         read_input(spark, tables_dir, "api_responses"),
                                         requests.parse_count_responses)


def zero_result_count_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_input(spark, tables_dir, "registry_records")
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    catalog = value_catalog(raw)
    return answers.zero_result_count_requests(_records(spark, tables_dir), usable,
                                              lambda lookups: contains_matches(catalog, lookups, stored=True))


def criteria_mask_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.criteria_mask_usage(requests.parse_count_requests(read_input(spark, tables_dir, "api_requests")))


def frequent_count_requests(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return requests.frequent_count_requests(usable, k)


def flatten_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.flatten_suggestions(read_input(spark, tables_dir, "api_responses"))


def unanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.unanswered_requests(read_input(spark, tables_dir, "api_requests"),
                                    read_input(spark, tables_dir, "api_responses"))


def failed_responses_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.failed_responses_by_day(read_input(spark, tables_dir, "api_requests"),
                                        read_input(spark, tables_dir, "api_responses"))


def response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.response_time_quantiles(read_input(spark, tables_dir, "api_requests"),
                                        read_input(spark, tables_dir, "api_responses"))


def suggestion_pick_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.suggestion_pick_rate(read_input(spark, tables_dir, "api_requests"),
                                     read_input(spark, tables_dir, "api_responses"))


def field_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which input a free text belongs to: trained on catalog values, applied to logged lookups."""
    raw = read_input(spark, tables_dir, "registry_records")
    lookups = requests.parse_lookup_requests(read_input(spark, tables_dir, "api_requests"))
    return learn.field_classifier(value_catalog(raw), lookups)


def suggestion_ranker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learnt order of logged suggestion lists that puts the later-picked value first."""
    follow = logs.lookup_followups(read_input(spark, tables_dir, "api_requests"),
                                   read_input(spark, tables_dir, "api_responses"))
    counts = catalog_value_counts(_records(spark, tables_dir))
    return learn.suggestion_ranker(follow, counts)


def stale_or_wrong_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged answers that differ from today's counts: right for the snapshot then in use, or wrong."""
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return history.stale_or_wrong_counts(_records(spark, tables_dir), usable, read_input(spark, tables_dir, "api_responses"),
                                         read_input(spark, tables_dir, "snapshot_switches"))


def new_matches_since_last_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which earlier searches of each client have gained records since, per year."""
    shared_dir(spark)
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return history.new_matches_since_last_search(read_input(spark, tables_dir, "registry_records"), usable)


def lookup_to_count_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often typing ends in a search, per client session."""
    return sessions.lookup_to_count_funnel(*[read_input(spark, tables_dir, t) for t in ("input_events", "api_requests", "api_responses")])


def statistics_latency_by_mask(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Response time of /statistics per combination of filled criteria, merged from one written row per day and combination."""
    out = out_dir or run_dir(spark, "statistics_latency_by_mask")
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return logs.latency_by_mask(publish(logs.daily_latency(usable, read_input(spark, tables_dir, "api_responses")), f"{out}/daily"))


def suggestion_match_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How logged suggestions relate to the typed text: what the server's imprecise search matches."""
    return logs.suggestion_match_kinds(read_input(spark, tables_dir, "api_requests"), read_input(spark, tables_dir, "api_responses"),
                                       value_catalog(read_input(spark, tables_dir, "registry_records")))


def build_search_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests with their criteria and answers as one table by day; a rerun replaces the days that it covers."""
    out = out_dir or run_dir(spark, "build_search_log")
    log = logs.search_log(read_input(spark, tables_dir, "api_requests"), read_input(spark, tables_dir, "api_responses"))
    return replace_parts(log, f"{out}/log", "day")


def answer_cache_whatif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many /statistics requests answer caches of several sizes would have served."""
    usable = requests.parse_count_requests(read_input(spark, tables_dir, "api_requests"))
    return cache.answer_cache_whatif(usable, read_input(spark, tables_dir, "snapshot_switches"))
