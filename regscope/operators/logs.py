"""Service health and usage from the request and response logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.criteria import mask_expr
from ..functions.jsonbody import is_json_string, object_members
from .requests import (LOOKUP, STATISTICS, answerable_lookups, count_elements, criteria_columns, distinct_requests,
                       suggestion_values)
from .answers import latest_ok_responses


def _ms_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1000.0


def unanswered_requests(api_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Per endpoint and UTC day of arrival: requests and those without any logged response."""
    answered = api_responses.select("request_id").distinct().withColumn("_answered", F.lit(1))
    reqs = distinct_requests(api_requests).join(answered, "request_id", "left")
    return reqs.groupBy("endpoint", F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.when(F.col("_answered").isNull(), 1).otherwise(0)).cast("long").alias("unanswered"))


def failed_responses_by_day(api_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Responses per endpoint, UTC day of responding and status (repeats count)."""
    endpoints = distinct_requests(api_requests).select("request_id", "endpoint")
    return (api_responses.join(endpoints, "request_id")
            .groupBy("endpoint", F.to_date("responded_at").alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("responses")))


def response_time_quantiles(api_requests: DataFrame, api_responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per endpoint: samples and approximate p50, p90, p99 of responded_at - received_at (ms)."""
    reqs = distinct_requests(api_requests).select("request_id", "endpoint", "received_at")
    samples = api_responses.join(reqs, "request_id").select(
        "endpoint", _ms_between("responded_at", "received_at").alias("ms"))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return (samples.groupBy("endpoint").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("endpoint", "samples", *[F.col("_q")[i].cast("double").alias(n)
                                            for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms"))]))


def daily_latency(count_requests: DataFrame, api_responses: DataFrame, accuracy: int = 1000) -> DataFrame:
    """(day, mask, samples, total_us, max_us, sketch): response times of one UTC day per combination of filled criteria.

    The sketches of several days can be merged, so a report over any period
    needs no pass over the logs.
    """
    asked = count_requests.select("request_id", F.unix_micros("received_at").alias("asked"), mask_expr().alias("mask"))
    us = F.unix_micros("responded_at") - F.col("asked")
    day = F.date_from_unix_date(F.floor(F.unix_micros("responded_at") / 86.4e9).cast("int"))
    return (api_responses.select("request_id", "responded_at").join(asked, "request_id")
            .groupBy(day.alias("day"), "mask").agg(
                F.count(F.lit(1)).alias("samples"), F.sum(us).alias("total_us"), F.max(us).alias("max_us"),
                F.kll_sketch_agg_double(us / 1000.0, accuracy).alias("sketch")))


def latency_by_mask(daily: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per mask, over the given days: samples, exact mean and maximum, and approximate p50 and p95, in milliseconds."""
    merged = daily.groupBy("mask").agg(
        F.sum("samples").alias("samples"), F.sum("total_us").alias("total_us"), F.max("max_us").alias("max_us"),
        F.kll_merge_agg_double("sketch", accuracy).alias("sketch"))
    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    return merged.select("mask", "samples", (F.col("total_us") / F.col("samples") / 1000.0).alias("mean_ms"), (F.col("max_us") / 1000.0).alias("max_ms"),
                         quantile(0.5).alias("p50_ms"), quantile(0.95).alias("p95_ms"))


def next_statistics(api_requests: DataFrame, window_seconds: int) -> DataFrame:
    """(request_id, s_id): the client's first /statistics request after each lookup, if it comes within the window.

    Requests are sorted by client and hour, and one row per client and hour links the hours.
    """
    at = F.unix_micros("received_at")
    line = distinct_requests(api_requests).select("request_id", "client_id", "endpoint", at.alias("at"), F.floor(at / 3.6e9).alias("hour"))
    search = F.when(F.col("endpoint") == STATISTICS, F.struct("at", "request_id"))
    later = Window.partitionBy("client_id", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    hours = Window.partitionBy("client_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    links = line.groupBy("client_id", "hour").agg(F.min(search).alias("first")).select("client_id", "hour", F.min("first").over(hours).alias("after"))
    found = (line.withColumn("next", F.min(search).over(later)).where(F.col("endpoint") == LOOKUP).join(links, ["client_id", "hour"])
             .select("request_id", "at", F.coalesce("next", "after").alias("next")))
    return found.where(F.col("next.at") - F.col("at") <= window_seconds * 1_000_000).select("request_id", F.col("next.request_id").alias("s_id"))


def answered_lookups(api_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Answerable /imreciseSearch requests with the values that their latest status-200 response suggests (ties: greatest body)."""
    lookups, _ = answerable_lookups(api_requests)
    return lookups.join(latest_ok_responses(api_responses).select("request_id", "body"), "request_id").select(
        "request_id", "client_id", "received_at", "field", "query", suggestion_values(F.col("body")).alias("suggested"))


def lookup_followups(api_requests: DataFrame, api_responses: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Answered lookups with their suggested values and the value the user then picked.

    The follow-up is the client's first /statistics request received after the lookup and within the
    window (ties: smallest request_id). ``picked`` is that request's member for
    the lookup's field when it is a string equal to one suggested value, else NULL.
    """
    lk = answered_lookups(api_requests, api_responses)
    stats = distinct_requests(api_requests, STATISTICS).select(F.col("request_id").alias("s_id"), F.col("body").alias("s_body"))
    follow = next_statistics(api_requests, window_seconds).join(stats, "s_id").select("request_id", object_members(F.col("s_body")).alias("_f"))
    out = lk.join(follow, "request_id", "left")
    member = F.try_element_at(F.col("_f"), F.col("field"))
    hit = is_json_string(member) & F.array_contains(F.col("suggested"), member.cast("string"))
    return out.select("request_id", "client_id", "received_at", "field", "query", "suggested",
                      F.when(F.coalesce(hit, F.lit(False)), member.cast("string")).alias("picked"))


def suggestion_pick_rate(api_requests: DataFrame, api_responses: DataFrame,
                         window_seconds: int = 300) -> DataFrame:
    """Per field: answered lookups and how many were followed by a pick of a suggested value."""
    follow = lookup_followups(api_requests, api_responses, window_seconds)
    return follow.groupBy("field").agg(
        F.count(F.lit(1)).alias("lookups"), F.count("picked").alias("picked")).select(
        "field", "lookups", "picked", (F.col("picked") / F.col("lookups")).cast("double").alias("pick_rate"))


def suggestion_match_kinds(api_requests: DataFrame, api_responses: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """How the suggested values relate to the typed text, per field, and how many of them the catalog holds.

    Case is ignored. A value that starts with the text is a 'prefix' match, one
    that has it elsewhere 'contains' it, and one within ``max_distance`` edits is 'fuzzy'.
    """
    text, value = F.col("text"), F.lower("value")
    kind = (F.when(value.startswith(text), "prefix").when(F.contains(value, text), "contains")
            .when(F.levenshtein(value, text, max_distance) >= 0, "fuzzy").otherwise("other"))
    suggested = (answered_lookups(api_requests, api_responses).select("field", F.lower("query").alias("text"), F.explode("suggested").alias("value"))
                 .where(F.col("value").isNotNull()).groupBy("field", "text", "value").agg(F.count(F.lit(1)).alias("n")))
    values = suggested.groupBy("field", kind.alias("kind"), "value").agg(F.sum("n").alias("n"))
    known = catalog.select("field", "value", F.lit(True).alias("known"))
    return values.join(known, ["field", "value"], "left").groupBy("field", "kind").agg(
        F.sum("n").alias("suggestions"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("in_catalog"))


def search_log(api_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """One row per request with its criteria, its latest response and the number of rows in it.

    Criteria are NULL when the body isn't a JSON object; status, time and rows
    are NULL when there was no response.
    """
    asked = distinct_requests(api_requests).withColumn("_m", object_members(F.col("body")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86.4e9).cast("int"))
    asked = asked.select("request_id", "client_id", "received_at", day.alias("day"), "endpoint", F.col("_m").isNotNull().alias("usable"),
                         *[F.when(F.col("_m").isNotNull(), c).alias(a) for a, c in zip(ATTRIBUTES, criteria_columns("_m"))])
    answers = api_responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("answers"), F.max(F.struct("responded_at", "body", "status")).alias("_r")).select(
        "request_id", "answers", "_r.responded_at", "_r.body", "_r.status")
    size = lambda rows: F.coalesce(F.when(rows.isNotNull(), F.size(rows)), F.lit(0))
    rows = F.when(F.col("endpoint") == STATISTICS, size(count_elements(F.col("body")))).otherwise(size(suggestion_values(F.col("body"))))
    return asked.join(answers, "request_id", "left").select(
        *asked.columns, F.coalesce("answers", F.lit(0)).alias("answers"), "status", _ms_between("responded_at", "received_at").alias("response_ms"),
        F.when(F.col("answers").isNotNull(), rows).cast("long").alias("result_rows"))
