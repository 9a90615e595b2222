"""What clients do, from both logs on one timeline, cut into sessions.

A client's actions are windowed by the hour. One row per client and hour, with
its first and last actions, links the hours, so a busy client is spread over
many tasks. Times are in microseconds here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .debounce import distinct_events
from .logs import lookup_followups
from .requests import LOOKUP, STATISTICS, distinct_requests

HOUR_US = 3_600_000_000
PAUSE_US = 300_000_000


def actions(input_events: DataFrame, api_requests: DataFrame) -> DataFrame:
    """(client_id, at, kind, request_id) of every edit, lookup and search, each once."""
    edits = distinct_events(input_events).select(
        "client_id", F.unix_micros("ts").alias("at"), F.lit("edit").alias("kind"), F.lit(None).cast("long").alias("request_id"))
    kind = F.when(F.col("endpoint") == STATISTICS, "search").when(F.col("endpoint") == LOOKUP, "lookup")
    requests = distinct_requests(api_requests).select("client_id", F.unix_micros("received_at"), kind.alias("kind"), "request_id")
    return edits.union(requests)


def with_sessions(timeline: DataFrame, pause_us: int = PAUSE_US) -> DataFrame:
    """Adds ``session_start``, and ``typed_before``: when the client last typed before the action, in any session.

    A pause longer than ``pause_us`` begins a session.
    """
    hour = Window.partitionBy("client_id", "hour").orderBy("at")
    line = (timeline.withColumn("hour", F.floor(F.col("at") / F.lit(HOUR_US)))
            .withColumn("typed", F.when(F.col("kind") != "search", F.col("at")))
            .withColumn("begins", F.when(F.col("at") - F.lag("at").over(hour) > pause_us, F.col("at")))
            .withColumn("session", F.max("begins").over(hour))
            .withColumn("typed_before", F.max("typed").over(hour.rangeBetween(Window.unboundedPreceding, -1))))
    hours = Window.partitionBy("client_id").orderBy("hour")
    before = hours.rowsBetween(Window.unboundedPreceding, -1)
    paused = F.coalesce(F.col("first") - F.lag("last").over(hours) > pause_us, F.lit(True))
    links = (line.groupBy("client_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"),
                                                   F.max("begins").alias("begins"), F.max("typed").alias("typed"))
             .withColumn("opens", F.when(paused, F.col("first")))
             .select("client_id", "hour", F.coalesce("opens", F.max(F.coalesce("begins", "opens")).over(before)).alias("carried_session"),
                     F.max("typed").over(before).alias("carried_typed")))
    return line.join(links, ["client_id", "hour"]).select(
        *timeline.columns, "typed", F.coalesce("session", "carried_session").alias("session_start"),
        F.coalesce("typed_before", "carried_typed").alias("typed_before"))


def lookup_to_count_funnel(input_events: DataFrame, api_requests: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Per client session: edits, lookups, picks, searches made after typing, and whether one ends it."""
    picked = lookup_followups(api_requests, api_responses).where(F.col("picked").isNotNull()).select("request_id", F.lit(1).alias("pick"))
    line, asked = actions(input_events, api_requests), F.col("request_id").isNotNull()
    # Edits have no request_id, and a join on it would send them all to one task.
    line = with_sessions(line.where(asked).join(picked, "request_id", "left").unionByName(
        line.where(~asked).withColumn("pick", F.lit(None).cast("int"))))
    searched = F.col("kind") == "search"
    count = lambda condition: F.count(F.when(condition, 1))
    sessions = line.groupBy("client_id", "session_start").agg(
        count(F.col("kind") == "edit").alias("edits"), count(F.col("kind") == "lookup").alias("lookups"), F.count("pick").alias("picks"),
        count(searched & (F.col("typed_before") >= F.col("session_start"))).alias("searches"),
        F.coalesce(F.max(F.when(searched, F.col("at"))) > F.max("typed"), F.lit(False)).alias("ends_in_search"))
    return sessions.withColumn("session_start", F.timestamp_micros("session_start"))
