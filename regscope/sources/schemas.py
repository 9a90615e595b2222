"""Declared schemas of the registry and the search-service logs.

Every reader passes one of these, so no job depends on schema inference.
"""

from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

REGISTRY_RECORDS = StructType([
    StructField("record_id", LongType()),
    StructField("mit_number", StringType()),
    StructField("mit_title", StringType()),
    StructField("mit_notation", StringType()),
    StructField("mi_modification", StringType()),
    StructField("mi_serial", StringType()),
    StructField("verified_on", DateType()),
    StructField("loaded_at", TimestampType()),
])

INPUT_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("client_id", LongType()),
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("field", StringType()),
    StructField("value", StringType()),
])

API_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("client_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("endpoint", StringType()),
    StructField("body", StringType()),
])

API_RESPONSES = StructType([
    StructField("request_id", LongType()),
    StructField("responded_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

SEARCH_FIELDS = StructType([
    StructField("name", StringType()),
    StructField("label", StringType()),
    StructField("criterion_pos", IntegerType()),
    StructField("result_pos", IntegerType()),
    StructField("criterion_enabled", BooleanType()),
])

SNAPSHOT_SWITCHES = StructType([
    StructField("switch_id", LongType()),
    StructField("live_from", TimestampType()),
    StructField("loaded_until", TimestampType()),
])

SCHEMAS = {
    "registry_records": REGISTRY_RECORDS,
    "input_events": INPUT_EVENTS,
    "api_requests": API_REQUESTS,
    "api_responses": API_RESPONSES,
    "search_fields": SEARCH_FIELDS,
    "snapshot_switches": SNAPSHOT_SWITCHES,
}
