"""Logged search requests and responses turned into tables.

Bodies are parsed once into ``map<string, variant>`` (see
``functions.jsonbody``). Request rows that repeat a ``request_id`` are
client retries and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.criteria import mask_expr
from ..functions.jsonbody import as_integer, as_text, is_json_string, object_members, parsed, variant_type

STATISTICS = "/statistics"
LOOKUP = "/imreciseSearch"

def _attrs():
    return F.array(*[F.lit(a) for a in ATTRIBUTES])


def distinct_requests(api_requests: DataFrame, endpoint: str | None = None) -> DataFrame:
    rows = api_requests if endpoint is None else api_requests.where(F.col("endpoint") == endpoint)
    return rows.dropDuplicates(["request_id"])


def _with_members(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_m", object_members(F.col("body")))


def criteria_columns(members: str) -> list:
    """The four criteria of a parsed body: text as decoded, other values as JSON text, '' where missing or null."""
    return [F.coalesce(as_text(F.try_element_at(members, F.lit(a))), F.lit("")).alias(a) for a in ATTRIBUTES]


def split_count_requests(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, unusable) /statistics requests.

    Usable rows carry request_id, client_id, received_at and the four
    criteria, never NULL: a string member as decoded, another non-null value
    as its JSON text, a missing or null member as ''. Unusable rows keep
    request_id, client_id, received_at and the body.
    """
    reqs = _with_members(distinct_requests(api_requests, STATISTICS))
    usable = reqs.where(F.col("_m").isNotNull()).select("request_id", "client_id", "received_at", *criteria_columns("_m"))
    unusable = reqs.where(F.col("_m").isNull()).select("request_id", "client_id", "received_at", "body")
    return usable, unusable


def parse_count_requests(api_requests: DataFrame) -> DataFrame:
    return split_count_requests(api_requests)[0]


def parse_lookup_requests(api_requests: DataFrame) -> DataFrame:
    """(request_id, client_id, received_at, field, query) per attribute member that is not null."""
    reqs = _with_members(distinct_requests(api_requests, LOOKUP))
    members = reqs.select("request_id", "client_id", "received_at",
                          F.explode(F.map_filter("_m", lambda k, v: F.array_contains(_attrs(), k)
                                                 & ~F.is_variant_null(v))).alias("field", "_v"))
    return members.select("request_id", "client_id", "received_at", "field", as_text(F.col("_v")).alias("query"))


def answerable_lookups(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answerable, rest) lookup requests as the page sends them.

    Answerable: a JSON object with exactly one member, its key one of the
    four attributes and its value a non-empty string.
    """
    reqs = _with_members(distinct_requests(api_requests, LOOKUP))
    one = F.size("_m") == 1
    key = F.map_keys("_m")[0]
    val = F.map_values("_m")[0]
    ok = (F.col("_m").isNotNull() & one & F.array_contains(_attrs(), key) & is_json_string(val)
          & (val.cast("string") != ""))
    flagged = reqs.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    good = flagged.where("_ok").select("request_id", "client_id", "received_at",
                                        key.alias("field"), val.cast("string").alias("query"))
    rest = flagged.where(~F.col("_ok")).select("request_id", "client_id", "received_at", "body")
    return good, rest


def malformed_request_bodies(api_requests: DataFrame) -> DataFrame:
    """Request bodies that break the page's shape, with the first failing check."""
    reqs = _with_members(distinct_requests(api_requests).where(F.col("endpoint").isin(STATISTICS, LOOKUP)))
    keys = F.map_keys("_m")
    values = F.map_values("_m")
    not_string = F.exists(values, lambda v: variant_type(v) != "STRING")
    stats_reason = (F.when(F.col("_m").isNull(), "not_object")
                    .when(F.size(F.array_except(_attrs(), keys)) > 0, "missing_key")
                    .when(F.size(F.array_except(keys, _attrs())) > 0, "unknown_key")
                    .when(not_string, "not_string"))
    lookup_reason = (F.when(F.col("_m").isNull(), "not_object")
                     .when(F.size("_m") != 1, "key_count")
                     .when(~F.array_contains(_attrs(), keys[0]), "unknown_key")
                     .when(not_string, "not_string")
                     .when(values[0].cast("string") == "", "empty"))
    reason = F.when(F.col("endpoint") == STATISTICS, stats_reason).otherwise(lookup_reason)
    return (reqs.select("request_id", "endpoint", "body", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def count_elements(body):
    """The elements of an array body that are objects with a whole ``count``, else NULL."""
    v = parsed(body)
    elements = F.when(variant_type(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    return F.filter(elements, lambda e: variant_type(e).startswith("OBJECT")
                    & as_integer(F.try_variant_get(e, "$.count", "variant")).isNotNull())


def parse_count_responses(api_responses: DataFrame) -> DataFrame:
    """(request_id, responded_at, year, count) per object element of an array body."""
    elems = api_responses.select("request_id", "responded_at", F.explode(count_elements(F.col("body"))).alias("_e"))
    year = as_integer(F.try_variant_get("_e", "$.year", "variant"))
    return elems.select("request_id", "responded_at",
                        F.when(year.between(-2147483648, 2147483647), year.cast("int")).alias("year"),
                        as_integer(F.try_variant_get("_e", "$.count", "variant")).alias("count"))


def suggestion_values(body):
    """The concatenated suggestion arrays of a lookup response body, else NULL.

    Usable: a JSON object whose member values are each an array or null;
    arrays of non-null members concatenated in member order, numbers as
    their JSON text, null elements as NULL.
    """
    m = object_members(body)
    usable = F.forall(F.map_values(m), lambda v: F.is_variant_null(v) | variant_type(v).startswith("ARRAY"))
    arrays = F.transform(F.filter(F.map_values(m), lambda v: ~F.is_variant_null(v)),
                         lambda v: F.try_variant_get(v, "$", "array<variant>"))
    return F.when(m.isNotNull() & usable, F.transform(F.flatten(arrays), lambda e: as_text(e)))


def flatten_suggestions(api_responses: DataFrame) -> DataFrame:
    """(request_id, responded_at, pos, value) over the concatenated arrays of a lookup body."""
    values = suggestion_values(F.col("body"))
    return (api_responses.select("request_id", "responded_at", F.posexplode(values).alias("pos", "value"))
            .select("request_id", "responded_at", F.col("pos").cast("int"), "value"))


def criteria_mask_usage(count_requests: DataFrame) -> DataFrame:
    """(mask, requests, clients) over usable /statistics requests."""
    return (count_requests.groupBy(mask_expr().alias("mask"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("client_id").alias("clients"))
            .orderBy("mask"))


def frequent_count_requests(count_requests: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent criteria combinations (ties by the criteria in binary order)."""
    combos = count_requests.groupBy(*ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("client_id").alias("clients"))
    top = combos.orderBy(F.desc("requests"), *ATTRIBUTES).limit(k)
    w = Window.orderBy(F.desc("requests"), *ATTRIBUTES)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *ATTRIBUTES, "requests", "clients")
