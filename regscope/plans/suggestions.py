"""Catalog and suggestion jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.criteria import criteria_predicate, normalize_criteria
from ..operators import catalog as cat
from ..operators import suggest as sg
from ..operators.records import ingest_records, yearly_count_cube
from ..operators.requests import parse_count_requests, parse_lookup_requests
from ..session import run_dir
from ..sources.published import Build, latest_set, publish_set
from ..sources.tables import has_table, publish, read_input, read_table
from .requests import PARSE_COUNT_REQUESTS_SQL

VALUE_CATALOG_SQL = """
SELECT DISTINCT field, value FROM (
  SELECT 'mit_number' AS field, mit_number AS value FROM registry_records
  UNION ALL SELECT 'mit_title', mit_title FROM registry_records
  UNION ALL SELECT 'mit_notation', mit_notation FROM registry_records
  UNION ALL SELECT 'mi_modification', mi_modification FROM registry_records)
WHERE value IS NOT NULL AND value <> ''
"""

CATALOG_VALUE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT record_id, mit_number, mit_title, mit_notation, mi_modification,
                  CAST(year(verified_on) AS INTEGER) AS year FROM registry_records),
v AS (SELECT 'mit_number' AS field, mit_number AS value, year FROM r
      UNION ALL SELECT 'mit_title', mit_title, year FROM r
      UNION ALL SELECT 'mit_notation', mit_notation, year FROM r
      UNION ALL SELECT 'mi_modification', mi_modification, year FROM r)
SELECT field, value, CAST(count(*) AS BIGINT) AS records, CAST(min(year) AS INTEGER) AS first_year,
       CAST(max(year) AS INTEGER) AS last_year, CAST(count(DISTINCT year) AS INTEGER) AS years
FROM v WHERE value IS NOT NULL AND value <> '' GROUP BY ALL
"""

# Substring suggestions for one (field, query), as DuckDB SQL.
SUGGEST_SQL = f"""
WITH c AS ({VALUE_CATALOG_SQL})
SELECT field, $query AS query, value, CAST(instr(lower(value), lower($query)) AS INTEGER) AS score,
       CAST(row_number() OVER (ORDER BY instr(lower(value), lower($query)), value COLLATE C) AS INTEGER) AS rank
FROM c WHERE field = $field AND $query <> '' AND instr(lower(value), lower($query)) > 0
QUALIFY rank <= 10
"""


# Distinct (field, query) lookups of usable /imreciseSearch bodies, as DuckDB SQL.
LOGGED_LOOKUPS_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_requests WHERE endpoint = '/imreciseSearch'),
j AS (SELECT request_id, CAST(body AS JSON) AS b FROM r
      WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'),
k AS (SELECT b, unnest(json_keys(b)) AS field FROM j),
m AS (SELECT field, json_extract(b, '$."' || field || '"') AS v FROM k
      WHERE field IN ('mit_number', 'mit_title', 'mit_notation', 'mi_modification'))
SELECT DISTINCT field,
       CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS query
FROM m WHERE json_type(v) <> 'NULL'
"""

# Top-10 substring suggestions of every logged lookup, as DuckDB SQL.
BATCH_SUGGEST_SQL = f"""
WITH lk AS ({LOGGED_LOOKUPS_SQL}), c AS ({VALUE_CATALOG_SQL})
SELECT lk.field, lk.query, c.value, CAST(instr(lower(c.value), lower(lk.query)) AS INTEGER) AS score,
       CAST(row_number() OVER (PARTITION BY lk.field, lk.query
                               ORDER BY instr(lower(c.value), lower(lk.query)), c.value COLLATE C) AS INTEGER) AS rank
FROM lk JOIN c ON c.field = lk.field
WHERE lk.query <> '' AND instr(lower(c.value), lower(lk.query)) > 0
QUALIFY rank <= 10
"""

# Yearly counts of every suggested value picked alone, as DuckDB SQL.
BATCH_COUNTS_FOR_SUGGESTIONS_SQL = f"""
WITH s AS ({BATCH_SUGGEST_SQL}),
r AS (SELECT DISTINCT record_id, mit_number, mit_title, mit_notation, mi_modification,
             CAST(year(verified_on) AS INTEGER) AS year FROM registry_records),
v AS (SELECT 'mit_number' AS field, mit_number AS value, year FROM r
      UNION ALL SELECT 'mit_title', mit_title, year FROM r
      UNION ALL SELECT 'mit_notation', mit_notation, year FROM r
      UNION ALL SELECT 'mi_modification', mi_modification, year FROM r)
SELECT s.field, s.query, s.value, s.rank, v.year, CAST(count(*) AS BIGINT) AS count
FROM s JOIN v ON s.field = v.field AND s.value = v.value GROUP BY ALL
"""

# The whole suggestion list of every text that typing some value passes, as DuckDB SQL.
KEYSTROKES_TO_SUGGESTION_SQL = f"""
WITH c AS ({VALUE_CATALOG_SQL}), p AS ({PARSE_COUNT_REQUESTS_SQL}),
t AS (SELECT field, value, k, lower(substr(value, 1, k)) AS q FROM c, range(1, 1200) r(k) WHERE k <= length(value)),
l AS (SELECT q.field, q.q, c.value FROM (SELECT DISTINCT field, q FROM t) q JOIN c ON c.field = q.field AND contains(lower(c.value), q.q)
      QUALIFY row_number() OVER (PARTITION BY q.field, q.q ORDER BY instr(lower(c.value), q.q), c.value COLLATE C) <= 10),
o AS (SELECT field, value, min(k) AS k FROM t JOIN l USING (field, q, value) GROUP BY ALL),
s AS (SELECT field, value, count(*) AS n FROM (
        SELECT 'mit_number' AS field, mit_number AS value FROM p UNION ALL SELECT 'mit_title', mit_title FROM p
        UNION ALL SELECT 'mit_notation', mit_notation FROM p UNION ALL SELECT 'mi_modification', mi_modification FROM p) GROUP BY ALL)
SELECT field, value, CAST(k AS INTEGER) AS keystrokes, CAST(coalesce(n, 0) AS BIGINT) AS searches
FROM c LEFT JOIN o USING (field, value) LEFT JOIN s USING (field, value)
"""


def _catalog(spark, tables_dir):
    return cat.value_catalog(read_input(spark, tables_dir, "registry_records"))


def _lookups(spark, tables_dir):
    lk = parse_lookup_requests(read_input(spark, tables_dir, "api_requests"))
    return lk.where(F.col("query") != "").select("field", "query").distinct()


def value_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-blank values of each search attribute."""
    return _catalog(spark, tables_dir)


def catalog_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ingest_records(read_input(spark, tables_dir, "registry_records"))
    return cat.catalog_value_counts(recs)


def suggest(spark: SparkSession, tables_dir: str, field: str = "mit_title", query: str = "",
            mode: str = "contains", limit: int | None = 10) -> DataFrame:
    """Suggestions of one field for one typed text."""
    if field not in ATTRIBUTES:
        raise ValueError(f"unknown search attribute: {field}")
    return sg.suggest(_catalog(spark, tables_dir), field, query, mode=mode, limit=limit)


def suggest_fuzzy(spark: SparkSession, tables_dir: str, field: str = "mit_title", query: str = "") -> DataFrame:
    return suggest(spark, tables_dir, field, query, mode="fuzzy")


def short_text_index(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The stored suggestions of short texts under ``out_dir``, built if there are none yet."""
    path = f"{out_dir}/index"
    if has_table(spark, path):
        return read_table(spark, path)
    return publish(sg.short_query_index(_catalog(spark, tables_dir)), path)


def batch_suggest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, search_dir: str | None = None) -> DataFrame:
    """Top-10 substring suggestions of every logged lookup, written keyed by (field, query).

    ``search_dir`` is where ``publish_search_tables`` put its tables, if it ran:
    short texts are then read from their index, and only longer ones are ranked.
    """
    out = out_dir or run_dir(spark, "batch_suggest")
    if search_dir is None:
        result = sg.batch_suggest(_catalog(spark, tables_dir), _lookups(spark, tables_dir))
    else:
        tables = latest_set(spark, f"{search_dir}/search")
        result = sg.batch_suggest(tables["value_counts"].select("field", "value"), _lookups(spark, tables_dir), index=tables["short_text_suggestions"])
    return publish(result.repartition("field", "query").sortWithinPartitions("field", "query", "rank"),
                   f"{out}/suggestions")


def batch_suggest_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.batch_suggest_fuzzy(_catalog(spark, tables_dir), _lookups(spark, tables_dir))


def suggest_with_fuzzy_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.suggest_with_fuzzy_fallback(_catalog(spark, tables_dir), _lookups(spark, tables_dir))


def nest_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lookups = _lookups(spark, tables_dir)
    return sg.nest_suggestions(lookups, sg.batch_suggest(_catalog(spark, tables_dir), lookups))


def counts_for_suggestions(spark: SparkSession, tables_dir: str, field: str = "mit_title", query: str = "",
                           criteria: Mapping[str, str | None] | None = None) -> DataFrame:
    """Yearly counts as if each suggestion were picked, the other criteria kept."""
    others = {k: v for k, v in normalize_criteria(criteria).items() if k != field}
    raw = read_input(spark, tables_dir, "registry_records")
    top = sg.suggest(cat.value_catalog(raw), field, query).select("value", "rank")
    pred = criteria_predicate(others)
    rows = raw.where(pred) if pred is not None else raw
    # At most ten suggestions, so broadcasting them is bounded.
    matched = ingest_records(rows.join(F.broadcast(top.withColumnRenamed("value", field)), field))
    recs = matched.select("record_id", F.col(field).alias("value"), "year")
    ranks = top.select("value", "rank")
    counts = recs.groupBy("value", "year").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(F.broadcast(ranks), "value").select(
        F.lit(field).alias("field"), F.lit(query).alias("query"), "value", "rank", "year", "count")


def batch_counts_for_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged lookup and suggestion, yearly counts of that value picked alone."""
    raw = read_input(spark, tables_dir, "registry_records")
    sugg = sg.batch_suggest(cat.value_catalog(raw), _lookups(spark, tables_dir))
    per_year = cat.value_year_counts(ingest_records(raw)).withColumnRenamed("records", "count")
    return sugg.join(per_year, ["field", "value"]).select("field", "query", "value", "rank", "year",
                                                          F.col("count").cast("long"))


def suggestion_index_short_queries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-10 suggestions for every 1- to 3-character text of the catalog, written as a table."""
    out = out_dir or run_dir(spark, "suggestion_index_short_queries")
    index = sg.short_query_index(_catalog(spark, tables_dir))
    return publish(index, f"{out}/index")


#: The tables behind both endpoints. The last three are made from the first as it was written, so all hold the same rows.
SEARCH_TABLES = {
    "value_counts": Build(lambda tables: cat.catalog_value_counts(tables["records"])),
    "short_text_suggestions": Build(lambda tables: sg.short_query_index(cat.value_catalog(tables["records"])), ("field",)),
    "yearly_counts": Build(lambda tables: yearly_count_cube(tables["records"]), ("mask",)),
}


def publish_search_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build all tables that searches are answered from, publish them together, and return their row counts.

    ``sources.published.latest_set`` gives readers the newest complete set, and
    ``operators.serving`` answers requests from it.
    """
    out = out_dir or run_dir(spark, "publish_search_tables")
    records = Build(lambda _: ingest_records(read_input(spark, tables_dir, "registry_records")))
    tables = publish_set(spark, f"{out}/search", {"records": records, **SEARCH_TABLES})
    counts = [tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in ("records", *SEARCH_TABLES)]
    return reduce(DataFrame.union, counts)


def keystrokes_to_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each catalog value must be typed until it is suggested, and how many requests searched for it."""
    searches = cat.attribute_values(parse_count_requests(read_input(spark, tables_dir, "api_requests")))
    return sg.keystrokes_to_suggestion(_catalog(spark, tables_dir), searches)
