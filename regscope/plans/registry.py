"""Registry jobs: ingest, filters, yearly counts, the cube and profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ..functions.criteria import normalize_criteria
from ..operators import clusters, directory, learn, profile, records, spellings
from ..session import run_dir, shared_dir
from ..sources import tables
from ..sources.tables import publish, read_input

# Records de-duplicated by record_id with the derived year, as DuckDB SQL.
RECORDS_SQL = """
SELECT DISTINCT record_id, mit_number, mit_title, mit_notation, mi_modification,
       CAST(year(verified_on) AS INTEGER) AS year, verified_on, loaded_at
FROM registry_records
"""

# Exact-criteria predicate over a records relation; blank criteria are ''.
EXACT_WHERE_SQL = """
($mit_number = '' OR mit_number = $mit_number) AND ($mit_title = '' OR mit_title = $mit_title)
AND ($mit_notation = '' OR mit_notation = $mit_notation)
AND ($mi_modification = '' OR mi_modification = $mi_modification)
"""

CONTAINS_WHERE_SQL = """
($mit_number = '' OR contains(lower(mit_number), lower($mit_number)))
AND ($mit_title = '' OR contains(lower(mit_title), lower($mit_title)))
AND ($mit_notation = '' OR contains(lower(mit_notation), lower($mit_notation)))
AND ($mi_modification = '' OR contains(lower(mi_modification), lower($mi_modification)))
"""

INGEST_RECORDS_SQL = RECORDS_SQL

FILTER_RECORDS_SQL = f"SELECT * FROM ({RECORDS_SQL}) r WHERE {EXACT_WHERE_SQL}"

FILTER_RECORDS_CONTAINS_SQL = f"SELECT * FROM ({RECORDS_SQL}) r WHERE {CONTAINS_WHERE_SQL}"

COUNT_BY_YEAR_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS count FROM ({RECORDS_SQL}) r
GROUP BY year ORDER BY year NULLS LAST
"""

YEARLY_COUNTS_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS count FROM ({RECORDS_SQL}) r
WHERE {EXACT_WHERE_SQL} GROUP BY year ORDER BY year NULLS LAST
"""

YEARLY_COUNTS_CONTAINS_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS count FROM ({RECORDS_SQL}) r
WHERE {CONTAINS_WHERE_SQL} GROUP BY year ORDER BY year NULLS LAST
"""

YEARLY_COUNTS_FOR_YEAR_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS count FROM ({RECORDS_SQL}) r
WHERE {EXACT_WHERE_SQL} AND year = $year GROUP BY year
"""

YEARLY_COUNT_CUBE_SQL = f"""
WITH r AS ({RECORDS_SQL}),
c AS (
  SELECT nullif(mit_number, '') AS mit_number, nullif(mit_title, '') AS mit_title,
         nullif(mit_notation, '') AS mit_notation, nullif(mi_modification, '') AS mi_modification, year
  FROM r),
masks AS (SELECT CAST(m AS INTEGER) AS mask FROM range(16) t(m))
SELECT mask,
       CASE WHEN mask & 1 > 0 THEN mit_number END AS mit_number,
       CASE WHEN mask & 2 > 0 THEN mit_title END AS mit_title,
       CASE WHEN mask & 4 > 0 THEN mit_notation END AS mit_notation,
       CASE WHEN mask & 8 > 0 THEN mi_modification END AS mi_modification,
       year, CAST(count(*) AS BIGINT) AS count
FROM c JOIN masks ON (mask & 1 = 0 OR mit_number IS NOT NULL) AND (mask & 2 = 0 OR mit_title IS NOT NULL)
                 AND (mask & 4 = 0 OR mit_notation IS NOT NULL) AND (mask & 8 = 0 OR mi_modification IS NOT NULL)
GROUP BY ALL
"""

DUPLICATE_RECORDS_SQL = """
SELECT record_id, CAST(count(*) AS BIGINT) AS copies FROM registry_records
GROUP BY record_id HAVING count(*) > 1
"""

YEAR_OVER_YEAR_COUNTS_SQL = f"""
WITH c AS (
  SELECT mit_number, year, count(*) AS count FROM ({RECORDS_SQL}) r
  WHERE mit_number IS NOT NULL AND mit_number <> '' AND year IS NOT NULL GROUP BY ALL)
SELECT a.mit_number, a.year, CAST(a.count AS BIGINT) AS count,
       CAST(coalesce(b.count, 0) AS BIGINT) AS prev_count, CAST(a.count - coalesce(b.count, 0) AS BIGINT) AS change
FROM c a LEFT JOIN c b ON a.mit_number = b.mit_number AND b.year = a.year - 1
"""

TOP_TYPES_PER_YEAR_SQL = f"""
WITH c AS (
  SELECT year, mit_number, count(*) AS count FROM ({RECORDS_SQL}) r
  WHERE mit_number IS NOT NULL AND mit_number <> '' AND year IS NOT NULL GROUP BY ALL)
SELECT year, CAST(rank AS INTEGER) AS rank, mit_number, CAST(count AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY count DESC, mit_number COLLATE C) AS rank FROM c)
WHERE rank <= 10
"""

NEW_VALUES_PER_YEAR_SQL = """
WITH v AS (
  SELECT 'mit_number' AS field, mit_number AS value, year(verified_on) AS y FROM registry_records
  UNION ALL SELECT 'mit_title', mit_title, year(verified_on) FROM registry_records
  UNION ALL SELECT 'mit_notation', mit_notation, year(verified_on) FROM registry_records
  UNION ALL SELECT 'mi_modification', mi_modification, year(verified_on) FROM registry_records),
f AS (SELECT field, value, min(y) AS year FROM v WHERE value IS NOT NULL AND value <> '' AND y IS NOT NULL GROUP BY ALL)
SELECT field, CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS new_values FROM f GROUP BY ALL
"""

YEAR_COMPLETENESS_BY_LOAD_MONTH_SQL = f"""
WITH m AS (SELECT year, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS load_month, count(*) AS loaded
           FROM ({RECORDS_SQL}) r GROUP BY ALL),
s AS (SELECT *, sum(loaded) OVER (PARTITION BY year ORDER BY load_month) AS so_far, sum(loaded) OVER (PARTITION BY year) AS total FROM m)
SELECT year, load_month, CAST(loaded AS BIGINT) AS loaded, CAST(so_far AS BIGINT) AS loaded_so_far, CAST(so_far AS DOUBLE) / total AS share FROM s
"""

# White-space characters, inside a character class.
_SPACES = r"\s\v\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

_NORM_SQL = f"trim(regexp_replace(replace(lower(value), 'ё', 'е'), '[{_SPACES}]+', ' ', 'g'))"

STANDARDIZE_RECORD_SPELLINGS_SQL = f"""
WITH r AS ({RECORDS_SQL}),
v AS (SELECT record_id, 'mit_number' AS field, mit_number AS value FROM r UNION ALL SELECT record_id, 'mit_title', mit_title FROM r
      UNION ALL SELECT record_id, 'mit_notation', mit_notation FROM r UNION ALL SELECT record_id, 'mi_modification', mi_modification FROM r),
n AS (SELECT field, value, {_NORM_SQL} AS norm, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT field, value, CASE WHEN norm = '' THEN value ELSE first_value(value) OVER (
        PARTITION BY field, norm ORDER BY n DESC, value COLLATE C) END AS standard FROM n),
o AS (SELECT record_id, v.field, v.value, s.standard FROM v LEFT JOIN s ON v.field = s.field AND v.value = s.value),
p AS (SELECT record_id, max(standard) FILTER (WHERE field = 'mit_number') AS mit_number, max(standard) FILTER (WHERE field = 'mit_title') AS mit_title,
             max(standard) FILTER (WHERE field = 'mit_notation') AS mit_notation,
             max(standard) FILTER (WHERE field = 'mi_modification') AS mi_modification,
             CAST(count(*) FILTER (WHERE value <> standard) AS INTEGER) AS changed FROM o GROUP BY record_id)
SELECT record_id, p.mit_number, p.mit_title, p.mit_notation, p.mi_modification, r.year, p.changed FROM p JOIN r USING (record_id)
"""

# Of each type, every attribute's values with their counts.
TYPE_DIRECTORY_SQL = f"""
WITH r AS (SELECT regexp_replace(mit_number, '[{_SPACES}-]+', '', 'g') AS type, * FROM ({RECORDS_SQL}) r),
v AS (SELECT type, 'mit_number' AS field, mit_number AS value FROM r UNION ALL SELECT type, 'mit_title', mit_title FROM r
      UNION ALL SELECT type, 'mit_notation', mit_notation FROM r UNION ALL SELECT type, 'mi_modification', mi_modification FROM r),
n AS (SELECT type, field, value, count(*) AS n FROM v WHERE regexp_matches(value, '[^{_SPACES}]') GROUP BY ALL),
t AS (SELECT type, field, list(value ORDER BY n DESC, value COLLATE C)[1] AS usual, list(value ORDER BY value COLLATE C) AS found FROM n GROUP BY ALL)
SELECT max(usual) FILTER (WHERE field = 'mit_number') AS mit_number, max(usual) FILTER (WHERE field = 'mit_title') AS mit_title,
       max(usual) FILTER (WHERE field = 'mit_notation') AS mit_notation, coalesce(max(found) FILTER (WHERE field = 'mi_modification'), []) AS modifications,
       CAST((SELECT count(*) FROM r WHERE r.type = t.type) AS BIGINT) AS records,
       (SELECT min(year) FROM r WHERE r.type = t.type) AS first_year, (SELECT max(year) FROM r WHERE r.type = t.type) AS last_year
FROM t WHERE type <> '' GROUP BY type
"""

FILL_MISSING_ATTRIBUTES_SQL = f"""
WITH r AS (SELECT *, NOT coalesce(regexp_matches(mit_number, '[^{_SPACES}]'), false) AS a, NOT coalesce(regexp_matches(mit_title, '[^{_SPACES}]'), false) AS b,
                  NOT coalesce(regexp_matches(mit_notation, '[^{_SPACES}]'), false) AS c FROM ({RECORDS_SQL}) r),
n AS (SELECT mit_number, mit_title, mit_notation, count(*) AS n FROM r WHERE NOT (a OR b OR c) GROUP BY ALL),
x AS (SELECT mit_title, mit_notation, list(mit_number ORDER BY n DESC, mit_number COLLATE C)[1] AS v FROM n GROUP BY ALL),
y AS (SELECT mit_number, mit_notation, list(mit_title ORDER BY n DESC, mit_title COLLATE C)[1] AS v FROM n GROUP BY ALL),
z AS (SELECT mit_number, mit_title, list(mit_notation ORDER BY n DESC, mit_notation COLLATE C)[1] AS v FROM n GROUP BY ALL)
SELECT record_id, coalesce(x.v, r.mit_number) AS mit_number, coalesce(y.v, r.mit_title) AS mit_title, coalesce(z.v, r.mit_notation) AS mit_notation,
       mi_modification, year, CASE WHEN x.v IS NOT NULL THEN 'mit_number' WHEN y.v IS NOT NULL THEN 'mit_title' WHEN z.v IS NOT NULL THEN 'mit_notation' END AS filled
FROM r LEFT JOIN x ON a AND NOT b AND NOT c AND r.mit_title = x.mit_title AND r.mit_notation = x.mit_notation
       LEFT JOIN y ON b AND NOT a AND NOT c AND r.mit_number = y.mit_number AND r.mit_notation = y.mit_notation
       LEFT JOIN z ON c AND NOT a AND NOT b AND r.mit_number = z.mit_number AND r.mit_title = z.mit_title
"""

# Growth from each age to the next, counted anew from the records for every year and age.
LATE_ADJUSTED_YEAR_COUNTS_SQL = f"""
WITH r AS (SELECT year, 12 * year(loaded_at AT TIME ZONE 'UTC') + month(loaded_at AT TIME ZONE 'UTC') - 1 - 12 * year AS age
           FROM ({RECORDS_SQL}) r WHERE year IS NOT NULL),
y AS (SELECT year, count(*) AS count, (SELECT max(age + 12 * year) FROM r) - 12 * year AS last FROM r GROUP BY year),
k AS (SELECT y.year, last, k FROM y, range(-2000, 2000) t(k) WHERE k < last AND k >= (SELECT min(last) FROM y)),
c AS (SELECT k.year, k, count(*) FILTER (WHERE age <= k) AS now, count(*) FILTER (WHERE age <= k + 1) AS next FROM k JOIN r USING (year) GROUP BY ALL),
g AS (SELECT k, CASE WHEN sum(now) > 0 THEN sum(next) / sum(now) ELSE 1 END AS g FROM c GROUP BY k),
e AS (SELECT year, count, count * coalesce((SELECT product(g) FROM g WHERE k >= last), 1) AS expected FROM y)
SELECT year, CAST(count AS BIGINT) AS count, CAST(expected AS DOUBLE) AS expected_count, CAST(count / expected AS DOUBLE) AS completeness FROM e
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.ingest_records(read_input(spark, tables_dir, "registry_records"))


def ingest_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the registry export into the records table (one row per record_id) and write it."""
    out = out_dir or run_dir(spark, "ingest_records")
    return publish(_records(spark, tables_dir), f"{out}/records")


def filter_records(spark: SparkSession, tables_dir: str, criteria: Mapping[str, str | None] | None = None,
                   match: str = "exact") -> DataFrame:
    """Records satisfying every non-blank criterion."""
    normalize_criteria(criteria)
    return records.filter_records(read_input(spark, tables_dir, "registry_records"), criteria, match)


def filter_records_contains(spark: SparkSession, tables_dir: str,
                            criteria: Mapping[str, str | None] | None = None) -> DataFrame:
    return filter_records(spark, tables_dir, criteria, match="contains")


def yearly_counts(spark: SparkSession, tables_dir: str, criteria: Mapping[str, str | None] | None = None,
                  match: str = "exact", year: int | None = None) -> DataFrame:
    """The statistics request: records per verification year matching the criteria."""
    normalize_criteria(criteria)
    return records.yearly_counts(read_input(spark, tables_dir, "registry_records"), criteria, match, year)


def yearly_counts_contains(spark: SparkSession, tables_dir: str,
                           criteria: Mapping[str, str | None] | None = None) -> DataFrame:
    return yearly_counts(spark, tables_dir, criteria, match="contains")


def yearly_counts_for_year(spark: SparkSession, tables_dir: str, criteria: Mapping[str, str | None] | None = None,
                           year: int = 2020) -> DataFrame:
    return yearly_counts(spark, tables_dir, criteria, year=year)


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per verification year over the whole registry."""
    return records.count_by_year(_records(spark, tables_dir).select("record_id", "year"))


def yearly_count_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly counts for all value combinations of all 16 attribute subsets, written as a table."""
    out = out_dir or run_dir(spark, "yearly_count_cube")
    cube = records.yearly_count_cube(_records(spark, tables_dir))
    return publish(cube, f"{out}/cube", partition_by=["mask"]).select(
        "mask", "mit_number", "mit_title", "mit_notation", "mi_modification", "year", "count")


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_records(read_input(spark, tables_dir, "registry_records"))


def record_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.record_field_quality(read_input(spark, tables_dir, "registry_records"))


def year_over_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.year_over_year_counts(_records(spark, tables_dir))


def top_types_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profile.top_types_per_year(_records(spark, tables_dir), k)


def new_values_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.new_values_per_year(read_input(spark, tables_dir, "registry_records"))


def title_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.title_spelling_variants(_records(spark, tables_dir))


def approx_distinct_values_per_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_values_per_field(read_input(spark, tables_dir, "registry_records"))


def fuzzy_title_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type names chained by one-character spelling differences, grouped into clusters."""
    shared_dir(spark)
    return clusters.fuzzy_title_clusters(read_input(spark, tables_dir, "registry_records"))


def yearly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's record count per type number from a linear trend of its yearly history."""
    return learn.yearly_count_forecast(_records(spark, tables_dir))


def label_counts(spark: SparkSession, tables_dir: str, criteria: Mapping[str, str | None] | None = None) -> DataFrame:
    """The statistics result with the page's column labels, count first, then year."""
    counts = yearly_counts(spark, tables_dir, criteria)
    return records.label_counts(counts, read_input(spark, tables_dir, "search_fields"))


def read_records(spark: SparkSession, tables_dir: str, table: str, columns: Mapping[str, str],
                 date_col: str | None = None) -> DataFrame:
    """Any table of the folder as searchable records, each attribute supplied by the column named for it."""
    return tables.read_records(spark, tables.table_path(tables_dir, table), dict(columns), date_col)


def standardize_record_spellings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The registry with one spelling per attribute value; what was replaced is written as a table."""
    out = out_dir or run_dir(spark, "standardize_record_spellings")
    rows = records.ingest_registry(read_input(spark, tables_dir, "registry_records"))
    return spellings.standardize_records(rows, publish(spellings.standard_spellings(rows), f"{out}/spellings"))


def type_directory(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The directory of registered types, written as a table."""
    out = out_dir or run_dir(spark, "type_directory")
    return publish(directory.type_directory(_records(spark, tables_dir)), f"{out}/types")


def fill_missing_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with missing numbers, titles and designations taken from records of the same type."""
    return directory.fill_missing_attributes(_records(spark, tables_dir))
