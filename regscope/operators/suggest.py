"""Value suggestions: case-insensitive substring and edit-distance matches.

A substring match has ``score`` = 1-based position of the first occurrence
of lower(query) in lower(value); a fuzzy match has ``score`` = the edit
distance (in characters) between the lower-cased forms, at most
``max_distance``. Matches are ranked by (score, value in binary order) and
the first ``limit`` ranks are kept.

Many lookups against one catalog are answered with equi-joins, never a
cross join:

* substring: every catalog value is indexed by the distinct 1-, 2- and
  3-character substrings of its lower-cased form; a lookup joins on its whole
  text when shorter than three characters, else on its first three. Every
  true match shares that key, and the join only yields candidates that are
  then checked with ``instr``.
* fuzzy: pigeonhole segments. Split a query of m >= 3 characters into
  max_distance + 1 segments; a value within the distance keeps at least one
  segment unchanged, shifted by at most max_distance positions. Values emit
  their substrings at those shifted segment positions for every query length
  within the distance of their own length, lookups emit their segments, and
  the join key is (field, m, segment number, text). Queries shorter than
  max_distance + 1 characters join the short values on (field, m) alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .catalog import value_catalog

GRAM = 3
#: Suggestions that the index of short texts holds for each.
INDEX_LIMIT = 10
#: The catalog is searched in this many parts, and only the best matches of each part are ranked.
PARTS = 16


def _lower(c: str) -> Column:
    return F.lower(F.col(c))


def gram_array(text: Column, max_len: int = GRAM) -> Column:
    """Distinct substrings of length 1..max_len of ``text``."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), n)
    grams = F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(max_len), n - i + 1)), lambda ln: F.substring(text, i, ln)))
    return F.when(n > 0, F.array_distinct(F.flatten(grams)))


def catalog_grams(catalog: DataFrame) -> DataFrame:
    """(field, gram, value, lv, score) for each distinct short substring of lower(value)."""
    lv = _lower("value")
    return (catalog.select("field", "value", lv.alias("lv"))
            .select("field", "value", "lv", F.explode(gram_array(F.col("lv"))).alias("gram"))
            .withColumn("score", F.instr(F.col("lv"), F.col("gram"))))


def _rank(matches: DataFrame, keys: list[str], limit: int | None) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("score", "value")
    ranked = matches.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit) if limit is not None else ranked


def contains_matches(catalog: DataFrame, lookups: DataFrame, stored: bool = False) -> DataFrame:
    """All (field, query, value, score) substring matches of distinct non-empty lookups.

    ``stored`` lookups are cheap to read twice: first for the short texts that
    they start from, so that only these texts' part of the index is moved.
    """
    lk = (lookups.select("field", "query").where(F.col("query").isNotNull() & (F.col("query") != ""))
          .distinct().withColumn("_lq", _lower("query")))
    lk = lk.withColumn("gram", F.when(F.length("_lq") <= GRAM, F.col("_lq")).otherwise(F.substring("_lq", 1, GRAM)))
    grams = catalog_grams(catalog).select("field", "gram", "value")
    if stored:
        # There are few short texts to start from, however many lookups there are.
        grams = grams.join(F.broadcast(lk.select("field", "gram").distinct()), ["field", "gram"], "left_semi")
    # The index is many times larger than the catalog, whose size Spark would go by: left to itself, it broadcasts the whole index.
    cand = lk.join(grams.hint("merge"), ["field", "gram"])
    return (cand.withColumn("score", F.instr(_lower("value"), F.col("_lq")).cast("int"))
            .where(F.col("score") > 0).select("field", "query", "value", "score"))


def _best_matches(catalog: DataFrame, texts: DataFrame, limit: int) -> DataFrame:
    """(field, text, value, score): of each part of the catalog, the first ``limit`` matches of distinct lower-case texts.

    A common text matches a share of all values. They are reduced where they are
    found, so what is sorted afterwards doesn't grow with the catalog.
    """
    lookups = texts.select("field", "text", F.substring("text", 1, GRAM).alias("gram"))
    part = F.pmod(F.xxhash64("value"), F.lit(PARTS)).cast("int").alias("part")
    # There are few short texts to start from, however many lookups there are.
    asked = F.broadcast(lookups.select("field", "gram").distinct())
    index = (catalog_grams(catalog).join(asked, ["field", "gram"], "left_semi")
             .groupBy("field", "gram", part).agg(F.collect_list("value").alias("_v"))
             .select("field", "gram", "part", F.transform("_v", lambda v: F.struct(F.lower(v).alias("lv"), v.alias("value"))).alias("_v")))
    lookups = lookups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    text = F.col("text")
    found = F.transform(F.filter("_v", lambda v: F.contains(v["lv"], text)),
                        lambda v: F.struct(F.instr(v["lv"], text).cast("int").alias("score"), v["value"].alias("value")))
    return (lookups.join(index.hint("merge"), ["field", "gram", "part"])
            .select("field", "text", F.inline(F.slice(F.sort_array(found), 1, limit))))


def batch_suggest(catalog: DataFrame, lookups: DataFrame, limit: int | None = 10, index: DataFrame | None = None) -> DataFrame:
    """Top ``limit`` substring suggestions for every distinct (field, query).

    Texts that differ only by case are answered once. ``index``, as
    ``short_query_index`` makes it, answers those of up to three characters by
    their key; without it, or for more suggestions than it holds, they are ranked too.
    """
    asked = (lookups.select("field", "query").where(F.col("query").isNotNull() & (F.col("query") != "")).distinct()
             .withColumn("text", _lower("query")))
    texts = asked.select("field", "text").distinct()
    if index is not None and limit is not None and limit <= INDEX_LIMIT:
        short = F.length("text") <= GRAM
        known = index.where(F.col("rank") <= limit).withColumnRenamed("query", "text").join(texts.where(short), ["field", "text"])
        texts = texts.where(~short)
    else:
        known = None
    if limit is None:
        matches = contains_matches(catalog, texts.withColumnRenamed("text", "query")).withColumnRenamed("query", "text")
    else:
        matches = _best_matches(catalog, texts, limit)
    ranked = _rank(matches, ["field", "text"], limit).select("field", "text", "value", "score", "rank")
    ranked = ranked if known is None else ranked.unionByName(known)
    return asked.join(ranked, ["field", "text"]).select("field", "query", "value", "score", "rank")


def _segments(m: Column, parts: int) -> list[tuple[Column, Column]]:
    """(start, length) of the ``parts`` near-equal segments of a length-m string."""
    out, start = [], F.lit(1)
    for i in range(parts):
        ln = F.floor((m + (parts - 1 - i)) / parts).cast("int")
        out.append((start, ln))
        start = start + ln
    return out


def fuzzy_matches(catalog: DataFrame, lookups: DataFrame, max_distance: int = 2) -> DataFrame:
    """All (field, query, value, score) with edit distance <= max_distance (lower-cased)."""
    k = max_distance
    parts = k + 1
    lk = (lookups.select("field", "query").where(F.col("query").isNotNull() & (F.col("query") != ""))
          .distinct().withColumn("_lq", _lower("query")).withColumn("_m", F.length("_lq")))
    seg_q = F.when(F.col("_m") >= parts, F.array(*[
        F.struct(F.lit(i).alias("i"), F.substring("_lq", s, ln).alias("seg"))
        for i, (s, ln) in enumerate(_segments(F.col("_m"), parts))])
    ).otherwise(F.array(F.struct(F.lit(-1).alias("i"), F.lit("").alias("seg"))))
    q_keys = lk.select("field", "query", "_lq", "_m", F.explode(seg_q).alias("_k")).select(
        "field", "query", "_lq", "_m", F.col("_k.i").alias("_i"), F.col("_k.seg").alias("_seg"))

    vals = catalog.select("field", "value", _lower("value").alias("lv")).withColumn("_n", F.length("lv"))
    lengths = F.sequence(F.greatest(F.lit(1), F.col("_n") - k), F.col("_n") + k)

    def shifted(m, i, start, ln):
        def key(d):
            pos = start + d
            inside = (pos >= 1) & (pos + ln - 1 <= F.col("_n"))
            return F.struct(m.alias("m"), F.lit(i).alias("i"),
                            F.when(inside, F.substring(F.col("lv"), pos, ln)).alias("seg"))
        return F.transform(F.sequence(F.lit(-k), F.lit(k)), key)

    def keys_for_length(m):
        long_keys = F.flatten(F.array(*[shifted(m, i, s, ln) for i, (s, ln) in enumerate(_segments(m, parts))]))
        short_key = F.array(F.struct(m.alias("m"), F.lit(-1).alias("i"), F.lit("").alias("seg")))
        return F.when(m >= parts, long_keys).otherwise(short_key)

    v_keys_arr = F.array_distinct(F.filter(F.flatten(F.transform(lengths, keys_for_length)),
                                           lambda x: x["seg"].isNotNull()))
    v_keys = vals.select("field", "value", F.explode(v_keys_arr).alias("_k")).select(
        "field", "value", F.col("_k.m").alias("_m"), F.col("_k.i").alias("_i"), F.col("_k.seg").alias("_seg"))

    # Most candidates are too far away, so they are checked where they are found, and only matches are moved to drop repeated ones.
    cand = q_keys.join(v_keys.hint("merge"), ["field", "_m", "_i", "_seg"])
    scored = cand.withColumn("score", F.levenshtein(_lower("value"), F.col("_lq"), k).cast("int"))
    return scored.where(F.col("score") >= 0).select("field", "query", "value", "score").distinct()


def batch_suggest_fuzzy(catalog: DataFrame, lookups: DataFrame, max_distance: int = 2,
                        limit: int | None = 10) -> DataFrame:
    ranked = _rank(fuzzy_matches(catalog, lookups, max_distance), ["field", "query"], limit)
    return ranked.select("field", "query", "value", "score", "rank")


def suggest(catalog: DataFrame, field: str, query: str, mode: str = "contains", max_distance: int = 2,
            limit: int | None = 10) -> DataFrame:
    """Suggestions for one typed text: a filtered scan of that field's catalog."""
    if mode not in ("contains", "fuzzy"):
        raise ValueError("mode must be 'contains' or 'fuzzy'")
    spark = catalog.sparkSession
    if query is None or query == "":
        return spark.createDataFrame([], "field string, query string, value string, score int, rank int")
    values = catalog.where(F.col("field") == field).select("value", _lower("value").alias("lv"))
    lq = F.lower(F.lit(query))
    if mode == "contains":
        scored = values.withColumn("score", F.instr(F.col("lv"), lq).cast("int")).where(F.col("score") > 0)
    else:
        scored = (values.withColumn("score", F.levenshtein(F.col("lv"), lq, max_distance).cast("int"))
                  .where(F.col("score") >= 0))
    top = scored.orderBy("score", "value")
    if limit is not None:
        top = top.limit(limit)
    w = Window.orderBy("score", "value")
    return top.select(F.lit(field).alias("field"), F.lit(query).alias("query"), "value", "score",
                      F.row_number().over(w).cast("int").alias("rank"))


def suggest_with_fuzzy_fallback(catalog: DataFrame, lookups: DataFrame, max_distance: int = 2,
                                limit: int | None = 10) -> DataFrame:
    """Substring suggestions; edit-distance ones for lookups that have none."""
    shared_dir(catalog.sparkSession)
    # Both the result and the search for lookups without matches read it.
    contains = batch_suggest(catalog, lookups, limit).withColumn("mode", F.lit("contains")).checkpoint()
    missing = (lookups.select("field", "query").where(F.col("query").isNotNull() & (F.col("query") != ""))
               .distinct().join(contains.select("field", "query").distinct(), ["field", "query"], "left_anti"))
    fuzzy = batch_suggest_fuzzy(catalog, missing, max_distance, limit).withColumn("mode", F.lit("fuzzy"))
    cols = ["field", "query", "mode", "value", "score", "rank"]
    return contains.select(cols).unionByName(fuzzy.select(cols))


def nest_suggestions(lookups: DataFrame, suggestions: DataFrame) -> DataFrame:
    """(field, query, body): the JSON lookup response, values in rank order, [] when none."""
    lk = lookups.select("field", "query").distinct()
    joined = lk.join(suggestions.select("field", "query", "rank", "value"), ["field", "query"], "left")
    grouped = joined.groupBy("field", "query").agg(
        F.array_sort(F.collect_list(F.when(F.col("value").isNotNull(), F.struct("rank", "value")))).alias("_s"))
    values = F.transform("_s", lambda s: s["value"])
    body = F.to_json(F.map_from_arrays(F.array(F.col("field")), F.array(values)))
    return grouped.select("field", "query", body.alias("body"))


def short_query_index(catalog: DataFrame, limit: int | None = INDEX_LIMIT) -> DataFrame:
    """Substring suggestions for every 1- to 3-character text found in some lower(value)."""
    grams = catalog_grams(catalog).select("field", F.col("gram").alias("query"), "value",
                                          F.col("score").cast("int").alias("score"))
    return _rank(grams, ["field", "query"], limit).select("field", "query", "value", "score", "rank")


def keystrokes_to_suggestion(catalog: DataFrame, searches: DataFrame, limit: int = INDEX_LIMIT) -> DataFrame:
    """How many characters of each value must be typed until the list of ``limit`` suggestions has it, and how often it is searched for.

    ``searches`` has a row (field, value) per search. A value always starts with
    what was typed of it, and such values come first in the list. Only they have
    to be ranked, therefore, and by value alone.
    """
    lv = _lower("value")
    typed = catalog.select("field", "value", F.explode(F.sequence(F.lit(1), F.length(lv))).alias("typed")).withColumn(
        "text", F.substring(lv, F.lit(1), F.col("typed")))
    alike = Window.partitionBy("field", "text").orderBy("value")
    offered = (typed.withColumn("rank", F.row_number().over(alike)).where(F.col("rank") <= limit)
               .groupBy("field", "value").agg(F.min("typed").alias("keystrokes")))
    asked = searches.groupBy("field", "value").agg(F.count(F.lit(1)).alias("searches"))
    return (catalog.join(offered, ["field", "value"], "left").join(asked, ["field", "value"], "left")
            .select("field", "value", "keystrokes", F.coalesce("searches", F.lit(0)).alias("searches")))


__all__ = ["value_catalog", "catalog_grams", "contains_matches", "batch_suggest", "fuzzy_matches",
           "batch_suggest_fuzzy", "suggest", "suggest_with_fuzzy_fallback", "nest_suggestions",
           "short_query_index", "keystrokes_to_suggestion"]
