"""URL filter: explicit rules first, then association rules mined from judged URLs.

A URL is a set of tokens: host parts and path segments. FP-growth finds the token
sets that often come with one verdict; those with enough support and confidence
are kept unless a subset already says the same. An inverted index from tokens to
rules finds the rules that a URL meets.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class TokenRule(NamedTuple):
    """A verdict for URLs that have a token of each group in ``tokens``."""

    tokens: frozenset[tuple[str, ...]]
    verdict: str
    confidence: float
    support: float


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """(name, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: ``h:`` with each host part, ``p:`` with each word of the path that has a letter."""
    parts = F.transform(F.split(host, r"[.\-]"), lambda x: F.concat(F.lit("h:"), x))
    words = F.transform(F.filter(F.split(path, r"[^\p{L}\p{N}]+"), lambda x: x.rlike(r"\p{L}")), lambda x: F.concat(F.lit("p:"), F.lower(x)))
    return F.array_distinct(F.array_union(F.array_remove(parts, "h:"), words))


def token_groups(judged: DataFrame, min_support: float) -> list[tuple[str, ...]]:
    """All frequent tokens; those that have exactly the same URLs form a group.

    Two 64-bit hashes of each URL's tokens are added up to compare the URLs of tokens.
    """
    marks = [F.xxhash64("tokens", F.lit(k)).cast("decimal(38,0)").alias(f"mark{k}") for k in (0, 1)]
    tokens = judged.select(F.explode("tokens").alias("token"), *marks).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mark0").alias("mark0"), F.sum("mark1").alias("mark1"))
    groups = tokens.where(F.col("n") >= min_support * judged.count()).groupBy("n", "mark0", "mark1").agg(F.sort_array(F.collect_list("token")).alias("group"))
    return sorted(tuple(r["group"]) for r in groups.select("group").collect())


def mine_token_rules(judged: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> list[TokenRule]:
    """Rules from all frequent tokens of rows of (tokens, verdict).

    Tokens that always come together are mined as one, since any of them says the
    same as all. Long paths that URLs have in common thus don't multiply the rules.
    A rule is dropped if a part of its tokens already gives the verdict with at least its confidence.
    """
    groups = {g[0]: g for g in token_groups(judged, min_support)}
    if not groups:
        return []
    told = F.array_intersect(F.array(*[F.lit(t) for t in groups]), F.col("tokens"))
    items = judged.select(F.array_append(told, F.concat(F.lit(VERDICT), F.col("verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    found = (model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit(VERDICT)))
             .select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence", "support").collect())
    kept: list[TokenRule] = []
    for r in sorted(found, key=lambda r: (len(r["antecedent"]), sorted(r["antecedent"]))):
        rule = TokenRule(frozenset(groups[t] for t in r["antecedent"]), r["verdict"].removeprefix(VERDICT), r["confidence"], r["support"])
        if not any(k.tokens < rule.tokens and k.verdict == rule.verdict and k.confidence >= rule.confidence for k in kept):
            kept.append(rule)
    return kept


def mined_verdict(rules: list[TokenRule], tokens: Column, default: str = ALLOW) -> Column:
    """The verdict of the most confident rule whose tokens a URL has, the better supported of equals; else ``default``."""
    index: dict[str, list[tuple[int, tuple[str, ...]]]] = {}
    for k, rule in enumerate(rules):
        for group in rule.tokens:
            for token in group:
                index.setdefault(token, []).append((k, group))

    def verdict(present) -> str:
        met = Counter(k for k, _ in {found for token in present for found in index.get(token, ())})
        full = [rules[k] for k, n in met.items() if n == len(rules[k].tokens)]
        return max(full, key=lambda r: (r.confidence, r.support, r.verdict)).verdict if full else default

    @F.pandas_udf("string")
    def of(lists: pd.Series) -> pd.Series:
        return pd.Series([verdict(x) for x in lists], dtype=object)
    return of(tokens)


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url",
               min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """(id, host, path, rule, verdict) of each page.

    URLs that an explicit rule judges are the labelled examples for all others.
    A null URL or one without ``://`` has an empty host and path and is allowed, as
    is a URL without any known token. Repeated rows are judged alike. Other columns are ignored.
    """
    split = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    ruled = split.withColumn("found", matching_rule(rules, F.col("host"), F.col("path"))).withColumn(
        "tokens", url_tokens(F.col("host"), F.col("path")))
    judged = ruled.where("found is not null").select("tokens", F.col("found.verdict").alias("verdict"))
    mined = [] if judged.isEmpty() else mine_token_rules(judged, min_support, min_confidence)
    return ruled.select(F.col("id").alias(id_col), "host", "path", F.col("found.name").alias("rule"),
                        F.coalesce(F.col("found.verdict"), mined_verdict(mined, F.col("tokens"))).alias("verdict"))
