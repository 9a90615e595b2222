"""Rule-based quality filter: a table of thresholds compiled into column expressions.

Words are runs of characters other than ASCII white space. Everything is
computed with Spark's own functions, a row at a time, so nothing is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from had have in is it not of on or that the this to was with
als auf das dem den der des die ein eine für ist mit nicht sich und von zu
au avec dans de des du en est et la le les par pas pour que qui sur un une
al con del el las lo los no para por se su una y
""".split()


class Rule(NamedTuple):
    """Reject a text of at least ``from_words`` words whose ``measure`` lies outside ``low`` to ``high``."""

    measure: str
    low: float
    high: float
    from_words: int


#: Shares are of words, or of lines that hold a word.
RULES = (
    Rule("n_words", 20, float("inf"), 0),
    Rule("repeat_word_share", 0, 0.3, 0),
    Rule("mean_word_chars", 2, 12, 20),
    Rule("symbols_per_word", 0, 0.2, 20),
    Rule("stop_word_share", 0.05, 1, 50),
    Rule("dup_line_share", 0, 0.5, 20),
)
BASE_RULES = RULES[:2]
WINDOW = 8


def word_list(text: Column) -> Column:
    """The words of a text, in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")


def _repeated_words(hashes: Column, by_hash: Column) -> Column:
    """Number of words covered by windows that occur twice or more.

    ``hashes`` has a hash of each window in text order, ``by_hash`` sorted
    (hash, position) pairs, null if no window repeats.
    """
    same = lambda x, i: (F.get(by_hash, i - 1)["h"] == x["h"]) | (F.get(by_hash, i + 1)["h"] == x["h"])
    starts = F.sort_array(F.transform(F.filter(by_hash, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, start, lambda done, at: F.struct(
        (at + WINDOW).alias("end"), (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n")))["n"]
    return F.coalesce(covered, F.lit(0))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the counts and ratios that rules can refer to.

    A null text counts as empty. Ratios of a text without words are 0. Other
    columns are ignored, and a repeated row is returned as often as it comes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", word_list(F.col("text")).alias("words"), F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"))
    n = F.size("words")
    hashed = base.select(
        "id", F.length(F.array_join("words", "")).alias("word_chars"), "n_symbols", n.alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(
            *[F.get("words", i + k) for k in range(WINDOW)]))).alias("hashes"))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    ordered = hashed.withColumn("by_hash", F.when(repeats, F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    counted = ordered.withColumn("n_repeat_words", _repeated_words(F.col("hashes"), F.col("by_hash")))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0)).alias
    longs = [F.col(c).cast("long").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")]
    return counted.select(
        F.col("id").alias(id_col), *longs,
        share("word_chars", "n_words")("mean_word_chars"), share("n_symbols", "n_words")("symbols_per_word"),
        share("n_stop_words", "n_words")("stop_word_share"), share("n_dup_lines", "n_lines")("dup_line_share"),
        share("n_repeat_words", "n_words")("repeat_word_share"))


def breaks(rules: tuple[Rule, ...]) -> Column:
    """Whether a row of measures breaks any of the rules."""
    broken = F.lit(False)
    for r in rules:
        value = F.col(r.measure)
        broken = broken | ((F.col("n_words") >= r.from_words) & ~value.between(r.low, r.high))
    return broken


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures of each document with ``kept``: no rule is broken."""
    return text_measures(docs, id_col, text_col).withColumn("kept", ~breaks(rules))


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    # A filter would be pushed below the measures, with every one of them spelled out again in it, many times over.
    # It stays above a column that depends on a row's place, if only in form, so each measure is computed once.
    kept = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return apply_rules(rows, "row", "text", rules).select("row", kept.alias("kept")).where("kept").select("row.*")
