"""Groups spelling variants of the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. One of the two halves of a word is then the same in both. The
vocabulary is dealt out by such halves, and each part is written as one text of
delimited words with an FM-index: every set of words that share an ending is an
interval of suffix ranks, and a step to the left narrows it by one letter. A
search matches one half exactly and extends across the other, allowing one
error. The parts that share first halves hold their words reversed, so that the
same steps read them from the left to the right.

Near words are looked up for distinct words only, and counts are added up where
the texts are read, so a frequent word costs no more than a rare one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000
#: Rows of the dealt vocabulary that make up one part, about.
PART_ROWS = 60_000
#: Words that share a half and stay in one part; more of them are split over several.
CROWD = 20_000


def _count_words(batches: Iterator[pa.RecordBatch], min_length: int, respell: Callable | None) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")
    counts: Counter[str] = Counter()

    def out() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        texts = pc.ascii_lower(batch.column(1))
        for id_, text in zip(batch.column(0).to_pylist(), texts):
            words = run.findall(text.as_py() or "")
            counts.update(words)
            others = respell(id_, set(words)) if respell else {}
            for word, n in Counter(filter(others.__contains__, words)).items() if others else ():
                counts[word] -= n
                if len(others[word]) >= min_length:
                    counts[others[word]] += n
            if len(counts) >= COUNTED:
                yield out()
    yield out()


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5, respell: Callable | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n) of the words with at least ``min_length`` letters and ``min_count`` occurrences.

    Words are runs of Latin letters up to U+00FF with A-Z lower-cased. Null and
    empty texts have none; repeated rows count as often as they come. Other columns
    are ignored. ``respell(id, words)`` may return a dictionary that replaces some of the
    distinct words of a document by others that aren't longer.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(lambda b: _count_words(b, min_length, respell), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n, bits = len(codes), int(codes.max() + 1).bit_length()
    width = 62 // bits
    padded = np.concatenate([codes + 1, np.zeros(width, dtype=np.int64)])
    key = np.zeros(n, dtype=np.int64)
    for i in range(width):
        key = key << bits | padded[i:i + n]
    while True:
        values, rank = np.unique(key, return_inverse=True)
        if len(values) == n:
            order = np.empty(n, dtype=np.int64)
            order[rank] = np.arange(n)
            return order
        later = np.zeros(n, dtype=np.int64)
        later[:n - width] = rank[width:] + 1
        key, width = rank * (n + 1) + later, 2 * width


class SuffixIndex:
    """FM-index of delimited words. ``codes`` is 0, word, 0, word, ..., 0 with letters from 1 on."""

    def __init__(self, codes: np.ndarray):
        self.n, self.letters = len(codes), int(codes.max())
        self.order = suffix_order(codes)
        self.before = codes[self.order - 1]
        # Nothing comes before the whole text; a code beyond all letters matches none.
        self.before[self.order == 0] = self.letters + 1
        by_code = np.argsort(self.before, kind="stable")
        sorted_codes = self.before[by_code]
        self.keys = sorted_codes * (self.n + 1) + by_code
        self.previous = np.full(self.n, -1)
        same = sorted_codes[1:] == sorted_codes[:-1]
        self.previous[by_code[1:][same]] = by_code[:-1][same]
        self.ends = int((codes == 0).sum())
        self.word_at = np.cumsum(codes == 0) - 1

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that begin with ``code`` and go on as those from ``low`` to ``high``."""
        at = code * (self.n + 1)
        # The last delimiter, which has no suffix after it, ranks first.
        return 1 + np.searchsorted(self.keys, at + low), 1 + np.searchsorted(self.keys, at + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, letter) for each letter that comes before a suffix of the interval, maybe with some that don't."""
        size = high - low
        wide = np.flatnonzero(size > self.letters)
        few = np.flatnonzero(size <= self.letters)
        rows = np.repeat(few, size[few])
        at = np.arange(len(rows)) - np.repeat(np.cumsum(size[few]) - size[few], size[few]) + low[rows]
        first = (self.previous[at] < low[rows]) & (self.before[at] > 0) & (self.before[at] <= self.letters)
        return (np.concatenate([rows[first], np.repeat(wide, self.letters)]),
                np.concatenate([self.before[at[first]], np.tile(np.arange(1, self.letters + 1), len(wide))]))

    def near(self, codes: np.ndarray, ends: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word): indexed words one error away from a query word, none of it in its last ``exact`` letters.

        ``ends`` are the positions in ``codes`` of the delimiters after the query words.
        """
        query, at = np.arange(len(ends)), ends - 1
        low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), self.ends)
        for step in range(int(exact.max(initial=0))):
            now = np.flatnonzero((exact > step) & (high > low))
            low[now], high[now] = self.extend(codes[at[now]], low[now], high[now])
            at[now] -= 1
        found: list[tuple[np.ndarray, np.ndarray]] = []
        whole = tuple(a[high > low] for a in (query, at, low, high))
        wrong = tuple(a[:0] for a in whole)
        while len(whole[0]) or len(wrong[0]):
            # With an error behind them, words go on letter by letter, and end with the delimiter before them.
            query, at, low, high = wrong
            code = codes[at]
            low, high = self.extend(code, low, high)
            ended = (code == 0) & (high > low)
            found.append((query[ended], self.word_at[self.order[low[ended]]]))
            going = (code > 0) & (high > low)
            steps = [tuple(a[going] for a in (query, at - 1, low, high))]
            # Without one yet: a letter more, another letter, a letter less, or the same letter.
            query, at, low, high = whole
            code = codes[at]
            rows, letter = self.letters_before(low, high)
            below, above = self.extend(letter, low[rows], high[rows])
            rows, letter, below, above = (a[above > below] for a in (rows, letter, below, above))
            steps.append((query[rows], at[rows], below, above))
            other, same, left = (letter != code[rows]) & (code[rows] > 0), letter == code[rows], code > 0
            steps.append((query[rows[other]], at[rows[other]] - 1, below[other], above[other]))
            steps.append((query[left], at[left] - 1, low[left], high[left]))
            whole = query[rows[same]], at[rows[same]] - 1, below[same], above[same]
            wrong = tuple(np.concatenate(a) for a in zip(*steps))
        pairs = np.unique(np.stack([np.concatenate(a) for a in zip(*found)]), axis=1) if found else np.zeros((2, 0), dtype=np.int64)
        return pairs[0], pairs[1]


def near_in_part(words: list[str], indexed: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, j): words that differ by one letter, where i has its last ``exact[i]`` letters in common with j.

    Only words that are ``indexed`` are found, and only those with ``exact`` above 0 are searched for.
    """
    order = np.argsort(~indexed, kind="stable")
    text = "\0" + "\0".join(words[i] for i in order.tolist()) + "\0"
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    codes = np.unique(points, return_inverse=True)[1].astype(np.int64)
    ends = np.flatnonzero(codes == 0)
    index = SuffixIndex(codes[:ends[int(indexed.sum())] + 1])
    asked = np.flatnonzero(exact[order] > 0)
    query, word = index.near(codes, ends[1:][asked], exact[order][asked])
    return order[asked[query]], order[word]


def _near_words(part: pa.Table) -> pa.Table:
    """Near words of one part: (word, near, n), where n counts the near word."""
    rows = part.group_by("text").aggregate([("n", "max"), ("exact", "max"), ("indexed", "max")])
    words = rows["text"].to_pylist()
    i, j = near_in_part(words, rows["indexed_max"].to_numpy().astype(bool), rows["exact_max"].to_numpy().astype(np.int64))
    read = (lambda w: w[::-1]) if part["first"][0].as_py() else (lambda w: w)
    return pa.table({"word": pa.array([read(words[k]) for k in i.tolist()], pa.string()),
                     "near": pa.array([read(words[k]) for k in j.tolist()], pa.string()),
                     "n": rows["n_max"].combine_chunks().take(pa.array(j)).cast(pa.int64())})


def _halves(first: bool) -> Column:
    """Endings of a word that a near word may have as its exact half, with the word's own marked.

    For first halves, the word is reversed.
    """
    text = F.reverse("word") if first else F.col("word")
    own = F.floor((F.length("word") + (0 if first else 1)) / 2).cast("int")
    lengths = F.array_distinct(F.array(*[F.floor((F.length("word") + d + (0 if first else 1)) / 2).cast("int") for d in (0, -1, 1)]))
    return F.transform(lengths, lambda k: F.struct(
        F.lit(first).alias("first"), text.alias("text"), F.right(text, k).alias("half"), F.when(k == own, k).otherwise(0).alias("exact")))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): all pairs of words that differ by one letter, with the count of the near word.

    ``words`` has distinct words of at least two letters with their counts, as ``word_counts`` gives them.
    """
    size = words.count()
    parts = max(1, math.ceil(4 * size / PART_ROWS))
    rows = words.select("n", F.explode(F.concat(_halves(True), _halves(False))).alias("h")).select("n", "h.*")
    crowds = (rows.groupBy("first", "half").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > CROWD)
              .select("first", "half", F.ceil(F.col("size") / CROWD).alias("blocks")))
    # A word lies in one block of its crowd, and is searched for in all.
    dealt = (rows.join(crowds, ["first", "half"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("text"), F.col("blocks")))
             .withColumn("block", F.explode(F.when(F.col("exact") > 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                                            .otherwise(F.array("own")))))
    part = F.pmod(F.xxhash64("half", "block"), F.lit(parts)).alias("part")
    placed = dealt.select("first", part, "text", "n", "exact", (F.col("block") == F.col("own")).cast("int").alias("indexed"))
    return placed.groupBy("first", "part").applyInArrow(_near_words, "word string, near string, n long").distinct()


def spelling_forms(words: DataFrame, times: float = 5.0) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word.

    ``form`` is the most frequent near word (ties: the first in code-point
    order) if it is at least ``times`` as frequent as the word, else null;
    ``times`` must be above 1. ``root`` is where the forms lead from a word in the
    end, the word itself if it has none. An empty vocabulary gives no rows.
    """
    shared_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best")))
    usual = -F.col("best.less") >= F.lit(times) * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    # Counts grow at least ``times`` with each step, so paths are short, and every round doubles what they span.
    span = forms.agg(F.max("n") / F.min("n")).first()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(int(math.log(span, times) + 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
