"""Toxicity scores from a learned lexicon, tolerant of misspellings and aware of quotation.

The lexicon is a trie of terms: whole words, ending in ``END``, and word
beginnings that open many words. It starts from a list of common English
insults and gains the terms that labelled documents show to be typical. A
Levenshtein automaton is intersected with the trie, so a single walk over a
word finds the term that it is or misspells.

Around each hit, a context window tells quotation (quotation marks on both
sides, or a word of reporting just before) from abuse. A small logistic model
of the distinct terms found each way gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "$"
INSULTS = """
asshole bastard bitch clown cretin degenerate despicable disgusting dumbass idiot imbecile loser lowlife moron pathetic
retard scum scumbag stupid trash whore worthless
""".split()
REPORTING = frozenset("called calls quote quoted said says term word words wrote citation cité zitat zitierte cita dijo".split())
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "“”„‘’«»‹›…–—¡¿"
OPENING, CLOSING = tuple("\"“„‘«‹'"), re.compile(r"[\"”“’»›'][.,;:!?]*$")
CONTEXT = 6
#: A whole word of at least this length may be misspelled by one edit.
FUZZY_CHARS = 5
SHORTEST, LONGEST = 3, 12
#: Least likelihood-ratio statistic of a learned term; ``choose_evidence`` picks it from labelled documents.
EVIDENCE = 25.0
#: Words remembered by a task, so that each is walked only once.
REMEMBERED = 500_000
#: Prior of the model: the intercept and the weights of the ``evidence``.
PRIOR = (-3.5, 5.0, 1.0, 4.5, 0.5)


class TermAutomaton:
    """A Levenshtein automaton over a trie of terms, determinised while words are read.

    A state is a set of (trie node, edits so far); ``find`` gives the term and edits
    of a word, or None. Terms in ``strict`` don't match misspellings.
    """

    def __init__(self, terms: list[str], strict: frozenset[str] = frozenset()):
        self.next: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        self.fuzzy: set[int] = set()
        for term in terms:
            node, path = 0, [0]
            for char in term:
                node = self.next[node].setdefault(char, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                path.append(node)
            self.term[node] = term
            if term.endswith(END) and len(term) > FUZZY_CHARS and term not in strict:
                self.fuzzy.update(path)
        self.moves: dict[frozenset, dict[str, frozenset]] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With the nodes reached by leaving out a letter of a term."""
        skipped = {(child, 1) for node, edits in state if not edits for char, child in self.next[node].items()
                   if char != END and child in self.fuzzy}
        return frozenset(s for s in state | skipped if not (s[1] and (s[0], 0) in state))

    def _move(self, state: frozenset, char: str) -> frozenset:
        reached = set()
        for node, edits in state:
            if char in self.next[node] and (not edits or self.next[node][char] in self.fuzzy):
                reached.add((self.next[node][char], edits))
            if not edits and char != END:
                reached.update((child, 1) for c, child in self.next[node].items() if c != END and child in self.fuzzy)
                if node in self.fuzzy:
                    reached.add((node, 1))
        return self._closed(reached)

    def find(self, word: str) -> tuple[str, int] | None:
        state, best = self.start, None
        for char in word.replace(END, "") + END:
            moves = self.moves.setdefault(state, {})
            if char not in moves:
                moves[char] = self._move(state, char)
            state = moves[char]
            if not state:
                break
            for node, edits in state:
                if node in self.term and (char == END or not edits and not self.term[node].endswith(END)):
                    if best is None or edits < best[1]:
                        best = self.term[node], edits
        return best


def is_quoted(tokens: list[str], at: int) -> bool:
    """Whether the context of a token marks it as quoted."""
    before, after = tokens[max(0, at - CONTEXT):at + 1], tokens[at:at + CONTEXT + 1]
    reported = any(t.strip(PUNCTUATION) in REPORTING for t in before[-4:-1])
    return reported or (any(t.startswith(OPENING) for t in before) and any(CLOSING.search(t) for t in after))


def ways_of(ways, edits: int) -> int:
    """How many terms were found unquoted with so many edits."""
    return sum(e == edits and not quoted for e, quoted in ways)


@dataclass
class ToxicityModel:
    terms: list[str]
    strict: frozenset[str] = frozenset()
    weights: tuple[float, ...] = PRIOR
    _automaton: TermAutomaton | None = field(default=None, repr=False)
    _hits: dict[str, tuple[str, int]] = field(default_factory=dict, repr=False)
    _seen: set[str] = field(default_factory=set, repr=False)

    def found(self, text: str | None) -> dict[str, tuple[int, bool]]:
        """Each term in the text with its fewest edits, and whether it is only quoted."""
        self._automaton = self._automaton or TermAutomaton(self.terms, self.strict)
        tokens = (text or "").lower().split()
        distinct = set(tokens)
        for token in distinct - self._seen:
            hit = self._automaton.find(token.strip(PUNCTUATION))
            if hit:
                self._hits[token] = hit
        self._seen |= distinct
        hits = {t: self._hits[t] for t in self._hits.keys() & distinct}
        if len(self._seen) > REMEMBERED:
            self._seen.clear()
            self._hits.clear()
        ways: dict[str, tuple[bool, int]] = {}
        for at, token in enumerate(tokens if hits else []):
            if token in hits:
                term, edits = hits[token]
                way = is_quoted(tokens, at), edits
                ways[term] = min(ways.get(term, way), way)
        return {term: (edits, quoted) for term, (quoted, edits) in ways.items()}

    def evidence(self, text: str | None) -> tuple[int, int, int, int]:
        """Any abusive term; more of them, up to 3; any misspelled one without an exact one; any quoted one."""
        ways = self.found(text).values()
        exact, misspelled = ways_of(ways, 0), ways_of(ways, 1)
        return int(exact > 0), min(3, max(0, exact + misspelled - 1)), int(misspelled > 0 and not exact), int(any(q for _, q in ways))

    def score(self, text: str | None) -> float:
        z = self.weights[0] + sum(w * n for w, n in zip(self.weights[1:], self.evidence(text)))
        return 1 / (1 + math.exp(-z))


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic, clean): in how many documents words begin with each term."""
    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {t.strip(PUNCTUATION) for t in set((text or "").lower().split())}
            counts[not toxic].update({(w + END)[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w) + 1) + 1)})
    # A term of no toxic document can't be typical, but clean documents of other partitions count.
    terms = list(counts[0].keys() | counts[1].keys())
    for k in range(0, len(terms), 50_000):
        part = terms[k:k + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)],
                                         ["term", "toxic", "clean"])


def typical_terms(counted: list[tuple[str, int, int]], toxic: int, clean: int, least: float = EVIDENCE) -> list[str]:
    """The shortest terms that tell toxic from clean documents, each as long as its toxic documents allow."""
    def evidence(a: int, b: int) -> float:
        part = lambda seen, n: seen * math.log(seen / (n * (a + b) / (toxic + clean))) if seen else 0.0
        return 2 * (part(a, toxic) + part(b, clean))

    counts = {t: (a, b) for t, a, b in counted}
    longer = {t[:-1] for t, (a, _) in counts.items() if len(t) > SHORTEST and a == counts.get(t[:-1], (0, 0))[0]}
    chosen: set[str] = set()
    for term in sorted(counts, key=lambda t: (len(t), t)):
        a, b = counts[term]
        if term in longer or any(term[:k] in chosen for k in range(SHORTEST, len(term))):
            continue
        if evidence(a, b) >= least and a * clean >= 50 * b * toxic and b * 1000 <= clean:
            chosen.add(term)
    return sorted(chosen)


def fit_weights(evidence: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, ...]:
    """Logistic regression with a Gaussian prior around ``PRIOR``, by Newton's method."""
    x, prior = np.column_stack([np.ones(len(evidence)), evidence]), np.array(PRIOR)
    w = prior.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (toxic - p) - (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), gradient)
        w = w + np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def _one_per_copy(sample: DataFrame, seed: int) -> DataFrame:
    """One row for each smallest hash of three words, which near copies mostly share.

    Otherwise any word of a text that was copied often would look typical of its label.
    """
    words = sample.select("text", "toxic", F.split(F.coalesce("text", F.lit("")), " ").alias("words"))
    smallest = F.array_min(F.transform("words", lambda w, i: F.xxhash64(
        F.lit(seed), w, F.get("words", i + 1), F.get("words", i + 2))))
    return (words.select("text", "toxic", smallest.alias("h")).groupBy("h", "toxic")
            .agg(F.min("text").alias("text")).select("text", "toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 2000, max_clean: int = 4000,
                 least_evidence: float = EVIDENCE, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents: about ``max_toxic`` and ``max_clean`` of them at most, picked by a hash of the id.

    Rows without a label are ignored; without any labels, the model is the list of insults with its prior.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = lambda label, most: min(1.0, most / max(1, sizes.get(label, 0)))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1_000_000)) < 1_000_000 * F.when(
        F.col("toxic") == 1, share(1, max_toxic)).otherwise(share(0, max_clean)))
    # The sample's ids are bounded by its size.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "toxic")
    for seed in (1, 2):
        sample = _one_per_copy(sample, seed)
    sample = sample.checkpoint()
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    learned, known = [], {w + END for w in INSULTS}
    if toxic and clean:
        counted = (sample.mapInArrow(_count_prefixes, "term string, toxic long, clean long").groupBy("term")
                   .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                   .where(((F.col("toxic") >= 3) & (F.col("toxic") * clean > 10 * F.col("clean") * toxic))
                          | F.col("term").isin(sorted(known))))
        counts = {r["term"]: (r["toxic"], r["clean"]) for r in counted.collect()}
        learned = typical_terms([(t, *n) for t, n in counts.items()], toxic, clean, least_evidence)
        known = {t for t in known if counts.get(t, (0, 0))[1] * 1000 <= clean}
    terms = sorted(t for t in known if not any(t.startswith(x) for x in learned)) + learned
    # A term that ordinary words of clean documents resemble mustn't match misspellings.
    alike = (sample.where("toxic = 0").select(F.explode(_misspelled(ToxicityModel(terms))(F.col("text"))).alias("term"))
             .groupBy("term").count().where(F.col("count") > 1 + clean / 2000).collect())
    strict = frozenset(r["term"] for r in alike)
    model = ToxicityModel(terms, strict)
    seen = sample.select(_evidence(model)(F.col("text")).alias("e"), "toxic").groupBy("e", "toxic").count().collect()
    x = np.array([r["e"] for r in seen for _ in range(r["count"])], dtype=float).reshape(-1, 4)
    y = np.array([r["toxic"] for r in seen for _ in range(r["count"])], dtype=float)
    return ToxicityModel(terms, strict, fit_weights(x, y))


def _evidence(model: ToxicityModel):
    @F.pandas_udf("array<int>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([list(model.evidence(t)) for t in texts])
    return of


def _misspelled(model: ToxicityModel):
    @F.pandas_udf("array<string>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[term for term, (edits, _) in model.found(t).items() if edits] for t in texts])
    return of


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """The score of a text column, 0 to 1; null and empty texts score as texts without hits."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return of(text)


def choose_evidence(docs: DataFrame, labels: DataFrame, candidates: list[float], folds: int = 3, toxic_from: float = 0.7,
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> dict[float, float]:
    """Cross-validated F1 of each least evidence: every fold of ``labels`` is judged by a model of the others."""
    fold = F.crc32(F.concat(F.lit("fold:"), F.col(id_col).cast("string"))) % folds
    scores = {}
    for least in candidates:
        caught = missed = wrong = 0
        for k in range(folds):
            model = fit_toxicity(docs, labels.where(fold != k), least_evidence=least, id_col=id_col, text_col=text_col, label_col=label_col)
            judged = docs.join(labels.where(fold == k).select(id_col, F.col(label_col).alias("_toxic")), id_col)
            found, toxic = toxicity(model, text_col) >= toxic_from, F.col("_toxic") == 1
            counts = judged.select(found.alias("found"), toxic.alias("toxic")).groupBy("found", "toxic").count().collect()
            n = {(r["found"], r["toxic"]): r["count"] for r in counts}
            caught, missed, wrong = caught + n.get((True, True), 0), missed + n.get((False, True), 0), wrong + n.get((True, False), 0)
        scores[least] = 2 * caught / max(1, 2 * caught + missed + wrong)
    return scores
