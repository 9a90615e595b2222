"""Spelling variants against plain comparisons of all words."""

import random

import numpy as np
import pytest

from regscope.llm import spelling


def differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abcé"])
def test_search_finds_each_word_with_one_error_outside_the_exact_half(letters):
    draw = random.Random(4)
    for _ in range(60):
        words = sorted({"".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(draw.randint(1, 60))})
        indexed = np.array([True] + [draw.random() < 0.8 for _ in words[1:]])
        exact = np.array([draw.choice([0, (len(w) + 1) // 2]) for w in words])
        found = list(zip(*(a.tolist() for a in spelling.near_in_part(words, indexed, exact))))
        open_ = lambda i, j: (words[i][:-exact[i]], words[j][:-exact[i]])
        assert sorted(found) == [(i, j) for i in range(len(words)) for j in range(len(words)) if exact[i] and indexed[j]
                                 and words[j].endswith(words[i][-exact[i]:]) and differ_by_one(*open_(i, j))]


#: Made-up text: variants that lead to each other, an isolated word, rare and short ones, other scripts and mixed case.
TEXT = " ".join(["letters"] * 130 + ["Leters"] * 25 + ["lters2"] * 3 + ["letres"] * 5 + ["leter"] * 9 + ["ÉCOLES écoles"] * 5 + ["école"] * 40
                + ["leterss"] * 5 + ["манометр"] * 9 + ["singular"] * 6)


def expected(counts: dict[str, int], times: float) -> set[tuple]:
    near = {w: [v for v in counts if differ_by_one(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_forms_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, TEXT, 1), (1, TEXT, 1), (2, None, 2), (None, "", 3), (3, "singular", None)], "doc_id long, text string, n long")
    words = spelling.word_counts(docs)
    counts = {r["word"]: r["n"] for r in words.collect()}
    # Only A-Z are lower-cased, so a capital É stays.
    assert counts == {"letters": 260, "leters": 50, "letres": 10, "Écoles": 10, "écoles": 10, "leterss": 10, "singular": 13}
    assert {tuple(r) for r in spelling.spelling_forms(words).collect()} == expected(counts, 5)
    assert spelling.spelling_forms(words.limit(0)).isEmpty()


def test_crowded_halves_are_split_without_losing_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CROWD", 20)
    monkeypatch.setattr(spelling, "PART_ROWS", 200)
    draw = random.Random(5)
    counts = {"prefix" + "".join(draw.choices("abc", k=draw.randint(2, 6))): draw.randint(5, 400) for _ in range(300)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_forms(words).collect()} == expected(counts, 5)


def test_words_can_be_respelled_by_document(spark):
    docs = spark.createDataFrame([(1, "colours colours other1"), (2, "colours")], "doc_id long, text string")
    words = spelling.word_counts(docs, min_count=1, respell=lambda id_, words: {"colours": "colors"} if id_ == 1 else {})
    assert {tuple(r) for r in words.collect()} == {("colors", 2), ("colours", 1)}
