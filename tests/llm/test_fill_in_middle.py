"""Rearranged documents against plain Python, and their exact round trip."""

import re
from collections import Counter
from hashlib import sha256

import pytest

from regscope.llm import fill_in_middle as fim

LONG = " \n".join(f"w{i}" for i in range(5000))
ROWS = [(1, LONG), (1, LONG), (1, "same id"), (None, "x  y "), (2, None), (3, ""), (4, "holds a <P> mark"), (5, " \t"), (6, "\x0bа б в"),
        *((i, f"{i} " + LONG[:i * 40]) for i in range(10, 60))]


def plain(id_, text):
    """(id, units, form, prefix, middle, suffix) as defined for one text."""
    text = text or ""
    units = re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    drawn = sha256(f"42:{'' if id_ is None else id_}".encode()).hexdigest()
    h = [int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    marked = any(m in text for m in ("<P>", "<M>", "<S>"))
    form = "plain" if not text or marked or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
    return id_, len(units), form, "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])


def output(form, prefix, middle, suffix):
    return {"plain": prefix + middle + suffix, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]


@pytest.mark.parametrize("partitions", [1, 5])
def test_pieces_and_round_trip_equal_plain_python(spark, partitions):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id long, text string, position int, piece string").repartition(partitions)
    pieces = fim.rearrange(docs)
    want = [plain(*r) for r in ROWS]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fim.join_pieces(pieces).collect())) == Counter((w[0], w[2], output(*w[2:])) for w in want)
    digest = lambda t: sha256(t.encode()).hexdigest()
    assert Counter(map(tuple, fim.digests(fim.restore(pieces)).collect())) == Counter(
        (i, n, form, *((None, None) if form == "plain" else (len(p), len(m))), digest(output(form, p, m, s)), digest(p + m + s))
        for i, n, form, p, m, s in want)


def test_no_documents(spark):
    pieces = fim.rearrange(spark.createDataFrame([], "doc_id long, text string"))
    assert fim.digests(fim.restore(pieces)).isEmpty() and fim.join_pieces(pieces).isEmpty()
