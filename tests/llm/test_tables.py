"""The training-data operators over small made-up tables: odd rows, empty tables and clashing column names."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from regscope.llm import chat, main_text, mixing, neighbours, packing, quality_rules, simhash, toxicity, urls, vectors

LONG = " ".join(f"w{i % 997}x{i}" for i in range(30_000))
PROSE = "the river rose in the night and by morning all of the lower fields near the old bridge were under water again"
ROWS = [(1, PROSE, "a"), (2, PROSE, "a"), (2, PROSE, "a"), (3, None, None), (4, "", "b"), (5, LONG, "b"), (None, "one two", None)]
#: Names that the operators use themselves.
EXTRA = "id long, row string, size long, kept boolean, h long, label long, n long"


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(request, spark):
    rows = [(*r, None, "x", 1, None, 2, 3, 4) for r in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {EXTRA}").coalesce(2)


def ids(frame):
    return sorted((r["doc_id"] for r in frame.collect()), key=str)


def test_quality_rules(docs):
    judged = {r["doc_id"]: r for r in quality_rules.apply_rules(docs).collect()}
    assert set(judged) == {r["doc_id"] for r in docs.collect()}
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs.where("doc_id in (1, 2)"))
    if judged:
        assert judged[3]["n_words"] == judged[4]["n_words"] == 0 and judged[5]["n_words"] == 30_000


def test_packing_loses_no_token(docs):
    pieces = packing.pack_documents(docs, length=64).toPandas()
    assert (pieces.groupby("sequence_id").length.sum() <= 64).all()
    assert pieces.length.sum() == pieces[pieces.start == 0].doc_tokens.sum()
    assert sorted(pieces[pieces.start == 0].doc_id.fillna(-1)) == sorted(r["doc_id"] or -1 for r in docs.collect())


def test_mixing(docs):
    sizes = mixing.mixed_sizes(docs).collect()
    assert len(sizes) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in sizes)
    assert mixing.mix(docs).columns == docs.columns


@pytest.mark.parametrize("share", [1.0, 1.00002])
def test_mixing_a_single_source_takes_each_document_once(spark, share):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('word ', 10) as text", "'a' as source")
    assert mixing.mixed_sizes(docs, share=share).groupBy("taken").count().collect() == [(10, 20_000)]


def test_mixing_takes_a_capped_source_three_times(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "repeat('word ', if(id % 2 = 0, 10, 1)) as text", "if(id % 2 = 0, 'a', 'b') as source")
    sizes = mixing.mixed_sizes(docs)
    assert sizes.where("size = 1").groupBy("taken").count().collect() == [(3, 20_000)]
    assert abs(sizes.where("size = 10").groupBy().sum("taken").first()[0] - 160_000) <= 0.002 * 160_000


def test_near_copies(docs):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    assert groups in ({}, {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, None: None})
    assert ids(simhash.drop_near_copies(docs)) == ids(docs.where("doc_id is null or doc_id in (1, 3, 5)"))


def test_near_copies_with_shared_or_missing_ids(spark):
    rows = [(1, PROSE), (1, LONG), (1, LONG), (2, LONG), (None, LONG), (None, "one two"), (None, "one two"), (None, "three four five")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.drop_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, PROSE), (1, LONG), (None, "one two"), (None, "three four five")], key=str)


def test_scores_without_labels_or_rows(docs, spark):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        model = neighbours.fit_quality(docs, known)
        lexicon = toxicity.fit_toxicity(docs, known)
        scored = docs.select(neighbours.quality(docs, model, "text").alias("q"), toxicity.toxicity(lexicon, "text").alias("t")).collect()
        assert len(scored) == docs.count() and all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in scored)


def test_conversations(spark):
    turns = [(1, 1, "assistant", "### b"), (1, 0, "user", "a\\"), (1, 1, "assistant", "### b"), (2, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    said = "user\na\\\nassistant\n### b\nassistant\n### b\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got[1]["loss_chars"] == 10
    assert got[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest() and got[2]["loss_chars"] == 0
    assert chat.format_conversations(table.limit(0)).isEmpty()


def test_turns_are_tokenised_before_a_conversation_is_gathered(spark, capsys):
    table = spark.createDataFrame([(1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    chat.format_conversations(table).explain()
    assert "ArrowEvalPython" in capsys.readouterr().out.partition("Exchange hashpartitioning(id")[2]


def test_pages_and_urls(spark):
    pages = [(1, "https://a.Example.org/es/1?x", "<article><p>The rain fell all day long on the hills.</p></article>"),
             (2, None, None), (3, "no scheme", ""), (4, "http://shop.com/de/2", "<nav>Home</nav>"), (5, "http://notexample.org/es/", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = [urls.UrlRule("allow", "org", "/"), urls.UrlRule("block", "example.org", "/es/"), urls.UrlRule("block", "com", "/de/")]
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(table, rules).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2][:3] == got[3][:3] == ("", "", None)
    assert got[4][2:] == ("com/de/", "block") and got[5][2:] == ("org/", "allow")
    assert urls.judge_urls(table.limit(0), rules).isEmpty()
    texts = {r["page_id"]: r["text"] for r in main_text.extract_pages(table).collect()}
    assert texts == {1: "The rain fell all day long on the hills.", 2: "", 3: "", 4: "", 5: ""}


def test_rules_stay_few_when_urls_share_many_words(spark):
    # Made-up URLs: one in fifty has 25 words in common with the others like it.
    long = "/" + "/".join(c * 3 for c in "abcdefghijklmnopqrstuvwxy")
    rows = [(i, f"http://{'bad' if i % 2 else 'good'}.example.org" + (long if i % 100 < 2 else f"/{i}")) for i in range(2000)] + [(-1, "http://bad.net/")]
    found = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [
        urls.UrlRule("block", "bad.example.org", "/"), urls.UrlRule("allow", "good.example.org", "/")])
    assert {(r["rule"], r["verdict"]) for r in found.collect()} == {("bad.example.org/", "block"), ("good.example.org/", "allow"), (None, "block")}


def test_rules_use_every_frequent_token(spark):
    # Made-up URLs: "a" and "b" only tell something together, unlike nine words that the URLs also have in common.
    common = [c * 3 for c in "cdefghijk"]
    judged = spark.createDataFrame([(["a", "b", *common], "block"), (["a", *common], "allow"), (["b"], "allow"), (common, "block")] * 25,
                                   "tokens array<string>, verdict string")
    asked = spark.createDataFrame([(["a", "b"],), (["b", "kkk"],), (["a"],)], "tokens array<string>")
    rules = urls.mine_token_rules(judged)
    assert [r[0] for r in asked.select(urls.mined_verdict(rules, F.col("tokens"), "none")).collect()] == ["block", "block", "none"]
    assert len(rules) == 2


def test_near_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [0.0, 1.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1),
            (7, [0.0, 0.0], 1), (8, [float("nan"), 1.0], 1), (9, [None, 1.0], 1), (2, [2.0, 0.1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(table).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False)} | {i: (0, i, True) for i in range(3, 10)}
    assert vectors.near_vectors(table.limit(0)).isEmpty()


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("block", [16, vectors.BLOCK])
def test_links_of_copied_and_near_vectors_equal_brute_force(spark, monkeypatch, kind, block):
    # Made-up vectors around few centres, every third one a copy of another, in cells of one or many blocks.
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(7)
    x = (rng.normal(size=(9, 16))[rng.integers(0, 9, 600)] + rng.normal(size=(600, 16)) * 0.2).astype(np.float32)
    x[::3] = x[rng.integers(0, 20, 200) * 3 + 1]
    labels = rng.integers(0, 2, 600)
    table = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, labels))], f"vec_id long, embedding array<{kind}>, label int")
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    root = np.arange(600)
    for _ in range(600):
        root = np.minimum(root, np.where(near, root[None, :], 600).min(axis=1))
    got = {r["vec_id"]: tuple(r)[1:] for r in vectors.near_vectors(table, recall=0.999999).collect()}
    assert got == {i: (near[i].sum(), root[i], root[i] == i) for i in range(600)}
