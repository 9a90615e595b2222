from pyspark.sql import functions as F

from regscope.operators import clusters, components, learn
from regscope.operators.catalog import value_catalog
from regscope.operators.records import ingest_records
from regscope.plans import registry, requests
from regscope.sources.schemas import REGISTRY_RECORDS


def titles_df(spark, titles):
    import datetime as dt
    return spark.createDataFrame([(i, "1", t, "n", "m", None, dt.date(2020, 1, 1), dt.datetime(2020, 1, 2))
                                  for i, t in enumerate(titles)], REGISTRY_RECORDS)


def test_title_clusters_chain_and_fold(spark):
    # Invented titles: a chain of one-letter steps, ё/е and case variants, and loners.
    titles = ["абвг", "абвд", "абед", "xбед", "Счётчик", "счетчик", "счетчики", "ab", "ba", "zzzz", None, ""]
    got = {r["title"]: (r["cluster"], r["cluster_size"]) for r in
           clusters.fuzzy_title_clusters(titles_df(spark, titles)).collect()}
    assert got["абвг"] == got["абвд"] == got["абед"] == got["xбед"] == ("xбед", 4)
    assert got["Счётчик"] == got["счетчик"] == got["счетчики"] == ("Счётчик", 3)
    assert got["ab"] == ("ab", 1) and got["ba"] == ("ba", 1)
    assert got["zzzz"] == ("zzzz", 1) and len(got) == 10


def test_a_long_chain_of_titles_is_one_cluster(spark):
    titles = ["а" * n for n in range(1, 151)]
    got = {(r["cluster"], r["cluster_size"]) for r in clusters.fuzzy_title_clusters(titles_df(spark, titles)).collect()}
    assert got == {("а", 150)}


def test_components_of_a_chain_settle_in_few_rounds(spark):
    path = [(f"n{k * 7919 % 1000:03}", f"n{(k + 1) * 7919 % 1000:03}") for k in range(999)]
    found = components.connected_components(spark.createDataFrame(path, "a string, b string"), max_rounds=20)
    assert found.count() == 999 and found.select("component").distinct().collect()[0][0] == "n000"


def test_forecast_of_a_straight_line(spark):
    import datetime as dt
    rows, rid = [], 0
    for year, n in ((2020, 2), (2021, 4), (2022, 6)):
        for _ in range(n):
            rid += 1
            rows.append((rid, "T-1", "t", "n", "m", None, dt.date(year, 3, 1), dt.datetime(2023, 1, 1)))
    recs = ingest_records(spark.createDataFrame(rows, REGISTRY_RECORDS))
    r = learn.yearly_count_forecast(recs).collect()[0]
    assert r["forecast_year"] == 2023 and abs(r["forecast_count"] - 8.0) < 1e-9 and r["history_years"] == 3


def test_field_classifier_holdout_accuracy(spark, sf01):
    out = requests.field_classifier(spark, sf01)
    held = out.where(F.col("source") == "holdout")
    acc = held.where(F.col("field") == F.col("predicted")).count() / held.count()
    assert acc > 0.9


def test_ranker_beats_or_matches_server_order(spark, sf01):
    ranked = requests.suggestion_ranker(spark, sf01).where((F.col("split") == "holdout") & F.col("picked"))
    rows = ranked.select("learned_rank", "server_pos").collect()
    assert rows
    learned = sum(1.0 / r["learned_rank"] for r in rows) / len(rows)
    server = sum(1.0 / (r["server_pos"] + 1) for r in rows) / len(rows)
    assert learned >= server - 0.05


def test_ranker_joins_its_inputs_once(spark, sf01, capsys):
    requests.suggestion_ranker(spark, sf01).explain()
    plan = capsys.readouterr().out
    assert "ExistingRDD" in plan and "Join" not in plan and "parquet" not in plan


def test_catalog_unchanged_by_copies(spark, sf01):
    from regscope.sources.tables import read_input
    raw = read_input(spark, sf01, "registry_records")
    assert value_catalog(raw).count() == value_catalog(raw.unionByName(raw)).count()
    assert registry.fuzzy_title_clusters(spark, sf01).count() == value_catalog(raw).where(
        F.col("field") == "mit_title").count()


def test_title_links_move_numbers_and_join_only_close_forms(spark):
    forms = spark.createDataFrame([(1, "абв"), (2, "абг"), (3, "аб"), (4, "где"), (5, "гдеж"), (6, "вде"), (7, "гж")], "id long, fold string")
    links = clusters.title_link_edges(forms)
    assert {tuple(r) for r in links.collect()} == {(2, 1), (3, 1), (5, 4), (6, 4)}
    assert [f.dataType.typeName() for f in links.schema] == ["long", "long"]
