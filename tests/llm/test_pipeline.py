"""All stages in a row over odd documents and over none."""

import pytest

import corpus_pipeline

PROSE = ("The river rose in the night, and by morning all of the lower fields near the old bridge were under water again. "
         "Nobody in the village had seen it so high since the mill burned down, and {0} of them walked up the hill to watch.")
#: Made-up documents: an exact copy, a repeated row, missing and empty texts, missing ids and sources, and junk.
DOCS = [(1, PROSE.format("many"), "a"), (2, PROSE.format("many"), "a"), (2, PROSE.format("many"), "a"), (3, None, "a"), (4, "", None),
        (5, "x " * 500, "b"), (6, "Harvest came late that year. " + PROSE.format("none")[::-1], "b"), (None, None, None)]


@pytest.mark.parametrize("rows", [DOCS, []], ids=["odd", "empty"])
def test_stages_over_small_tables(spark, scratch, rows):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, source string, size long, row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (5, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    whole = {r["doc_id"]: r["doc_tokens"] for r in packed if r["start"] == 0}
    assert 1 in whole if rows else not packed
    assert not {2, 3, 4, 5, None} & set(whole)
    assert all(r["offset"] + r["length"] <= 1024 for r in packed)
