"""The directory of types and completed records, against plain SQL and on hand-made rows."""

import pytest

from regscope.operators import directory
from regscope.plans import registry, suggestions

from .oracle import diff

#: Made-up records: spellings of one number, ties, blanks, and records that lack one or two values.
ROWS = [(1, "1-01", "Весы", "В-1", "М2", 2021), (2, "101", "Весы", "В-1", "М1", 2019), (3, " 1-01 ", "весы", "В-1", "", None),
        (4, "1-01", None, "В-1", " ", 2020), (5, None, "Весы", "В-1", "М1", 2020), (6, "1-01", "Весы", " ", None, 2020),
        (7, "1-01", "", None, None, 2020), (8, "- -", "Реле", "Р", "М1", 2020), (9, "2", None, None, None, None), (10, "3", "", "Р", None, 2020)]
SCHEMA = "record_id long, mit_number string, mit_title string, mit_notation string, mi_modification string, year int"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (registry.type_directory, registry.TYPE_DIRECTORY_SQL), (registry.fill_missing_attributes, registry.FILL_MISSING_ATTRIBUTES_SQL),
    (suggestions.keystrokes_to_suggestion, suggestions.KEYSTROKES_TO_SUGGESTION_SQL)])
def test_jobs_equal_plain_sql(spark, data_root, folder, job, sql):
    assert diff(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql) is None


def test_directory_of_hand_made_types(spark):
    got = {tuple(r[:3]) + (tuple(r["modifications"]), *r[4:]) for r in directory.type_directory(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {("1-01", "Весы", "В-1", ("М1", "М2"), 6, 2019, 2021), ("2", None, None, (), 1, None, None), ("3", None, "Р", (), 1, 2020, 2020)}


def test_only_single_gaps_with_evidence_are_filled(spark):
    filled = directory.fill_missing_attributes(spark.createDataFrame(ROWS, SCHEMA)).collect()
    stored = {r[0]: r[1:] for r in ROWS}
    assert len(filled) == len(ROWS)
    changed = {r["record_id"]: (r["filled"], r[r["filled"]]) for r in filled if r["filled"]}
    # Of the three numbers that one record each has, the smallest in binary order is taken.
    assert changed == {4: ("mit_title", "Весы"), 5: ("mit_number", "1-01"), 6: ("mit_notation", "В-1")}
    assert all(tuple(r)[1:6] == stored[r["record_id"]] for r in filled if not r["filled"])


def test_jobs_over_no_records(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert directory.type_directory(none).isEmpty() and directory.fill_missing_attributes(none).isEmpty()
