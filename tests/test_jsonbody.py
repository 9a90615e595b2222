import pytest

from regscope.functions.jsonbody import as_integer, object_members, parsed

# Bodies made up for these tests; all but the first three are not JSON.
BODIES = {
    '{"a":1}': True, ' {"a":{"b":[]}} ': True, "{}": True,
    '{"a":1} trailing': False, "{'a':1}": False, '{"a":NaN}': False, '{"a":1': False, "oops": False, "": False,
    '{"a":1},"x":2': False, '{"a":1},"end":1} x': False, '{"a":1},2': False, '{"a":1}] x': False, '{"a":1},': False,
}


@pytest.mark.parametrize("reader", [object_members, parsed])
def test_only_whole_valid_json_is_read(spark, reader):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = {r["body"]: r["ok"] for r in rows.select("body", reader(rows.body).isNotNull().alias("ok")).collect()}
    assert got == BODIES


def test_integers_have_no_fraction_and_no_line_break(spark):
    values = {"5": 5, "-7": -7, '"12"': 12, "5.0": None, '"5\\n"': None, '"x"': None, "null": None, "1e2": None}
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r["v"]: r["n"] for r in rows.select("v", as_integer(parsed(rows.v)).alias("n")).collect()} == values
