import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regscope.sources.tables import has_table, publish, read_records, read_table, write_table


def test_versions_replace_without_deleting(spark, scratch):
    path = os.path.join(scratch, "t")
    assert not has_table(spark, path)
    publish(spark.range(3), path)
    publish(spark.range(5), path)
    assert read_table(spark, path).count() == 5
    assert len([d for d in os.listdir(path) if d.startswith("v-")]) == 2


def test_labels_order_versions(spark, scratch):
    path = os.path.join(scratch, "t")
    write_table(spark.range(1), path, label="20240102")
    write_table(spark.range(2), path, label="20240101")
    assert read_table(spark, path).count() == 1


def test_records_of_another_layout(spark, scratch):
    path = os.path.join(scratch, "export")
    rows = [(7, "Манометр ", 3.0, "2021-12-31 23:30:00"), (7, "Манометр ", 3.0, "2021-12-31 23:30:00"), (None, "", 2.5, None)]
    spark.createDataFrame(rows, "num int, title string, size double, at string").withColumn("at", F.col("at").cast("timestamp")).write.parquet(path)
    columns = {"mit_number": "num", "mit_title": "title", "mit_notation": "title", "mi_modification": "size"}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = read_records(spark, path, columns, "at")
        assert out.columns == ["mit_number", "mit_title", "mit_notation", "mi_modification", "year"]
        assert Counter(map(tuple, out.collect())) == {("7", "Манометр ", "Манометр ", "3", 2021): 2, (None, "", "", "2.5", None): 1}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert read_records(spark, path, {"mit_title": "num"}).distinct().count() == 2
    with pytest.raises(ValueError):
        read_records(spark, path, {"title": "title"})
