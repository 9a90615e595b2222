"""One spelling for each attribute value of the registry.

Values that differ only by case, 'ё' or 'е' and white space are spellings of one
value. Their dictionary holds what has to be replaced, which is far less than
the registry, and is joined to every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from ..functions.text import normalize_title
from .catalog import attribute_values

#: The dictionary of an attribute is broadcast up to this size.
BROADCAST_BYTES = 32 << 20
#: Beyond it, records of one value are spread over this many tasks.
SALTS = 16


def standard_spellings(records: DataFrame, attrs=ATTRIBUTES) -> DataFrame:
    """(field, value, standard) of each value that isn't spelled as on most records.

    Ties go to the smallest spelling in binary order. Blank values have none.
    """
    values = attribute_values(records, attrs).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    alike = Window.partitionBy("field", "norm").orderBy(F.desc("n"), "value")
    spelled = values.withColumn("norm", normalize_title(F.col("value"))).where(F.col("norm") != "")
    return (spelled.withColumn("standard", F.first("value").over(alike)).where(F.col("value") != F.col("standard"))
            .select("field", "value", "standard"))


def standardize_records(records: DataFrame, spellings: DataFrame, attrs=ATTRIBUTES, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """(record_id, attributes in standard spelling, year, changed), where ``changed`` counts the replaced ones."""
    sizes = dict(spellings.groupBy("field").agg(F.sum(F.octet_length("value") + F.octet_length("standard") + 64)).collect())
    salt = F.pmod(F.xxhash64("record_id"), F.lit(SALTS)).cast("int")
    out = records.select("record_id", *attrs, "year", F.lit(0).alias("changed"), salt.alias("salt"))
    for a in attrs:
        known = spellings.where(F.col("field") == a).select(F.col("value").alias(a), "standard")
        if sizes.get(a, 0) <= broadcast_bytes:
            out = out.join(F.broadcast(known), a, "left")
        else:
            # Spark would go by the size of the compressed file, and broadcast every entry SALTS times.
            salted = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
            out = out.join(salted.hint("merge"), [a, "salt"], "left")
        out = out.withColumns({a: F.coalesce("standard", a), "changed": F.col("changed") + F.col("standard").isNotNull().cast("int")}).drop("standard")
    return out.select("record_id", *attrs, "year", "changed")
