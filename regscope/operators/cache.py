"""What a cache of answers would save.

A cache of the S combinations asked for last has an answer if fewer than S other
combinations were asked for since the same one. That number, the reuse distance,
decides for caches of all sizes at once, so none has to be played through.

Number the requests between two emptyings from 1, and let ``prev`` be the number
of the last request for the same combination (0: none). The combinations asked
for between ``prev`` and a request are the requests between them whose own
``prev`` is smaller. All requests up to ``prev`` have a smaller one too, so it is
enough to count the earlier requests with a smaller ``prev`` and subtract.

Earlier requests are counted by halves: of two numbers, the smaller one has a 0
in the highest bit in which they differ. For each bit, requests that agree in all
higher bits form a group, ordered by ``prev``, in which a running count does it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import ATTRIBUTES
from .history import as_of

CACHE_SIZES = (10, 100, 1000, 10000)


def reuse_distances(asked: DataFrame) -> DataFrame:
    """(period, number, distance) of each request for something asked for before in its period.

    ``asked`` has columns period, number (from 1 in each period, without gaps) and what.
    """
    same = Window.partitionBy("period", "what").orderBy("number")
    line = asked.select("period", "number", F.coalesce(F.lag("number").over(same), F.lit(0)).alias("prev"))
    sizes = asked.groupBy("period").agg(F.length(F.bin(F.max("number"))).alias("bits"))
    halves = (line.join(sizes, F.equal_null(line["period"], sizes["period"])).drop(sizes["period"])
              .withColumn("bit", F.explode(F.sequence(F.lit(0), F.col("bits") - 1)))
              .withColumn("group", F.expr("shiftright(number, bit + 1)")).withColumn("later", F.expr("shiftright(number, bit) & 1")))
    group = Window.partitionBy("period", "bit", "group").orderBy("prev").rowsBetween(Window.unboundedPreceding, 0)
    smaller = halves.withColumn("smaller", F.sum(1 - F.col("later")).over(group)).where("later = 1 and prev > 0")
    return smaller.groupBy("period", "number", "prev").agg(F.sum("smaller").alias("smaller")).select(
        "period", "number", (F.col("smaller") - F.col("prev")).alias("distance"))


def answer_cache_whatif(count_requests: DataFrame, switches: DataFrame, sizes: Sequence[int] = CACHE_SIZES) -> DataFrame:
    """Per cache size: requests, and those that the cache would have answered.

    The cache starts empty and is emptied whenever another snapshot goes live.
    """
    known = as_of(count_requests, "received_at", switches.select("live_from", "switch_id"))
    order = Window.partitionBy("period").orderBy("received_at", "request_id")
    asked = known.withColumn("period", F.col("latest.live_from")).select(
        "period", F.row_number().over(order).cast("long").alias("number"), F.struct(*ATTRIBUTES).alias("what"))
    found = reuse_distances(asked).select(F.lit(0).alias("asked"), "distance")
    totals = asked.select(F.lit(1).alias("asked"), F.lit(None).cast("long").alias("distance")).union(found).agg(
        F.coalesce(F.sum("asked"), F.lit(0)).alias("requests"), *[F.count(F.when(F.col("distance") < s, 1)).alias(f"hits_{s}") for s in sizes])
    rows = F.array(*[F.struct(F.lit(s).alias("cache_size"), F.col(f"hits_{s}").alias("hits")) for s in sizes])
    return totals.select("requests", F.inline(rows)).select(
        "cache_size", "requests", "hits", F.try_divide(F.col("hits").cast("double"), F.col("requests")).alias("hit_rate"))
