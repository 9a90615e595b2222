"""Clusters of type names chained by one-character spelling differences.

Two titles are linked when their folded forms (lower case, 'ё' as 'е') are
within edit distance 1; clusters are the connected components of the links.

No pair of titles is ever enumerated. Each folded form belongs to hubs, and
forms that share a hub are in one cluster:

* ``(i, v)`` - v is the form with character i deleted. Forms sharing it
  differ at most at position i (a substitution), so they are all linked.
* ``(0, v)`` - v itself, and every form one deletion away from v (an insertion
  or deletion). It counts only when v is a form too.

Forms are numbered, and each one is linked to the smallest number of its hubs,
so texts are moved once. Components of these links are the title clusters. A
long chain of titles takes no more than a few rounds (see ``components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_yo
from ..session import shared_dir
from .components import connected_components


def _deletions(fold):
    n = F.length(fold)
    return F.transform(F.sequence(F.lit(1), n), lambda i: F.struct(
        i.alias("pos"), F.concat(F.substring(fold, F.lit(1), i - 1), F.substring(fold, i + 1, n)).alias("v")))


def title_link_edges(folds: DataFrame) -> DataFrame:
    """(id, least) links of the forms (id, fold), each to the smallest id of a hub it shares."""
    dels = folds.select("id", F.explode(_deletions(F.col("fold"))).alias("d"))
    hubs = dels.select("id", F.explode(F.array(F.col("d.pos"), F.lit(0))).alias("pos"), F.col("d.v").alias("v"), F.lit(False).alias("own")).union(
        folds.select("id", F.lit(0), "fold", F.lit(True)))
    hub = Window.partitionBy("pos", "v")
    shared = hubs.withColumns({"least": F.min("id").over(hub), "known": F.max("own").over(hub)})
    return shared.where((F.col("id") != F.col("least")) & ((F.col("pos") > 0) | F.col("known"))).select("id", "least").distinct()


def fuzzy_title_clusters(raw: DataFrame) -> DataFrame:
    """(title, cluster, cluster_size): cluster is the smallest title of the component."""
    shared_dir(raw.sparkSession)
    titles = (raw.select(F.col("mit_title").alias("title"))
              .where(F.col("title").isNotNull() & (F.col("title") != "")).distinct()
              .groupBy(fold_yo(F.col("title")).alias("fold")).agg(F.collect_list("title").alias("titles"))
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    links = connected_components(title_link_edges(titles.select("id", "fold")))
    grouped = titles.join(links, titles["id"] == links["node"], "left").select(
        F.explode("titles").alias("title"), F.coalesce("component", "id").alias("component"))
    clusters = grouped.groupBy("component").agg(F.min("title").alias("cluster"), F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return grouped.join(clusters, "component").select("title", "cluster", "cluster_size")
