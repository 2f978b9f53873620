"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b), root the smallest node reachable.

    Each pass first ties a node's larger neighbours to its smallest one and
    then its smaller ones, until nothing changes; links stay distributed, and
    a node with very many neighbours is only ever a key of combinable minima
    and of a join.  No links give no rows.
    """
    c = F.col
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before or not state[0]:
            return edges.select(c("u").alias("node"), c("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(lowest, "u").where(c("v") > c("u"))
                 .select(c("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = stored(small.where(c("v") != c("m")).select(c("v").alias("u"), c("m").alias("v"))
                       .union(lowest).distinct(), "links")
