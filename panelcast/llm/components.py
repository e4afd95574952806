"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``doc_id``, ``component``.

    ``links`` has bigint columns ``a`` > ``b``. Every round moves links towards
    the smallest neighbour, first those of each node's larger neighbours and
    then those of its smaller ones, until each component is a star. Rounds
    grow with the logarithm of the longest chain.
    """
    def least(edges: DataFrame) -> DataFrame:
        return saved(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")

    links, before = links.select("a", "b").distinct(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(least(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = saved(large, "links")
        down = large.join(least(large), "a")
        links = saved(down.select("a", F.col("least").alias("b"))
                      .union(down.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return links.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct())
        before = state
