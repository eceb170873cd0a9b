"""Connected components of a link table, by alternating star contractions.

Each step is an aggregation and a join over the links, so no component is
ever gathered in one place and a hub with very many links only takes part in
partial minimums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.session import materialize


def are_stars(links: DataFrame) -> bool:
    """Whether every node is either the lower end of its links or the upper end of just one."""
    ends = F.array(F.struct(F.col("low").alias("node"), F.lit(0).alias("above")), F.struct(F.col("high").alias("node"), F.lit(1).alias("above")))
    nodes = links.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.count("*").alias("links"), F.sum("end.above").alias("above"))
    return nodes.where("above > 0 and links > 1").isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it reaches.

    Links with a null end and links of a node to itself are ignored.  An empty
    table gives no rows.  Every round is stored, so losing an executor
    never repeats earlier rounds.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
    stars = materialize(pairs.distinct(), "links")
    while not are_stars(stars):
        ways = stars.union(stars.select("high", "low")).toDF("node", "other")
        smallest = ways.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        large = ways.where("other > node").join(smallest, "node").select("low", F.col("other").alias("high")).distinct()
        nearest = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (
            large.join(nearest, "high")
            .select("root", F.explode(F.array("low", "high")).alias("high"))
            .where("root < high")
            .toDF("low", "high")
            .distinct()
        )
        stars = materialize(small, "links")
    roots = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return roots.union(stars.select("low", "low").distinct())
