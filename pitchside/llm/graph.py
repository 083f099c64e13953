"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``edges`` has two long columns, ``a`` and ``b``. Returns ``node`` and
    ``component``, a row for each node that is linked to a smaller one.
    Alternates two steps until nothing changes: hang all larger neighbours of
    a node on its smallest neighbour, then all smaller ones. The number of
    passes grows with the logarithm of the longest chain. A node with very
    many neighbours costs one pre-aggregated minimum and a join that adaptive
    execution can split. Null nodes and self-links are ignored.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        both = links.selectExpr("high AS u", "low AS v").union(links.selectExpr("low AS u", "high AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u", "least(u, m) AS m")
        large = both.join(least, "u").where("v > u").selectExpr("v AS high", "m AS low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        small = (large.join(least, "high").where("low <> m").selectExpr("low AS high", "m AS low")
                 .union(least.selectExpr("high", "m AS low")).distinct())
        links = materialize(small)
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return links.selectExpr("high AS node", "low AS component")
        before = now
