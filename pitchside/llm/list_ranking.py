"""Sums along linked lists of any length, without following them link by link.

About one link in ``SPACING`` is a ruler. All links jump ahead at once, twice as
far each time, until they stand before a ruler; that takes few rounds, however
long the list. The rulers then form a list of their own, ``SPACING`` times
shorter, which is ranked in the same way. What is left in the end is short
enough to be followed directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize

#: Links for each ruler, about.
SPACING = 32
#: Links that are followed one by one. Bounds what reaches the driver.
FOLLOWED = 20_000


def _is_ruler(link: Column, level: int) -> Column:
    return F.pmod(F.xxhash64(link, F.lit(level)), F.lit(SPACING)) == 0


def _followed(links: DataFrame, values: list[str]) -> DataFrame:
    rows = {r["id"]: r for r in links.collect()}
    sums: dict[int, list[int]] = {}
    followers = {r["next"] for r in rows.values()}
    for first in rows.keys() - followers:
        path = []
        while first is not None:
            path.append(first)
            first = rows[first]["next"]
        total = [0] * len(values)
        for link in reversed(path):
            total = sums[link] = [a + rows[link][v] for a, v in zip(total, values, strict=True)]
    schema = ", ".join(["id long", *(f"{v} long" for v in values)])
    return links.sparkSession.createDataFrame([(k, *v) for k, v in sums.items()], schema)


def sums_to_end(links: DataFrame, values: list[str], level: int = 0) -> DataFrame:
    """For every link, the sum of each value over it and all links after it.

    ``links`` has unique longs ``id``, the id of the ``next`` link (null at the
    end of a list), and long ``values``. Several lists may stand together; each
    link has at most one before it, and none may lead back to itself. Returns
    ``id`` and ``values``. An empty table gives an empty one.
    """
    links = materialize(links.select("id", "next", *values))
    if links.count() <= FOLLOWED:
        return _followed(links, values)
    done = F.col("next").isNull() | _is_ruler(F.col("next"), level)
    while links.where(~done).limit(1).count():
        # Links that are done match nothing; keys of their own spread them evenly.
        ahead = links.select(F.col("id").alias("__at"), F.col("next").alias("__next"), *[F.col(v).alias(f"__{v}") for v in values])
        key = F.when(done, -1 - F.col("id")).otherwise(F.col("next"))
        jumped = links.withColumn("__key", key).join(ahead, F.col("__key") == F.col("__at"), "left")
        links = materialize(jumped.select("id", F.when(F.col("__at").isNull(), F.col("next")).otherwise(F.col("__next")).alias("next"),
                                          *[(F.col(v) + F.coalesce(f"__{v}", F.lit(0))).alias(v) for v in values]))
    rulers = sums_to_end(links.where(_is_ruler(F.col("id"), level)), values, level + 1)
    after = rulers.select(F.col("id").alias("next"), *[F.col(v).alias(f"__{v}") for v in values])
    return (links.where("next IS NOT NULL").join(after, "next").select("id", *[(F.col(v) + F.col(f"__{v}")).alias(v) for v in values])
            .union(links.where("next IS NULL").select("id", *values)))
