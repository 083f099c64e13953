"""Exact quantiles per group without sorting the groups.

A first pass sketches each group, which gives a narrow range of values that must
hold the quantile. A second pass counts what lies below the range and keeps only
distinct values inside it. Both add up in every task before anything is moved,
so a group that holds a third of all rows is worked on by all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Half the width of the range, as a share of a group's rows; ten times the error of the sketch.
MARGIN = 0.001
#: Groups with fewer rows are kept whole, as the range could miss neighbouring ranks there.
SMALL_GROUP = 5_000


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float) -> DataFrame:
    """The ``q`` quantile of ``value`` per group, linear between the two nearest ranks.

    For n sorted values v0..v(n-1) the result is at position q*(n-1). Rows with a
    null value are ignored; null keys form groups of their own. Returns ``keys``,
    ``n`` and ``quantile``.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    ends = F.percentile_approx("_v", [max(0.0, q - MARGIN), min(1.0, q + MARGIN)], round(10 / MARGIN))
    large = F.col("_n") >= SMALL_GROUP
    groups = rows.groupBy(*keys).agg(F.count("*").alias("_n"), ends.alias("_ends")).select(
        *[F.col(k).alias(f"_{k}") for k in keys], "_n", F.when(large, F.col("_ends")[0]).alias("_from"), F.when(large, F.col("_ends")[1]).alias("_to"))
    same: Column = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    near = rows.join(groups, same).filter("_to IS NULL OR _v <= _to")
    # All values below the range are one cell, which comes first.
    cells = near.groupBy(*keys, "_n", F.when(F.col("_from").isNull() | (F.col("_v") >= F.col("_from")), F.col("_v")).alias("_cell")).count()
    up_to = F.sum("count").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_cell")).rowsBetween(Window.unboundedPreceding, 0))
    position = F.lit(q) * (F.col("_n") - 1)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > rank, F.col("_cell")))
    found = cells.withColumn("_up_to", up_to).groupBy(*keys, "_n").agg(at(F.floor(position)).alias("_lo"), at(F.ceil(position)).alias("_hi"))
    return found.select(*keys, F.col("_n").alias("n"),
                        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (position - F.floor(position))).alias("quantile"))
