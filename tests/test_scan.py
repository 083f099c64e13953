"""Ordered scans whose keys are split into ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchside.operators.scan import KeyedScan


def test_ranges_of_a_hot_key_are_even_where_its_order_is_clustered(spark):
    # Nine tenths of a key's rows stand in a thousandth of its range.
    order = F.when(F.col("id") % 10 == 0, F.col("id") * 100_000).otherwise(500_000_000 + F.col("id"))
    rows = spark.range(20_000).select(F.when(F.col("id") < 18_000, "hot").otherwise(F.col("id").cast("string")).alias("key"), order.alias("seq"))
    scan = KeyedScan(rows, "key", ["seq"], chunk_rows=1_000)
    sizes = [r["count"] for r in scan.rows.filter("key = 'hot'").groupBy("_chunk").count().collect()]
    assert sum(sizes) == 18_000 and len(sizes) == 18 and max(sizes) <= 2 * min(sizes)
    ranked = KeyedScan.finish(scan.scan(sums={"rank": F.lit(1)})).filter("key = 'hot'").orderBy("seq").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 18_001))
