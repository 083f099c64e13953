"""Latest-per-key tables in buckets."""

from __future__ import annotations

from pitchside.sources.sinks import LatestTable

SCHEMA = "id string, at long, value int"


def test_an_upsert_rewrites_only_the_buckets_that_it_touches(spark, tmp_path):
    table = LatestTable(spark, f"file://{tmp_path}/t", "id", "at")
    assert table.read() is None and table.find(spark.createDataFrame([("a",)], "id string")) is None
    table.upsert(spark.createDataFrame([(f"k{n}", 5, n) for n in range(200)], SCHEMA))
    before = set(table.read().inputFiles())
    changed = table.upsert(spark.createDataFrame([("k7", 4, -1), ("k8", 5, -2), ("k8", 3, -3), ("k9", 6, -4)], SCHEMA))
    rows = {r["id"]: r["value"] for r in table.read().collect()}
    # An older row changes nothing; of equally old ones the new one counts.
    assert rows == {f"k{n}": n for n in range(200)} | {"k8": -2, "k9": -4}
    assert sorted(changed.collect()) == sorted(table.read().collect())
    after = set(table.read().inputFiles())
    assert 1 <= len(after - before) <= 3 and len(after & before) >= len(before) - 3

    asked = spark.createDataFrame([("k9",), ("k9",), ("unknown",)], "id string")
    assert [(r["id"], r["value"]) for r in table.find(asked).collect()] == [("k9", -4)]
    assert len(table._rows(table._newest(), table._buckets_of(asked)).inputFiles()) <= 2


def test_versions_and_empty_tables(spark, tmp_path):
    table = LatestTable(spark, f"file://{tmp_path}/t", "id", "at")
    table.replace(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0 and table.read().columns == ["id", "at", "value"]
    table.upsert(spark.createDataFrame([("a", 1, 1)], SCHEMA), 5)
    table.upsert(spark.createDataFrame([("b", 1, 1)], SCHEMA), 6)
    table.upsert(spark.createDataFrame([("c", 1, 1)], SCHEMA), 6)  # the same version again starts from the one before
    assert {r["id"] for r in table.read().collect()} == {"a", "c"}
    assert {r["id"] for r in table.read(before=6).collect()} == {"a"}
