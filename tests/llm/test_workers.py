"""Rows that hold megabytes each."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from pitchside.llm.workers import stored


def test_megabyte_rows_are_stored_in_small_row_groups(spark):
    values = [os.urandom(1 << 20) for _ in range(40)]
    kept = stored(spark.createDataFrame(list(enumerate(values)), "n int, value binary").coalesce(1), "wide")
    files = [pq.ParquetFile(Path(urlparse(x).path)) for x in kept.inputFiles()]
    assert max(f.metadata.row_group(k).num_rows for f in files for k in range(f.num_row_groups)) <= 20
    assert {r["n"]: bytes(r["value"]) for r in kept.collect()} == dict(enumerate(values))
