"""Settings that the operators running Python tasks share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.session import scratch_path, ship_library

#: Most bytes that Spark hands to a Python task at a time, so that very long texts don't add up.
BATCH_BYTES = 16 << 20
#: A row can hold megabytes. Parquet's writer would gather a hundred before it first looks at their size, and a reader
#: unpacks thousands at a time but never more than a row group.
WIDE_ROWS = {"compression": "zstd", "parquet.block.size": 8 << 20,
             "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 10}


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable in Python tasks and bound the size of their input batches."""
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows computed once and kept, compressed by column, in the shared folder; they may be megabytes wide."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.options(**WIDE_ROWS).parquet(path)
    return rows.sparkSession.read.parquet(path)
