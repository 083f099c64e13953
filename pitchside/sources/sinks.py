"""Sinks: plain tables, JSON message logs and versioned latest-per-key tables.

Parquet has no merge, and a job must not overwrite the table it reads. A
latest-per-key table therefore keeps its rows in buckets, each in files that
never change, and a log of commits that name the current files of each bucket.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchside.session import materialize


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, on whatever file system it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(hpath) if entry.isDirectory()]


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet."""
    df.write.mode(mode).parquet(path)


def write_csv_with_header(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, as training tables are exchanged."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def to_message(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """Project rows to broker messages: a string key and a JSON string value."""
    return df.select(key.cast("string").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append keyed messages to a message log folder (JSON lines).

    On a cluster with a Kafka connector the same frame goes to
    ``messages.write.format("kafka")``; the key keeps one match's messages in
    one partition.
    """
    messages.write.mode(mode).json(path)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the largest ``order`` per ``key``; a partial aggregation, no window.

    A row with a null ``order`` (such as a saved row that predates the
    stream) ranks below every ordered row but is kept when it is the only one.
    """
    return _first_of_rank(df, key, F.struct(F.col(order).isNotNull(), F.col(order)))


def _first_of_rank(df: DataFrame, key: str, rank: Column) -> DataFrame:
    others = F.struct(*[F.col(c) for c in df.columns if c != key])
    return df.groupBy(key).agg(F.max_by(others, rank).alias("_r")).select(key, "_r.*").select(*df.columns)


#: A commit record; ``files`` (bucket: path) and ``schema`` are JSON.
_COMMIT = "version long, committed_us long, files string, schema string"


class LatestTable:
    """A table holding one row per key, in buckets by a hash of the key.

    A change writes new files for the buckets that it touches, then one commit
    record that names the files of every bucket. Readers follow the newest
    record, so they see the old table or the new one, never a partial one.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.order = order
        self.buckets = buckets
        self.commits = f"{self.root}/_commits"

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _newest(self, before: int | None = None) -> Row | None:
        """The newest commit record (of a version below ``before`` if given)."""
        if not path_exists(self.spark, self.commits):
            return None
        commits = self.spark.read.schema(_COMMIT).parquet(self.commits)
        if before is not None:
            commits = commits.filter(F.col("version") < F.lit(before))
        return commits.agg(F.max_by(F.struct("*"), F.struct("version", "committed_us")).alias("r")).first()["r"]

    def current_version(self) -> int | None:
        commit = self._newest()
        return None if commit is None else int(commit["version"])

    def _rows(self, commit: Row | dict, buckets: set[int] | None = None) -> DataFrame:
        schema = StructType.fromJson(json.loads(commit["schema"]))
        paths = [path for bucket, path in json.loads(commit["files"]).items() if buckets is None or int(bucket) in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (below ``before`` if given), or None."""
        commit = self._newest(before)
        return None if commit is None else self._rows(commit)

    def _buckets_of(self, keys: DataFrame) -> set[int]:
        return {r["b"] for r in keys.select(self._bucket(F.col(self.key)).alias("b")).distinct().collect()}

    def find(self, keys: DataFrame) -> DataFrame | None:
        """The rows of the given keys; only the buckets that can hold them are read."""
        commit = self._newest()
        if commit is None:
            return None
        return self._rows(commit, self._buckets_of(keys)).join(keys.select(self.key).distinct(), self.key, "left_semi")

    def _commit(self, rows: DataFrame, version: int, others: dict[str, str] | None = None) -> DataFrame:
        """Write ``rows`` to new files and commit them beside the files of ``others``, buckets that stay."""
        path = f"{self.root}/data/{version:020d}-{uuid.uuid4().hex}"
        rows.withColumn("_bucket", self._bucket(F.col(self.key))).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        written = {name.removeprefix("_bucket="): f"{path}/{name}" for name in subfolders(self.spark, path) if name.startswith("_bucket=")}
        commit = {"version": int(version), "committed_us": int(time.time() * 1_000_000),
                  "files": json.dumps((others or {}) | written), "schema": rows.schema.json()}
        self.spark.range(1, numPartitions=1).select(*[F.lit(v).alias(k) for k, v in commit.items()]).write.mode("append").parquet(self.commits)
        return self._rows(commit)

    def _next_version(self) -> int:
        current = self.current_version()
        return 0 if current is None else current + 1

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Make ``rows`` the whole table."""
        return self._commit(rows, self._next_version() if version is None else version)

    def upsert(self, new_rows: DataFrame, version: int | None = None) -> DataFrame:
        """Merge ``new_rows`` so each key keeps its newest row; returns the new version.

        A key present in ``new_rows`` takes its newest new row whole; other keys
        keep their old row. Applying the same rows again changes nothing. With
        an explicit ``version`` (a micro-batch number) the merge starts from the
        newest version below it, so replaying that batch gives the same version.
        """
        newest = materialize(latest_per_key(new_rows, self.key, self.order))
        old = self._newest(version)
        if version is None:
            version = self._next_version()
        if old is None:
            return self._commit(newest, version)
        touched = self._buckets_of(newest)
        merged = merge_latest(self._rows(old, touched), newest, self.key, self.order)
        return self._commit(merged, version, {b: path for b, path in json.loads(old["files"]).items() if int(b) not in touched})


def merge_latest(old: DataFrame | None, new_rows: DataFrame, key: str, order: str) -> DataFrame:
    """Old rows whose key has no new row, plus each key's newest new row.

    When the old rows carry ``order`` too, an old row that is newer than every
    new row of its key is kept, so replaying an older batch changes nothing.
    """
    newest = latest_per_key(new_rows, key, order)
    if old is None:
        return newest
    if order in old.columns:
        both = old.select(*new_rows.columns, F.lit(0).alias("_new")).unionByName(newest.withColumn("_new", F.lit(1)))
        return _first_of_rank(both, key, F.struct(F.col(order).isNotNull(), F.col(order), F.col("_new"))).drop("_new")
    kept_old = old.join(newest.select(key), on=key, how="left_anti")
    return newest.unionByName(kept_old, allowMissingColumns=True)


def send_messages(messages: DataFrame, topic: str, to: dict[str, str]) -> None:
    """Send keyed messages to a topic: ``to`` names a ``format`` and its options.

    With ``{"format": "kafka", "kafka.bootstrap.servers": ...}`` they go to a
    broker; a file format gets a ``path``, below which each topic has a folder.
    """
    options = {k: v for k, v in to.items() if k != "format"}
    if "path" in options:
        options["path"] = f"{options['path'].rstrip('/')}/{topic}"
    else:
        options["topic"] = topic
    messages.write.mode("append").format(to["format"]).options(**options).save()
