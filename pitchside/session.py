"""Spark session and shared-storage helpers."""

from __future__ import annotations

import shutil
import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def get_session(app_name: str = "pitchside", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Times are rendered in UTC, adaptive execution is on (partition coalescing
    and skew-join splitting), and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Noting the Python line of every column takes longer than the work of a small job.
               .config("spark.python.sql.dataFrameDebugging.enabled", "false")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every job here assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def last_key_wins(spark: SparkSession) -> None:
    """Accept JSON objects that repeat a key, and take its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage, so it is read from the session
    and a missing setting is an error. Only a local-mode session with nothing
    configured gets a fresh local folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pitchside-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pitchside/{name}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Keyed state functions refer to helpers of this package, so workers must
    import it. The package is zipped on the driver and added with
    ``addPyFile``, which serves it to every executor; where the package is
    installed on the cluster this is harmless.
    """
    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        package = Path(__file__).resolve().parent
        folder = tempfile.mkdtemp(prefix="pitchside-lib-")
        archive = shutil.make_archive(f"{folder}/pitchside", "zip", package.parent, package.name)
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    For a job that reads one expensive intermediate (such as the deduplicated
    event log) in several branches: each branch then reads the stored rows
    instead of recomputing the scan and shuffles behind them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
