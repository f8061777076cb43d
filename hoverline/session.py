"""Session settings and shared storage locations for the jobs."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for dates and ISO text, and
# adaptive execution so shuffle sizes, skewed joins and broadcast choices are
# re-planned from runtime statistics.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "hoverline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the telemetry jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**JOB_CONF, "spark.ui.enabled": "false",
                "spark.ui.showConsoleProgress": "false", **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Make dates and ISO text independent of the host's time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Rows that a task takes from a shuffle inside :func:`small_shuffles`, about.
ROWS_PER_TASK = 250_000


@contextmanager
def small_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Spread each shuffle of up to ``rows`` rows that runs inside over many small tasks.

    Readings compress to a few bytes, so a task of the usual shuffled size would group
    millions of them in memory. The session's settings are restored afterwards.
    """
    partitions, size = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {key: spark.conf.get(key) for key in (partitions, size)}
    spark.conf.set(partitions, str(max(int(before[partitions]), math.ceil(rows / ROWS_PER_TASK))))
    spark.conf.set(size, "4m")
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised intermediate tables.

    It is read from ``spark.checkpoint.dir``. A local session without that
    setting gets a fresh temporary folder; a cluster must name a shared one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="hoverline-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/hoverline/{name}-{uuid.uuid4().hex[:12]}"


def temporary_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder that is removed when the application ends."""
    path = run_dir(spark, name)
    files, folder = _folder(spark, path)
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs that run Python on executors (grouped pandas state) call this. On a
    cluster the package is installed on the executors or passed with
    ``--py-files`` when the application is submitted, so nothing is done; a
    local session gets the package zipped once and added with ``addPyFile``.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not spark.sparkContext.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="hoverline-py-"), "hoverline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


#: Folders of the tables that ``materialize`` has stored, by the DataFrame that reads them.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new Parquet table in the shared folder and read it back.

    For multi-pass jobs: every later pass scans the stored table (reading only
    the columns it needs) instead of recomputing the lineage, and a lost
    executor costs a re-read rather than a recomputation. The table is removed
    by :func:`discard`, or when the application ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    files, folder = _folder(spark, path)
    files.deleteOnExit(folder)
    stored = spark.read.parquet(path)
    _STORED[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the table behind a result of :func:`materialize` that is needed no more.

    Any other DataFrame is left alone.
    """
    path = _STORED.pop(stored, None)
    if path is not None:
        files, folder = _folder(stored.sparkSession, path)
        files.delete(folder, True)


def _folder(spark: SparkSession, path: str):
    """The file system of a folder, and the folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder
