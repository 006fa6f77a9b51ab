"""Session helpers: a configured SparkSession and the shared scratch folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "reelbandit",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings every job relies on.

    UTC session time, adaptive execution with skew-join splitting, Arrow for
    pandas exchange and no web UI.  ``checkpoint_dir`` is only applied when the
    cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir and not _preset_checkpoint_dir():
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def _preset_checkpoint_dir() -> bool:
    """Whether a running session or Spark's defaults already name a shared folder."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return bool(active.conf.get("spark.checkpoint.dir", None))
    SparkContext._ensure_initialized()
    return SparkConf().contains("spark.checkpoint.dir")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Arrow-batched pandas functions are pickled by reference to their module,
    so executors must import ``reelbandit``.  When the package is not
    installed there, a zip of it is added to the context once per
    application with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    # Spark copies the archive from here to every executor, so a folder of the submitting machine is enough.
    target = tempfile.mkdtemp(prefix="code-")
    archive = shutil.make_archive(os.path.join(target, "reelbandit"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, or a fresh local one on a single machine."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if sc.applicationId not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="run-")
    return _LOCAL_ROOTS[sc.applicationId]


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder (path or URI) under the cluster's shared folder.

    Jobs that need to write intermediate tables, streaming checkpoints or
    model versions take their location from ``spark.checkpoint.dir`` so that
    every executor sees the same files and a lost executor loses nothing.
    """
    return f"{shared_root(spark)}/reelbandit/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared folder when the cluster has not already."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the cluster's file system delete ``path``, made by this run, when the session's JVM ends."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(target)


_STORED: list[str] = []


def stored_tables() -> list[str]:
    """Folders of the intermediate tables that :func:`materialize` wrote in this process, oldest first."""
    return list(_STORED)


def drop_stored(spark: SparkSession, paths: list[str]) -> None:
    """Delete intermediate tables before the session ends; folders that this process didn't write stay."""
    for path in paths:
        if path in _STORED:
            _STORED.remove(path)
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def materialize(df):
    """Write ``df`` once as Parquet under the shared folder and continue from the stored copy.

    Used where a plan reads the same intermediate result twice and the two
    reads must see identical rows (range-partition bounds are sampled, so a
    recomputation could place rows differently); it also cuts the lineage,
    so a lost executor never forces a recomputation from the raw tables.
    The copy is deleted when the session ends.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "stages")
    df.write.mode("errorifexists").parquet(path)
    delete_at_exit(spark, path)
    _STORED.append(path)
    return spark.read.parquet(path)
