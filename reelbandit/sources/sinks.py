"""Sinks: CSV folders, versioned tables and file-system helpers.

File operations go through the cluster's Hadoop file system, so the same
code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete_tree(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p)]


def write_csv(df: DataFrame, path: str) -> None:
    """CSV text with a header row, no index column and every value exactly as stored."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


class VersionedTable:
    """A table stored as numbered versions ``<root>/version=<n>``.

    A version counts only once its commit marker exists, so a save that dies
    half-way is never restored.  ``prune`` keeps the newest ``keep`` committed
    versions, whoever wrote them, and drops all older ones, unfinished ones included.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int = 5):
        self.spark = spark
        self.root = root
        self.keep = keep

    def _dir(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def _numbered(self) -> list[int]:
        return sorted(int(name.split("=", 1)[1]) for name in list_children(self.spark, self.root)
                      if name.startswith("version="))

    def versions(self) -> list[int]:
        return [v for v in self._numbered() if path_exists(self.spark, f"{self._dir(v)}/{COMMIT_MARKER}")]

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def save(self, df: DataFrame, version: int | None = None, commit: bool = True) -> int:
        if version is None:
            version = max(self._numbered(), default=0) + 1
        df.write.mode("overwrite").parquet(self._dir(version))
        if commit:
            touch(self.spark, f"{self._dir(version)}/{COMMIT_MARKER}")
        self.prune()
        return version

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._dir(version))

    def restore(self, empty: DataFrame) -> DataFrame:
        v = self.latest_version()
        return empty if v is None else self.read(v)

    def prune(self) -> None:
        newest = self.versions()[-self.keep:]
        if len(newest) < self.keep:
            return
        for version in self._numbered():
            if version < newest[0]:
                delete_tree(self.spark, self._dir(version))


def count_files(df: DataFrame, group: str) -> DataFrame:
    """Rows and distinct files per value of ``group`` of a table read from storage."""
    return df.withColumn("_file", F.input_file_name()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_file").alias("n_files"))
