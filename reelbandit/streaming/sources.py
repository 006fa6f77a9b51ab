"""Stream readers over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbandit.session import ship_package
from reelbandit.sources.tables import SCHEMAS, table_path


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw table with its declared schema.

    The table may be one Parquet file or a folder of them; the glob covers
    both, and new files landing beside it are picked up by later triggers.
    """
    ship_package(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")


def run_available(query_builder, checkpoint: str):
    """Start a stream writer with ``availableNow`` and wait until all input present now is processed."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
