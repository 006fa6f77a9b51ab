"""Declared schemas of the raw tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a file whose
columns drift from the declared types fails at scan time instead of
producing silently different results.  Parquet scans keep column pruning
and predicate pushdown: callers select and filter after reading and
Catalyst pushes both into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OBS = T.ArrayType(T.StructType([T.StructField("observation_batch", T.ArrayType(T.DoubleType()))]))
_ARM = T.ArrayType(T.StructType([T.StructField("chosen_arm_features_batch", T.ArrayType(T.DoubleType()))]))

SCHEMAS: dict[str, T.StructType] = {
    "movies": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]),
    "tags": T.StructType([
        T.StructField("tag_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("tag_popularity", T.LongType()),
    ]),
    "tag_relevance": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("relevance", T.DoubleType()),
    ]),
    "movie_links": T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("tmdb_id", T.LongType()),
    ]),
    "kg_triples": T.StructType([
        T.StructField("subject", T.StringType()),
        T.StructField("predicate", T.StringType()),
        T.StructField("object", T.StringType()),
        T.StructField("object_lang", T.StringType()),
    ]),
    "viewers": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("occupation", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]),
    "ratings": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]),
    "prediction_events": T.StructType([
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_ts", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]),
    "feedback": T.StructType([
        T.StructField("feedback_id", T.LongType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("reward", T.DoubleType()),
        T.StructField("feedback_ts", T.TimestampType()),
    ]),
    "slate_log": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("logged_ts", T.TimestampType()),
        T.StructField("candidates", T.ArrayType(T.LongType())),
        T.StructField("slate", T.ArrayType(T.LongType())),
        T.StructField("slate_scores", T.ArrayType(T.DoubleType())),
        T.StructField("chosen_index", T.IntegerType()),
        T.StructField("chosen_value", T.DoubleType()),
    ]),
    "trajectory_log": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("logged_ts", T.TimestampType()),
        T.StructField("step_type", T.ArrayType(T.LongType())),
        T.StructField("observation", _OBS),
        T.StructField("chosen_arm_features", _ARM),
        T.StructField("action", T.ArrayType(T.LongType())),
        T.StructField("next_step_type", T.ArrayType(T.LongType())),
        T.StructField("reward", T.ArrayType(T.DoubleType())),
        T.StructField("discount", T.ArrayType(T.DoubleType())),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    from reelbandit.session import ship_package

    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one data folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        from reelbandit.session import ship_package

        ship_package(spark)
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
