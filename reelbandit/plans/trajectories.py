"""Sequence trajectories from timelines and the stored bandit trajectory log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbandit.operators import examples as ex, ratings as rt, sequences as sq, trajectories as tr
from reelbandit.session import shared_dir
from reelbandit.sources import Tables


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ex.sequence_examples(t.ratings, t.movies)

def sequence_trajectories(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Fixed-length observation/action/reward steps with a middle-third weight."""
    return sq.sequence_steps(_examples(spark, data_dir), steps)

def discounted_returns(spark: SparkSession, data_dir: str, gamma: float = 0.9) -> DataFrame:
    """``G[t] = r[t] + gamma * d[t] * G[t+1]`` for every step of every sequence trajectory."""
    return sq.step_returns(_examples(spark, data_dir), gamma)

def last_valid_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.state_steps(_examples(spark, data_dir))

def evaluation_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step weights with end-of-sequence and out-of-vocabulary steps zeroed."""
    return sq.step_masks(_examples(spark, data_dir), Tables(spark, data_dir).movies.select("movie_id"))

def episode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.episode_totals(_examples(spark, data_dir))

def listwise_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listwise ranking examples from windows of three timeline rows."""
    t = Tables(spark, data_dir)
    known = t.ratings.join(t.movies.select("movie_id"), "movie_id", "left_semi")
    return ex.listwise_examples(rt.user_timelines(known))

def unpack_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.unpack_trajectories(Tables(spark, data_dir).trajectory_log)

def validate_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.validate_trajectories(Tables(spark, data_dir).trajectory_log)

def context_arm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.context_arm_features(Tables(spark, data_dir).trajectory_log)

def export_training_log(spark: SparkSession, data_dir: str, max_rows: int | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the valid decisions as a training dataset (and a drop report); return what was written."""
    log = Tables(spark, data_dir).trajectory_log
    out_dir = out_dir or shared_dir(spark, "export_training_log")
    tr.dropped_rows(log).write.mode("overwrite").json(f"{out_dir}/dropped")
    tr.export_training_log(log, max_rows).write.mode("overwrite").parquet(f"{out_dir}/decisions")
    return spark.read.parquet(f"{out_dir}/decisions")

def pack_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.pack_trajectories(tr.valid_decisions(Tables(spark, data_dir).trajectory_log))

def slice_dataset(spark: SparkSession, data_dir: str, skip: int = 1000, take: int = 5000) -> DataFrame:
    dec = tr.valid_decisions(Tables(spark, data_dir).trajectory_log).select("batch_id", "position")
    return tr.slice_rows(dec, ["batch_id", "position"], skip, take)
