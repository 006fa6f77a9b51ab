"""Streaming jobs of the feedback loop over a data folder, run until the input present now is consumed.

Each job takes its checkpoint and sink folders under the shared folder of
the session, so a re-run with the same ``out_dir`` resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.functions.vectors import dot
from reelbandit.operators import linear as lin, trajectories as tr
from reelbandit.plans import bandits
from reelbandit.session import materialize, shared_dir
from reelbandit.sources import Tables
from reelbandit.sources.sinks import VersionedTable
from reelbandit.streaming import feedback, policy, trigger


def log_prediction_trajectories(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decoded predictions joined to their delayed reward, appended as single-step trajectories."""
    return feedback.log_prediction_trajectories(spark, data_dir, out_dir or shared_dir(spark, "trajectory_stream"))


def append_trajectory_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Logged predictions with their feedback, appended year by year to a stored log in its nested format; the whole log."""
    out_dir = out_dir or shared_dir(spark, "trajectory_log")
    trajectories = materialize(log_prediction_trajectories(spark, data_dir)).withColumn("year", F.year("publish_ts"))
    log = feedback.NestedLog(spark, f"{out_dir}/log")
    for row in trajectories.select("year").distinct().orderBy("year").collect():
        log.append(trajectories.where(F.col("year") == row["year"]), row["year"])
    return log.read().drop("load")


def retrain_from_feedback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The serving model and one retrained with earlier feedback, both measured on later feedback.

    The retrained model is saved as a new version.
    """
    observed, width = F.col("observation"), tr.CONTEXT_WIDTH
    usable = F.col("action").between(0, tr.N_ACTIONS - 1) & (F.size(observed) >= width) & ~F.exists(observed, lambda v: v.isNull() | F.isnan(v))
    decisions = materialize(log_prediction_trajectories(spark, data_dir).where(usable).select(
        "publish_ts", F.slice(observed, 1, width).alias("context"), "action", "reward"))
    early = F.col("publish_ts") < F.to_timestamp(F.lit(bandits.SPLIT_TS))
    logged = tr.valid_decisions(Tables(spark, data_dir).trajectory_log).select("context", "action", "reward")
    store = VersionedTable(spark, out_dir or shared_dir(spark, "retrained_policy"))
    retrained = store.read(store.save(lin.fit_per_action(logged.unionByName(decisions.where(early).drop("publish_ts")))))
    models = [materialize(lin.fit_per_action(logged)).withColumn("model", F.lit("serving")), retrained.withColumn("model", F.lit("retrained"))]
    # One row for each model and action.
    models = models[0].unionByName(models[1]).select("model", "n", "theta", F.col("action").cast("long").alias("action"))
    sizes = models.groupBy("model").agg(F.sum("n").alias("n_train"))
    errors = decisions.where(~early).join(F.broadcast(models), "action").groupBy("model").agg(
        F.count("*").alias("n_eval"), F.avg(F.pow(dot(F.col("theta"), F.col("context")) - F.col("reward"), 2)).alias("mse"))
    return sizes.join(errors, "model", "left").select(
        "model", "n_train", F.coalesce("n_eval", F.lit(0)).alias("n_eval"), F.coalesce("mse", F.lit(0.0)).alias("mse"))


def join_delayed_feedback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every decision with the feedback that arrived within 24 hours, or one row of nulls."""
    return feedback.join_delayed_feedback(spark, data_dir, out_dir or shared_dir(spark, "delayed_feedback"))


def stream_policy_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-action linear model updated per micro-batch of the trajectory log; the newest version."""
    return policy.stream_policy_updates(spark, data_dir, out_dir or shared_dir(spark, "policy_updates"))


def stream_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prediction requests scored as a stream with the newest published per-action model."""
    out_dir = out_dir or shared_dir(spark, "stream_predictions")
    bandits.train_per_action_linear(spark, data_dir, out_dir=f"{out_dir}/models")
    return policy.stream_predictions(spark, data_dir, f"{out_dir}/models", f"{out_dir}/predictions")


def update_trigger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training batches released after about 500 decisions or 30 minutes of event time."""
    return trigger.update_trigger(spark, data_dir, out_dir or shared_dir(spark, "update_trigger"))
