"""Streaming policy updates and streaming scoring with versioned linear models.

Model versions live in a :class:`VersionedTable`.  The update job writes
version ``batch_id + 1`` for micro-batch ``batch_id`` and skips a batch whose
version is already committed, so a micro-batch replayed after a failure is
never counted twice.  Versions hold the running sums next to the solved
model, so each update is one aggregation of the new rows plus a small solve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.operators import events as ev, linear as lin, policies as pol, trajectories as tr
from reelbandit.sources.sinks import VersionedTable, path_exists
from reelbandit.streaming.sources import read_stream, run_available

MODEL_COLUMNS = ["action", "n", "a_matrix", "b_vector", "theta"]
STATE_COLUMNS = ["action", "n", "s_a", "s_b"]


def _prior_state(spark: SparkSession, d: int, n_actions: int) -> DataFrame:
    return spark.range(n_actions).select(
        F.col("id").cast("int").alias("action"), F.lit(0).cast("long").alias("n"),
        F.array_repeat(F.lit(0.0), d * d).alias("s_a"), F.array_repeat(F.lit(0.0), d).alias("s_b"))


def _merge(prior: DataFrame, batch: DataFrame, gamma: float, d: int) -> DataFrame:
    """``S <- gamma*S + S_batch`` per action, element-wise on the flattened sums."""
    p = prior.select("action", F.col("n").alias("pn"), F.col("s_a").alias("pa"), F.col("s_b").alias("pb"))
    j = p.join(batch.select("action", "n", "s_a", "s_b"), "action", "left")
    g = F.lit(float(gamma))

    def mix(old: str, new: str, size: int) -> F.Column:
        return F.zip_with(F.col(old), F.coalesce(F.col(new), F.array_repeat(F.lit(0.0), size)),
                          lambda a, b: g * a + b)
    return j.select("action", (F.col("pn") + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias("n"),
                    mix("pa", "s_a", d * d).alias("s_a"), mix("pb", "s_b", d).alias("s_b"))


def stream_policy_updates(spark: SparkSession, data_dir: str, out_dir: str, gamma: float = 1.0,
                          d: int = 6, n_actions: int = lin.N_ACTIONS, lam: float = lin.DEFAULT_LAMBDA,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Update the per-action model from each micro-batch of the trajectory log; return the newest version."""
    store = VersionedTable(spark, f"{out_dir}/versions", keep=5)

    def update(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if path_exists(spark, f"{out_dir}/versions/version={version}/_COMMITTED"):
            return
        prior = store.restore(_prior_state(spark, d, n_actions)).select(*STATE_COLUMNS)
        stats = lin.per_action_stats(tr.valid_decisions(batch), d, n_actions)
        state = _merge(prior, stats, gamma, d)
        solved = lin.solve_ridge(state.withColumn("s_x", F.array_repeat(F.lit(0.0), d))
                                 .withColumn("s_rr", F.lit(0.0)).withColumn("s_r", F.lit(0.0)), d, lam)
        store.save(solved.select("action", "n", "s_a", "s_b", "a_matrix", F.col("s_b").alias("b_vector"),
                                 "theta", "a_inv").coalesce(1), version=version)

    log = read_stream(spark, data_dir, "trajectory_log", max_files_per_trigger)
    run_available(log.writeStream.foreachBatch(update), f"{out_dir}/_checkpoint")
    return store.restore(_prior_state(spark, d, n_actions)).select(*MODEL_COLUMNS)


def stream_predictions(spark: SparkSession, data_dir: str, model_dir: str, out_dir: str, alpha: float = 10.0) -> DataFrame:
    """Score the prediction-request stream with the newest complete model version of ``model_dir``.

    Each micro-batch drops the messages that earlier batches logged, so a
    first delivery counts however late it is.  It overwrites its own folder of
    the append-only prediction log, so a replayed batch leaves one copy.
    """
    models = VersionedTable(spark, model_dir)

    def score(batch: DataFrame, batch_id: int) -> None:
        v = models.latest_version()
        if v is None:
            raise RuntimeError("no complete model version to score with")
        arms = pol.LinearArms(models.read(v))
        if batch_id > 0:
            logged = spark.read.parquet(f"{out_dir}/log").where(F.col("batch") < batch_id).select("message_id")
            batch = batch.join(logged, "message_id", "left_anti")
        req = ev.scoring_requests(batch)
        pol.linucb(req, arms, alpha).withColumn("model_version", F.lit(v)) \
            .write.mode("overwrite").parquet(f"{out_dir}/log/batch={batch_id}")

    events = read_stream(spark, data_dir, "prediction_events")
    run_available(events.writeStream.foreachBatch(score), f"{out_dir}/_checkpoint")
    if not path_exists(spark, f"{out_dir}/log"):
        return spark.createDataFrame([], "message_id string, position int, action int, predicted_rewards array<double>")
    return spark.read.parquet(f"{out_dir}/log").select("message_id", "position", "action", "predicted_rewards")
