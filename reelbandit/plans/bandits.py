"""Linear contextual bandits: fitting, versioned models, evaluation and action selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbandit.functions.vectors import dot
from reelbandit.operators import events as ev, linear as lin, policies as pol, trajectories as tr
from reelbandit.session import shared_dir
from reelbandit.sources import Tables
from reelbandit.sources.sinks import VersionedTable

SEED = 0
SPLIT_TS = "2020-07-01 00:00:00"
MODEL_COLUMNS = ["action", "n", "a_matrix", "b_vector", "theta"]


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.valid_decisions(Tables(spark, data_dir).trajectory_log)


def per_action_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return lin.fit_per_action(_decisions(spark, data_dir))


def train_per_action_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit one ridge model per action and save it as a new policy-state version."""
    store = VersionedTable(spark, out_dir or shared_dir(spark, "per_action_policy"))
    v = store.save(per_action_model(spark, data_dir).select(*MODEL_COLUMNS, "a_inv"))
    return store.read(v).select(*MODEL_COLUMNS)


def train_shared_linear_policy(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               lam: float = lin.DEFAULT_LAMBDA) -> DataFrame:
    """Fit the shared context+arm ridge model and save it as a new policy-state version."""
    store = VersionedTable(spark, out_dir or shared_dir(spark, "shared_policy"))
    v = store.save(lin.fit_shared(_decisions(spark, data_dir), lam=lam))
    return store.read(v).select("n", "a_matrix", "b_vector", "theta")


def update_linear(spark: SparkSession, data_dir: str, gamma: float = 0.9) -> DataFrame:
    """Month-by-month per-action sums with exponential forgetting; the model after the last month."""
    monthly = lin.monthly_per_action_stats(_decisions(spark, data_dir))
    models = lin.forgetting_models(monthly, [gamma])
    last = models.agg(F.max("month_index").alias("_k")).withColumn("_j", F.lit(1))
    return (models.withColumn("_j", F.lit(1)).join(F.broadcast(last), "_j")
            .where(F.col("month_index") == F.col("_k")).select("action", "a_matrix", "b_vector", "theta"))


def _train_eval(spark: SparkSession, data_dir: str):
    dec = _decisions(spark, data_dir)
    cut = F.to_timestamp(F.lit(SPLIT_TS))
    return dec.where(F.col("logged_ts") < cut), dec.where(F.col("logged_ts") >= cut)


def _eval_stats(evaluation: DataFrame, d: int = 10) -> DataFrame:
    return lin.sufficient_stats(evaluation.withColumn("_g", F.lit(0)), lin.shared_features(evaluation),
                                F.col("reward"), d, ["_g"]).drop("_g")


def evaluate_reward_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error and reward gap of the shared linear model fitted on earlier decisions."""
    train, evaluation = _train_eval(spark, data_dir)
    model = lin.fit_shared(train).select("theta").withColumn("_j", F.lit(1))
    stats = _eval_stats(evaluation).withColumn("_j", F.lit(1))
    j = stats.join(F.broadcast(model), "_j")
    sse = lin.squared_error_from_stats(F.col("theta"), F.col("s_a"), F.col("s_b"), F.col("s_rr"), 10)
    r_tot = F.coalesce(F.col("s_r"), F.lit(0.0))
    p_tot = F.bround(dot(F.col("theta"), F.col("s_x")), 2)
    gap = F.bround(F.abs(r_tot - p_tot), 2)
    den = (r_tot + p_tot) / 2
    return j.select(F.col("n").cast("long").alias("n"),
                    F.coalesce(F.try_divide(sse, F.col("n")), F.lit(0.0)).alias("mse"),
                    r_tot.alias("total_reward"), p_tot.alias("total_predicted"),
                    F.coalesce(F.bround(F.try_divide(F.lit(100.0) * gap, den), 2), F.lit(0.0)).alias("reward_gap"))


def _mse_per_model(models: DataFrame, evaluation: DataFrame, d: int = 10) -> DataFrame:
    stats = _eval_stats(evaluation, d).withColumn("_j", F.lit(1))
    j = models.withColumn("_j", F.lit(1)).join(F.broadcast(stats), "_j")
    sse = lin.squared_error_from_stats(F.col("theta"), F.col("s_a"), F.col("s_b"), F.col("s_rr"), d)
    return j.withColumn("mse", F.coalesce(F.try_divide(sse, F.col("n")), F.lit(0.0))).drop(
        "_j", "s_a", "s_b", "s_x", "s_rr", "s_r", "n")


def sweep_parameters(spark: SparkSession, data_dir: str,
                     grid: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """Held-out squared error of the shared model for each ridge weight; the best flagged."""
    train, evaluation = _train_eval(spark, data_dir)
    stats = lin.sufficient_stats(train.withColumn("_g", F.lit(0)), lin.shared_features(train), F.col("reward"),
                                 10, ["_g"])
    models = None
    for lam in grid:
        m = lin.solve_ridge(stats, 10, lam).select(F.lit(float(lam)).alias("lambda"), "theta")
        models = m if models is None else models.unionByName(m)
    scored = _mse_per_model(models, evaluation).select("lambda", "mse")
    best = scored.agg(F.min("mse").alias("_m")).withColumn("_j", F.lit(1))
    return scored.withColumn("_j", F.lit(1)).join(F.broadcast(best), "_j").select(
        "lambda", "mse", (F.col("mse") == F.col("_m")).alias("best"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter values reaching the maximum of each tuning metric, ties included."""
    trials = sweep_parameters(spark, data_dir)
    metrics = trials.select("lambda", F.explode(F.array(
        F.struct(F.lit("neg_mse").alias("metric"), (-F.col("mse")).alias("value")),
        F.struct(F.lit("lambda_inverse").alias("metric"), (F.lit(1.0) / F.col("lambda")).alias("value")),
    )).alias("m")).select("m.metric", "lambda", "m.value")
    top = metrics.groupBy("metric").agg(F.max("value").alias("_top"))
    return metrics.join(F.broadcast(top), "metric").where(F.col("value") == F.col("_top")).select(
        "metric", "lambda", "value")


def compare_runs(spark: SparkSession, data_dir: str, gammas: tuple[float, ...] = (1.0, 0.9, 0.5)) -> DataFrame:
    """Per month and forgetting factor: held-out error of the per-action model after that month."""
    dec = _decisions(spark, data_dir)
    _, evaluation = _train_eval(spark, data_dir)
    models = lin.forgetting_models(lin.monthly_per_action_stats(dec), list(gammas))
    ev_stats = lin.per_action_stats(evaluation).select("action", F.col("n").alias("_en"), "s_a", "s_b", "s_rr")
    j = models.join(F.broadcast(ev_stats), "action")
    sse = lin.squared_error_from_stats(F.col("theta"), F.col("s_a"), F.col("s_b"), F.col("s_rr"), 6)
    per = j.groupBy("gamma", "month_index").agg(F.sum(sse).alias("_sse"), F.sum("_en").alias("_n"))
    per = per.withColumn("mse", F.coalesce(F.try_divide(F.col("_sse"), F.col("_n")), F.lit(0.0)))
    wide = per.groupBy(F.col("month_index").alias("step")).pivot("gamma", [float(g) for g in gammas]).agg(
        F.first("mse"))
    names = {float(g): "gamma_" + str(float(g)).replace(".", "_") for g in gammas}
    return wide.select(F.col("step").cast("int"), *[F.col(f"`{g}`").alias(n) for g, n in names.items()])


def policy_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared models trained on growing monthly slices, each scored on the same held-out set."""
    train, evaluation = _train_eval(spark, data_dir)
    tm = train.withColumn("version_month", lin.month_start(F.col("logged_ts")))
    stats = lin.sufficient_stats(tm, lin.shared_features(tm), F.col("reward"), 10, ["version_month"])
    from pyspark.sql import Window

    # One row per month: a running sum over at most a few hundred rows.
    w = Window.partitionBy(F.lit(0)).orderBy("version_month").rowsBetween(Window.unboundedPreceding, 0)
    run = stats.select("version_month", F.sum("n").over(w).alias("n"),
                       *[F.array(*[F.sum(F.col(c)[i]).over(w) for i in range(size)]).alias(c)
                         for c, size in (("s_a", 100), ("s_b", 10))])
    models = lin.solve_ridge(run, 10)
    scored = _mse_per_model(models.select("version_month", F.col("n").alias("n_train"), "theta"), evaluation)
    return scored.select("version_month", F.col("n_train").cast("long"), "mse")


def model_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save three monthly model versions and an interrupted fourth; restore the newest complete one."""
    store = VersionedTable(spark, out_dir or shared_dir(spark, "model_tables"), keep=5)
    dec = _decisions(spark, data_dir)
    first = dec.agg(F.min(lin.month_start(F.col("logged_ts")))).first()[0]
    empty_state = prior_model(spark)
    if first is None:
        return empty_state
    for k in range(1, 4):
        upto = F.add_months(F.lit(first), k)
        store.save(lin.fit_per_action(dec.where(F.to_date("logged_ts") < upto)).select(*MODEL_COLUMNS), version=k)
    # A fourth save that stops before its commit marker is written.
    store.save(lin.fit_per_action(dec).select(*MODEL_COLUMNS), version=4, commit=False)
    return store.restore(empty_state).select(*MODEL_COLUMNS)


def prior_model(spark: SparkSession, n_actions: int = 20, d: int = 6, lam: float = lin.DEFAULT_LAMBDA) -> DataFrame:
    """The state before any training: ``A = lam*I``, zero ``b`` and ``theta``."""
    eye = [lam if i == j else 0.0 for i in range(d) for j in range(d)]
    return spark.range(n_actions).select(
        F.col("id").cast("int").alias("action"), F.lit(0).cast("long").alias("n"),
        F.array(*[F.lit(x) for x in eye]).alias("a_matrix"), F.array_repeat(F.lit(0.0), d).alias("b_vector"),
        F.array_repeat(F.lit(0.0), d).alias("theta"))


def decode_prediction_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decisions of every decodable message row; undecodable message counts are written as a report."""
    events = Tables(spark, data_dir).prediction_events
    out_dir = out_dir or shared_dir(spark, "decode_prediction_events")
    ev.undecodable_messages(events).agg(F.count(F.lit(1)).alias("undecodable")) \
        .write.mode("overwrite").json(f"{out_dir}/undecodable")
    return ev.decode_prediction_events(events)


def _arms_and_requests(spark: SparkSession, data_dir: str):
    arms = pol.LinearArms(per_action_model(spark, data_dir))
    return arms, ev.scoring_requests(Tables(spark, data_dir).prediction_events)


def batch_predict(spark: SparkSession, data_dir: str, alpha: float = 10.0) -> DataFrame:
    """LinUCB action and per-action predicted rewards for every logged prediction request."""
    arms, req = _arms_and_requests(spark, data_dir)
    return pol.linucb(req, arms, alpha)


def compare_policies_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average reward that each exploration policy would earn, estimated from later logged decisions."""
    train, evaluation = _train_eval(spark, data_dir)
    arms = pol.LinearArms(lin.fit_per_action(train))
    scored = arms.score(evaluation.select("context", "reward", F.col("action").cast("int").alias("action")), "context")
    return pol.expected_rewards(scored, pol.action_probabilities(F.col("action"), len(arms.theta)))


def train_policy_from_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None, lam: float = 1.0) -> DataFrame:
    """Ratings as single-step bandit decisions, the per-arm reward model fitted on them and its error on later ratings.

    The decisions go to ``out_dir/trajectories`` and the model to a new version of ``out_dir/policy``.
    """
    from reelbandit.plans import preparation

    out_dir = out_dir or shared_dir(spark, "ratings_policy")
    preparation.rated_trajectories(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/trajectories")
    decisions = spark.read.parquet(f"{out_dir}/trajectories").withColumn("x", F.concat(F.array(F.lit(1.0)), "context", "arm"))
    first = decisions.select(F.size("x")).first()
    d = first[0] if first else 1
    early = F.timestamp_seconds("ts") < F.to_timestamp(F.lit(SPLIT_TS))
    store = VersionedTable(spark, f"{out_dir}/policy")
    model = store.read(store.save(lin.solve_ridge(lin.gram_sums(decisions.where(early), "x", "reward", d).where("n > 0"), d, lam))).first()
    theta = F.lit(list(model["theta"]) if model else [0.0] * d)
    error = decisions.where(~early).agg(F.count("*").alias("n_eval"), F.avg(F.pow(dot(theta, F.col("x")) - F.col("reward"), 2)).alias("mse"))
    return error.select(F.lit(model["n"] if model else 0).cast("long").alias("n_train"), "n_eval", F.coalesce("mse", F.lit(0.0)).alias("mse"))


def policy_thompson(spark: SparkSession, data_dir: str, alpha: float = 10.0) -> DataFrame:
    arms, req = _arms_and_requests(spark, data_dir)
    return pol.thompson(req, arms, alpha, SEED)


def policy_epsilon_greedy(spark: SparkSession, data_dir: str, epsilon: float = 0.01) -> DataFrame:
    arms, req = _arms_and_requests(spark, data_dir)
    return pol.epsilon_greedy(req, arms, epsilon, SEED)


def policy_boltzmann(spark: SparkSession, data_dir: str, temperature: float = 1.0) -> DataFrame:
    arms, req = _arms_and_requests(spark, data_dir)
    return pol.boltzmann(req, arms, temperature, SEED)


def policy_boltzmann_gumbel(spark: SparkSession, data_dir: str, c: float = 250.0) -> DataFrame:
    arms, req = _arms_and_requests(spark, data_dir)
    return pol.boltzmann_gumbel(req, arms, c, SEED)
