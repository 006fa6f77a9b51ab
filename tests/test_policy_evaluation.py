"""Offline estimates, recommendations and retrained models, recomputed with NumPy from the same inputs."""

import numpy as np
import pandas as pd
import pytest

from reelbandit.jobs import JOBS
from reelbandit.operators import policies, ratings as rt, trajectories as tr
from reelbandit.sources import Tables
from reelbandit.streaming.feedback import NestedLog

CUT = pd.Timestamp("2020-07-01")


def ridge(rows: pd.DataFrame, weight: float = 0.001):
    x = np.array(rows.context.tolist(), dtype=float).reshape(len(rows), -1)
    a = weight * np.eye(x.shape[1] or 6) + (x.T @ x if len(rows) else 0)
    return np.linalg.solve(a, x.T @ rows.reward.to_numpy(float) if len(rows) else np.zeros(6)), np.linalg.inv(a)


@pytest.fixture(scope="module")
def decisions(spark, sf0001):
    return tr.valid_decisions(Tables(spark, sf0001).trajectory_log).toPandas()


def test_policies_are_weighed_by_their_probabilities(spark, sf0001, decisions):
    got = {r.policy: r for r in JOBS["compare_policies_offline"](spark, sf0001).collect()}
    train, later = decisions[decisions.logged_ts < CUT], decisions[decisions.logged_ts >= CUT]
    models = [ridge(train[train.action == a]) for a in range(20)]
    x = np.array(later.context.tolist(), dtype=float)
    means = np.column_stack([x @ theta for theta, _ in models])
    widths = np.column_stack([np.sqrt(np.einsum("nd,de,ne->n", x, inverse, x)) for _, inverse in models])
    greedy, odds = np.eye(20)[means.argmax(axis=1)], np.exp(means - means.max(axis=1, keepdims=True))
    want = {"random": np.full(means.shape, 0.05), "greedy": greedy, "linucb": np.eye(20)[(means + 10 * widths).argmax(axis=1)],
            "epsilon_greedy": 0.99 * greedy + 0.0005, "boltzmann": odds / odds.sum(axis=1, keepdims=True)}
    assert set(got) == set(want)
    for name, probabilities in want.items():
        p = probabilities[np.arange(len(later)), later.action]
        assert got[name].n_eval == len(later) and got[name].support == pytest.approx(p.sum())
        assert got[name].mean_reward == pytest.approx((p * later.reward).sum() / p.sum() if p.sum() else 0.0)


def test_many_arms_are_scored_in_small_batches(spark):
    rng = np.random.default_rng(0)
    theta = rng.normal(size=(20_000, 2))
    model = spark.createDataFrame(pd.DataFrame({"action": range(20_000), "theta": theta.tolist(), "a_inv": [[1.0, 0.0, 0.0, 1.0]] * 20_000, "n": 1}))
    x = rng.normal(size=(120, 2))
    requests = spark.createDataFrame([(str(i), 0, v.tolist()) for i, v in enumerate(x)], "message_id string, position int, x array<double>")
    chosen = {int(r.message_id): r.action for r in policies.linucb(requests, policies.LinearArms(model)).select("message_id", "action").collect()}
    assert chosen == dict(enumerate((x @ theta.T).argmax(axis=1).tolist()))


def test_recommended_movies_are_the_best_unrated_ones(spark, sf0001):
    matrix = rt.rating_matrix(Tables(spark, sf0001).ratings).toPandas().pivot(index="user_id", columns="movie_id", values="rating")
    u, s, v = np.linalg.svd(matrix.fillna(0).to_numpy(), full_matrices=False)
    scores = pd.DataFrame(np.where(matrix.notna(), -np.inf, (u[:, :8] * s[:8]) @ v[:8]), matrix.index, matrix.columns)
    got = JOBS["recommend_unseen_movies"](spark, sf0001).toPandas()
    assert not got.duplicated(["user_id", "movie_id"]).any() and set(got.user_id) == set(matrix.index)
    for user, rows in got.sort_values("rank").groupby("user_id"):
        assert rows["rank"].tolist() == list(range(1, 11))
        assert np.allclose(rows.score, scores.loc[user, rows.movie_id], atol=1e-6)
        assert np.allclose(rows.score, np.sort(scores.loc[user])[::-1][:10], atol=1e-6)


def test_retraining_adds_earlier_feedback(spark, sf0001, decisions):
    got = {r.model: r for r in JOBS["retrain_from_feedback"](spark, sf0001).collect()}
    seen = JOBS["log_prediction_trajectories"](spark, sf0001).toPandas()
    seen = seen[[len(o) >= 6 and not np.isnan(np.array(o, float)).any() and 0 <= a < 20 for o, a in zip(seen.observation, seen.action)]]
    seen = seen.assign(context=[list(o[:6]) for o in seen.observation])
    early, later = seen[seen.publish_ts < CUT], seen[seen.publish_ts >= CUT]
    columns = ["context", "action", "reward"]
    for name, rows in (("serving", decisions), ("retrained", pd.concat([decisions[columns], early[columns]]))):
        theta = [ridge(rows[rows.action == a])[0] for a in range(20)]
        errors = [(theta[a] @ np.array(x) - r) ** 2 for x, a, r in zip(later.context, later.action, later.reward)]
        assert (got[name].n_train, got[name].n_eval) == (len(rows), len(later)) and got[name].mse == pytest.approx(np.mean(errors))


def test_a_load_that_comes_again_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(f"m{i}", i % 2, [float("nan"), 1.0 * i], i, 0.5 * i, 0, 2, 0.0) for i in range(6)],
                                 "message_id string, position int, observation array<double>, action long, reward double, "
                                 "step_type long, next_step_type long, discount double")
    log = NestedLog(spark, f"{tmp_path}/log")
    read = lambda: sorted(map(str, log.read().drop("load").collect()))
    assert read() == []
    log.append(rows.where("action < 3"), 1)
    first = read()
    log.append(rows, 2)  # holds the rows of the first load too
    whole = read()
    assert len(first) == 3 and len(whole) == 6 and set(first) < set(whole)
    log.append(rows.where("action < 3"), 1)
    log.append(rows, 2)
    assert read() == whole
