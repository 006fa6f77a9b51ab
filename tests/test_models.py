"""Fitted models and sampled outputs checked against NumPy or brute-force recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbandit.functions.random import python_uniform
from reelbandit.jobs import JOBS
from reelbandit.operators import ratings as rt, trajectories as tr
from reelbandit.plans import streams
from reelbandit.sources import Tables


def _valid_decisions(spark, data_dir):
    return tr.valid_decisions(Tables(spark, data_dir).trajectory_log).toPandas()


def test_per_action_model_matches_numpy(spark, sf0001):
    model = {r.action: r for r in JOBS["train_per_action_linear"](spark, sf0001).collect()}
    dec = _valid_decisions(spark, sf0001)
    for a in range(20):
        rows = dec[dec.action == a]
        x = np.array(rows.context.tolist(), dtype=float).reshape(-1, 6)
        r = rows.reward.to_numpy(dtype=float)
        a_mat = 0.001 * np.eye(6) + x.T @ x
        b = x.T @ r
        assert model[a].n == len(rows)
        assert np.allclose(model[a].a_matrix, a_mat.reshape(-1))
        assert np.allclose(model[a].theta, np.linalg.solve(a_mat, b), rtol=1e-6, atol=1e-8)


def test_stream_updates_equal_batch_fit_and_restart(spark, sf0001, tmp_path):
    batch = {r.action: r.theta for r in JOBS["train_per_action_linear"](spark, sf0001).collect()}
    first = {r.action: r.theta for r in
             streams.stream_policy_updates(spark, sf0001, str(tmp_path / "s")).collect()}
    again = {r.action: r.theta for r in
             streams.stream_policy_updates(spark, sf0001, str(tmp_path / "s")).collect()}
    for a in batch:
        assert np.allclose(first[a], batch[a])
        assert np.allclose(again[a], batch[a])


def test_stream_predictions_equal_batch_predict(spark, sf0001):
    cols = ["message_id", "position", "action"]
    streamed = sorted(tuple(r) for r in JOBS["stream_predictions"](spark, sf0001).select(*cols).collect())
    batch = sorted(tuple(r) for r in JOBS["batch_predict"](spark, sf0001).select(*cols).collect())
    assert streamed == batch


def test_update_trigger_covers_every_decision_once(spark, sf0001):
    out = JOBS["update_trigger"](spark, sf0001).collect()
    n_valid = len(_valid_decisions(spark, sf0001))
    assert sum(r.n_decisions for r in out) == n_valid
    assert all(r.n_decisions <= 508 for r in out)
    assert sorted(r.batch_number for r in out) == list(range(1, len(out) + 1))


def test_factorization_matches_numpy_svd(spark, sf0001):
    got = JOBS["factorize_ratings"](spark, sf0001).orderBy("index").collect()
    m = rt.rating_matrix(Tables(spark, sf0001).ratings).toPandas()
    users = {u: i for i, u in enumerate(sorted(m.user_id.unique()))}
    movies = {v: i for i, v in enumerate(sorted(m.movie_id.unique()))}
    dense = np.zeros((len(users), len(movies)))
    for u, v, r in zip(m.user_id, m.movie_id, m.rating):
        dense[users[u], movies[v]] = r
    s = np.linalg.svd(dense, compute_uv=False)
    assert [r.singular_value for r in got] == pytest.approx(s[:len(got)].tolist(), rel=1e-6)
    assert got[0].frobenius_error == pytest.approx(float(np.sqrt((s[8:] ** 2).sum())), rel=1e-6)


def test_sample_candidates_brute_force(spark, sf0001):
    got = JOBS["sample_candidates"](spark, sf0001)
    movies = sorted(r.movie_id for r in Tables(spark, sf0001).movies.select("movie_id").collect())
    some = [r.request_id for r in got.select("request_id").distinct().orderBy("request_id").limit(5).collect()]
    for req in some:
        drawn = [r.movie_id for r in got.where(F.col("request_id") == req).orderBy("draw").collect()]
        kept, j = [], 0
        while len(kept) < min(20, len(movies)):
            idx = int(python_uniform(0, req, j) * len(movies))
            if movies[idx] not in kept:
                kept.append(movies[idx])
            j += 1
        assert drawn == kept


def test_trajectory_log_restart_repeats_nothing(spark, sf0001, tmp_path):
    first = streams.log_prediction_trajectories(spark, sf0001, str(tmp_path / "log"))
    n_first = first.count()
    again = streams.log_prediction_trajectories(spark, sf0001, str(tmp_path / "log"))
    assert again.count() == n_first
    assert again.select("message_id", "position").distinct().count() == n_first
    appended = spark.read.parquet(str(tmp_path / "log" / "trajectories")).count()
    assert appended > 0
