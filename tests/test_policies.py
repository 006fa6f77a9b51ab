"""Linear-bandit jobs and low-rank rewards recomputed with NumPy from the same inputs."""

import math

import numpy as np
import pandas as pd
import pytest

from reelbandit.functions.random import python_uniform
from reelbandit.jobs import JOBS
from reelbandit.operators import events as ev, ratings as rt, trajectories as tr
from reelbandit.sources import Tables

LAM = 0.001


def _per_action(dec: pd.DataFrame):
    models = {}
    for a in range(20):
        rows = dec[dec.action == a]
        x = np.array(rows.context.tolist(), dtype=float).reshape(-1, 6)
        a_mat = LAM * np.eye(6) + x.T @ x
        b = x.T @ rows.reward.to_numpy(dtype=float)
        models[a] = (np.linalg.solve(a_mat, b), np.linalg.inv(a_mat), len(rows))
    return models


@pytest.fixture(scope="module")
def setup(spark, sf0001):
    t = Tables(spark, sf0001)
    dec = tr.valid_decisions(t.trajectory_log).toPandas()
    req = ev.scoring_requests(t.prediction_events).select("message_id", "position", "x").toPandas()
    return _per_action(dec), req, dec


def test_batch_predict_linucb(spark, sf0001, setup):
    models, req, _ = setup
    got = {(r.message_id, r.position): r for r in JOBS["batch_predict"](spark, sf0001).collect()}
    assert len(got) == len(req)
    for m, p, x in zip(req.message_id, req.position, req.x):
        x = np.array(x)
        mean = [float(models[a][0] @ x) for a in range(20)]
        ucb = [mean[a] + 10.0 * math.sqrt(max(x @ models[a][1] @ x, 0.0)) for a in range(20)]
        assert got[(m, p)].action == int(np.argmax(ucb))
        assert got[(m, p)].predicted_rewards == pytest.approx(mean, rel=1e-6, abs=1e-9)


def test_boltzmann_and_gumbel(spark, sf0001, setup):
    models, req, _ = setup
    boltz = {(r.message_id, r.position): r.action for r in JOBS["policy_boltzmann"](spark, sf0001).collect()}
    gum = {(r.message_id, r.position): r.action for r in JOBS["policy_boltzmann_gumbel"](spark, sf0001).collect()}
    counts = [models[a][2] for a in range(20)]
    for m, p, x in zip(req.message_id, req.position, req.x):
        x = np.array(x)
        mean = np.array([models[a][0] @ x for a in range(20)])
        g = np.array([-math.log(-math.log(python_uniform(0, m, p, a))) for a in range(20)])
        assert boltz[(m, p)] == int(np.argmax(mean + g))
        if min(counts) == 0:
            expected = counts.index(0)
        else:
            expected = int(np.argmax(mean + 250.0 * g / np.sqrt(counts)))
        assert gum[(m, p)] == expected


def test_update_linear_forgetting(spark, sf0001, setup):
    _, _, dec = setup
    got = {r.action: r for r in JOBS["update_linear"](spark, sf0001).collect()}
    dec = dec.assign(month=pd.to_datetime(dec.logged_ts).dt.tz_localize(None).dt.to_period("M"))
    months = sorted(dec.month.unique())
    for a in range(20):
        s_a, s_b = np.zeros((6, 6)), np.zeros(6)
        for mo in months:
            rows = dec[(dec.action == a) & (dec.month == mo)]
            x = np.array(rows.context.tolist(), dtype=float).reshape(-1, 6)
            s_a = 0.9 * s_a + x.T @ x
            s_b = 0.9 * s_b + x.T @ rows.reward.to_numpy(dtype=float)
        a_mat = LAM * np.eye(6) + s_a
        assert got[a].a_matrix == pytest.approx(a_mat.reshape(-1).tolist(), rel=1e-9, abs=1e-9)
        assert got[a].theta == pytest.approx(np.linalg.solve(a_mat, s_b).tolist(), rel=1e-6, abs=1e-8)


def test_evaluate_reward_predictions(spark, sf0001, setup):
    _, _, dec = setup
    ts = pd.to_datetime(dec.logged_ts)
    cut = pd.Timestamp("2020-07-01", tz=ts.dt.tz) if ts.dt.tz is not None else pd.Timestamp("2020-07-01")
    train, evaluation = dec[ts < cut], dec[ts >= cut]
    x = np.array([list(c) + list(a) for c, a in zip(train.context, train.arm)])
    theta = np.linalg.solve(LAM * np.eye(10) + x.T @ x, x.T @ train.reward.to_numpy())
    xe = np.array([list(c) + list(a) for c, a in zip(evaluation.context, evaluation.arm)])
    p = xe @ theta
    r = evaluation.reward.to_numpy()
    got = JOBS["evaluate_reward_predictions"](spark, sf0001).first()
    assert got.n == len(r)
    assert got.mse == pytest.approx(float(np.mean((p - r) ** 2)), rel=1e-6)
    assert got.total_reward == pytest.approx(float(r.sum()), rel=1e-9)


def test_sweep_and_best_trial_agree(spark, sf0001):
    sweep = JOBS["sweep_parameters"](spark, sf0001).collect()
    best = {r["lambda"] for r in sweep if r.best}
    low = min(r.mse for r in sweep)
    assert best == {r["lambda"] for r in sweep if r.mse == low}
    trials = JOBS["best_trial"](spark, sf0001).collect()
    assert {r["lambda"] for r in trials if r.metric == "neg_mse"} == best
    assert {r["lambda"] for r in trials if r.metric == "lambda_inverse"} == {min(r["lambda"] for r in sweep)}


def test_regret_matches_numpy_reconstruction(spark, sf0001):
    t = Tables(spark, sf0001)
    m = rt.rating_matrix(t.ratings).toPandas()
    users = {u: i for i, u in enumerate(sorted(m.user_id.unique()))}
    movies = {v: i for i, v in enumerate(sorted(m.movie_id.unique()))}
    dense = np.zeros((len(users), len(movies)))
    for u, v, r in zip(m.user_id, m.movie_id, m.rating):
        dense[users[u], movies[v]] = r
    u_, s_, vt = np.linalg.svd(dense, full_matrices=False)
    recon = (u_[:, :8] * s_[:8]) @ vt[:8]

    def truth(u, v):
        return recon[users[u], movies[v]] if u in users and v in movies else 0.0
    slates = t.slate_log.toPandas()
    slates["day"] = pd.to_datetime(slates.logged_ts).dt.date
    per = []
    for _, row in slates.iterrows():
        best = max(truth(row.user_id, c) for c in set(row.candidates))
        per.append((row.day, best - truth(row.user_id, row.slate[0])))
    expected = pd.DataFrame(per, columns=["day", "regret"]).groupby("day").regret.mean()
    got = {r.day: r.mean_regret for r in JOBS["regret"](spark, sf0001).collect()}
    for day, value in expected.items():
        assert got[day] == pytest.approx(value, rel=1e-6, abs=1e-9)


def test_thompson_and_epsilon_greedy(spark, sf0001, setup):
    models, req, _ = setup
    thom = {(r.message_id, r.position): r.action for r in JOBS["policy_thompson"](spark, sf0001).collect()}
    eps = {(r.message_id, r.position): r for r in JOBS["policy_epsilon_greedy"](spark, sf0001).collect()}
    for m, p, x in zip(req.message_id, req.position, req.x):
        x = np.array(x)
        mean = np.array([models[a][0] @ x for a in range(20)])
        width = np.array([math.sqrt(max(x @ models[a][1] @ x, 0.0)) for a in range(20)])
        z = np.array([math.sqrt(-2 * math.log(python_uniform(0, m, p, a, 1)))
                      * math.cos(2 * math.pi * python_uniform(0, m, p, a, 2)) for a in range(20)])
        assert thom[(m, p)] == int(np.argmax(mean + 10.0 * width * z))
        explored = python_uniform(0, m, p, "eps") < 0.01
        assert eps[(m, p)].explored == explored
        expected = int(python_uniform(0, m, p, "arm") * 20) if explored else int(np.argmax(mean))
        assert eps[(m, p)].action == expected


def test_shared_model_and_cascade_scores(spark, sf0001, setup):
    _, _, dec = setup
    x = np.array([list(c) + list(a) for c, a in zip(dec.context, dec.arm)])
    r = dec.reward.to_numpy()
    shared = JOBS["train_shared_linear_policy"](spark, sf0001).first()
    a_mat = LAM * np.eye(10) + x.T @ x
    assert shared.n == len(r)
    assert shared.theta == pytest.approx(np.linalg.solve(a_mat, x.T @ r).tolist(), rel=1e-6, abs=1e-8)
    a1 = np.eye(10) + x.T @ x
    w = np.linalg.solve(a1, x.T @ r)
    a1_inv = np.linalg.inv(a1)
    got = JOBS["cascade_scores"](spark, sf0001).limit(50).collect()
    for row in got:
        xm = np.array([python_uniform(0, row.movie_id, i) for i in range(10)])
        expected = min(1.0, max(0.0, 1.0 / (1.0 + math.exp(-(w @ xm))))) + math.sqrt(max(xm @ a1_inv @ xm, 0.0))
        assert row.score == pytest.approx(expected, rel=1e-6)


def test_sweep_and_policy_improvement_match_numpy(spark, sf0001, setup):
    _, _, dec = setup
    ts = pd.to_datetime(dec.logged_ts)
    cut = pd.Timestamp("2020-07-01", tz=ts.dt.tz) if ts.dt.tz is not None else pd.Timestamp("2020-07-01")
    train, evaluation = dec[ts < cut], dec[ts >= cut]

    def feats(df):
        return np.array([list(c) + list(a) for c, a in zip(df.context, df.arm)]).reshape(-1, 10)
    xt, rt_, xe, re_ = feats(train), train.reward.to_numpy(), feats(evaluation), evaluation.reward.to_numpy()
    sweep = {r["lambda"]: r.mse for r in JOBS["sweep_parameters"](spark, sf0001).collect()}
    for lam, mse in sweep.items():
        theta = np.linalg.solve(lam * np.eye(10) + xt.T @ xt, xt.T @ rt_)
        assert mse == pytest.approx(float(np.mean((xe @ theta - re_) ** 2)), rel=1e-6)
    months = pd.to_datetime(train.logged_ts).dt.tz_localize(None).dt.to_period("M")
    versions = {str(r.version_month)[:7]: r for r in JOBS["policy_improvement"](spark, sf0001).collect()}
    for mo in sorted(months.unique()):
        keep = (months <= mo).to_numpy()
        theta = np.linalg.solve(LAM * np.eye(10) + xt[keep].T @ xt[keep], xt[keep].T @ rt_[keep])
        row = versions[str(mo)]
        assert row.n_train == int(keep.sum())
        assert row.mse == pytest.approx(float(np.mean((xe @ theta - re_) ** 2)), rel=1e-6)


def test_model_tables_restore_third_version(spark, sf0001, setup):
    _, _, dec = setup
    months = pd.to_datetime(dec.logged_ts).dt.tz_localize(None).dt.to_period("M")
    first = months.min()
    kept = dec[(months < first + 3).to_numpy()]
    expected = _per_action(kept)
    got = {r.action: r for r in JOBS["model_tables"](spark, sf0001).collect()}
    assert sorted(got) == list(range(20))
    for a in range(20):
        assert got[a].n == expected[a][2]
        assert got[a].theta == pytest.approx(expected[a][0].tolist(), rel=1e-6, abs=1e-8)


def test_compare_runs_match_numpy(spark, sf0001, setup):
    _, _, dec = setup
    ts = pd.to_datetime(dec.logged_ts)
    cut = pd.Timestamp("2020-07-01", tz=ts.dt.tz) if ts.dt.tz is not None else pd.Timestamp("2020-07-01")
    evaluation = dec[ts >= cut]
    xe = np.array(evaluation.context.tolist()).reshape(-1, 6)
    ae, re_ = evaluation.action.to_numpy(), evaluation.reward.to_numpy()
    months = pd.to_datetime(dec.logged_ts).dt.tz_localize(None).dt.to_period("M")
    order = sorted(months.unique())
    got = {r.step: r for r in JOBS["compare_runs"](spark, sf0001).collect()}
    for gamma, col in ((1.0, "gamma_1_0"), (0.9, "gamma_0_9"), (0.5, "gamma_0_5")):
        s_a = {a: np.zeros((6, 6)) for a in range(20)}
        s_b = {a: np.zeros(6) for a in range(20)}
        for k, mo in enumerate(order, start=1):
            for a in range(20):
                rows = dec[((months == mo) & (dec.action == a)).to_numpy()]
                x = np.array(rows.context.tolist()).reshape(-1, 6)
                s_a[a] = gamma * s_a[a] + x.T @ x
                s_b[a] = gamma * s_b[a] + x.T @ rows.reward.to_numpy()
            theta = {a: np.linalg.solve(LAM * np.eye(6) + s_a[a], s_b[a]) for a in range(20)}
            pred = np.array([theta[a] @ x for a, x in zip(ae, xe)])
            assert getattr(got[k], col) == pytest.approx(float(np.mean((pred - re_) ** 2)), rel=1e-6)


def _reconstruction(spark, data_dir):
    m = rt.rating_matrix(Tables(spark, data_dir).ratings).toPandas()
    users = {u: i for i, u in enumerate(sorted(m.user_id.unique()))}
    movies = {v: i for i, v in enumerate(sorted(m.movie_id.unique()))}
    dense = np.zeros((len(users), len(movies)))
    for u, v, r in zip(m.user_id, m.movie_id, m.rating):
        dense[users[u], movies[v]] = r
    u_, s_, vt = np.linalg.svd(dense, full_matrices=False)
    recon = (u_[:, :8] * s_[:8]) @ vt[:8]
    return lambda u, v: recon[users[u], movies[v]] if u in users and v in movies else 0.0


def test_slate_error_and_suboptimal_rate(spark, sf0001):
    truth = _reconstruction(spark, sf0001)
    slates = Tables(spark, sf0001).slate_log.toPandas()
    slates["day"] = pd.to_datetime(slates.logged_ts).dt.date
    gaps, wrong = [], []
    for _, row in slates.iterrows():
        cands = sorted(set(row.candidates))
        rewards = {c: truth(row.user_id, c) for c in cands}
        best = sorted(rewards.values(), reverse=True)
        for j, score in enumerate(row.slate_scores):
            if j < len(best) and score is not None and not (isinstance(score, float) and math.isnan(score)):
                gaps.append(abs(best[j] - score))
        first_best = sorted(cands, key=lambda c: (-rewards[c], c))[0]
        wrong.append((row.day, float(len(row.slate) == 0 or row.slate[0] != first_best)))
    err = JOBS["slate_reward_error"](spark, sf0001).first()
    assert err.n_slots == len(gaps)
    assert err.result == pytest.approx(float(np.mean(gaps)), rel=1e-6)
    expected = pd.DataFrame(wrong, columns=["day", "w"]).groupby("day").w.mean()
    got = {r.day: r.rate for r in JOBS["suboptimal_arm_rate"](spark, sf0001).collect()}
    for day, value in expected.items():
        assert got[day] == pytest.approx(value, abs=1e-9)


def test_impute_rewards_match_reconstruction(spark, sf0001):
    truth = _reconstruction(spark, sf0001)
    slates = Tables(spark, sf0001).slate_log.toPandas()
    pairs = {(u, c) for u, cands in zip(slates.user_id, slates.candidates) for c in cands}
    got = {(r.user_id, r.movie_id): r for r in JOBS["impute_rewards"](spark, sf0001).collect()}
    assert set(got) == pairs
    for (u, c), row in got.items():
        value = truth(u, c)
        assert row.reward == pytest.approx(value, rel=1e-6, abs=1e-9)
        if abs(value - 0.5) > 1e-6:
            assert row.binary == (value > 0.5)


def test_listwise_metrics_match_numpy(spark, sf0001):
    truth = _reconstruction(spark, sf0001)
    slates = Tables(spark, sf0001).slate_log.toPandas()
    nd, lm, rm = [], [], []
    for _, row in slates.iterrows():
        slots = [(j, m, s) for j, (m, s) in enumerate(zip(row.slate, row.slate_scores))
                 if s is not None and not (isinstance(s, float) and math.isnan(s))]
        if not slots:
            continue
        rel = {j: truth(row.user_id, m) for j, m, _ in slots}
        score = {j: s for j, _, s in slots}
        by_score = sorted(score, key=lambda j: (-score[j], j))
        dcg = sum((2 ** rel[j] - 1) / math.log2(i + 2) for i, j in enumerate(by_score))
        ideal = sorted(rel.values(), reverse=True)
        idcg = sum((2 ** r - 1) / math.log2(i + 2) for i, r in enumerate(ideal))
        nd.append(dcg / idcg if idcg != 0 else 0.0)
        by_rel = sorted(rel, key=lambda j: (-rel[j], j))
        s_ord = np.array([score[j] for j in by_rel])
        lm.append(sum(np.logaddexp.reduce(s_ord[i:]) - s_ord[i] for i in range(len(s_ord))))
        rm.append(math.sqrt(np.mean([(score[j] - rel[j]) ** 2 for j in score])))
    got = JOBS["listwise_metrics"](spark, sf0001).first()
    assert got.ndcg == pytest.approx(float(np.mean(nd)), rel=1e-6)
    assert got.listmle == pytest.approx(float(np.mean(lm)), rel=1e-6)
    assert got.rmse == pytest.approx(float(np.mean(rm)), rel=1e-6)
