"""Small hand-computed cases of the operators, on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelbandit.functions.random import python_uniform, seeded_uniform
from reelbandit.operators import linear as lin, ratings as rt, sequences as sq, slates as sl


def test_shape_rewards(spark):
    df = spark.createDataFrame([(1, 1, 0, 2.0), (1, 2, 0, 3.0), (1, 3, 0, 4.0), (1, 4, 0, 4.5), (1, 5, 0, None)],
                               "user_id long, movie_id long, ts long, rating double")
    got = [(r.plain, r.scaled, r.binary) for r in rt.shape_rewards(df).orderBy("movie_id").collect()]
    assert got == [(2.0, 0.0, 0.0), (3.0, 1.0, 0.0), (4.0, 5.0, 1.0), (0.0, 0.0, 0.0), (0.0, 0.0, 0.0)]


def test_dedupe_slate(spark):
    df = spark.createDataFrame([(1, [3, 3, 5, 3])], "request_id long, slate array<long>")
    assert sl.dedupe_slate(df, 3).first()["deduped"] == [3, 5, -1]


def test_discounted_returns_array(spark):
    df = spark.createDataFrame([([1.0, 0.0, 2.0], [1.0, 1.0, 1.0])], "r array<double>, d array<double>")
    half = df.select(sq.discounted_return_array(F.col("r"), F.col("d"), 0.5).alias("g")).first()["g"]
    zero = df.select(sq.discounted_return_array(F.col("r"), F.col("d"), 0.0).alias("g")).first()["g"]
    assert half == pytest.approx([1.5, 1.0, 2.0])
    assert zero == pytest.approx([1.0, 0.0, 2.0])


def test_fit_linear_shared_and_ucb(spark):
    df = spark.createDataFrame([([1.0, 0.0], 1.0), ([0.0, 1.0], 0.0), ([1.0, 1.0], 1.0)], "x array<double>, r double")
    dec = df.select(F.col("x").alias("context"), F.array().cast("array<double>").alias("arm"), F.col("r").alias("reward"))
    m = lin.fit_shared(dec, d=2, lam=1.0).first()
    assert m["a_matrix"] == pytest.approx([3.0, 1.0, 1.0, 3.0])
    assert m["b_vector"] == pytest.approx([2.0, 1.0])
    assert m["theta"] == pytest.approx([0.625, 0.125])
    a_inv = np.array(m["a_inv"]).reshape(2, 2)
    x = np.array([1.0, 0.0])
    score = float(np.dot(m["theta"], x) + 1.0 * math.sqrt(x @ a_inv @ x))
    assert score == pytest.approx(1.237372, abs=1e-6)


def test_seeded_uniform_matches_python(spark):
    row = spark.range(1).select(seeded_uniform(0, F.lit(12), F.lit(34)).alias("u")).first()
    assert row["u"] == pytest.approx(python_uniform(0, 12, 34), abs=0)
    assert 0.0 < row["u"] < 1.0


def test_plan_retry_sequence(spark):
    df = spark.createDataFrame([(1, [7, 8], [0.5, 0.4])], "request_id long, slate array<long>, slate_scores array<double>")
    row = sl.plan_retry_sequence(df, budget=2, rewards=[1.0, 0.5], penalties=[0.0, -0.2, -0.8]).first()
    assert row["length"] == 1
    assert row["value"] == pytest.approx(0.4)


def test_rank_diverse_matches_brute_force(spark):
    # Made-up scores and vectors for the test.
    slates = spark.createDataFrame([(1, [1, 2, 3, 4], [0.9, 0.85, 0.5, 0.1])],
                                   "request_id long, slate array<long>, slate_scores array<double>")
    vecs = {1: [1.0, 0.0], 2: [1.0, 0.01], 3: [0.0, 1.0], 4: [0.0, 0.0]}
    vectors = spark.createDataFrame(list(vecs.items()), "movie_id long, v array<double>")
    got = [r.movie_id for r in sl.rank_diverse(slates, vectors, 3, 1.0).orderBy("rank").collect()]

    def cos(a, b):
        na, nb = np.linalg.norm(a), np.linalg.norm(b)
        return 0.0 if na == 0 or nb == 0 else float(np.dot(a, b) / (na * nb))
    scores = dict(zip([1, 2, 3, 4], [0.9, 0.85, 0.5, 0.1]))
    chosen = []
    for _ in range(3):
        rest = [m for m in scores if m not in chosen]
        val = {m: scores[m] - max([cos(vecs[m], vecs[c]) for c in chosen], default=0.0) for m in rest}
        chosen.append(sorted(rest, key=lambda m: (-val[m], m))[0])
    assert got == chosen


def test_blocked_windows_match_brute_force(spark):
    from reelbandit.operators.timelines import suffix_sums, with_lookahead, with_lookback

    rows = [(k, p, float(p * (k + 1))) for k in (1, 2) for p in range(1, 12)]
    df = spark.createDataFrame(rows, "user_id long, step long, r double")
    sums = {(r.user_id, r.step): r.g for r in suffix_sums(df, "user_id", "step", "r", "g", block_rows=3).collect()}
    ahead = {(r.user_id, r.step): r.next_r for r in
             with_lookahead(df, "user_id", "step", 2, {"r": "r"}, block_rows=3).collect()}
    back = {(r.user_id, r.step): r.prev_r for r in
            with_lookback(df, "user_id", "step", 2, {"r": "r"}, block_rows=3).collect()}
    by_key = {}
    for k, p, v in rows:
        by_key.setdefault(k, []).append(v)
    for k, vals in by_key.items():
        for i, _ in enumerate(vals):
            assert sums[(k, i + 1)] == pytest.approx(sum(vals[i:]))
            assert ahead[(k, i + 1)] == vals[i + 1:i + 3]
            assert back[(k, i + 1)] == vals[max(0, i - 2):i]


def test_timeline_numbering_with_a_hot_key(spark):
    from reelbandit.operators.timelines import number_timelines

    # One key holds most rows, so range partitioning splits it over many partitions.
    rows = [(1, t, t % 7) for t in range(3000)] + [(k, t, 0) for k in range(2, 40) for t in range(5)]
    df = spark.createDataFrame(rows, "user_id long, ts long, movie_id long")
    out = number_timelines(df, "user_id", ["ts", "movie_id"], partitions=16).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.user_id, []).append((r.ts, r.position))
    for k, pairs in by_key.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1))
