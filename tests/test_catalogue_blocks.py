"""Scoring of steps against a catalogue cut into blocks."""

import numpy as np
import pytest

from reelbandit.operators import softmax


@pytest.mark.parametrize("block_movies", [1, 7, 1000])
def test_blocks_give_the_result_of_plain_arithmetic(spark, monkeypatch, block_movies):
    monkeypatch.setattr(softmax, "CHUNK_STEPS", 9)
    rng = np.random.default_rng(0)
    ids, v = rng.permutation(200)[:40], rng.integers(-3, 4, (40, 3)) / 2.0  # many ties
    steps = [(i // 10, i % 10 + 2, int(rng.integers(0, 200)), float(i), rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(50)]
    vectors = spark.createDataFrame([(int(i), x.tolist()) for i, x in zip(ids, v)], "movie_id long, v array<double>")
    states = spark.createDataFrame(steps, "user_id long, step int, observed_action_id long, rating double, s array<double>")
    got = {(r.user_id, r.step): r for r in softmax.score_steps(states, vectors, 5, block_movies=block_movies).collect()}
    assert len(got) == len(steps)
    for user, step, observed, rating, s in steps:
        logits, r = v @ s, got[user, step]
        order = np.lexsort((ids, -logits))[:5]
        assert r.top_ids == ids[order].tolist() and np.allclose(r.top_logits, logits[order]) and r.rating == rating
        assert np.isclose(r.lse, np.log(np.exp(logits).sum()))
        assert (r.obs_logit is None) if observed not in ids else np.isclose(r.obs_logit, logits[ids == observed][0])


def test_an_empty_catalogue_leaves_steps_without_movies(spark):
    states = spark.createDataFrame([(1, 2, 3, 4.0, [1.0])], "user_id long, step int, observed_action_id long, rating double, s array<double>")
    r = softmax.score_steps(states, spark.createDataFrame([], "movie_id long, v array<double>")).first()
    assert r.top_ids == [] and r.obs_logit is None
