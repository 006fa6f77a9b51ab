"""Retrieval from cells of movie vectors."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd

from reelbandit.operators import softmax


def test_a_cell_with_most_movies_is_scored_in_bounded_memory():
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 50, (50_000, 2)) / 50.0
    index = SimpleNamespace(value=(np.arange(50_000), matrix, np.array([0, 49_990, 50_000]), np.array([[0.5, 0.5], [0.1, 0.1]])))
    s = rng.random((2_000, 2))
    steps = pd.DataFrame({"user_id": 1, "step": range(2_000), "observed_action_id": 1, "rating": 1.0, "s": s.tolist()})
    tracemalloc.start()
    found = next(softmax._probe_fn(index, 3, 2)(iter([steps])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6  # all scores of the large cell take 800 MB
    for i in range(0, 2_000, 400):
        logits = matrix @ s[i]
        assert np.allclose(found["top_logits"][i], np.sort(logits)[::-1][:3])


def test_sampled_probabilities_move_no_rows(spark, capsys):
    states = spark.createDataFrame([(1, 2, 3, [1.0]), (1, 3, 9, [1.0])], "user_id long, step int, observed_action_id long, s array<double>")
    vectors = spark.createDataFrame([(3, [2.0])], "movie_id long, v array<double>")
    result = softmax.sampled_softmax_log_prob(states, vectors)
    # The only movie is drawn every time, so all 21 logits are equal; movie 9 has no vector.
    got = {r.step: r.log_prob for r in result.collect()}
    assert abs(got[2] + np.log(21)) < 1e-12 and got[3] is None
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
