"""State vectors of timeline steps."""

import numpy as np
import pytest

from reelbandit.operators import softmax


@pytest.mark.parametrize("decay", [1.0, 0.8])
def test_states_are_means_of_the_previous_vectors(spark, capsys, decay):
    rng = np.random.default_rng(1)
    vectors = {m: rng.random(2).tolist() for m in range(1, 8)}  # movies 8 and 9 have none
    seen = rng.integers(1, 10, 90).tolist()
    ratings = spark.createDataFrame([(1, m, 3.0, i) for i, m in enumerate(seen)], "user_id long, movie_id long, rating double, ts long")
    movies = spark.createDataFrame([(m,) for m in range(1, 10)], "movie_id long")
    table = spark.createDataFrame(list(vectors.items()), "movie_id long, v array<double>")
    if decay == 1.0:
        states = softmax.timeline_states(ratings, movies, table, history=3, dims=2)
    else:
        states = softmax.decayed_states(ratings, movies, table, history=3, decay=decay, dims=2)
    got = {r.step: r.s for r in states.collect()}
    assert sorted(got) == list(range(2, 91))
    for step, s in got.items():
        previous = [vectors[m] for m in seen[max(0, step - 4):step - 1] if m in vectors]
        weights = [decay ** age for age in range(len(previous))][::-1]
        assert s == pytest.approx(np.average(previous, axis=0, weights=weights) if previous else [0.0, 0.0])
    states.explain()
    assert "lambda" not in capsys.readouterr().out  # array functions run for every row uncompiled
