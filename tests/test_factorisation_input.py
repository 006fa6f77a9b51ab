"""Factorisation of a rating matrix that takes long to compute."""

import math

from reelbandit.operators.factorize import Factorization, listwise_metrics


def test_the_matrix_is_computed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    cells = [(u, m, float((u * m) % 5 + 1)) for u in range(6) for m in range(5)]
    schema = "user_id long, movie_id long, rating double"
    factors = Factorization(spark.createDataFrame(cells, schema).mapInPandas(count, schema), 5)
    rewards = factors.impute(factors.matrix.select("user_id", "movie_id")).collect()
    assert all(abs(r.reward - ((r.user_id * r.movie_id) % 5 + 1)) < 1e-6 for r in rewards) and len(rewards) == 30
    assert read.value == 30


def test_slots_are_computed_once_for_all_metrics(spark):
    rows = [(1, [3, 1, 2], [0.5, None, 2.0], {1: 1.0, 2: 0.0, 3: 2.0}), (2, [1], [None], {1: 1.0}), (3, [], [], None)]
    metrics = listwise_metrics(spark.createDataFrame(rows, "request_id long, slate array<long>, slate_scores array<double>, truth map<long, double>"))
    assert metrics._jdf.queryExecution().optimizedPlan().toString().count("arrays_zip") == 1
    got = metrics.first()  # only the first request has scored slots: 0.5 for a reward of 2, 2.0 for none
    assert math.isclose(got.ndcg, 1 / math.log2(3)) and math.isclose(got.listmle, math.log(math.exp(0.5) + math.exp(2)) - 0.5)
    assert math.isclose(got.rmse, math.sqrt((1.5**2 + 2**2) / 2))
