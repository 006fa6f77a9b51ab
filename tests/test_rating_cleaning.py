"""Cleaning of ratings in tasks of bounded size."""

from reelbandit.operators import ratings as rt


def test_copies_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rt, "TASK_RATINGS", 10)
    # One viewer holds most rows.
    rows = [(1, m % 9, 4.0, m) for m in range(80)] + [(1, 0, 4.0, 0), (2, 50, 3.0, 1), (7, 1, 3.0, 1), (2, 1, None, 1), (2, 1, 0.7, 1)]
    raw = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    clean, quarantine = rt.clean_ratings(raw, spark.range(10).toDF("movie_id"), spark.createDataFrame([(1,), (2,)], "user_id long"))
    assert clean.rdd.getNumPartitions() == 9
    got = {(r.user_id, r.movie_id, r.ts): r.n for r in clean.collect()}
    assert got == {(1, m % 9, m): 2 if m == 0 else 1 for m in range(80)}
    assert sorted(r.reason for r in quarantine.collect()) == [
        "null rating", "rating not a half star in 0.5-5", "unknown movie_id", "unknown user_id"]
