"""Split of examples by a seeded order."""


def counted(df):
    """``df`` and the number of its rows computed so far."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    return df.mapInPandas(count, df.schema), read


def test_long_and_short_timelines_look_back_alike(spark):
    from pyspark.sql import functions as F

    from reelbandit.operators.timelines import with_history

    rows = [(u, m % 5, m // 2) for u, n in ((1, 23), (2, 4), (3, 1), (4, 11)) for m in range(n)]
    df = spark.createDataFrame(rows, "k long, m long, t long")
    attributes = spark.createDataFrame([(m, f"film {m}") for m in range(5)], "m long, name string")
    of_key = spark.createDataFrame([(1, "a"), (2, "b")], "k long, extra string")
    got = with_history(df, "k", ["t", "m"], 3, {"m": "m", "name": "name"}, df.groupBy("k").agg(F.count("*").alias("n")),
                       attributes, "m", of_key, task_rows=10).collect()
    assert len(got) == len(rows)
    for r in got:
        timeline = sorted((t, m) for k, m, t in rows if k == r.k)
        before = [m for _, m in timeline[max(0, r.position - 4):r.position - 1]]
        assert (r.t, r.m) == timeline[r.position - 1] and r.prev_m == before and r.prev_name == [f"film {m}" for m in before]
        assert r.extra == {1: "a", 2: "b"}.get(r.k)


def test_places_of_long_keys(spark):
    from reelbandit.operators.timelines import positions

    sizes = spark.createDataFrame([(1, 7), (2, 1), (3, 3)], "k long, n long")
    assert sorted((r.k, r.position) for r in positions(sizes, "n", block_rows=3).collect()) == \
        [(k, p) for k, n in ((1, 7), (2, 1), (3, 3)) for p in range(1, n + 1)]
