"""Ridge-regression reward models for linear bandits (LinUCB and friends).

A model is fitted from sufficient statistics ``S_A = sum x x^T``,
``S_b = sum r x`` and ``n``: one distributed aggregation with map-side
combining, whatever the row count.  The ``d x d`` solve runs on the
aggregated rows in a pandas task, so only model-sized data moves.  The
same statistics of an evaluation set give its squared error for any model,
``sum (theta.x - r)^2 = theta^T E_A theta - 2 theta^T E_b + sum r^2``, so
scoring many model versions never rejoins the decisions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_LAMBDA = 0.001
N_ACTIONS = 20

SUMS_FIELDS = ["n", "s_a", "s_b", "s_x", "s_rr"]


def sufficient_stats(df: DataFrame, x: Column, r: Column, d: int, group: list[str]) -> DataFrame:
    """``n, s_a (d*d, row-major), s_b (d), s_x (d), s_rr`` per group of named columns."""
    tmp = df.select(*group, x.alias("_x"), r.cast("double").alias("_r"))
    xi = [F.col("_x")[i] for i in range(d)]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(xi[i] * xi[j]).alias(f"_a{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs += [F.sum(F.col("_r") * xi[i]).alias(f"_b{i}") for i in range(d)]
    aggs += [F.sum(xi[i]).alias(f"_x{i}") for i in range(d)]
    aggs += [F.sum(F.col("_r") * F.col("_r")).alias("s_rr"), F.sum(F.col("_r")).alias("s_r")]
    out = tmp.groupBy(*group).agg(*aggs)
    s_a = F.array(*[F.col(f"_a{min(i, j)}_{max(i, j)}") for i in range(d) for j in range(d)])
    keep = [c for c in out.columns if not c.startswith("_")]
    return out.select(*[c for c in keep if c not in ("n", "s_rr", "s_r")], "n", s_a.alias("s_a"),
                      F.array(*[F.col(f"_b{i}") for i in range(d)]).alias("s_b"),
                      F.array(*[F.col(f"_x{i}") for i in range(d)]).alias("s_x"), "s_rr", "s_r")


def gram_sums(df: DataFrame, x: str, r: str, d: int) -> DataFrame:
    """The row ``n, s_a, s_b, s_rr`` of :func:`sufficient_stats` for wide vectors, as matrix products in each task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((d + 1, d + 1))
        n = 0
        for pdf in batches:
            z = np.column_stack((np.array(pdf[x].tolist(), dtype=float).reshape(len(pdf), d), pdf[r].to_numpy(float)))
            total += z.T @ z
            n += len(pdf)
        yield pd.DataFrame({"n": [n], "sums": [total.ravel()]})

    parts = df.select(x, r).mapInPandas(run, "n long, sums array<double>")
    places = parts.select("n", F.posexplode("sums").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"), F.sum("n").alias("n"))
    row = places.agg(F.max("n").alias("n"), F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda s: s["v"]).alias("sums"))
    at = lambda i, j: F.get("sums", F.lit(i * (d + 1) + j))
    return row.select(F.coalesce("n", F.lit(0)).alias("n"),
                      F.flatten(F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda i: F.slice("sums", i * (d + 1) + 1, d))).alias("s_a"),
                      F.slice("sums", d * (d + 1) + 1, d).alias("s_b"), at(d, d).alias("s_rr"))


def _solve_batches(d: int, lam: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        eye = np.eye(d)
        for pdf in batches:
            a_rows, th_rows, inv_rows = [], [], []
            for s_a, s_b in zip(pdf["s_a"], pdf["s_b"]):
                a = lam * eye + np.asarray(s_a, dtype=float).reshape(d, d)
                b = np.asarray(s_b, dtype=float)
                a_rows.append(a.reshape(-1).tolist())
                th_rows.append(np.linalg.solve(a, b).tolist())
                inv_rows.append(np.linalg.inv(a).reshape(-1).tolist())
            yield pdf.assign(a_matrix=a_rows, theta=th_rows, a_inv=inv_rows)
    return run


def solve_ridge(stats: DataFrame, d: int, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Add ``a_matrix = lam*I + s_a``, ``theta = A^-1 s_b`` and ``a_inv`` to each statistics row."""
    schema = T.StructType(stats.schema.fields + [
        T.StructField("a_matrix", T.ArrayType(T.DoubleType())),
        T.StructField("theta", T.ArrayType(T.DoubleType())),
        T.StructField("a_inv", T.ArrayType(T.DoubleType())),
    ])
    return stats.mapInPandas(_solve_batches(d, lam), schema)


def _empty_stats(d: int) -> dict[str, Column]:
    zeros = F.array_repeat(F.lit(0.0), d)
    return {"n": F.lit(0).cast("long"), "s_a": F.array_repeat(F.lit(0.0), d * d), "s_b": zeros, "s_x": zeros,
            "s_rr": F.lit(0.0), "s_r": F.lit(0.0)}


def per_action_stats(decisions: DataFrame, d: int = 6, n_actions: int = N_ACTIONS,
                     extra_group: list[str] | None = None) -> DataFrame:
    """Context statistics per action, with empty statistics for actions never taken."""
    extra_group = extra_group or []
    dec = decisions.withColumn("action", F.col("action").cast("int"))
    stats = sufficient_stats(dec, F.col("context"), F.col("reward"), d, extra_group + ["action"])
    if extra_group:
        return stats
    spark = decisions.sparkSession
    grid = spark.range(n_actions).select(F.col("id").cast("int").alias("action"))
    joined = grid.join(stats, "action", "left")
    empty = _empty_stats(d)
    return joined.select("action", *[F.coalesce(F.col(c), e).alias(c) for c, e in empty.items()])


def fit_per_action(decisions: DataFrame, d: int = 6, lam: float = DEFAULT_LAMBDA,
                   n_actions: int = N_ACTIONS) -> DataFrame:
    """One ridge model per action on the context alone; untaken actions keep the prior."""
    model = solve_ridge(per_action_stats(decisions, d, n_actions), d, lam)
    return model.select("action", "n", "a_matrix", F.col("s_b").alias("b_vector"), "theta", "a_inv")


def shared_features(decisions: DataFrame) -> Column:
    return F.concat(F.col("context"), F.col("arm"))


def fit_shared(decisions: DataFrame, d: int = 10, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """One ridge model over context followed by chosen-arm features."""
    stats = sufficient_stats(decisions.withColumn("_g", F.lit(0)), shared_features(decisions), F.col("reward"),
                             d, ["_g"])
    model = solve_ridge(stats, d, lam)
    return model.select("n", "a_matrix", F.col("s_b").alias("b_vector"), "theta", "a_inv")


def squared_error_from_stats(theta: Column, s_a: Column, s_b: Column, s_rr: Column, d: int) -> Column:
    """``sum (theta.x - r)^2`` recovered from an evaluation set's statistics."""
    from reelbandit.functions.vectors import dot, quad_form

    return quad_form(theta, s_a, d) - F.lit(2.0) * dot(theta, s_b) + s_rr


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def _forgetting_batches(d: int, lam: float, gammas: list[float]):
    def run(key, pdf):
        pdf = pdf.sort_values("month_index")
        rows = []
        for g in gammas:
            s_a = np.zeros(d * d)
            s_b = np.zeros(d)
            n = 0
            for _, r in pdf.iterrows():
                s_a = g * s_a + np.asarray(r["s_a"], dtype=float)
                s_b = g * s_b + np.asarray(r["s_b"], dtype=float)
                n = n + int(r["n"])
                a = lam * np.eye(d) + s_a.reshape(d, d)
                rows.append({"action": int(key[0]), "gamma": float(g), "month_index": int(r["month_index"]),
                             "n": n, "a_matrix": a.reshape(-1).tolist(), "b_vector": s_b.tolist(),
                             "theta": np.linalg.solve(a, s_b).tolist()})
        return pd.DataFrame(rows, columns=["action", "gamma", "month_index", "n", "a_matrix", "b_vector", "theta"])
    return run


FORGETTING_SCHEMA = ("action int, gamma double, month_index int, n long, a_matrix array<double>, "
                     "b_vector array<double>, theta array<double>")


def monthly_per_action_stats(decisions: DataFrame, d: int = 6, n_actions: int = N_ACTIONS) -> DataFrame:
    """Per-action statistics for every month that holds decisions (1-based ``month_index``).

    Every action gets a row in every month, empty when it was not taken, so
    forgetting decays the sums of idle actions too.
    """
    from reelbandit.operators.ordinal import global_ordinal

    dec = decisions.withColumn("month", month_start(F.col("logged_ts")))
    months = global_ordinal(dec.select("month").distinct(), ["month"], out="month_index")
    stats = per_action_stats(dec, d, n_actions, extra_group=["month"])
    grid = months.select("month", F.col("month_index").cast("int").alias("month_index"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_actions - 1))).alias("action"))
    joined = grid.join(stats, ["month", "action"], "left")
    empty = _empty_stats(d)
    return joined.select("action", "month_index", "month",
                         *[F.coalesce(F.col(c), e).alias(c) for c, e in empty.items()])


def forgetting_models(monthly: DataFrame, gammas: list[float], d: int = 6, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Per action, gamma and month k: the model after ``S <- gamma*S + S_month`` through month k."""
    return monthly.select("action", "month_index", "n", "s_a", "s_b").groupBy("action") \
        .applyInPandas(_forgetting_batches(d, lam, gammas), FORGETTING_SCHEMA)
