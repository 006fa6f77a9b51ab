"""Bandit action selection over a request table.

The parameters of a per-action linear model are data: tasks multiply Arrow
batches of contexts with the matrix of all arms, which gives every request the
arrays ``means`` and ``widths``, one value for each arm.  Policies are expressions
over these arrays.  Exploration noise comes from the seeded hash uniform, so a
decision does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbandit.functions.random import gumbel, seeded_uniform
from reelbandit.session import ship_package

CELLS = 1_000_000  # scores in one output batch (rows x arms)


class LinearArms:
    """Per-action ``theta``, ``A^-1`` and decision counts of a fitted model table, in order of the actions."""

    def __init__(self, model: DataFrame):
        rows = sorted(model.select("action", "theta", "a_inv", "n").collect(), key=lambda r: r["action"])
        self.theta = np.array([r["theta"] for r in rows], dtype=float)
        self.a_inv = np.array([r["a_inv"] for r in rows], dtype=float)
        self.counts = [int(r["n"]) for r in rows]

    def score(self, requests: DataFrame, x: str = "x") -> DataFrame:
        """``requests`` with ``means`` (``theta . x``) and ``widths`` (``sqrt(x^T A^-1 x)``) of all arms in place of ``x``."""
        ship_package(requests.sparkSession)
        model = requests.sparkSession.sparkContext.broadcast((self.theta, self.a_inv))
        array = T.ArrayType(T.DoubleType())
        schema = T.StructType([f for f in requests.schema if f.name != x] + [T.StructField("means", array), T.StructField("widths", array)])

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            theta, a_inv = model.value
            rows = max(1, CELLS // max(len(theta), 1))
            for batch in batches:
                for start in range(0, len(batch), rows):
                    part = batch.iloc[start:start + rows]
                    contexts = np.array(part[x].tolist(), dtype=float)
                    squares = (contexts[:, :, None] * contexts[:, None, :]).reshape(len(part), -1)
                    yield part.drop(columns=x).assign(means=list(contexts @ theta.T), widths=list(np.sqrt(np.maximum(squares @ a_inv.T, 0.0))))

        return requests.mapInPandas(run, schema)


def first_argmax(values: Column) -> Column:
    """0-based index of the largest value of an array, the lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def upper_bounds(alpha: float) -> Column:
    return F.zip_with("means", "widths", lambda m, w: m + alpha * w)


def request_key(seed, *extra):
    return (seed, F.col("message_id"), F.col("position")) + extra


def _scored(requests: DataFrame, arms: LinearArms) -> DataFrame:
    return arms.score(requests.select("message_id", "position", "x"))


def linucb(requests: DataFrame, arms: LinearArms, alpha: float = 10.0) -> DataFrame:
    """Greedy on ``theta.x + alpha*sqrt(x^T A^-1 x)``, with every arm's predicted reward."""
    return _scored(requests, arms).select("message_id", "position", first_argmax(upper_bounds(alpha)).alias("action"),
                                          F.col("means").alias("predicted_rewards"))


def thompson(requests: DataFrame, arms: LinearArms, alpha: float = 10.0, seed: int = 0) -> DataFrame:
    """The largest of normal draws around the predicted rewards, ``alpha`` times as wide as their uncertainty."""
    def normal(a: Column) -> Column:
        u1, u2 = (seeded_uniform(*request_key(seed, a, i)) for i in (1, 2))
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    spreads = F.transform("widths", lambda w, a: alpha * w * normal(a))
    return _scored(requests, arms).select(
        "message_id", "position", first_argmax(F.zip_with("means", spreads, lambda m, s: m + s)).alias("action"))


def epsilon_greedy(requests: DataFrame, arms: LinearArms, epsilon: float = 0.01, seed: int = 0) -> DataFrame:
    """The best predicted action, or a uniform one with probability ``epsilon``."""
    explored = seeded_uniform(*request_key(seed, "eps")) < F.lit(epsilon)
    random_arm = F.floor(seeded_uniform(*request_key(seed, "arm")) * len(arms.theta)).cast("int")
    return _scored(requests, arms).select("message_id", "position",
                                          F.when(explored, random_arm).otherwise(first_argmax(F.col("means"))).alias("action"),
                                          explored.alias("explored"))


def boltzmann(requests: DataFrame, arms: LinearArms, temperature: float = 1.0, seed: int = 0) -> DataFrame:
    """Softmax sampling of ``theta.x / T`` by the Gumbel-max trick."""
    keyed = F.transform("means", lambda m, a: m / temperature + gumbel(seeded_uniform(*request_key(seed, a))))
    return _scored(requests, arms).select("message_id", "position", first_argmax(keyed).alias("action"))


def boltzmann_gumbel(requests: DataFrame, arms: LinearArms, c: float = 250.0, seed: int = 0) -> DataFrame:
    """``theta.x + c * Gumbel / sqrt(n_a)``; an arm never pulled is chosen first (lowest such)."""
    if 0 in arms.counts:
        return requests.select("message_id", "position", F.lit(arms.counts.index(0)).alias("action"))
    roots = F.lit([math.sqrt(n) for n in arms.counts])
    keyed = F.transform("means", lambda m, a: m + c * gumbel(seeded_uniform(*request_key(seed, a))) / F.get(roots, a))
    return _scored(requests, arms).select("message_id", "position", first_argmax(keyed).alias("action"))


def action_probabilities(action: Column, n: int, alpha: float = 10.0, epsilon: float = 0.01) -> dict[str, Column]:
    """For each exploration policy over ``n`` scored arms, its probability to take ``action``."""
    greedy = (first_argmax(F.col("means")) == action).cast("double")
    total = F.aggregate("means", F.lit(0.0), lambda total, m: total + F.exp(m - F.array_max("means")))
    return {
        "random": F.lit(1.0 / n), "greedy": greedy, "linucb": (first_argmax(upper_bounds(alpha)) == action).cast("double"),
        "epsilon_greedy": (1.0 - epsilon) * greedy + epsilon / n,
        "boltzmann": F.exp(F.get("means", action) - F.array_max("means")) / total,
    }


def expected_rewards(decisions: DataFrame, probabilities: dict[str, Column]) -> DataFrame:
    """Per policy, the mean logged reward weighted by its probability of the logged action, which was drawn uniformly.

    ``support`` is the sum of these weights; without any the mean is 0.
    """
    weighed = decisions.select("reward", *[p.alias(name) for name, p in probabilities.items()])
    sums = weighed.agg(F.count("*").alias("n"), *[f(F.col(name)).alias(f"{name}_{kind}") for name in probabilities for kind, f in (
        ("p", F.sum), ("r", lambda p: F.sum(p * F.col("reward"))))])
    return sums.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("policy"), F.col("n").alias("n_eval"), F.coalesce(f"{name}_p", F.lit(0.0)).alias("support"),
        F.coalesce(F.try_divide(f"{name}_r", f"{name}_p"), F.lit(0.0)).alias("mean_reward")) for name in probabilities])))
