"""Fixed-length sequence trajectories cut from next-movie examples.

Every example (history then target) gives ``T`` steps.  Per-step columns
are scalar ``element_at`` expressions on exploded step indices, which
whole-stage code generation compiles; only the discounted return folds over
an example's live rewards once.  Nothing regroups steps, so no shuffle is
added after the examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbandit.operators.joins import checked_broadcast

def sequence_steps(examples: DataFrame, steps: int = 10) -> DataFrame:
    """The step rows of :func:`sequence_trajectories` straight from examples.

    Each example is exploded into its ``T`` step indices first and every
    step column is a scalar ``element_at`` expression, which whole-stage code
    generation compiles (array lambdas would be interpreted per element).
    """
    ids = F.concat(F.col("prev_movie_id"), F.array(F.col("target_movie_id")))
    rat = F.concat(F.col("prev_rating"), F.array(F.col("target_rating")))
    base = examples.select("user_id", "position", ids.alias("_ids"), rat.alias("_rat"),
                           F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("t"))
    n = F.least(F.size("_ids") - 1, F.lit(steps))
    t = F.col("t")
    live = t < n
    s = F.floor(n / 3)
    return base.select(
        "user_id", "position", t.cast("int").alias("t"),
        F.when(live, F.element_at("_ids", t + 1)).otherwise(F.lit(0)).cast("long").alias("observation"),
        F.when(live, F.element_at("_ids", t + 2)).otherwise(F.lit(0)).cast("long").alias("action"),
        F.when(live, F.element_at("_rat", t + 2)).otherwise(F.lit(0.0)).cast("double").alias("reward"),
        F.when(live, F.lit(1.0)).otherwise(F.lit(0.0)).alias("discount"),
        F.when(~live, F.lit(0)).when(t == n - 1, F.lit(2)).when(t == 0, F.lit(0)).otherwise(F.lit(1))
        .cast("int").alias("step_type"),
        F.when(live & (t >= s) & (t < 2 * s), F.lit(1.0)).otherwise(F.lit(0.0)).alias("weight"))


def discounted_return_array(reward: Column, discount: Column, gamma: float) -> Column:
    """``G[t] = r[t] + gamma * d[t] * G[t+1]`` over an array, 0 past the end."""
    rev = F.reverse(F.arrays_zip(reward.alias("r"), discount.alias("d")))
    acc0 = F.struct(F.lit(0.0).alias("g"), F.array().cast("array<double>").alias("out"))
    folded = F.aggregate(rev, acc0, lambda acc, e: F.struct(
        (e["r"] + F.lit(gamma) * e["d"] * acc["g"]).alias("g"),
        F.concat(F.array(e["r"] + F.lit(gamma) * e["d"] * acc["g"]), acc["out"]).alias("out")))
    return folded["out"]


def _history(examples: DataFrame, steps: int) -> DataFrame:
    """Per example: ``_ids`` and ``_rat`` (history then target) and ``n``, the number of live steps."""
    ids = F.concat(F.col("prev_movie_id"), F.array(F.col("target_movie_id")))
    rat = F.concat(F.col("prev_rating"), F.array(F.col("target_rating")))
    return examples.select("user_id", "position", ids.alias("_ids"), rat.alias("_rat")) \
        .withColumn("n", F.least(F.size("_ids") - 1, F.lit(steps)))


def step_returns(examples: DataFrame, gamma: float = 0.9, steps: int = 10) -> DataFrame:
    """``G[t]`` of every step: one reverse fold over the live rewards per example, zeros for padding."""
    h = _history(examples, steps)
    live = F.slice(F.col("_rat"), 2, F.greatest(F.col("n"), F.lit(0)))
    acc0 = F.struct(F.lit(0.0).alias("g"), F.array().cast("array<double>").alias("out"))
    folded = F.aggregate(F.reverse(live), acc0, lambda acc, r: F.struct(
        (r + F.lit(gamma) * acc["g"]).alias("g"),
        F.concat(F.array(r + F.lit(gamma) * acc["g"]), acc["out"]).alias("out")))["out"]
    padded = F.concat(folded, F.array_repeat(F.lit(0.0), F.lit(steps) - F.col("n")))
    out = h.select("user_id", "position", F.posexplode(padded).alias("t", "g"))
    return out.select("user_id", "position", F.col("t").cast("int"), F.col("g").cast("double"))


def state_steps(examples: DataFrame, steps: int = 10) -> DataFrame:
    """The first LAST step of each sequence (``t = n - 1``), else the final step, with its observation."""
    h = _history(examples, steps)
    t = F.when(F.col("n") >= 1, F.col("n") - 1).otherwise(F.lit(steps - 1)).cast("int")
    obs = F.when(t < F.col("n"), F.element_at("_ids", t + 1)).otherwise(F.lit(0)).cast("long")
    return h.select("user_id", "position", t.alias("t"), obs.alias("observation"))


def step_masks(examples: DataFrame, movie_ids: DataFrame, steps: int = 10) -> DataFrame:
    """Evaluation weights per step, as scalar expressions on exploded steps.

    ``mask`` is the weight, zeroed on a LAST step whose next step is LAST
    or absent: the LAST step sits at ``n - 1`` and the next one is padding
    unless ``n = T``.  ``mask_vocab`` also zeroes actions outside the movie
    vocabulary.
    """
    h = _history(examples, steps)
    base = h.select("user_id", "position", "_ids", "n", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("t"))
    t, n = F.col("t"), F.col("n")
    live = t < n
    s = F.floor(n / 3)
    weight = F.when(live & (t >= s) & (t < 2 * s), F.lit(1.0)).otherwise(F.lit(0.0))
    both_last = (t == n - 1) & (n == F.lit(steps))
    mask = F.when(both_last, F.lit(0.0)).otherwise(weight)
    action = F.when(live, F.element_at("_ids", t + 2)).otherwise(F.lit(0)).cast("long")
    stepped = base.select("user_id", "position", t.cast("int").alias("t"), mask.alias("mask"), action.alias("action"))
    known = checked_broadcast(movie_ids.select(F.col("movie_id").alias("action")).distinct()
                              .withColumn("_known", F.lit(True)))
    j = stepped.join(known, "action", "left")
    return j.select("user_id", "position", "t", F.col("mask").cast("double"),
                    F.when(F.col("_known").isNull(), F.lit(0.0)).otherwise(F.col("mask")).cast("double")
                    .alias("mask_vocab"))


def episode_totals(examples: DataFrame, steps: int = 10) -> DataFrame:
    h = _history(examples, steps)
    ret = F.aggregate(F.slice(F.col("_rat"), 2, F.greatest(F.col("n"), F.lit(0))), F.lit(0.0), lambda a, r: a + r)
    per = h.select("n", ret.alias("_ret"))
    return per.agg(F.count(F.lit(1)).alias("episodes"), F.sum("n").cast("long").alias("steps"),
                   F.coalesce(F.try_divide(F.sum("n"), F.count(F.lit(1))), F.lit(0.0)).alias("mean_length"),
                   F.coalesce(F.avg("_ret"), F.lit(0.0)).alias("mean_return"))
