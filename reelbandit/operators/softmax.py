"""A softmax next-movie policy over movie vectors: scoring, retrieval and log-probabilities.

Every timeline step has a state vector ``s``; every movie a vector ``v_m``.
Logits ``s . v_m`` over the whole catalogue never become rows.  Chunks of
steps are multiplied with blocks of the catalogue in NumPy, one pair at a
time; the top-k lists and log-sum-exp values of the blocks are merged exactly
by one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelbandit.functions.random import seeded_uniform
from reelbandit.operators.joins import checked_broadcast
from reelbandit.operators.ratings import TIMELINE_ORDER
from reelbandit.operators.timelines import deal_blocks, lookback_window, number_timelines

N_TAG_DIMS = 8
BLOCK_MOVIES = 65_536
CHUNK_STEPS = 16_384
CELLS = 8_000_000  # logits computed per NumPy chunk (rows x movies)


def movie_vectors(tag_relevance: DataFrame, dims: int = N_TAG_DIMS) -> DataFrame:
    """``v_m``: the movie's largest relevance for tag ids 1..dims in order, 0 where absent."""
    agg = tag_relevance.groupBy("movie_id").agg(
        *[F.max(F.when(F.col("tag_id") == t, F.col("relevance"))).alias(f"_t{t}") for t in range(1, dims + 1)])
    return agg.select("movie_id", F.array(*[F.coalesce(F.col(f"_t{t}"), F.lit(0.0))
                                            for t in range(1, dims + 1)]).alias("v"))


def timeline_states(ratings: DataFrame, movies: DataFrame, vectors: DataFrame, history: int = 10,
                    dims: int = N_TAG_DIMS) -> DataFrame:
    """Steps ``t >= 2`` of the viewers' timelines, with ``s`` the mean vector of the previous rows.

    Timelines hold the rated rows of catalogued movies.  Previous rows whose
    movie has no vector do not count in the mean; with none left ``s`` is 0.
    """
    return _mean_states(ratings, movies, vectors, history, dims, 1.0)


def decayed_states(ratings: DataFrame, movies: DataFrame, vectors: DataFrame, history: int = 10,
                   decay: float = 0.8, dims: int = N_TAG_DIMS) -> DataFrame:
    """Steps ``t >= 2`` with ``s`` the decayed mean of the previous movie vectors.

    The previous up to ``history`` rows with a vector are weighted
    ``decay ** age`` (the latest row has age 0), so recent movies dominate
    the state as a recurrent encoder's would; with none the state is 0.
    """
    return _mean_states(ratings, movies, vectors, history, dims, decay).drop("rating")


def _mean_states(ratings: DataFrame, movies: DataFrame, vectors: DataFrame, history: int, dims: int, decay: float) -> DataFrame:
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", "ts") \
        .join(checked_broadcast(movies.select("movie_id").distinct()), "movie_id", "left_semi")
    steps = number_timelines(rated, "user_id", TIMELINE_ORDER, out="step").drop("ts")
    order = lookback_window("user_id", "step")
    before, so_far = order.rowsBetween(-history, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    rows = deal_blocks(steps, "user_id", "step", history).join(checked_broadcast(vectors), "movie_id", "left") \
        .withColumn("_seen", F.count("v").over(so_far))
    # Sums of plain columns take far less time than array functions.  A vector weighs 1 / decay ** (its number in a
    # cycle).  Where a cycle begins among the previous rows, the one that is half a cycle ahead is used.
    cycle = 4 * history

    def mean(ahead: int) -> Column:
        weight = F.when(F.col("v").isNotNull(), F.pow(F.lit(1.0 / decay), (F.col("_seen") + ahead) % cycle)) if decay != 1.0 \
            else F.when(F.col("v").isNotNull(), 1.0)
        total = F.sum(weight).over(before)
        return F.array(*[F.coalesce(F.try_divide(F.sum(F.get("v", F.lit(i)) * weight).over(before), total), F.lit(0.0)) for i in range(dims)])

    whole = F.coalesce(F.lag("_seen").over(order), F.lit(0)) % cycle >= history
    state = mean(0) if decay == 1.0 else F.when(whole, mean(0)).otherwise(mean(cycle // 2))
    rows = rows.withColumn("s", state).where(~F.col("_halo") & (F.col("step") >= 2))
    return rows.select("user_id", F.col("step").cast("int").alias("step"), F.col("movie_id").alias("observed_action_id"),
                       "rating", "s")


class Catalogue:
    """Movie ids (ascending) and their vectors as NumPy arrays."""

    def __init__(self, vectors: DataFrame, max_movies: int = 5_000_000):
        self.n = vectors.count()
        if self.n > max_movies:
            raise ValueError("movie catalogue exceeds the in-memory scoring bound")

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                matrix = np.array(rows["v"].tolist(), dtype=np.float64)
                yield pd.DataFrame({"ids": [rows["movie_id"].to_numpy(np.int64).tobytes()], "matrix": [matrix.tobytes()]})

        # Bytes take a small part of the memory that rows of lists need.
        packed = vectors.mapInPandas(pack, "ids binary, matrix binary").collect()
        ids = np.frombuffer(b"".join(r.ids for r in packed), np.int64)
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.matrix = np.frombuffer(b"".join(r.matrix for r in packed)).reshape(len(ids), -1 if len(ids) else N_TAG_DIMS)[order]


def _top_k(logits: np.ndarray, k: int) -> np.ndarray:
    """Column indices of the k largest logits per row, by (-logit, column)."""
    n_rows, n_cols = logits.shape
    k = min(k, n_cols)
    if k == 0 or n_rows == 0:
        return np.zeros((n_rows, k), dtype=np.int64)
    kth = np.partition(logits, n_cols - k, axis=1)[:, n_cols - k][:, None]
    cand = logits >= kth
    counts = cand.sum(axis=1)
    cols = np.empty((n_rows, k), dtype=np.int64)
    regular = counts == k
    if regular.any():
        cols[regular] = np.nonzero(cand[regular])[1].reshape(-1, k)
    if not regular.all():
        # Rows with ties at the k-th value: keep the lowest columns among the tied ones.
        above = logits[~regular] > kth[~regular]
        tied = cand[~regular] & ~above
        room = k - above.sum(axis=1, keepdims=True)
        cols[~regular] = np.nonzero(above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= room))[1].reshape(-1, k)
    vals = np.take_along_axis(logits, cols, axis=1)
    order = np.lexsort((cols, -vals), axis=1)
    return np.take_along_axis(cols, order, axis=1)


SCORE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("step", T.IntegerType()),
    T.StructField("observed_action_id", T.LongType()), T.StructField("rating", T.DoubleType()),
    T.StructField("top_ids", T.ArrayType(T.LongType())), T.StructField("top_logits", T.ArrayType(T.DoubleType())),
    T.StructField("lse", T.DoubleType()), T.StructField("obs_logit", T.DoubleType()),
])


PROBE_ROWS = 16384
PROBE_SCORES = 1_000_000  # scores of one cell held at a time


def _score_chunk(k: int, with_lse: bool):
    def run(steps: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        states = np.array(steps["s"].tolist(), dtype=np.float64).reshape(len(steps), -1 if len(steps) else 0)
        # Without Arrow, a collected block holds lists.
        ids, mat = (np.asarray(block[c].iloc[0] if len(block) and len(steps) else [], t) for c, t in (("ids", np.int64), ("matrix", np.float64)))
        mat = mat.reshape(len(ids), states.shape[1])
        observed = steps["observed_action_id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, observed), max(len(ids) - 1, 0))
        known = ids[at] == observed if len(ids) else np.zeros(len(steps), bool)
        lse, obs_logit = np.full(len(steps), -np.inf if with_lse else np.nan), np.full(len(steps), np.nan)
        top_ids, top_logits = [], []
        rows = max(1, CELLS // max(len(ids), 1))
        for c0 in range(0, len(steps), rows):
            part = slice(c0, c0 + rows)
            logits = states[part] @ mat.T
            if with_lse and len(ids):
                mx = logits.max(axis=1)
                lse[part] = mx + np.log(np.exp(logits - mx[:, None]).sum(axis=1))
            obs_logit[part][known[part]] = logits[known[part], at[part][known[part]]]
            if "skip" in steps:
                for row, movies in enumerate(steps["skip"].iloc[part]):
                    logits[row, np.flatnonzero(np.isin(ids, movies))] = -np.inf
            top = _top_k(logits, k)
            top_ids += ids[top].tolist()
            top_logits += np.take_along_axis(logits, top, axis=1).tolist()
        return steps[["user_id", "step", "observed_action_id", "rating"]].assign(
            top_ids=top_ids, top_logits=top_logits, lse=lse, obs_logit=obs_logit)
    return run


def spread(df: DataFrame) -> DataFrame:
    """Hash-spread rows over at least the shuffle partition count before CPU-heavy Python scoring.

    Upstream shuffles are coalesced by adaptive execution to a few large
    partitions because the rows are narrow; scoring against the catalogue
    costs far more per row than moving it, so the work is spread over every
    core with an explicit partition count, which adaptive execution keeps.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(n, "user_id", "step")


def catalogue_blocks(vectors: DataFrame, block_movies: int = BLOCK_MOVIES) -> tuple[DataFrame, int]:
    """The movies as rows ``block, ids, matrix`` of about ``block_movies`` movies each, by ascending id, and their number."""
    n_blocks = max(1, -(-vectors.count() // block_movies))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int").alias("block")
    rows = vectors.groupBy(block).agg(F.array_sort(F.collect_list(F.struct("movie_id", "v"))).alias("m"))
    return rows.select("block", F.col("m.movie_id").alias("ids"), F.flatten("m.v").alias("matrix")), n_blocks


def score_steps(states: DataFrame, vectors: DataFrame, k: int = 10, with_lse: bool = True, n_steps: int | None = None,
                block_movies: int = BLOCK_MOVIES) -> DataFrame:
    """Per step: the ``k`` best movies and logits, the catalogue log-sum-exp and the observed logit.

    A catalogue of one block is sent to all tasks.  With more blocks, steps are
    dealt out in chunks, and every chunk meets every block in one task, so neither
    steps nor movies have to fit in memory.  ``n_steps`` is at least the number of
    ``states``, which are counted if it isn't given.  ``with_lse=False`` skips the
    log-sum-exp (an exponential per movie and step), which retrieval does not need.
    Movies in a step's array ``skip``, if there is one, get the logit ``-inf``.
    """
    blocks, n_blocks = catalogue_blocks(vectors, block_movies)
    steps, score = states.select("user_id", "step", "observed_action_id", F.col("rating").cast("double").alias("rating"), "s",
                                 *[c for c in states.columns if c == "skip"]), _score_chunk(k, with_lse)
    if n_blocks == 1:
        catalogue = states.sparkSession.sparkContext.broadcast(blocks.toPandas())
        return spread(steps).mapInPandas(lambda batches: (score(rows, catalogue.value) for rows in batches), SCORE_SCHEMA)
    chunks = max(1, -(-(states.count() if n_steps is None else n_steps) // CHUNK_STEPS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    steps = steps.select("*", F.pmod(F.xxhash64("user_id", "step"), F.lit(chunks)).cast("int").alias("chunk"), every(n_blocks).alias("block"))
    merged = steps.groupBy("chunk", "block").cogroup(blocks.select("*", every(chunks).alias("chunk")).groupBy("chunk", "block")) \
        .applyInPandas(score, SCORE_SCHEMA)
    best = F.zip_with("top_logits", "top_ids", lambda logit, movie: F.struct((-logit).alias("k"), movie.alias("m")))
    g = merged.groupBy("user_id", "step", "observed_action_id").agg(
        F.array_sort(F.flatten(F.collect_list(best))).alias("_c"), F.max("lse").alias("_mx"), F.collect_list("lse").alias("_l"),
        F.max("obs_logit").alias("obs_logit"), F.max("rating").alias("rating"))
    top = F.slice("_c", 1, k)
    lse = F.col("_mx") + F.log(F.aggregate(F.col("_l"), F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_mx"))))
    return g.select("user_id", "step", "observed_action_id", "rating", F.transform(top, lambda c: c["m"]).alias("top_ids"),
                    F.transform(top, lambda c: -c["k"]).alias("top_logits"), lse.alias("lse"), "obs_logit")


def topk_prediction_table(scored: DataFrame) -> DataFrame:
    return scored.select("user_id", "step", "observed_action_id", F.col("top_ids").alias("top_k_pred_actions"),
                         F.transform("top_logits", lambda lg: F.exp(lg - F.col("lse"))).alias("top_k_pred_probs"))


def softmax_log_prob(scored: DataFrame) -> DataFrame:
    """``logit(observed) - logsumexp(all logits)``; null when the observed movie has no vector."""
    return scored.select("user_id", "step", (F.col("obs_logit") - F.col("lse")).alias("log_prob"))


def retrieve(scored: DataFrame) -> DataFrame:
    ex = scored.select("user_id", "step", F.posexplode(F.arrays_zip(F.col("top_ids").alias("m"),
                                                                    F.col("top_logits").alias("l"))).alias("r", "p"))
    return ex.select("user_id", "step", (F.col("r") + 1).cast("int").alias("rank"), F.col("p.m").alias("movie_id"),
                     F.col("p.l").alias("score"))


def approximate_scores(states: DataFrame, vectors: DataFrame, catalogue: Catalogue, k: int = 10,
                       leaves: int = 1000, probes: int = 100, seed: int = 0) -> DataFrame:
    """Top-k by inner product among movies of the ``probes`` cells whose centroid scores best.

    Cells come from MLlib k-means over the movie vectors (distributed); the
    centroid table is small and shipped with the catalogue block.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = states.sparkSession
    n_leaves = max(1, min(leaves, catalogue.n))
    feats = vectors.select("movie_id", array_to_vector("v").alias("features"))
    km = KMeans(k=n_leaves, seed=seed, maxIter=10, initMode="random").fit(feats)
    assigned = km.transform(feats).select("movie_id", F.col("prediction").alias("cell")).orderBy("movie_id").toPandas()
    cells = assigned["cell"].to_numpy(dtype=np.int64)
    centroids = np.array(km.clusterCenters(), dtype=np.float64)
    # Of movies with equal vectors, only the k with the smallest ids can be among the k best.
    by_cell = np.argsort(cells, kind="stable")
    by_cell = by_cell[pd.DataFrame(catalogue.matrix[by_cell]).groupby(list(range(catalogue.matrix.shape[1]))).cumcount() < k]
    bounds = np.searchsorted(cells[by_cell], np.arange(len(centroids) + 1))
    index = spark.sparkContext.broadcast((catalogue.ids[by_cell], catalogue.matrix[by_cell], bounds, centroids))
    base = spread(states.select("user_id", "step", "observed_action_id", F.col("rating").cast("double"), "s"))
    return base.mapInPandas(_probe_fn(index, k, probes), SCORE_SCHEMA)


def _probe_fn(index, k: int, probes: int):
    """Score only the movies of each step's best cells, cell by cell, keeping the ``k`` best so far."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, matrix, bounds, centroids = index.value
        p = min(probes, len(centroids))
        for pdf in batches:
            for c0 in range(0, len(pdf), PROBE_ROWS):
                part = pdf.iloc[c0:c0 + PROBE_ROWS]
                s = np.array(part["s"].tolist(), dtype=np.float64).reshape(len(part), -1)
                probed = np.argpartition(-(s @ centroids.T), p - 1, axis=1)[:, :p]
                order = np.argsort(probed, axis=None, kind="stable")
                visits = np.searchsorted(probed.ravel()[order], np.arange(len(centroids) + 1))
                best, found = np.full((len(part), k), -np.inf), np.full((len(part), k), -1)
                for cell in np.flatnonzero((np.diff(visits) > 0) & (np.diff(bounds) > 0)):
                    members = slice(bounds[cell], bounds[cell + 1])
                    # A cell may hold most movies, so its scores are computed for some rows at a time.
                    size = max(1, PROBE_SCORES // (members.stop - members.start))
                    for first in range(visits[cell], visits[cell + 1], size):
                        rows = order[first:min(first + size, visits[cell + 1])] // p
                        scores = s[rows] @ matrix[members].T
                        top = _top_k(scores, k)
                        scores = np.concatenate((best[rows], np.take_along_axis(scores, top, 1)), axis=1)
                        movies = np.concatenate((found[rows], ids[members][top]), axis=1)
                        top = np.lexsort((movies, -scores), axis=1)[:, :k]
                        best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(movies, top, 1)
                yield part[["user_id", "step", "observed_action_id", "rating"]].assign(
                    top_ids=[m[m >= 0].tolist() for m in found], top_logits=[b[m >= 0].tolist() for b, m in zip(best, found)],
                    lse=np.nan, obs_logit=np.nan)

    return run


def sampled_softmax_log_prob(states: DataFrame, vectors: DataFrame, n_negatives: int = 20, seed: int = 0) -> DataFrame:
    """True logit against ``n_negatives`` hashed negatives, each adjusted by ``-ln q`` with ``q = n/M``."""
    catalogue = Catalogue(vectors)
    m = catalogue.n
    log_q = float(np.log(n_negatives / m)) if m else 0.0
    movies = states.sparkSession.sparkContext.broadcast((catalogue.ids, catalogue.matrix))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, matrix = movies.value
        for steps in batches:
            s = np.array(steps["s"].tolist(), dtype=np.float64).reshape(len(steps), -1)
            observed = steps["observed_action_id"].to_numpy()
            log_prob = np.full(len(steps), np.nan)
            if m and len(steps):
                at = np.minimum(np.searchsorted(ids, observed), m - 1)
                drawn = np.column_stack((at, np.array(steps["drawn"].tolist(), dtype=np.int64)))
                logits = np.einsum("rd,rnd->rn", s, matrix[drawn]) - log_q
                top = logits.max(axis=1)
                log_prob = np.where(ids[at] == observed, logits[:, 0] - top - np.log(np.exp(logits - top[:, None]).sum(axis=1)), np.nan)
            yield steps[["user_id", "step"]].assign(log_prob=log_prob)

    drawn = F.array(*[F.floor(seeded_uniform(seed, F.col("user_id"), F.col("step"), j) * m).cast("long") for j in range(n_negatives)])
    scored = states.select("user_id", "step", "observed_action_id", "s", drawn.alias("drawn")).mapInPandas(run, "user_id long, step int, log_prob double")
    return scored.withColumn("log_prob", F.nanvl("log_prob", F.lit(None)))
