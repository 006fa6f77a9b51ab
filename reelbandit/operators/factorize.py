"""Low-rank factorisation of the rating matrix and the rewards it implies.

The matrix is zero-filled and uncentred, rows are viewers and columns
movies.  Its truncated SVD comes from MLlib's distributed ``RowMatrix``
(Lanczos iterations whose matrix-vector products are tree aggregations
over the sparse rows).  Only the singular values and the right factors
``V`` (one ``k``-vector per movie: catalogue-sized) come back; viewer
factors are never materialised, since ``U S = M V`` and an imputed entry is
``(M V)_u . V_m`` - one join of the sparse ratings with ``V`` and a sum per
viewer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelbandit.operators.joins import checked_broadcast
from reelbandit.operators.ordinal import global_ordinal
from reelbandit.session import materialize


class Factorization:
    """Rank-``k`` truncated SVD of a ``(user_id, movie_id, rating)`` matrix."""

    def __init__(self, matrix: DataFrame, rank: int = 8):
        from pyspark.mllib.linalg import VectorUDT
        from pyspark.mllib.linalg.distributed import RowMatrix

        spark = matrix.sparkSession
        matrix = materialize(matrix)  # read by every step below
        self.rank = rank
        movie_index = global_ordinal(matrix.select("movie_id").distinct(), ["movie_id"], out="_j") \
            .select("movie_id", (F.col("_j") - 1).cast("int").alias("_j"))
        self.n_movies = movie_index.count()
        cells = matrix.join(checked_broadcast(movie_index), "movie_id")
        rows = cells.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("_j", "rating"))).alias("_r"))
        # The struct in which Spark stores a sparse vector: read back as vectors, the rows never pass through Python.
        stored = materialize(rows.select(F.struct(
            F.lit(0).cast("byte").alias("type"), F.lit(self.n_movies).alias("size"), F.col("_r._j").alias("indices"),
            F.col("_r.rating").cast("array<double>").alias("values")).alias("row")))
        vectors = spark.read.schema(StructType([StructField("row", VectorUDT())])).parquet(*stored.inputFiles()) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            svd = RowMatrix(vectors, numCols=self.n_movies).computeSVD(rank, computeU=False, rCond=1e-9)
            s = [float(v) for v in svd.s.toArray()]
            v = svd.V.toArray()
        finally:
            vectors.unpersist()
        self.singular_values = s
        k = len(s)
        self.k = k
        # V is returned to the driver by MLlib; it is catalogue-sized (movies x k).
        n = v.shape[0]
        rows = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * k, pa.int32()), pa.array(np.ascontiguousarray(v[:, :k]).ravel()))
        factors = spark.createDataFrame(pa.table({"_j": pa.array(np.arange(n), pa.int32()), "v": rows}), "_j int, v array<double>")
        self.movie_factors = materialize(movie_index.join(factors, "_j").select("movie_id", "v"))
        sq = matrix.agg(F.sum(F.col("rating") * F.col("rating"))).first()[0] or 0.0
        self.frobenius_error = math.sqrt(max(0.0, float(sq) - sum(x * x for x in s)))
        self.matrix = matrix

    def summary(self) -> DataFrame:
        spark = self.matrix.sparkSession
        rows = [(i + 1, sv, self.frobenius_error) for i, sv in enumerate(self.singular_values)]
        return spark.createDataFrame(rows, "index int, singular_value double, frobenius_error double")

    def viewer_factors(self) -> DataFrame:
        """``(M V)_u`` per viewer: its row of ``U S``."""
        k = self.k
        joined = self.matrix.join(checked_broadcast(self.movie_factors), "movie_id")
        return joined.groupBy("user_id").agg(
            *[F.sum(F.col("rating") * F.col("v")[j]).alias(f"_p{j}") for j in range(k)]
        ).select("user_id", F.array(*[F.col(f"_p{j}") for j in range(k)]).alias("p"))

    def impute(self, pairs: DataFrame) -> DataFrame:
        """Reconstructed rating of each ``(user_id, movie_id)`` pair; 0 for unseen viewers or movies."""
        rewarded = self.with_rewards(pairs.join(self.viewer_factors(), "user_id", "left"))
        return rewarded.select("user_id", "movie_id", "reward", (F.col("reward") > 0.5).alias("binary"))

    def with_rewards(self, rows: DataFrame) -> DataFrame:
        """Add ``reward``, the reconstructed rating of ``movie_id`` by the viewer whose factors are in ``p``."""
        product = F.lit(0.0)
        for j in range(self.k):
            product = product + F.col("p")[j] * F.col("v")[j]
        reward = F.when(F.col("p").isNull() | F.col("v").isNull(), F.lit(0.0)).otherwise(product)
        return rows.join(checked_broadcast(self.movie_factors), "movie_id", "left").withColumn("reward", reward).drop("p", "v")


def recommend_unseen(factors: Factorization, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest reconstructed rating among those that a viewer hasn't rated, ranked."""
    from reelbandit.operators import softmax as sm

    seen = factors.matrix.groupBy("user_id").agg(F.collect_list("movie_id").alias("skip"))
    viewers = factors.viewer_factors().join(seen, "user_id").select(
        "user_id", F.lit(0).alias("step"), F.lit(-1).cast("long").alias("observed_action_id"), F.lit(None).cast("double").alias("rating"), F.col("p").alias("s"), "skip")
    ranked = sm.retrieve(sm.score_steps(viewers, factors.movie_factors, k, with_lse=False))
    return ranked.where(F.col("score") > float("-inf")).select("user_id", "rank", "movie_id", "score")


def candidate_pairs(slates: DataFrame) -> DataFrame:
    return slates.select("user_id", F.explode("candidates").alias("movie_id")).distinct()


def request_truth(slates: DataFrame, factors: Factorization) -> DataFrame:
    """Slate rows with ``truth``: a map from each distinct candidate to its imputed reward.

    Requests meet their viewer's factors before their candidates become rows,
    so these are only moved once, to be gathered by request.
    """
    requests = slates.select("request_id", "user_id", F.array_distinct("candidates").alias("_c")) \
        .join(factors.viewer_factors(), "user_id", "left")
    rewarded = factors.with_rewards(requests.select("request_id", "p", F.explode("_c").alias("movie_id")))
    truth = rewarded.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("movie_id", "reward"))).alias("truth"))
    return slates.join(truth, "request_id", "left")


def _best_candidate(truth):
    """(reward, movie_id) of the best candidate, the lower id on ties."""
    entries = F.map_entries(truth)
    keyed = F.array_sort(F.transform(entries, lambda e: F.struct((-e["value"]).alias("k"), e["key"].alias("m"),
                                                                e["value"].alias("r"))))
    return F.try_element_at(keyed, F.lit(1))


def regret(truth_rows: DataFrame) -> DataFrame:
    best = _best_candidate(F.col("truth"))
    received = F.try_element_at(F.col("truth"), F.try_element_at(F.col("slate"), F.lit(1)))
    per = truth_rows.select(F.to_date("logged_ts").alias("day"), (best["r"] - received).alias("_regret"))
    return per.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.avg("_regret").alias("mean_regret"))


def suboptimal_arm_rate(truth_rows: DataFrame) -> DataFrame:
    best = _best_candidate(F.col("truth"))
    first = F.try_element_at(F.col("slate"), F.lit(1))
    differs = F.coalesce(first != best["m"], F.lit(True))
    per = truth_rows.select(F.to_date("logged_ts").alias("day"), differs.alias("_d"))
    return per.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_d").cast("double")).alias("rate"))


def slate_reward_error(truth_rows: DataFrame) -> DataFrame:
    best_sorted = F.array_sort(F.transform(F.map_values(F.col("truth")), lambda v: -v))
    gaps = F.filter(F.zip_with(F.transform(best_sorted, lambda v: -v), F.col("slate_scores"),
                               lambda b, s: F.abs(b - s)), lambda g: g.isNotNull())
    per = truth_rows.select(F.explode(gaps).alias("g"))
    return per.agg(F.count(F.lit(1)).alias("n_slots"), F.avg("g").alias("result"))


def listwise_metrics(truth_rows: DataFrame) -> DataFrame:
    """Mean NDCG, ListMLE loss and RMSE of logged slate scores against true rewards.

    The slots and their two orders are columns of their own, so that each is computed once.
    """
    slots = F.filter(
        F.transform(F.arrays_zip(F.col("slate").alias("m"), F.col("slate_scores").alias("s")),
                    lambda p, i: F.struct(i.alias("i"), p["s"].alias("s"),
                                          F.coalesce(F.try_element_at(F.col("truth"), p["m"]), F.lit(0.0)).alias("r"))),
        lambda e: e["s"].isNotNull())
    by_score = F.array_sort(F.transform("slots", lambda e: F.struct((-e["s"]).alias("k"), e["i"].alias("i"),
                                                                   e["r"].alias("r"))))
    by_rel = F.array_sort(F.transform("slots", lambda e: F.struct((-e["r"]).alias("k"), e["i"].alias("i"),
                                                                 e["s"].alias("s"), e["r"].alias("r"))))

    def dcg(arr):
        return F.aggregate(F.transform(arr, lambda e, j: (F.pow(F.lit(2.0), e["r"]) - 1) / F.log2(j + 2)),
                           F.lit(0.0), lambda a, b: a + b)

    def add_score(a, s):
        # From the last place on: the log-sum-exp of the scores so far, and the loss of their places.
        top = F.greatest(a["lse"], s)
        lse = top + F.log(F.exp(a["lse"] - top) + F.exp(s - top))
        return F.struct(lse.alias("lse"), (a["loss"] + lse - s).alias("loss"))

    none = F.struct(F.lit(float("-inf")).alias("lse"), F.lit(0.0).alias("loss"))
    listmle = F.aggregate(F.reverse(F.col("by_rel.s")), none, add_score, lambda a: a["loss"])
    squares = F.aggregate(F.transform("slots", lambda e: F.pow(e["s"] - e["r"], 2)), F.lit(0.0), lambda a, b: a + b)
    per = (truth_rows.select(slots.alias("slots"))
           .select("slots", by_score.alias("by_score"), by_rel.alias("by_rel"))
           .select(F.size("slots").alias("n"), dcg("by_score").alias("dcg"), dcg("by_rel").alias("idcg"),
                   listmle.alias("listmle"), squares.alias("squares")))
    ndcg = F.when(F.col("idcg") == 0, F.lit(0.0)).otherwise(F.try_divide("dcg", "idcg"))
    metrics = {"ndcg": ndcg, "listmle": F.col("listmle"), "rmse": F.sqrt(F.try_divide("squares", "n"))}
    # Requests without a scored slot don't count.
    return per.agg(*[F.avg(F.when(F.col("n") > 0, value)).alias(name) for name, value in metrics.items()])
