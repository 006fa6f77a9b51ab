"""Encoded viewer and movie vectors shared by the feature, tower and ranking jobs.

Viewer vectors are one-hot codes of gender, age and occupation over their
vocabularies (unknown values take the sentinel position 0); movie vectors
are the release year over 2020 followed by pooled title and genre
embeddings.  Both are computed once per viewer and per movie and joined to
facts afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbandit.functions import text
from reelbandit.operators import catalog, vocab
from reelbandit.operators.joins import checked_broadcast


def one_hot(idx: Column, size: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))


def vocabulary_sizes(voc: DataFrame) -> dict[str, int]:
    return {r["feature"]: int(r["n"]) for r in voc.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}


def viewer_vectors(viewers: DataFrame, voc: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """``user_id, ctx``: one-hot gender, age and occupation."""
    v = viewers.select("user_id", "gender", F.col("age").cast("string").alias("age_s"),
                       F.col("occupation").cast("string").alias("occ_s"))
    for feat, col in [("gender", "gender"), ("age", "age_s"), ("occupation", "occ_s")]:
        v = vocab.vocab_lookup(v, col, voc, feat, n_oov=0, out=f"_{feat}")
        v = v.withColumn(f"_{feat}", F.when(F.col(f"_{feat}") < 0, F.lit(0)).otherwise(F.col(f"_{feat}")))
    return v.select("user_id", F.concat(one_hot(F.col("_gender"), sizes["gender"]),
                                        one_hot(F.col("_age"), sizes["age"]),
                                        one_hot(F.col("_occupation"), sizes["occupation"])).alias("ctx"))


def movie_arm_vectors(movies: DataFrame) -> DataFrame:
    """``movie_id, arm``: year/2020, then the summed title and mean genre embeddings."""
    pooled = catalog.embed_and_pool(movies)
    return movies.select("movie_id", text.title_year(F.col("title")).alias("_y")).join(pooled, "movie_id") \
        .select("movie_id", F.concat(F.array((F.col("_y") / F.lit(2020.0)).cast("double")), F.col("title_vec"),
                                     F.col("genre_vec")).alias("arm"))


def pool_repeated(timelines: DataFrame, vectors: DataFrame, history: int = 10, dims: int = 8) -> DataFrame:
    """Single features of each viewer joined to the repeated ones, the vectors of the last ``history`` movies.

    ``pooled`` is the single features followed by the mean of the repeated
    vectors, ``expanded`` has one vector for each repetition, oldest first.  A
    movie without a vector counts as zeros.
    """
    viewers = timelines.groupBy("user_id").agg(F.count("*").alias("_n"), F.avg("rating").alias("_mean"))
    latest = timelines.join(viewers, "user_id").where(F.col("position") > F.col("_n") - history)
    zeros = F.array_repeat(F.lit(0.0), dims)
    rows = latest.join(checked_broadcast(vectors), "movie_id", "left").groupBy("user_id", "_n", "_mean").agg(
        F.array_sort(F.collect_list(F.struct("position", F.coalesce("v", zeros).alias("v")))).alias("_latest"))
    single, repeated = F.array(F.col("_n").cast("double"), F.col("_mean")), F.col("_latest.v")
    total = lambda i: F.aggregate(repeated, F.lit(0.0), lambda total, v: total + v[i])
    return rows.select("user_id", F.concat(single, F.array(*[total(i) / F.size(repeated) for i in range(dims)])).alias("pooled"), F.transform(repeated, lambda v: F.concat(single, v)).alias("expanded"))
