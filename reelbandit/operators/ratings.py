"""Rating-table operators: filters, cleaning, keys, timelines and the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbandit.operators.joins import checked_broadcast
from reelbandit.operators.ordinal import global_ordinal
from reelbandit.operators.timelines import number_timelines
from reelbandit.session import materialize

TIMELINE_ORDER = ["ts", "movie_id", "rating"]
VALID_RATINGS = [i / 2 for i in range(1, 11)]
TASK_RATINGS = 500_000


def filter_min_rating(ratings: DataFrame, min_rating: float | None = 4.0) -> DataFrame:
    """Rows with a non-null rating at or above ``min_rating`` (all non-null when unset)."""
    keep = F.col("rating").isNotNull()
    if min_rating is not None:
        keep = keep & (F.col("rating") >= F.lit(float(min_rating)))
    return ratings.where(keep)


def filter_min_history(ratings: DataFrame, min_len: int = 3, key: str = "user_id") -> DataFrame:
    """All rows of keys with at least ``min_len`` rows.

    Counting is a partial aggregation; the semi join back is skew-split by
    adaptive execution when one key dominates.
    """
    keep = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_len).select(key)
    return ratings.join(keep, key, "left_semi")


# Reward of a whole-star rating 1, 2, 3, 4, 5 under each scheme; any other value gives 0.
REWARD_SCHEMES = {
    "plain": [1.0, 2.0, 3.0, 4.0, 5.0],
    "scaled": [0.0, 0.0, 1.0, 5.0, 5.0],
    "binary": [0.0, 0.0, 0.0, 1.0, 1.0],
}


def reward_column(scheme: str, rating: str = "rating") -> F.Column:
    """The shaped reward of ``rating`` under ``scheme``; half stars, out-of-range and null give 0."""
    expr = None
    for star, v in zip([1.0, 2.0, 3.0, 4.0, 5.0], REWARD_SCHEMES[scheme]):
        cond = F.col(rating) == F.lit(star)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(F.lit(0.0))


def shape_rewards(ratings: DataFrame) -> DataFrame:
    """Plain, scaled and binary rewards; only whole stars 1-5 map, all else gives 0."""
    return ratings.select("user_id", "movie_id", "ts", "rating",
                          *[reward_column(name).alias(name) for name in REWARD_SCHEMES])


def row_key() -> F.Column:
    """``user-movie-ts-rating`` with integers in decimal and the rating to one decimal."""
    return F.concat_ws("-", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                       F.col("ts").cast("string"), F.format_string("%.1f", F.col("rating")))


def validate_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Attach ``reason`` (null for a valid row): the first rule a row breaks.

    Ratings are compared with the ids that the dimensions lack.  These are few,
    so no ratings are gathered by viewer or movie for it.
    """
    tagged = ratings
    for known, key, flag in ((movies, "movie_id", "_m"), (viewers, "user_id", "_u")):
        missing = materialize(ratings.select(key).distinct().join(known.select(key), key, "left_anti")).withColumn(flag, F.lit(True))
        tagged = tagged.join(checked_broadcast(missing), key, "left")
    reason = (F.when(F.col("rating").isNull(), F.lit("null rating"))
              .when(~F.col("rating").isin(VALID_RATINGS), F.lit("rating not a half star in 0.5-5"))
              .when(F.col("_m").isNotNull() | F.col("movie_id").isNull(), F.lit("unknown movie_id"))
              .when(F.col("_u").isNotNull() | F.col("user_id").isNull(), F.lit("unknown user_id")))
    return tagged.withColumn("reason", reason).drop("_m", "_u")


def clean_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ratings into (clean, quarantine).

    Clean rows are distinct valid rows with ``row_key`` and ``n``, the number
    of identical copies; quarantined rows keep their columns and a reason.
    Copies are counted in tasks of about ``TASK_RATINGS`` rows, however many
    ratings there are.
    """
    tagged = validate_ratings(ratings, movies, viewers)
    tasks = -(-ratings.count() // TASK_RATINGS)
    quarantine = tagged.where(F.col("reason").isNotNull()).select("user_id", "movie_id", "rating", "ts", "reason")
    clean = (tagged.where(F.col("reason").isNull())
             .repartition(max(1, tasks), "user_id", "movie_id", "rating", "ts")
             .groupBy("user_id", "movie_id", "rating", "ts").agg(F.count(F.lit(1)).alias("n"))
             .select("user_id", "movie_id", "rating", "ts", row_key().alias("row_key"), "n"))
    return clean, quarantine


def rating_matrix(ratings: DataFrame) -> DataFrame:
    """One value per (user, movie): the rating at the latest ts, the greatest on ties."""
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.max(F.struct("ts", "rating")).alias("_last"))
            .select("user_id", "movie_id", F.col("_last.rating").alias("rating")))


def user_timelines(ratings: DataFrame) -> DataFrame:
    """Non-null ratings numbered per viewer by (ts, movie_id, rating)."""
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating", "ts")
    return number_timelines(rated, "user_id", TIMELINE_ORDER).select("user_id", "position", "movie_id", "rating", "ts")


def denormalize_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ratings with viewer and movie attributes; rows with an unknown key drop out."""
    return (ratings.join(checked_broadcast(movies), "movie_id", "inner")
            .join(viewers, "user_id", "inner")
            .select("user_id", "movie_id", "rating", "ts", "gender", "age", "occupation", "zip_code",
                    "title", "genres"))


def orphan_counts(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Counts of ratings whose movie_id or user_id has no dimension row."""
    m = ratings.join(checked_broadcast(movies.select("movie_id")), "movie_id", "left_anti").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("unknown movie_id").alias("kind"), "n")
    u = ratings.join(viewers.select("user_id"), "user_id", "left_anti").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("unknown user_id").alias("kind"), "n")
    return m.unionByName(u)


def reindex_ids(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Dense 1-based ids in id order for movies and viewers (0 stays free for padding)."""
    new_movies = global_ordinal(movies.select("movie_id").distinct(), ["movie_id"], out="new_movie_id")
    new_users = global_ordinal(viewers.select("user_id").distinct(), ["user_id"], out="new_user_id")
    return (ratings.join(checked_broadcast(new_movies), "movie_id", "inner")
            .join(new_users, "user_id", "inner")
            .select(F.col("new_user_id").cast("long"), F.col("new_movie_id").cast("long"), "rating", "ts"))


def time_boundaries(ratings: DataFrame, n: int = 1000, lo: float | None = 0.0) -> DataFrame:
    """``n`` evenly spaced boundaries from ``lo`` (0 by default, else the least ts) to the greatest ts."""
    low = F.lit(float(lo)) if lo is not None else F.min("ts").cast("double")
    stats = ratings.agg(low.alias("lo"), F.max("ts").cast("double").alias("hi"))
    return stats.select(F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.col("lo") + (i.cast("double") * (F.col("hi") - F.col("lo"))) / F.lit(float(n - 1)),
    ).alias("boundaries"))


def bucketize(df: DataFrame, column: str, boundaries: list[float], out: str = "bucket") -> DataFrame:
    """``out`` = the number of boundaries <= value, by a JVM-side binary search."""
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf")] + sorted(set(boundaries)) + [float("inf")]
    counts = {}
    for b in boundaries:
        counts[b] = counts.get(b, 0) + 1
    b = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket", handleInvalid="keep")
    res = b.transform(df.withColumn("_v", F.col(column).cast("double")))
    if len(counts) != len(boundaries):
        # Repeated boundaries: translate the distinct-bucket index to a count of boundaries.
        cum, acc = [], 0
        for v in sorted(counts):
            acc += counts[v]
            cum.append(acc)
        lookup = F.array(*[F.lit(c) for c in [0] + cum])
        res = res.withColumn("_bucket", F.element_at(lookup, F.col("_bucket").cast("int") + 1))
    return res.withColumn(out, F.col("_bucket").cast("int")).drop("_v", "_bucket")
