"""Descriptive statistics of the rating log.

Order statistics (medians, quartiles) are computed exactly from the
distribution of values - ``(group, value, count)`` after a partial
aggregation - instead of collecting every rating of a group into one
buffer.  Ratings take few distinct values, so that table stays small
however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelbandit.functions import text
from reelbandit.operators.joins import checked_broadcast
from reelbandit.operators.ordinal import global_ordinal


def _value_at(k: Column) -> Column:
    """Within a group's sorted value counts, the value at 0-based order statistic ``k``."""
    return F.min(F.when(F.col("_cum") > k, F.col("_v")))


def exact_quantiles(values: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles at rank ``p*(n-1)`` per group, plus n, mean, min and max."""
    vc = values.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    vc = (vc.withColumn("_n", F.sum("_c").over(w))
          .withColumn("_cum", F.sum("_c").over(w.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))))
    aggs = [F.first("_n").alias("n"),
            (F.sum(F.col("_v") * F.col("_c")) / F.first("_n")).alias("mean"),
            F.min("_v").alias("min"), F.max("_v").alias("max")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        vc = vc.withColumn(f"_{name}_lo", F.floor(pos)).withColumn(f"_{name}_hi", F.ceil(pos)) \
            .withColumn(f"_{name}_f", pos - F.floor(pos))
        aggs.append(F.struct(_value_at(F.col(f"_{name}_lo")).alias("lo"),
                             _value_at(F.col(f"_{name}_hi")).alias("hi"),
                             F.first(f"_{name}_f").alias("f")).alias(f"_{name}"))
    out = vc.groupBy(*group).agg(*aggs)
    for name in probs:
        s = F.col(f"_{name}")
        out = out.withColumn(name, s["lo"] + (s["hi"] - s["lo"]) * s["f"]).drop(f"_{name}")
    return out


def rating_profile(ratings: DataFrame) -> DataFrame:
    """Row count, distinct viewers and movies, mean, median and total of non-null ratings."""
    base = ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.sum("rating").alias("total_reward"),
    )
    med = exact_quantiles(ratings.where(F.col("rating").isNotNull()), [], "rating", {"median_rating": 0.5}) \
        .select("median_rating")
    # Both sides are single-row aggregates, paired on a constant key.
    return base.withColumn("_k", F.lit(1)).join(med.withColumn("_k", F.lit(1)), "_k", "left").select("n_rows", "n_users", "n_movies", "mean_rating", "median_rating",
                                             "total_reward")


def activity_distribution(ratings: DataFrame, key: str = "user_id") -> DataFrame:
    per = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("ratings_per_user"))
    return per.groupBy("ratings_per_user").agg(F.count(F.lit(1)).alias("n_users"))


def heavy_hitter_share(ratings: DataFrame, thresholds: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """Share of keys above a row-count threshold and the share of rows they hold."""
    thresholds = thresholds or {"user": ("user_id", 200), "movie": ("movie_id", 150)}
    parts = []
    for kind, (col, limit) in thresholds.items():
        per = ratings.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
        heavy = F.col("_c") > F.lit(limit)
        parts.append(per.agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.count_if(heavy).alias("heavy_keys"),
            F.sum(F.when(heavy, F.col("_c")).otherwise(0)).alias("_hr"),
            F.sum("_c").alias("_r"),
        ).select(F.lit(kind).alias("kind"), "n_keys", "heavy_keys",
                 F.coalesce(F.try_divide(F.col("heavy_keys"), F.col("n_keys")), F.lit(0.0)).alias("key_share"),
                 F.coalesce(F.try_divide(F.col("_hr"), F.col("_r")), F.lit(0.0)).alias("row_share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width bins between the least and greatest rating; the greatest value joins the last bin."""
    spark = ratings.sparkSession
    r = ratings.where(F.col("rating").isNotNull())
    stats = r.agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"),
                  F.avg("rating").alias("mean"), F.stddev_samp("rating").alias("stddev")).first()
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n long, mean double, stddev double")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    w = (hi - lo) / bins

    def edge(i):
        return F.lit(lo) + i * F.lit(w)

    guess = F.least(F.greatest(F.floor((F.col("rating") - F.lit(lo)) / F.lit(w)) if w > 0 else F.lit(bins - 1),
                               F.lit(0)), F.lit(bins - 1)).cast("int")
    fixed = (F.when((guess > 0) & (F.col("rating") < edge(guess)), guess - 1)
             .when((guess < bins - 1) & (F.col("rating") >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = r.select(fixed.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.lit(stats["mean"]).cast("double").alias("mean"), F.lit(stats["stddev"]).cast("double").alias("stddev"))


def genre_exploded_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null ratings once per distinct genre of their movie (movie dimension broadcast when small)."""
    g = movies.select("movie_id", F.array_distinct(text.genre_list(F.col("genres"))).alias("_g"))
    return (ratings.where(F.col("rating").isNotNull())
            .join(checked_broadcast(g), "movie_id", "inner")
            .select("*", F.explode("_g").alias("genre")).drop("_g"))


def rating_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per = genre_exploded_ratings(ratings, movies)
    q = exact_quantiles(per, ["genre"], "rating", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.select("genre", "n", "mean", "min", "q1", "median", "q3", "max")


def rating_by_hour(ratings: DataFrame) -> DataFrame:
    hour = F.floor(F.pmod(F.col("ts"), F.lit(86400)) / 3600).cast("int")
    return (ratings.where(F.col("rating").isNotNull()).select(hour.alias("hour"), "rating")
            .groupBy("hour", "rating").agg(F.count(F.lit(1)).alias("n")))


def segment_trends(ratings: DataFrame, viewers: DataFrame, movies: DataFrame, occupation: int = 4,
                   origin_year: int = 2018) -> DataFrame:
    """For one occupation: rating count and mean by month index since ``origin_year``-01 and genre."""
    seg = viewers.where(F.col("occupation") == F.lit(occupation)).select("user_id").distinct()
    rated = ratings.join(checked_broadcast(seg), "user_id", "left_semi")
    per = genre_exploded_ratings(rated, movies)
    t = F.timestamp_seconds(F.col("ts"))
    month_index = ((F.year(t) - F.lit(origin_year)) * 12 + F.month(t) - 1).cast("int")
    return per.groupBy(month_index.alias("month_index"), "genre").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def top_user_genres(ratings: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """Each viewer's ``k`` most frequent genres and their share of the viewer's rows."""
    g = movies.select("movie_id", F.array_distinct(text.genre_list(F.col("genres"))).alias("_g"))
    rows = ratings.where(F.col("rating").isNotNull()).join(checked_broadcast(g), "movie_id", "inner")
    # Pre-aggregate per (viewer, movie) so the genre explode runs on distinct pairs.
    per_movie = rows.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_c"), F.first("_g").alias("_g"))
    totals = per_movie.groupBy("user_id").agg(F.sum("_c").alias("_t"))
    per_genre = (per_movie.select("user_id", "_c", F.explode("_g").alias("genre"))
                 .where(F.col("genre") != text.NO_GENRES)
                 .groupBy("user_id", "genre").agg(F.sum("_c").alias("n")))
    w = Window.partitionBy("user_id").orderBy(F.desc("n"), "genre")
    top = per_genre.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "user_id").select("user_id", F.col("rank").cast("int"), "genre", "n",
                                              (F.col("n") / F.col("_t")).alias("share"))


def movie_popularity(ratings: DataFrame) -> DataFrame:
    per = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_ordinal(per, [-F.col("n"), "movie_id"], out="rank")
    return ranked.select("movie_id", "n", F.col("rank").cast("long"))
