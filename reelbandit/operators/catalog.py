"""Movie catalogue and viewer attributes: parsing, encodings and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbandit.functions import text
from reelbandit.functions.random import seeded_uniform
from reelbandit.operators.joins import checked_broadcast
from reelbandit.operators.ordinal import global_ordinal


def parse_movie_attributes(movies: DataFrame) -> DataFrame:
    """Year from the first ``(dddd)`` in the title (0 when absent) and the genre list."""
    return movies.select(
        "movie_id",
        text.strip(F.col("title")).alias("title"),
        text.title_year(F.col("title")).alias("year"),
        text.genre_list(F.col("genres")).alias("genres"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genres)`` with the parsed genre list."""
    return movies.select("movie_id", text.genre_list(F.col("genres")).alias("genres"))


def text_ngrams(movies: DataFrame) -> DataFrame:
    """Lower-case title unigrams followed by adjacent bigrams."""
    return movies.select("movie_id", text.unigrams_then_bigrams(F.col("title")).alias("ngrams"))


def pad_or_truncate_genres(movies: DataFrame, n: int = 10, pad: str = text.UNKNOWN) -> DataFrame:
    return movies.select("movie_id", text.pad_or_truncate(text.genre_list(F.col("genres")), n, pad).alias("padded"))


def genre_flags(movies: DataFrame, labels: list[str] = text.STANDARD_GENRES) -> DataFrame:
    """One 0/1 indicator column per standard genre label (exact, case-sensitive match)."""
    g = text.genre_list(F.col("genres"))
    return movies.select("movie_id", *[F.array_contains(g, lab).cast("int").alias(f"flag_{i}")
                                       for i, lab in enumerate(labels)])


def flags_to_labels(flags: DataFrame, labels: list[str] = text.STANDARD_GENRES) -> DataFrame:
    """Turn indicator columns ``flag_0..`` back into the list of labels set to 1."""
    picked = F.array(*[F.when(F.col(f"flag_{i}") == 1, F.lit(lab)) for i, lab in enumerate(labels)])
    return flags.select("movie_id", F.coalesce(F.array_compact(picked), F.array().cast("array<string>")).alias("labels"))


def distinct_lookup(movies: DataFrame) -> DataFrame:
    """Number the distinct first-listed genres 0, 1, ... in code-point order."""
    first = movies.select(F.try_element_at(text.genre_list(F.col("genres")), F.lit(1)).alias("value")) \
        .where(F.col("value").isNotNull()).distinct()
    return global_ordinal(first, ["value"], out="idx").select("value", (F.col("idx") - 1).cast("int").alias("idx"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Movies per genre and each genre's share of assignments, the sentinel excluded."""
    per = movies.select(F.explode(F.array_distinct(text.genre_list(F.col("genres")))).alias("genre")) \
        .groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    total = per.where(F.col("genre") != text.NO_GENRES).agg(F.sum("n")).first()[0] or 0
    return per.select("genre", "n", F.when(F.col("genre") == text.NO_GENRES, F.lit(None).cast("double"))
                      .otherwise(F.try_divide(F.col("n"), F.lit(float(total)))).alias("share"))


def check_id_gaps(movies: DataFrame) -> DataFrame:
    """Integers in 1..n (n = row count) that are not a movie_id; empty means gap-free."""
    spark = movies.sparkSession
    n = movies.count()
    ids = movies.select(F.col("movie_id").alias("missing_id"))
    return spark.range(1, n + 1).select(F.col("id").alias("missing_id")).join(ids, "missing_id", "left_anti")


def token_embedding(token, dim: int = 4, seed: int = 0):
    """Stand-in embedding of a token: ``u(token:i) - 0.5`` for ``i < dim``."""
    return F.array(*[seeded_uniform(seed, token, i) - F.lit(0.5) for i in range(dim)])


def embed_and_pool(movies: DataFrame, dim: int = 4, seed: int = 0) -> DataFrame:
    """Sum of title-token embeddings and mean of genre embeddings per movie."""
    zeros = F.array_repeat(F.lit(0.0), dim)

    def pooled(tokens, mean: bool):
        vecs = F.transform(tokens, lambda t: token_embedding(t, dim, seed))
        summed = F.aggregate(vecs, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))
        if not mean:
            return summed
        n = F.size(tokens)
        return F.when(n == 0, zeros).otherwise(F.transform(summed, lambda x: x / n))

    return movies.select(
        "movie_id",
        pooled(text.title_tokens(F.col("title")), mean=False).alias("title_vec"),
        pooled(text.genre_list(F.col("genres")), mean=True).alias("genre_vec"),
    )


def tag_relevance_features(movies: DataFrame, tags: DataFrame, relevance: DataFrame, tag: str) -> DataFrame:
    """The largest relevance of any tag whose trimmed lower-cased text equals ``tag``; 0 when none."""
    wanted = tag.strip().lower()
    ids = tags.where(F.lower(text.strip(F.col("tag"))) == F.lit(wanted)).select("tag_id").distinct()
    rel = relevance.join(checked_broadcast(ids), "tag_id", "left_semi") \
        .groupBy("movie_id").agg(F.max("relevance").alias("_r"))
    return movies.select("movie_id").join(rel, "movie_id", "left") \
        .select("movie_id", F.coalesce(F.col("_r"), F.lit(0.0)).alias("tag_relevance"))


def movie_features(movies: DataFrame, tags: DataFrame, relevance: DataFrame, side_labels: DataFrame) -> DataFrame:
    """One row per movie: year, genres, labels of its side data by kind, and its tags by descending relevance.

    ``side_labels`` has ``movie_id, kind, labels``.  Tags with one text, case and
    outer white space aside, count once, with their largest relevance.
    """
    texts = tags.select("tag_id", F.lower(text.strip(F.col("tag"))).alias("tag"))
    scored = relevance.join(checked_broadcast(texts), "tag_id").groupBy("movie_id", "tag").agg(F.max("relevance").alias("relevance"))
    tagged = scored.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("relevance")).alias("order"), "tag", "relevance"))).alias("_tags"))
    kinds = {"genre": "kg_genres", "topic": "topics", "cast": "cast_names"}
    side = side_labels.groupBy("movie_id").agg(*[F.max(F.when(F.col("kind") == k, F.col("labels"))).alias(out) for k, out in kinds.items()])
    listed = lambda values, of: F.coalesce(values, F.array().cast(f"array<{of}>"))
    return parse_movie_attributes(movies).join(side, "movie_id", "left").join(tagged, "movie_id", "left").select(
        "movie_id", "year", "genres", *[listed(F.col(out), "string").alias(out) for out in kinds.values()],
        listed(F.col("_tags.tag"), "string").alias("tags"), listed(F.col("_tags.relevance"), "double").alias("relevances"))


def decode_occupations(viewers: DataFrame) -> DataFrame:
    """Occupation code to text label; unknown codes pass through as decimal text."""
    return viewers.select("user_id", text.decode_code(F.col("occupation"), text.OCCUPATION_LABELS)
                          .alias("occupation_text"))


def viewer_attribute_counts(viewers: DataFrame) -> DataFrame:
    """Viewers per stored gender, age code and occupation code; nulls form their own group."""
    stacked = viewers.select(F.explode(F.array(
        F.struct(F.lit("gender").alias("attribute"), F.col("gender").alias("value")),
        F.struct(F.lit("age").alias("attribute"), F.col("age").cast("string").alias("value")),
        F.struct(F.lit("occupation").alias("attribute"), F.col("occupation").cast("string").alias("value")),
    )).alias("a")).select("a.attribute", "a.value")
    return stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("n"))
