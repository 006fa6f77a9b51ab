"""Exploratory statistics of ratings, viewers and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbandit.operators import catalog, profile
from reelbandit.sources import Tables


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_profile(Tables(spark, data_dir).ratings)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_histogram(Tables(spark, data_dir).ratings)


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.activity_distribution(Tables(spark, data_dir).ratings)


def heavy_hitter_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.heavy_hitter_share(Tables(spark, data_dir).ratings)


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profile.rating_by_genre(t.ratings, t.movies)


def rating_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_by_hour(Tables(spark, data_dir).ratings)


def segment_trends(spark: SparkSession, data_dir: str, occupation: int = 4) -> DataFrame:
    t = Tables(spark, data_dir)
    return profile.segment_trends(t.ratings, t.viewers, t.movies, occupation)


def top_user_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profile.top_user_genres(t.ratings, t.movies)


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movie_popularity(Tables(spark, data_dir).ratings)


def viewer_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.viewer_attribute_counts(Tables(spark, data_dir).viewers)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.genre_counts(Tables(spark, data_dir).movies)
