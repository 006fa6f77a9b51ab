"""Slate ranking, cascade models and evaluation against imputed rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelbandit.operators import factorize as fz, linear as lin, ratings as rt, slates as sl, trajectories as tr
from reelbandit.sources import Tables

SEED = 0


def cascade_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.cascade_feedback(Tables(spark, data_dir).slate_log)


def dedupe_slate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return sl.dedupe_slate(Tables(spark, data_dir).slate_log, k)


def mask_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.mask_actions(Tables(spark, data_dir).slate_log)


def random_slates(spark: SparkSession, data_dir: str, slots: int = 5) -> DataFrame:
    return sl.random_slates(Tables(spark, data_dir).slate_log, slots, SEED)


def rank_by_score(spark: SparkSession, data_dir: str, slots: int = 2) -> DataFrame:
    return sl.rank_by_score(Tables(spark, data_dir).slate_log, slots)


def rank_plackett_luce(spark: SparkSession, data_dir: str, slots: int = 5, temperature: float = 1.0) -> DataFrame:
    return sl.rank_plackett_luce(Tables(spark, data_dir).slate_log, slots, temperature, SEED)


def partial_greedy_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.partial_greedy_slate(Tables(spark, data_dir).slate_log, seed=SEED)


def plan_retry_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.plan_retry_sequence(Tables(spark, data_dir).slate_log)


def position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.position_weights(Tables(spark, data_dir).slate_log)


def slate_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.slate_edit_distance(Tables(spark, data_dir).slate_log)


def slot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sl.slot_features(t.slate_log, t.movies)


def sample_candidates(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    t = Tables(spark, data_dir)
    return sl.sample_candidates(t.slate_log, t.movies, n, SEED)


def mixture_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.mixture_weights(Tables(spark, data_dir).slate_log)


def reward_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.reward_curves(Tables(spark, data_dir).slate_log)


def cascade_scores(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Cascade success scores from the shared linear model (ridge weight 1) over hashed candidate features."""
    t = Tables(spark, data_dir)
    model = lin.fit_shared(tr.valid_decisions(t.trajectory_log), lam=1.0).first()
    return sl.cascade_scores(t.slate_log, list(model["theta"]), list(model["a_inv"]), alpha, SEED)


def _factorization(spark: SparkSession, data_dir: str, rank: int = 8) -> fz.Factorization:
    return fz.Factorization(rt.rating_matrix(Tables(spark, data_dir).ratings), rank)


def factorize_ratings(spark: SparkSession, data_dir: str, rank: int = 8) -> DataFrame:
    """Leading singular values of the zero-filled rating matrix and the rank-k reconstruction error."""
    return _factorization(spark, data_dir, rank).summary()


def impute_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-rank reconstructed rating of every (viewer, candidate) pair of the ranking log."""
    slates = Tables(spark, data_dir).slate_log
    return _factorization(spark, data_dir).impute(fz.candidate_pairs(slates))


def recommend_unseen_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every viewer's best unrated movies by their reconstructed rating."""
    return fz.recommend_unseen(_factorization(spark, data_dir), k)


def _truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return fz.request_truth(Tables(spark, data_dir).slate_log, _factorization(spark, data_dir))


def regret(spark: SparkSession, data_dir: str) -> DataFrame:
    return fz.regret(_truth(spark, data_dir))


def suboptimal_arm_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fz.suboptimal_arm_rate(_truth(spark, data_dir))


def slate_reward_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return fz.slate_reward_error(_truth(spark, data_dir))


def listwise_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fz.listwise_metrics(_truth(spark, data_dir))
