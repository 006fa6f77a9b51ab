"""Every job of the library by name, for the command line and the test suite.

A job takes ``(spark, data_dir)``: the session and a folder holding the raw
tables as ``<name>.parquet``, and returns its result as a DataFrame.
"""

from __future__ import annotations

from reelbandit.plans import bandits, learning, preparation, profiling, ranking, retrieval, streams, trajectories

JOBS = {
    "filter_min_rating": preparation.filter_min_rating,
    "filter_min_history": preparation.filter_min_history,
    "shape_rewards": preparation.shape_rewards,
    "user_timelines": preparation.user_timelines,
    "rating_matrix": preparation.rating_matrix,
    "clean_ratings": preparation.clean_ratings,
    "write_tables_csv": preparation.write_tables_csv,
    "denormalize_ratings": preparation.denormalize_ratings,
    "reindex_ids": preparation.reindex_ids,
    "check_id_gaps": preparation.check_id_gaps,
    "time_boundaries": preparation.time_boundaries,
    "bucketize_timestamps": preparation.bucketize_timestamps,
    "train_test_split": preparation.train_test_split,
    "history_genres": preparation.history_genres,
    "build_training_examples": preparation.build_training_examples,
    "read_examples": preparation.read_examples,
    "union_splits": preparation.union_splits,
    "shuffled_batches": preparation.shuffled_batches,
    "build_vocabularies": preparation.build_vocabularies,
    "vocab_lookup": preparation.vocab_lookup,
    "decode_occupations": preparation.decode_occupations,
    "parse_movie_attributes": preparation.parse_movie_attributes,
    "text_ngrams": preparation.text_ngrams,
    "pad_or_truncate_genres": preparation.pad_or_truncate_genres,
    "genre_flags_to_labels": preparation.genre_flags_to_labels,
    "distinct_lookup": preparation.distinct_lookup,
    "embed_and_pool": preparation.embed_and_pool,
    "tag_relevance_features": preparation.tag_relevance_features,
    "normalize_side_features": preparation.normalize_side_features,
    "extract_side_features": preparation.extract_side_features,
    "collect_side_features": preparation.collect_side_features,
    "assemble_features": preparation.assemble_features,
    "rating_profile": profiling.rating_profile,
    "rating_histogram": profiling.rating_histogram,
    "activity_distribution": profiling.activity_distribution,
    "heavy_hitter_share": profiling.heavy_hitter_share,
    "rating_by_genre": profiling.rating_by_genre,
    "rating_by_hour": profiling.rating_by_hour,
    "segment_trends": profiling.segment_trends,
    "top_user_genres": profiling.top_user_genres,
    "movie_popularity": profiling.movie_popularity,
    "viewer_attribute_counts": profiling.viewer_attribute_counts,
    "genre_counts": profiling.genre_counts,
    "sequence_trajectories": trajectories.sequence_trajectories,
    "discounted_returns": trajectories.discounted_returns,
    "last_valid_state": trajectories.last_valid_state,
    "evaluation_mask": trajectories.evaluation_mask,
    "episode_stats": trajectories.episode_stats,
    "listwise_examples": trajectories.listwise_examples,
    "unpack_trajectories": trajectories.unpack_trajectories,
    "validate_trajectories": trajectories.validate_trajectories,
    "context_arm_features": trajectories.context_arm_features,
    "export_training_log": trajectories.export_training_log,
    "pack_trajectories": trajectories.pack_trajectories,
    "slice_dataset": trajectories.slice_dataset,
    "train_per_action_linear": bandits.train_per_action_linear,
    "train_shared_linear_policy": bandits.train_shared_linear_policy,
    "update_linear": bandits.update_linear,
    "evaluate_reward_predictions": bandits.evaluate_reward_predictions,
    "sweep_parameters": bandits.sweep_parameters,
    "best_trial": bandits.best_trial,
    "compare_runs": bandits.compare_runs,
    "policy_improvement": bandits.policy_improvement,
    "model_tables": bandits.model_tables,
    "decode_prediction_events": bandits.decode_prediction_events,
    "batch_predict": bandits.batch_predict,
    "policy_thompson": bandits.policy_thompson,
    "policy_epsilon_greedy": bandits.policy_epsilon_greedy,
    "policy_boltzmann": bandits.policy_boltzmann,
    "policy_boltzmann_gumbel": bandits.policy_boltzmann_gumbel,
    "cascade_feedback": ranking.cascade_feedback,
    "dedupe_slate": ranking.dedupe_slate,
    "mask_actions": ranking.mask_actions,
    "random_slates": ranking.random_slates,
    "rank_by_score": ranking.rank_by_score,
    "rank_plackett_luce": ranking.rank_plackett_luce,
    "partial_greedy_slate": ranking.partial_greedy_slate,
    "plan_retry_sequence": ranking.plan_retry_sequence,
    "position_weights": ranking.position_weights,
    "slate_edit_distance": ranking.slate_edit_distance,
    "slot_features": ranking.slot_features,
    "sample_candidates": ranking.sample_candidates,
    "mixture_weights": ranking.mixture_weights,
    "reward_curves": ranking.reward_curves,
    "cascade_scores": ranking.cascade_scores,
    "factorize_ratings": ranking.factorize_ratings,
    "impute_rewards": ranking.impute_rewards,
    "regret": ranking.regret,
    "suboptimal_arm_rate": ranking.suboptimal_arm_rate,
    "slate_reward_error": ranking.slate_reward_error,
    "listwise_metrics": ranking.listwise_metrics,
    "topk_prediction_table": retrieval.topk_prediction_table,
    "accuracy_at_k": retrieval.accuracy_at_k,
    "per_class_accuracy_at_k": retrieval.per_class_accuracy_at_k,
    "last_action_accuracy_at_k": retrieval.last_action_accuracy_at_k,
    "return_weighted_accuracy": retrieval.return_weighted_accuracy,
    "weighted_returns": retrieval.weighted_returns,
    "softmax_log_prob": retrieval.softmax_log_prob,
    "off_policy_weights": retrieval.off_policy_weights,
    "retrieve_exact": retrieval.retrieve_exact,
    "retrieve_approx": retrieval.retrieve_approx,
    "sampled_softmax_log_prob": retrieval.sampled_softmax_log_prob,
    "log_prediction_trajectories": streams.log_prediction_trajectories,
    "join_delayed_feedback": streams.join_delayed_feedback,
    "stream_policy_updates": streams.stream_policy_updates,
    "stream_predictions": streams.stream_predictions,
    "update_trigger": streams.update_trigger,
    "logged_trajectories": preparation.logged_trajectories,
    "select_feature_groups": preparation.select_feature_groups,
    "sequence_state": retrieval.sequence_state,
    "fit_reward_model": learning.fit_reward_model,
    "fit_encoded_linear": learning.fit_encoded_linear,
    "fit_cascade_model": learning.fit_cascade_model,
    "fit_behavior_policy": learning.fit_behavior_policy,
    "train_topk_reinforce": learning.train_topk_reinforce,
    "policy_losses": learning.policy_losses,
    "rank_diverse": learning.rank_diverse,
    "score_towers": learning.score_towers,
    "train_ranking_bandit": learning.train_ranking_bandit,
    "build_movie_features": preparation.build_movie_features,
    "invert_vocab_lookup": preparation.invert_vocab_lookup,
    "pool_repeated_features": preparation.pool_repeated_features,
    "recommend_unseen_movies": ranking.recommend_unseen_movies,
    "compare_policies_offline": bandits.compare_policies_offline,
    "train_policy_from_ratings": bandits.train_policy_from_ratings,
    "append_trajectory_log": streams.append_trajectory_log,
    "retrain_from_feedback": streams.retrain_from_feedback,
}
