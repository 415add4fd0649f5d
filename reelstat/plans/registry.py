"""Catalogue of the library's queries by name, for tools and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import evaluation, exploration, ingestion, modeling, retraining, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # validation and enrichment
    "clean_ratings": exploration.clean_ratings,
    "rating_quality_report": exploration.rating_quality_report,
    "dedupe_ratings": exploration.dedupe_ratings,
    "extract_release_year": exploration.extract_release_year,
    "enrich_ratings": exploration.enrich_ratings,
    # profiles and drill-downs
    "genre_profile": exploration.genre_profile,
    "year_profile": exploration.year_profile,
    "outlier_genres": exploration.outlier_genres,
    "lowest_rated_genres": exploration.lowest_rated_genres,
    "highest_rated_genres": exploration.highest_rated_genres,
    "lowest_rated_years": exploration.lowest_rated_years,
    "highest_rated_years": exploration.highest_rated_years,
    "active_users": exploration.active_users,
    "sample_active_user": exploration.sample_active_user,
    "user_ratings": exploration.user_ratings,
    "sampled_user_genre_profile": exploration.sampled_user_genre_profile,
    "sampled_user_year_profile": exploration.sampled_user_year_profile,
    "user_genre_profile": exploration.user_genre_profile,
    "user_year_profile": exploration.user_year_profile,
    "most_rated_movies": exploration.most_rated_movies,
    "catalogue_genre_profile": exploration.catalogue_genre_profile,
    "rating_month_profile": exploration.rating_month_profile,
    "movie_age_profile": exploration.movie_age_profile,
    "ratings_with_movie_stats": exploration.ratings_with_movie_stats,
    "ratings_with_user_genre_stats": exploration.ratings_with_user_genre_stats,
    "unknown_movie_ratings": exploration.unknown_movie_ratings,
    "approx_rating_cuts": exploration.approx_rating_cuts,
    "approx_distinct_raters_per_genre": exploration.approx_distinct_raters_per_genre,
    "approx_movie_median_rating": exploration.approx_movie_median_rating,
    "explore_ratings": exploration.explore_ratings,
    # ingestion
    "load_ratings": ingestion.load_ratings,
    "rejected_rating_lines": ingestion.rejected_rating_lines,
    "load_movies": ingestion.load_movies,
    "refresh_movie_catalogue": ingestion.refresh_movie_catalogue,
    "movie_catalogue_changes": ingestion.movie_catalogue_changes,
    "append_rating_files": ingestion.append_rating_files,
    "score_rating_files": ingestion.score_rating_files,
    # split and the additive model
    "rating_strata_cuts": modeling.rating_strata_cuts,
    "stratified_holdout": modeling.stratified_holdout,
    "cold_start_holdout_rows": modeling.cold_start_holdout_rows,
    "global_mean": modeling.global_mean,
    "movie_effects": modeling.movie_effects,
    "genre_effects": modeling.genre_effects,
    "user_effects": modeling.user_effects,
    "year_effects": modeling.year_effects,
    "holdout_predictions": modeling.holdout_predictions,
    "training_rmse": modeling.training_rmse,
    "holdout_evaluation": modeling.holdout_evaluation,
    "holdout_error_by_genre": modeling.holdout_error_by_genre,
    "holdout_error_by_user_activity": modeling.holdout_error_by_user_activity,
    "yearly_backtest": modeling.yearly_backtest,
    "recommend_movies": modeling.recommend_movies,
    "extra_effects_evaluation": retraining.extra_effects_evaluation,
    "retrain_with_new_files": retraining.retrain_with_new_files,
    "update_and_recommend": retraining.update_and_recommend,
    # resampled evaluation
    "stratified_resamples": evaluation.stratified_resamples,
    "resample_rmse": evaluation.resample_rmse,
    "resample_rmse_held_out": evaluation.resample_rmse_held_out,
    "preset_lambdas_resample_rmse": evaluation.preset_lambdas_resample_rmse,
    "mean_resample_rmse": evaluation.mean_resample_rmse,
    # preference model
    "group_residual_stats": evaluation.group_residual_stats,
    "user_year_residual_stats": evaluation.user_year_residual_stats,
    "genre_baseline": evaluation.genre_baseline,
    "user_genre_preference": evaluation.user_genre_preference,
    "user_year_preference": evaluation.user_year_preference,
    "predict_preferences": evaluation.predict_preferences,
    "preference_resample_rmse": evaluation.preference_resample_rmse,
    "preference_holdout_evaluation": evaluation.preference_holdout_evaluation,
    # streaming
    "stream_genre_profile": streams.stream_genre_profile,
    "stream_daily_rating_counts": streams.stream_daily_rating_counts,
    "stream_user_activity": streams.stream_user_activity,
}
