"""All named jobs by name, for the command line and for checks over every job."""

from __future__ import annotations

from reelhouse.plans import (
    approx,
    catalog,
    curation,
    loads,
    log_stats,
    model,
    pages,
    profiles,
    scoring,
    streams,
)

JOBS = {
    "count_ratings": log_stats.count_ratings,
    "max_user_id": log_stats.max_user_id,
    "ratings_per_movie": log_stats.ratings_per_movie,
    "movie_rating_stats": log_stats.movie_rating_stats,
    "user_rating_stats": log_stats.user_rating_stats,
    "off_scale_ratings": log_stats.off_scale_ratings,
    "popular_movie_ratings": log_stats.popular_movie_ratings,
    "similar_movies": log_stats.similar_movies,
    "rating_bursts": log_stats.rating_bursts,
    "rating_history_features": log_stats.rating_history_features,
    "duplicate_titles": catalog.duplicate_titles,
    "title_year": catalog.title_year,
    "second_bracket_text": catalog.second_bracket_text,
    "titles_with_paren": catalog.titles_with_paren,
    "genre_movies": catalog.genre_movies,
    "recent_movies": catalog.recent_movies,
    "recent_movie_count": catalog.recent_movie_count,
    "backfill_movie_year": catalog.backfill_movie_year,
    "merge_duplicate_movies": catalog.merge_duplicate_movies,
    "genre_rating_count": curation.genre_rating_count,
    "genre_ratings": curation.genre_ratings,
    "genre_popular_movies": curation.genre_popular_movies,
    "capped_popular_rating_count": curation.capped_popular_rating_count,
    "popular_titles": curation.popular_titles,
    "recent_popular_rating_count": curation.recent_popular_rating_count,
    "top_movies": curation.top_movies,
    "active_users": curation.active_users,
    "dense_ratings": curation.dense_ratings,
    "dense_ratings_newest": curation.dense_ratings_newest,
    "user_activity": curation.user_activity,
    "refresh_movie_stats": curation.refresh_movie_stats,
    "refresh_user_stats": curation.refresh_user_stats,
    "seed_movies": curation.seed_movies,
    "curated_summary": curation.curated_summary,
    "curated_title_clashes": curation.curated_title_clashes,
    "export_curated_csv": curation.export_curated_csv,
    "curate_training_set": curation.curate_training_set,
    "validate_profiles": profiles.validate_profiles,
    "resolve_profile_titles": profiles.resolve_profile_titles,
    "unmatched_profile_titles": profiles.unmatched_profile_titles,
    "profile_coverage": profiles.profile_coverage,
    "profile_candidates": profiles.profile_candidates,
    "append_profile_ratings": profiles.append_profile_ratings,
    "suggest_profile_titles": profiles.suggest_profile_titles,
    "fold_in_profiles": profiles.fold_in_profiles,
    "train_test_split": scoring.train_test_split,
    "encode_ids": scoring.encode_ids,
    "score_ratings": scoring.score_ratings,
    "score_error_metrics": scoring.score_error_metrics,
    "score_candidates": scoring.score_candidates,
    "rank_recommendations": scoring.rank_recommendations,
    "recommendation_report": scoring.recommendation_report,
    "fit_factors": model.fit_factors,
    "fitted_holdout_metrics": model.fitted_holdout_metrics,
    "tune_factors": model.tune_factors,
    "recommend_for_active_users": model.recommend_for_active_users,
    "recommend_for_profiles": model.recommend_for_profiles,
    "profile_status_report": model.profile_status_report,
    "backtest_recommendations": model.backtest_recommendations,
    "load_movie_export": loads.load_movie_export,
    "load_rating_export": loads.load_rating_export,
    "bucket_ratings_by_user": loads.bucket_ratings_by_user,
    "ingest_rating_log": streams.ingest_rating_log,
    "page_nodes": pages.page_nodes,
    "page_tag_counts": pages.page_tag_counts,
    "first_ad_block": pages.first_ad_block,
    "search_form_inputs": pages.search_form_inputs,
    "result_links": pages.result_links,
    "search_results": pages.search_results,
    "site_visibility": pages.site_visibility,
    "stream_movie_rating_stats": streams.stream_movie_rating_stats,
    "stream_user_rating_counts": streams.stream_user_rating_counts,
    "stream_daily_rating_counts": streams.stream_daily_rating_counts,
    "stream_rating_quarantine": streams.stream_rating_quarantine,
    "stream_current_ratings": streams.stream_current_ratings,
    "stream_page_nodes": streams.stream_page_nodes,
    "approx_top_movies": approx.approx_top_movies,
    "approx_distinct_raters_per_movie": approx.approx_distinct_raters_per_movie,
}
