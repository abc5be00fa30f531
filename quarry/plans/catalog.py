"""Every named job, for running jobs by name (see ``python -m quarry --help``)."""

from __future__ import annotations

from quarry.plans import forecast, graph, io, records, reviews, streams, text

JOBS = {
    # text
    "tokens_whitespace": text.tokens_whitespace,
    "tokens_clean": text.tokens_clean,
    "tokens_boundary": text.tokens_boundary,
    "tokens_words": text.tokens_words,
    "tokens_alpha": text.tokens_alpha,
    "word_count_whitespace": text.word_count_whitespace,
    "word_count_boundary": text.word_count_boundary,
    "word_count_stopwords": text.word_count_stopwords,
    "top_words": text.top_words,
    "word_frequencies": text.word_frequencies,
    "word_frequencies_alpha": text.word_frequencies_alpha,
    "approx_top_words": text.approx_top_words,
    "read_word_list": text.read_word_list,
    "lexicon_hits": text.lexicon_hits,
    "sentiment_totals": text.sentiment_totals,
    "sentiment_by_file": text.sentiment_by_file,
    "pos_by_length": text.pos_by_length,
    "pos_report_lines": text.pos_report_lines,
    "search_index": text.search_index,
    "top_words_per_file": text.top_words_per_file,
    "book_phrases": text.book_phrases,
    # reviews and businesses
    "review_rows": reviews.review_rows,
    "business_rows": reviews.business_rows,
    "rejected_review_lines": reviews.rejected_review_lines,
    "rejected_business_lines": reviews.rejected_business_lines,
    "count_by_address": reviews.count_by_address,
    "businesses_in_place": reviews.businesses_in_place,
    "top_postal_codes": reviews.top_postal_codes,
    "mean_rating": reviews.mean_rating,
    "mean_rating_truncated": reviews.mean_rating_truncated,
    "top_rated_truncated": reviews.top_rated_truncated,
    "bottom_rated_truncated": reviews.bottom_rated_truncated,
    "top_rated_businesses": reviews.top_rated_businesses,
    "bottom_rated_businesses": reviews.bottom_rated_businesses,
    "rank_by_rating": reviews.rank_by_rating,
    "rating_summary": reviews.rating_summary,
    "top_reviewers": reviews.top_reviewers,
    "approx_distinct_reviewers": reviews.approx_distinct_reviewers,
    "approx_rating_median": reviews.approx_rating_median,
    "mean_rating_by_postal_code": reviews.mean_rating_by_postal_code,
    "category_review_counts": reviews.category_review_counts,
    "publish_business_catalog": reviews.publish_business_catalog,
    "review_rating_histogram": reviews.review_rating_histogram,
    "recommend_businesses": reviews.recommend_businesses,
    "recommendation_error": reviews.recommendation_error,
    # mixed records
    "mixed_record_fields": records.mixed_record_fields,
    "rejected_mixed_records": records.rejected_mixed_records,
    "split_mixed_entities": records.split_mixed_entities,
    "cogroup_reviews_businesses": records.cogroup_reviews_businesses,
    "join_reviews_businesses": records.join_reviews_businesses,
    # forecasting
    "attach_labels": forecast.attach_labels,
    "fill_weekly_features": forecast.fill_weekly_features,
    "drop_incomplete_weeks": forecast.drop_incomplete_weeks,
    "assemble_features": forecast.assemble_features,
    "pca_features": forecast.pca_features,
    "split_train_test": forecast.split_train_test,
    "peak_week_per_city": forecast.peak_week_per_city,
    "climate_lag_correlation": forecast.climate_lag_correlation,
    "fit_poisson_glm": forecast.fit_poisson_glm,
    "fit_forest": forecast.fit_forest,
    "tune_glm_cv": forecast.tune_glm_cv,
    "tune_forest_cv": forecast.tune_forest_cv,
    "fit_per_city": forecast.fit_per_city,
    "predict_per_city": forecast.predict_per_city,
    "forecast_weekly_cases": forecast.forecast_weekly_cases,
    "forecast_training_mae": forecast.forecast_training_mae,
    "backtest_forecast": forecast.backtest_forecast,
    "find_outbreaks": forecast.find_outbreaks,
    "forecast_case_ranges": forecast.forecast_case_ranges,
    "case_range_coverage": forecast.case_range_coverage,
    # message stream
    "score_posts": streams.score_posts,
    "learned_post_sentiment": streams.learned_post_sentiment,
    "windowed_sentiment_sliding": streams.windowed_sentiment_sliding,
    "stream_keyword_sentiment_windows": streams.stream_keyword_sentiment_windows,
    "windowed_sentiment_watermark": streams.windowed_sentiment_watermark,
    "stream_sentiment_totals": streams.stream_sentiment_totals,
    "stream_topic_filter": streams.stream_topic_filter,
    "sentiment_by_user": streams.sentiment_by_user,
    "trending_words": streams.trending_words,
    "live_business_ratings": streams.live_business_ratings,
    # graph
    "read_edges": graph.read_edges,
    "rejected_edge_lines": graph.rejected_edge_lines,
    "degrees": graph.degrees,
    "top_followed": graph.top_followed,
    "pagerank": graph.pagerank,
    "connected_components": graph.connected_components,
    "triangle_counts": graph.triangle_counts,
    "recommend_follows": graph.recommend_follows,
    "degrees_of_separation": graph.degrees_of_separation,
    "follow_communities": graph.follow_communities,
    # ingestion and output
    "ingest_bz2_corpus": io.ingest_bz2_corpus,
    "ingest_zip_corpus": io.ingest_zip_corpus,
    "write_word_counts": io.write_word_counts,
}
