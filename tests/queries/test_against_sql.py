"""Compare each query that can be expressed in SQL against its reference SQL run in DuckDB."""

import pytest

from clickmill.queries import (
    cleaning,
    encoding,
    evaluation,
    files,
    profiling,
    scoring,
    search_ads,
    splitting,
    streams,
    vocabularies,
)
from tests.comparison import assert_same_table

QUERY_SQL_PAIRS = [
    (files.scan_delimited, files.TYPED_LOG_LINES_SQL),
    (files.scan_partitions, files.SHARD_INVENTORY_SQL),
    (files.validate_raw_lines, files.QUARANTINED_LINES_SQL),
    (files.infer_column_types, files.COLUMN_TYPES_SQL),
    (files.split_log_job, files.NEW_SHARDS_SQL),
    (files.split_shards, files.SHARD_RANGES_SQL),
    (files.convert_delimited_job, files.CONVERTED_LINES_SQL),
    (files.convert_delimited, files.CONVERTED_RECORDS_SQL),
    (files.export_records, files.EXPORTED_VALUES_SQL),
    (profiling.label_counts, profiling.LABEL_COUNTS_SQL),
    (profiling.label_ratio, profiling.LABEL_RATIO_SQL),
    (profiling.numeric_stats, profiling.NUMERIC_STATS_SQL),
    (profiling.mode_and_nulls, profiling.MODE_AND_NULLS_SQL),
    (profiling.null_percentages, profiling.NULL_PERCENTAGES_SQL),
    (profiling.null_triage, profiling.NULL_ACTIONS_SQL),
    (profiling.missing_by_label, profiling.MISSING_BY_LABEL_SQL),
    (profiling.quartile_fences, profiling.QUARTILE_FENCES_SQL),
    (profiling.histogram, profiling.HISTOGRAM_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.pair_density, profiling.PAIR_DENSITY_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.top_categories, profiling.TOP_CATEGORIES_SQL),
    (profiling.top_coverage, profiling.TOP_COVERAGE_SQL),
    (profiling.head_rows, profiling.HEAD_ROWS_SQL),
    (profiling.explore_job, profiling.EXPLORATION_SQL),
    (profiling.profile_job, profiling.SHARD_PROFILES_SQL),
    (profiling.profile_store, profiling.STORED_PROFILE_SQL),
    (profiling.refresh_profile, profiling.REFRESHED_PROFILE_SQL),
    (cleaning.select_features, cleaning.SELECTED_FEATURES_SQL),
    (cleaning.select_by_type, cleaning.FEATURES_BY_TYPE_SQL),
    (cleaning.filter_rows, cleaning.FILTERED_ROWS_SQL),
    (cleaning.fill_plan, cleaning.FILL_PLAN_SQL),
    (cleaning.attach_partition_stats, cleaning.SHARD_MOMENTS_SQL),
    (cleaning.impute_numeric, cleaning.FILLED_NUMBERS_SQL),
    (cleaning.impute_token, cleaning.FILLED_TOKENS_SQL),
    (cleaning.missing_audit, cleaning.MISSING_AFTER_FILLING_SQL),
    (cleaning.cleanup_sparse_columns, cleaning.SPARSE_COLUMNS_CLEANED_SQL),
    (cleaning.impute_mode_by_label, cleaning.TOKENS_FILLED_BY_LABEL_SQL),
    (cleaning.impute_median_floor, cleaning.FLOORED_NUMBERS_SQL),
    (cleaning.replace_outliers, cleaning.OUTLIERS_REPLACED_SQL),
    (cleaning.scale_standard, cleaning.STANDARDIZED_NUMBERS_SQL),
    (cleaning.scale_minmax, cleaning.MIN_MAX_SCALED_NUMBERS_SQL),
    (cleaning.nan_to_zero, cleaning.VECTORS_WITHOUT_NAN_SQL),
    (cleaning.prepare_test_rows, cleaning.PREPARED_TEST_ROWS_SQL),
    (cleaning.prepare_job, cleaning.PREPARED_RECORDS_SQL),
    (cleaning.prepare_scaled_job, cleaning.SCALED_RECORDS_SQL),
    (splitting.union_partitions, splitting.COMBINED_LOGS_SQL),
    (splitting.partition_folds, splitting.SHARD_FOLDS_SQL),
    (splitting.write_shard_folds, splitting.FOLD_LABEL_COUNTS_SQL),
    (splitting.class_weights, splitting.CLASS_WEIGHTS_SQL),
    (splitting.holdout_split, splitting.HOLDOUT_SPLIT_SQL),
    (splitting.epoch_batches, splitting.EPOCH_BATCHES_SQL),
    (vocabularies.build_vocab, vocabularies.SHARD_VOCABULARIES_SQL),
    (vocabularies.vocab_sizes, vocabularies.VOCABULARY_SIZES_SQL),
    (vocabularies.merge_vocabs_job, vocabularies.MERGED_VOCABULARY_SQL),
    (vocabularies.merge_vocabs, vocabularies.JOINT_VOCABULARY_SQL),
    (vocabularies.vocab_lookup, vocabularies.TOKEN_INDEXES_SQL),
    (vocabularies.index_by_frequency, vocabularies.FREQUENCY_INDEX_SQL),
    (vocabularies.extend_vocab, vocabularies.EXTENDED_VOCABULARY_SQL),
    (vocabularies.fold_unknown_tokens, vocabularies.UNKNOWN_TOKENS_SQL),
    (encoding.feature_layout, encoding.FEATURE_LAYOUT_SQL),
    (encoding.one_hot, encoding.ONE_HOT_SLOTS_SQL),
    (encoding.assemble_features, encoding.FEATURE_VECTORS_SQL),
    (encoding.indicator_encode, encoding.KEYWORD_INDICATORS_SQL),
    (encoding.log_square_bins, encoding.LOG_SQUARE_TOKENS_SQL),
    (encoding.quantile_bins, encoding.DECILE_BINS_SQL),
    (encoding.frequent_categories, encoding.FREQUENT_TOKEN_SLOTS_SQL),
    (scoring.model_store, scoring.TENSOR_SUMMARY_SQL),
    (scoring.embed_fields, scoring.FIELD_EMBEDDINGS_SQL),
    (scoring.score_linear, scoring.LINEAR_LOGITS_SQL),
    (evaluation.log_loss, evaluation.LOG_LOSS_SQL),
    (evaluation.threshold_auc, evaluation.THRESHOLD_AUC_SQL),
    (evaluation.exact_auc, evaluation.EXACT_AUC_SQL),
    (evaluation.evaluate_chunks, evaluation.CHUNK_METRICS_SQL),
    (evaluation.compare_runs, evaluation.RUN_COMPARISON_SQL),
    (evaluation.history_report_job, evaluation.LEARNING_CURVES_SQL),
    (evaluation.history_summary, evaluation.BEST_METRICS_BY_RUN_SQL),
    (search_ads.conform_to_spec, search_ads.CONFORMED_IMPRESSIONS_SQL),
    (search_ads.position_click_rates, search_ads.POSITION_CLICK_RATES_SQL),
    (search_ads.click_history_features, search_ads.CLICK_HISTORY_SQL),
    (search_ads.attach_click_history, search_ads.POINT_IN_TIME_CLICK_HISTORY_SQL),
    (search_ads.upsert_click_history, search_ads.DAILY_CLICKS_SQL),
    (streams.stream_ingest, streams.INGESTED_LINES_SQL),
    (streams.stream_profile, streams.RUNNING_PROFILE_SQL),
    (streams.stream_vocab, streams.NEW_TOKENS_SQL),
    (streams.stream_click_rates, streams.HOURLY_CLICK_RATES_SQL),
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_PAIRS)
def test_query_matches_sql(result, duck, sql):
    assert_same_table(result, duck.sql(sql).to_arrow_table())
