"""Every query that SQL can state, against that SQL, on generated, odd and empty tables."""

from functools import partial

import pytest

from shelfmate.queries import (
    associations,
    features,
    intake,
    neighbors,
    pairs,
    recommendations,
    streams,
    updates,
)
from shelfmate.session import run_concurrently
from tests.compare import assert_matches_sql

SQL_SPECIFICATIONS = {
    intake.inspect_tables: intake.COLUMN_COUNTS_SQL,
    intake.clean_behavior: intake.CLEAN_BEHAVIOR_SQL,
    intake.validate_behavior: intake.INVALID_ROWS_SQL,
    intake.union_behavior_sources: intake.BOTH_SOURCES_SQL,
    intake.reconcile_behavior_sources: intake.SOURCE_AGREEMENT_SQL,
    intake.behavior_from_events: intake.EVENT_TOTALS_SQL,
    features.prepare_features: features.BOOK_FEATURES_SQL,
    features.legacy_prepare_features: features.INDEXED_LEGACY_SQL,
    features.assign_user_groups: features.USER_GROUPS_SQL,
    features.group_load_report: features.GROUP_WORKLOAD_SQL,
    features.index_users: features.USER_INDEX_SQL,
    features.index_books: features.BOOK_INDEX_SQL,
    features.encode_with_saved_ids: features.ENCODED_CHANGES_SQL,
    features.decode_book_lists: features.DECODED_LISTS_SQL,
    features.assemble_features: features.ROW_FEATURES_SQL,
    features.book_mask_weights: features.MASK_WEIGHTS_SQL,
    features.group_book_features: features.GROUP_FEATURES_SQL,
    pairs.similarity_by_group: pairs.GROUP_PAIRS_SQL,
    pairs.book_pairs_exact: pairs.EXACT_PAIRS_SQL,
    pairs.book_pairs_by_distance: pairs.MATCHES_BY_DISTANCE_SQL,
    pairs.book_similarity_by_rows: pairs.PAIRS_BY_ROWS_SQL,
    pairs.distance_histogram: pairs.DISTANCE_HISTOGRAM_SQL,
    neighbors.top_neighbors: neighbors.TOP_NEIGHBORS_SQL,
    neighbors.top_neighbors_farthest: neighbors.FARTHEST_NEIGHBORS_SQL,
    neighbors.seven_measure_neighbors: neighbors.SEVEN_MEASURE_NEIGHBORS_SQL,
    neighbors.cosine_neighbors: neighbors.COSINE_NEIGHBORS_SQL,
    neighbors.coreader_neighbors: neighbors.COREADER_NEIGHBORS_SQL,
    neighbors.similar_book_clusters: neighbors.BOOK_CLUSTERS_SQL,
    recommendations.recommend_grouped: recommendations.GROUPED_LISTS_SQL,
    recommendations.restart_after_failure: recommendations.GROUPED_LISTS_SQL,
    recommendations.recommend_in_catalog: recommendations.GROUPED_LISTS_SQL,
    recommendations.recommend_without_pairs: recommendations.GROUPED_LISTS_SQL,
    recommendations.recommend_global: recommendations.LEGACY_LISTS_SQL,
    recommendations.liked_books: recommendations.LIKES_SQL,
    recommendations.recommendation_reasons: recommendations.RECOMMENDATION_REASONS_SQL,
    recommendations.recommend_including_liked: recommendations.LISTS_INCLUDING_LIKED_SQL,
    recommendations.recommend_farthest_matches: recommendations.FARTHEST_MATCH_LISTS_SQL,
    recommendations.recommend_top_scored: recommendations.TOP_SCORED_SQL,
    recommendations.recommend_with_fallback: recommendations.LISTS_WITH_FALLBACK_SQL,
    recommendations.recommend_available_unread: recommendations.AVAILABLE_UNREAD_SQL,
    recommendations.recommend_from_coreaders: recommendations.COREADER_LISTS_SQL,
    recommendations.recommend_multi_hop: recommendations.WITHIN_THREE_HOPS_SQL,
    recommendations.recommendation_exposure: recommendations.EXPOSURE_SQL,
    recommendations.grouped_vs_global_overlap: recommendations.LIST_OVERLAP_SQL,
    recommendations.evaluate_recommendations: recommendations.LIST_QUALITY_SQL,
    recommendations.run_stages_by_table_name: recommendations.STAGE_TABLE_COUNTS_SQL,
    recommendations.recommend_global_farthest: recommendations.FARTHEST_LEGACY_LISTS_SQL,
    associations.read_next_books: associations.NEXT_BOOKS_SQL,
    associations.liked_together_rules: associations.LIKED_TOGETHER_SQL,
    updates.incremental_grouped_recommendations: updates.CHANGED_GROUPED_LISTS_SQL,
    updates.export_list_changes: updates.LIST_CHANGES_SQL,
    updates.upsert_behavior: updates.CHANGED_BEHAVIOR_SQL,
    updates.extend_id_mappings: updates.EXTENDED_MAPPINGS_SQL,
    updates.incremental_book_features: updates.VECTOR_CHANGES_SQL,
    updates.incremental_similarity: updates.CHANGED_PAIRS_SQL,
    updates.incremental_recommendations: updates.CHANGED_LISTS_SQL,
    updates.rebuild_one_group: updates.REBUILT_GROUP_SQL,
    updates.merge_result_batches: updates.MERGED_LISTS_SQL,
    streams.stream_behavior_totals: streams.EVENT_TOTALS_SQL,
    streams.stream_apply_changes: streams.CHANGED_BEHAVIOR_SQL,
    streams.stream_new_book_features: streams.NEW_VECTORS_SQL,
    streams.stream_refresh_neighbors: streams.CHANGED_NEIGHBORS_SQL,
    streams.stream_recommend_on_favorite: streams.FAVORITE_RECOMMENDATIONS_SQL,
    streams.stream_trending_books: streams.TRENDING_BOOKS_SQL,
    streams.stream_events_to_recommendations: streams.EVENT_LISTS_SQL,
}


@pytest.mark.parametrize("query", SQL_SPECIFICATIONS, ids=lambda query: query.__name__)
def test_query_matches_its_sql(spark, small_dir, odd_dir, empty_dir, query):
    def check(data_dir):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_SPECIFICATIONS[query])

    run_concurrently(
        spark, *[partial(check, folder) for folder in (small_dir, odd_dir, empty_dir)]
    )
