"""Compute exact neighbors and recommendations directly from behavior, without a pair table.

The output matches a staged run with exact search. Use this when the pairs have no downstream
consumers, or when the catalog is too large to store them.
"""

from pyspark.sql import DataFrame

from shelfmate.operators.cleaning import clean
from shelfmate.operators.farthest import farthest_match_lists
from shelfmate.operators.features import book_profiles, replicate_per_group
from shelfmate.operators.groups import with_user_group
from shelfmate.operators.lists import empty_lists
from shelfmate.operators.neighbors import ranking_from_profiles
from shelfmate.operators.picks import SeedRecommendations, recommend_per_seed
from shelfmate.operators.rankings import Ranking, lazy_ranking
from shelfmate.operators.shelves import history_from_likes
from shelfmate.operators.tiles import Profiles
from shelfmate.plans.stages import match_rules
from shelfmate.settings import Settings


def recommend(behavior_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per user with their ``recommended_books`` in rank order."""
    if settings.farthest_first:
        prepared_df = _prepare_behavior(behavior_df, settings)
        rules = match_rules(behavior_df.sparkSession, settings, None)
        return farthest_match_lists(
            prepared_df,
            book_profiles(prepared_df),
            settings.depth,
            settings.scope,
            rules,
        )
    return picks(behavior_df, settings).lists().union(empty_lists(clean(behavior_df)))


def picks(
    behavior_df: DataFrame, settings: Settings, profiles_df: DataFrame | None = None
) -> SeedRecommendations:
    """Return recommendations per user and liked book, reusing ``profiles_df`` if provided."""
    prepared_df = _prepare_behavior(behavior_df, settings)
    if profiles_df is None:
        profiles_df = book_profiles(prepared_df)

    def build_ranking() -> Ranking:
        if settings.groups:
            profiles = Profiles.store_by_group(
                replicate_per_group(profiles_df, prepared_df), settings.group_ids
            )
        else:
            profiles = Profiles.store(profiles_df)
        return ranking_from_profiles(profiles, metric=settings.exact_match)

    history_df = history_from_likes(prepared_df, settings.scope, settings.exclude_liked)
    return recommend_per_seed(
        history_df, lazy_ranking(build_ranking), settings.depth, settings.scope
    )


def _prepare_behavior(behavior_df: DataFrame, settings: Settings) -> DataFrame:
    if settings.hash_tables:
        raise ValueError("the direct search is exact, so it takes no hash tables")
    cleaned_df = clean(behavior_df)
    return (
        with_user_group(cleaned_df, settings.groups) if settings.groups else cleaned_df
    )
