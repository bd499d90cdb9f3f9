"""Evaluate recommendations against held-out likes and tune settings with a grid search."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import accumulate, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    expr,
    get,
    lit,
    struct,
)

from shelfmate.functions.literals import typed_literal
from shelfmate.functions.metrics import MaskMatch
from shelfmate.operators import minhash
from shelfmate.operators.features import book_profiles, replicate_per_group
from shelfmate.operators.groups import user_group
from shelfmate.operators.match_reports import count_book_pairs
from shelfmate.operators.neighbors import ranking_from_profiles
from shelfmate.operators.picks import recommend_per_seed
from shelfmate.operators.rankings import restrict_to_books
from shelfmate.operators.reports import get_held_out_likes, evaluate_recommendations
from shelfmate.operators.shelves import history_from_likes
from shelfmate.operators.tiles import Profiles
from shelfmate.session import run_concurrently
from shelfmate.settings import Settings
from shelfmate.sources.scratch import Sized, materialize

# Minimum fraction of the best trial's quality that a trial needs to be eligible for selection.
QUALITY_TOLERANCE = 0.95

MatchRules = dict[int, MaskMatch]


@dataclass(frozen=True)
class ParameterGrid:
    """Parameter values for a grid search. ``None`` in ``hash_tables`` selects exact search."""

    groups: Sequence[int] = (1, 10)
    hash_tables: Sequence[int | None] = (2, 3, None)
    max_distances: Sequence[float] = (0.5, 0.8)
    depths: Sequence[int] = (10, 50)
    seed: int = Settings.seed

    @property
    def searches(self) -> list[Settings]:
        combinations = product(self.hash_tables, self.max_distances)
        return [
            Settings(hash_tables=num_tables, max_distance=threshold)
            for num_tables, threshold in combinations
        ]

    def match_rules(self, spark: SparkSession) -> list[MatchRules]:
        """Return each search's match rules by group, using the hash models a real run would create.

        A model's first hash tables do not depend on its total table count, so one model per group
        can be reused for all searches.
        """
        max_tables = max(num_tables or 1 for num_tables in self.hash_tables)

        def compute_signatures(group: int) -> np.ndarray:
            seed = Settings(seed=self.seed).model_seed(group)
            return minhash.mask_signatures(
                spark, minhash.create_model(spark, max_tables, seed)
            )

        groups = range(1, max(self.groups) + 1)
        signatures = run_concurrently(
            spark, *(partial(compute_signatures, group) for group in groups)
        )
        signatures_by_group = dict(
            enumerate((sigs for count in self.groups for sigs in signatures[:count]), 1)
        )

        def build_rules(exact_match: MaskMatch, num_tables: int | None) -> MatchRules:
            if not num_tables:
                return dict.fromkeys(signatures_by_group, exact_match)
            return {
                group_id: exact_match.found_by(sigs[:, :num_tables])
                for group_id, sigs in signatures_by_group.items()
            }

        return [
            build_rules(search.exact_match, search.hash_tables)
            for search in self.searches
        ]

    def with_all_groups(self, df: DataFrame) -> DataFrame:
        """Replicate rows once per user grouping, with group ids consecutive across groupings."""
        offsets = accumulate(self.groups, initial=0)
        group_ids = [
            offset + user_group(count) for count, offset in zip(self.groups, offsets)
        ]
        return df.withColumn("group_id", explode(array(*group_ids)))

    def group_count(self) -> Column:
        """Return the number of ``groups`` in the grouping that a row's ``group_id`` belongs to."""
        counts = typed_literal(
            [count for count in self.groups for _ in range(count)], "array<int>"
        )
        return element_at(counts, col("group_id")).alias("groups")


@dataclass(frozen=True)
class _HeldOut:
    """Held-out likes, their distinct user count, and those users' earlier likes."""

    targets: Sized
    users: int
    shelf: DataFrame

    @classmethod
    def of(cls, behavior_df: DataFrame, changes_df: DataFrame) -> "_HeldOut":
        targets = get_held_out_likes(behavior_df, changes_df)
        users = materialize(targets.frame.select("uid").distinct())
        history_df = (
            history_from_likes(behavior_df)
            .distinct()
            .join(users.as_lookup(), "uid", "left_semi")
        )
        return cls(targets, users.rows, materialize(history_df).frame)


def evaluate(
    behavior_df: DataFrame, changes_df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Score exact, ungrouped recommendations against held-out likes at each depth ``k``."""
    held_out, profiles = run_concurrently(
        behavior_df.sparkSession,
        lambda: _HeldOut.of(behavior_df, changes_df),
        lambda: Profiles.store(book_profiles(behavior_df)),
    )
    recommendations = recommend_per_seed(
        held_out.shelf, ranking_from_profiles(profiles), max(depths)
    )
    scores_df = evaluate_recommendations(
        recommendations.books_by_depth(depths), held_out.targets, depths
    )
    return scores_df.selectExpr("k", f"{held_out.users}L AS users", "* EXCEPT (k)")


def tune(
    behavior_df: DataFrame, changes_df: DataFrame, grid: ParameterGrid
) -> DataFrame:
    """Run a grid search and return one row per trial. Trials run together on shared profiles.

    ``quality`` is the F1 score on held-out likes, and ``stored_pairs`` is the size of the pair
    table that a run would write. ``is_chosen`` flags the trial with the fewest pairs among those
    that reach ``QUALITY_TOLERANCE`` times the best quality.
    """
    group_profiles_df = replicate_per_group(
        book_profiles(behavior_df), grid.with_all_groups(behavior_df)
    )
    held_out, profiles, rules_by_search = run_concurrently(
        behavior_df.sparkSession,
        lambda: _HeldOut.of(behavior_df, changes_df),
        lambda: Profiles.store_by_group(
            group_profiles_df, range(1, sum(grid.groups) + 1)
        ),
        lambda: grid.match_rules(behavior_df.sparkSession),
    )
    scores_df, pair_counts_df = run_concurrently(
        behavior_df.sparkSession,
        lambda: _score_trials(grid, held_out, profiles, rules_by_search),
        lambda: _count_pairs_per_trial(grid, profiles, rules_by_search),
    )
    results_df = pair_counts_df.join(
        scores_df, ["groups", "search", "k"], "left"
    ).selectExpr(
        "groups",
        "settings.*",
        "k AS depth",
        "stored_pairs",
        "zeroifnull(picks) AS picks",
        "zeroifnull(hits) AS hits",
        "pick_precision",
        "target_recall",
        "zeroifnull(try_divide(2 * hits, picks + targets)) AS quality",
    )
    return _flag_selected_trial(materialize(results_df, best=F.max("quality")))


def _score_trials(
    grid: ParameterGrid,
    held_out: _HeldOut,
    profiles: Profiles,
    rules_by_search: list[MatchRules],
) -> DataFrame:
    def rank_neighbors(depth: int, requested: Sized) -> DataFrame:
        books = requested.narrow(lambda df: df.select("group_id", "book_id"))
        ranked_dfs = (
            ranking_from_profiles(profiles, metric=rules)(depth, books)
            for rules in rules_by_search
        )
        tagged_dfs = (
            df.withColumn("search", lit(index)) for index, df in enumerate(ranked_dfs)
        )
        return reduce(DataFrame.union, tagged_dfs)

    group_history_df = grid.with_all_groups(held_out.shelf)
    seeds = materialize(group_history_df.select("group_id", "book_id").distinct())
    # Replicate each user per trial, using a composite uid that identifies the trial.
    history_df = group_history_df.withColumn(
        "search", expr(f"explode(sequence(0, {len(rules_by_search) - 1}))")
    )
    history_df = history_df.withColumn(
        "uid", struct(grid.group_count(), "search", "uid")
    )
    recommendations = recommend_per_seed(
        history_df,
        restrict_to_books(rank_neighbors, seeds),
        max(grid.depths),
        ["search", "group_id"],
    )
    recommended_df = recommendations.books_by_depth(grid.depths).select(
        "uid.*", "k", "book_id"
    )
    return evaluate_recommendations(
        recommended_df, held_out.targets, grid.depths, ["groups", "search"]
    )


def _count_pairs_per_trial(
    grid: ParameterGrid, profiles: Profiles, rules_by_search: list[MatchRules]
) -> DataFrame:
    """Return each trial's ``settings`` and ``stored_pairs`` count without enumerating the pairs."""
    settings = typed_literal(
        [asdict(search) for search in grid.searches],
        "array<struct<hash_tables: int, max_distance: double>>",
    )
    relations = {
        group_id: {
            index: rules[group_id].admitted
            for index, rules in enumerate(rules_by_search)
        }
        for group_id in profiles.sizes
    }
    return (
        count_book_pairs(profiles, relations)
        .groupBy(grid.group_count(), expr("int(relation) AS search"))
        .agg(F.sum("book_pairs").alias("stored_pairs"))
        .withColumn("settings", get(settings, "search"))
        .withColumn("k", explode(typed_literal(list(grid.depths), "array<int>")))
    )


def _flag_selected_trial(results: Sized) -> DataFrame:
    sort_key = expr(
        "struct(stored_pairs, -quality, groups, hash_tables, max_distance, depth)"
    )
    eligible_df = results.frame.filter(
        col("quality") >= QUALITY_TOLERANCE * (results.figures["best"] or 0)
    )
    return results.frame.withColumn(
        "is_chosen", sort_key == eligible_df.agg(F.min(sort_key)).scalar()
    )
