"""Rank qualifying matches by descending distance.

These rankings exist for comparison with lists that were sorted farthest first. A match's distance
depends only on its two masks, and ties are broken by ascending id. Only the lowest few ids per mask
can therefore be ranked, which keeps the cost linear in the number of books.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    when,
)

from shelfmate.functions.literals import mask_lookup_array
from shelfmate.functions.metrics import MaskMatch, group_partitions_by_metric
from shelfmate.operators.features import replicate_per_group, unpack_profiles
from shelfmate.operators.lists import empty_lists
from shelfmate.operators.ordering import top_n_per_key
from shelfmate.operators.shelves import history_from_likes
from shelfmate.operators.similarity import EXACT_MATCH
from shelfmate.sources.scratch import materialize

_FARTHEST_FIRST = ["index", "neighbor_id"]


def farthest_neighbors(counts: DataFrame, depth: int) -> DataFrame:
    """Return each book's top ``depth`` neighbors by maximum match ``distance``.

    ``counts`` holds a ``weight`` per book and mask.
    """

    def rank_farthest(df: DataFrame, key: str, limit: int) -> DataFrame:
        per_neighbor = df.groupBy(key, "neighbor_id").agg(F.min("index").alias("index"))
        return top_n_per_key(per_neighbor, [key], _FARTHEST_FIRST, limit)

    counts = materialize(counts).frame
    candidates = _candidate_matches(counts, depth, (), {0: EXACT_MATCH})
    top_candidates = materialize(rank_farthest(candidates, "mask", depth + 1))
    matches = counts.join(top_candidates.as_lookup(), "mask").filter(
        "book_id != neighbor_id"
    )
    distance = (EXACT_MATCH.unit - col("index")) / EXACT_MATCH.unit
    return rank_farthest(matches, "book_id", depth).select(
        "book_id", "rank", "neighbor_id", distance.alias("distance")
    )


def farthest_match_lists(
    behavior: DataFrame,
    profiles: DataFrame,
    depth: int,
    scope: Sequence[str],
    rules: Mapping[int, MaskMatch],
) -> DataFrame:
    """List the ``depth`` farthest matches of each liked book per user, sorted by book id.

    Each matching vector pair is a separate entry, so books can repeat, and no exclusions apply.
    ``rules`` maps each group to its match rule, using key 0 if ``scope`` is empty.
    """
    book_keys = [*scope, "book_id"]
    mask_keys = [*scope, "mask"]
    counts = materialize(
        unpack_profiles(replicate_per_group(profiles, behavior) if scope else profiles)
    )
    candidates = (
        _candidate_matches(counts.frame, depth, scope, rules)
        .groupBy(*mask_keys, *_FARTHEST_FIRST)
        .agg(F.sum("offered").alias("offered"))
    )
    # Keep extra candidates, since a book can match itself once per Jaccard index value.
    margin = len(np.unique(EXACT_MATCH.index[EXACT_MATCH.admitted]))
    candidates = materialize(
        top_n_per_key(candidates, mask_keys, _FARTHEST_FIRST, depth + margin)
    )
    matches = (
        counts.spread(*book_keys, fan_out=depth + margin)
        .join(candidates.as_lookup(), mask_keys)
        .filter("book_id != neighbor_id")
    )
    repeated_sql = (
        f"array_repeat(neighbor_id, int(least(double(weight) * offered, {depth})))"
    )
    ranked_sql = f"flatten(sort_array(collect_list(struct(rank, {repeated_sql} AS books))).books)"
    per_book = (
        top_n_per_key(matches, book_keys, _FARTHEST_FIRST, depth)
        .groupBy(book_keys)
        .agg(expr(f"slice({ranked_sql}, 1, {depth}) AS books"))
    )
    return (
        history_from_likes(behavior, scope)
        .distinct()
        .join(materialize(per_book).as_lookup(), book_keys, "left")
        .groupBy("uid")
        .agg(sort_array(flatten(collect_list("books"))).alias("recommended_books"))
        .union(empty_lists(behavior))
    )


def _candidate_matches(
    counts: DataFrame, depth: int, scope: Sequence[str], rules: Mapping[int, MaskMatch]
) -> DataFrame:
    """Generate candidates for each mask from the lowest book ids of every matching mask."""
    lowest_ids = top_n_per_key(counts, [*scope, "mask"], ["book_id"], depth + 1)
    partition = col(*scope) if scope else lit(0)
    mask = col("mask")
    matching_masks = coalesce(
        *(
            when(
                partition.isin(partitions),
                mask_lookup_array(mask, rule.admitted, index=rule.index),
            )
            for rule, partitions in group_partitions_by_metric(rules, rules).items()
        )
    )
    return lowest_ids.select(
        *scope,
        col("book_id").alias("neighbor_id"),
        col("weight").alias("offered"),
        inline(matching_masks),
    ).withColumnRenamed("other_mask", "mask")
