"""Exact top-k neighbors for every book, computed without building the all-pairs table.

Results are packed rankings (see ``operators.rankings``) keyed by ``book_id``, and also by the
partition column if the profiles have one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from shelfmate.functions.blocks import Block, Kernel
from shelfmate.functions.metrics import (
    Metrics,
    get_partition_metric,
    group_partitions_by_metric,
)
from shelfmate.functions.scoring import best_neighbors
from shelfmate.operators import region_search, tiles
from shelfmate.operators.ordering import rank_neighbors
from shelfmate.operators.rankings import (
    RANKING_SCHEMA,
    Ranking,
    cut,
    merge,
    pack,
    unpack,
)
from shelfmate.operators.similarity import EXACT_MATCH
from shelfmate.operators.tiles import Profiles, map_tiles
from shelfmate.sources.scratch import Sized, materialize

# Up to this many candidates, a brute-force scan is faster than pruning.
MOST_SCANNED = 65_536


def nearest(
    books: Profiles, candidates: Profiles, depth: int, metric: Metrics = EXACT_MATCH
) -> DataFrame:
    """Return the ``depth`` most similar ``candidates`` for each book, excluding the book itself."""
    max_partition_size = max(candidates.sizes.values(), default=0)
    if max_partition_size > MOST_SCANNED:
        results = (
            region_search.nearest(
                books.in_parts(partition_ids),
                candidates.in_parts(partition_ids),
                depth,
                partition_metric,
            )
            for partition_metric, partition_ids in group_partitions_by_metric(
                metric, candidates.sizes
            ).items()
        )
        return reduce(DataFrame.union, results)

    def rank_tile(left: Block, right: Block, partition_id: int) -> dict:
        return best_neighbors(
            get_partition_metric(metric, partition_id), depth, left, right
        )

    return find_neighbors_by_tile(
        books, candidates, rank_tile, depth, getattr(metric, "rank_decimals", None)
    )


def find_neighbors_by_tile(
    left: Profiles, right: Profiles, kernel: Kernel, depth: int, decimals: int | None
) -> DataFrame:
    """Return the top ``depth`` right profiles per left profile, using a per-tile ranking kernel."""
    tile_rankings = map_tiles(left, right, kernel, RANKING_SCHEMA)
    if max(right.sizes.values(), default=0) <= tiles.MAX_BLOCK:
        return tile_rankings
    return cut(merge(tile_rankings, [*left.scope, "book_id"], decimals), depth)


def ranking_from_profiles(
    books: Profiles, candidates: Profiles | None = None, metric: Metrics = EXACT_MATCH
) -> Ranking:
    """Build a ranking that computes neighbors on demand. ``candidates`` defaults to ``books``."""

    def get_neighbors(depth: int, requested_books: Sized | None) -> DataFrame:
        return nearest(
            books.among(requested_books) if requested_books else books,
            candidates or books,
            depth,
            metric,
        )

    return get_neighbors


def ranking_from_pairs(pairs: DataFrame, scope: Sequence[str] = ()) -> Ranking:
    """Build a ranking from a table of book id pairs, using its ``block_rank`` column if present."""
    neighbors = pairs.withColumnsRenamed(
        {"book1_id": "book_id", "book2_id": "neighbor_id"}
    )

    def get_neighbors(depth: int, requested_books: Sized | None) -> DataFrame:
        df = neighbors
        if requested_books:
            df = df.join(
                requested_books.as_lookup(), requested_books.frame.columns, "left_semi"
            )
        if "block_rank" in pairs.columns:
            df = df.filter(f"block_rank <= {depth}")
        else:
            df = rank_neighbors(df, depth, scope)
        return cut(pack(df, [*scope, "book_id"]), depth)

    return get_neighbors


def refresh_neighbors(
    stored_rankings: DataFrame,
    profiles: Profiles,
    changed_books: Sized,
    depth: int,
    metric: Metrics,
) -> DataFrame:
    """Incrementally update stored neighbors after the profiles of ``changed_books`` change.

    A book is fully recomputed if it or one of its stored neighbors changed. For every other book,
    the stored neighbors are still the best among unchanged books, so only changed books can
    displace them. Falls back to a full recompute when so many books changed that most rankings
    would be stale anyway.
    """
    if changed_books.rows * depth >= profiles.count:
        return nearest(profiles, profiles, depth, metric)
    book_keys = [*profiles.scope, "book_id"]
    neighbor_keys = [*profiles.scope, "neighbor_id"]
    affected = unpack(stored_rankings).join(
        changed_books.as_lookup().toDF(*neighbor_keys), neighbor_keys, "semi"
    )
    stale_books = materialize(
        affected.select(book_keys).union(changed_books.frame).distinct()
    )
    reusable_rankings = stored_rankings.join(
        stale_books.as_lookup(), book_keys, "left_anti"
    )
    new_candidates = nearest(
        profiles.without(stale_books), profiles.among(changed_books), depth, metric
    )
    merged_rankings = cut(
        merge(reusable_rankings.union(new_candidates), book_keys), depth
    )
    return merged_rankings.union(
        nearest(profiles.among(stale_books), profiles, depth, metric)
    )


def neighbor_summary(pairs: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``neighbors`` count and ``mean_similarity`` for each book in ``pairs``."""
    return pairs.groupBy(*scope, col("book1_id").alias("book_id")).agg(
        count("*").alias("neighbors"), avg("similarity").alias("mean_similarity")
    )
