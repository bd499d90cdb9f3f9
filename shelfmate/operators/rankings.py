"""Book rankings, packed as one sorted array (``ranked``) per row.

Each entry holds the ``negated`` similarity and the ``book_id``, so an ascending sort puts the most
similar books first and breaks ties by id. Truncating and merging these arrays needs no window
function.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfmate.operators.ordering import rounded_sort_key_sql
from shelfmate.sources.scratch import Sized

RANKED_COLUMN_DDL = "ranked array<struct<negated: double, book_id: string>>"
RANKING_SCHEMA = f"book_id string, {RANKED_COLUMN_DDL}"

# Takes a depth and the books to rank neighbors for (None for all books). Returns the top
# neighbors up to that depth for each scope and book_id.
Ranking = Callable[[int, Sized | None], DataFrame]


def pack(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column, keep: str = "true"
) -> DataFrame:
    """Collect ``neighbor_id`` and ``similarity`` into a sorted ``ranked`` array per key.

    Only rows matching the SQL predicate ``keep`` are collected. Assumes few rows per key.
    """
    entry_sql = "struct(-similarity AS negated, neighbor_id AS book_id)"
    ranked = expr(f"sort_array(collect_list(if({keep}, {entry_sql}, NULL))) AS ranked")
    return df.groupBy(*keys).agg(ranked, *extra_aggs)


def unpack(packed: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``ranked`` into rows of 1-based ``rank``, ``neighbor_id`` and ``similarity``.

    All other columns are preserved.
    """
    keys = [name for name in packed.columns if name != "ranked"]
    # An inner explode would make Spark compute each array twice, first to see whether it is empty.
    exploded = packed.selectExpr(
        *keys, "posexplode_outer(ranked) AS (at, entry)"
    ).selectExpr(
        *keys,
        "at + 1 AS rank",
        "entry.book_id AS neighbor_id",
        "-entry.negated AS similarity",
    )
    return exploded if keep_empty else exploded.filter("rank IS NOT NULL")


def cut(packed: DataFrame, depth: int) -> DataFrame:
    return packed.withColumn("ranked", F.slice("ranked", 1, depth))


def merge(
    packed: DataFrame, keys: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Merge the rankings for each key, comparing similarities to ``decimals`` places if given.

    Assumes few rankings per key.
    """
    entries_sql = "flatten(collect_list(ranked))"
    sorted_sql = f"sort_array({entries_sql})"
    if decimals is not None:
        keyed_entry_sql = f"struct(-{rounded_sort_key_sql('-entry.negated', decimals)}, entry.book_id, entry)"
        sorted_sql = (
            f"sort_array(transform({entries_sql}, entry -> {keyed_entry_sql})).entry"
        )
    return packed.groupBy(*keys).agg(expr(f"{sorted_sql} AS ranked"))


def with_precomputed_top_n(
    ranking: Ranking, precomputed: DataFrame, stored_depth: int
) -> Ranking:
    """Serve requests up to ``stored_depth`` from ``precomputed``, falling back to ``ranking``."""

    def get_neighbors(depth: int, requested_books: Sized | None) -> DataFrame:
        return (
            ranking(depth, requested_books)
            if depth > stored_depth
            else cut(precomputed, depth)
        )

    return get_neighbors


def restrict_to_books(ranking: Ranking, books: Sized) -> Ranking:
    """Restrict a ranking to ``books`` unless the caller requests specific books."""
    return lambda depth, requested_books: ranking(depth, requested_books or books)


def lazy_ranking(factory: Callable[[], Ranking]) -> Ranking:
    """Defer building a ranking until first use, so the caller can do other work meanwhile."""
    cached_factory = cache(factory)
    return lambda depth, requested_books: cached_factory()(depth, requested_books)
