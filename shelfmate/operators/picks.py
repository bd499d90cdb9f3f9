"""Select each user's recommendations from the ranked neighbors of their seed books.

For every seed, a user gets the top ``depth`` neighbors that are not excluded for them. Neighbors
are ranked once per book, never per user. A user with n excluded books needs at most the top
``depth + n`` neighbors, so ordinary users are handled with two short arrays and one shuffle. Heavy
users, such as shared accounts and crawlers, stay distributed as rows to avoid skew, and deeper
rankings are fetched only for seeds whose top neighbors yield too few recommendations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr, lit

from shelfmate.operators.ordering import top_n_per_key
from shelfmate.operators.rankings import Ranking, merge, pack, unpack
from shelfmate.operators.shelves import MAX_SMALL_HISTORY_SIZE, UserRows
from shelfmate.session import run_concurrently
from shelfmate.sources.scratch import Sized, materialize

DEPTH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SeedRecommendations:
    """The ``ranked`` recommendations per ``uid`` and seed (``liked_book_id``), or null if none.

    Users with a seed appear in ``ordinary`` or ``heavy``; users without one appear in ``idle``.
    """

    ordinary: DataFrame
    heavy: DataFrame
    idle: DataFrame

    def per_seed(self) -> DataFrame:
        """Return the ``recommended_books`` for each ``uid`` and ``liked_book_id``."""
        books_sql = "ranked.book_id AS recommended_books"
        return self.ordinary.union(self.heavy).selectExpr(
            "uid", "liked_book_id", books_sql
        )

    def reasons(self) -> DataFrame:
        """Return one row per user, seed and recommended ``book_id``, with its per-seed ``rank``."""
        return unpack(self.ordinary.union(self.heavy)).withColumnRenamed(
            "neighbor_id", "book_id"
        )

    def lists(self) -> DataFrame:
        """Return deduplicated ``recommended_books``, best first, for each user with a seed."""
        books_sql = "array_distinct(ranked.book_id) AS recommended_books"
        return (
            merge(self.ordinary, ["uid"])
            .union(self._per_heavy_user())
            .selectExpr("uid", books_sql)
        )

    def list_entries(self) -> DataFrame:
        """Explode the lists into ``uid``, ``rank``, ``book_id`` and its maximum ``similarity``."""
        ordinary = (
            merge(self.ordinary, ["uid"])
            .selectExpr("uid", "ranked.negated", "ranked.book_id AS books")
            .selectExpr("*", "posexplode(array_distinct(books)) AS (at, book_id)")
            .selectExpr(
                "uid",
                "at + 1",
                "book_id",
                "-negated[array_position(books, book_id) - 1]",
            )
        )
        entries = ordinary.union(unpack(self._per_heavy_user()))
        return entries.toDF("uid", "rank", "book_id", "similarity")

    def books_by_depth(self, depths: Sequence[int]) -> DataFrame:
        """Return the distinct ``book_id`` values recommended to each user at each depth ``k``.

        A seed's recommendations at a smaller depth are a prefix of those at a greater depth.
        """
        top_k_sql = (
            "array_distinct(flatten(collect_list(slice(ranked.book_id, 1, {}))))".format
        )
        structs_sql = ", ".join(
            f"struct({k} AS k, {top_k_sql(k)} AS books)" for k in depths
        )
        ordinary = (
            self.ordinary.groupBy("uid")
            .agg(expr(f"array({structs_sql}) AS sets"))
            .selectExpr("uid", "inline_outer(sets)")
            .selectExpr("uid", "k", "explode(books) AS book_id")
        )
        heavy = (
            unpack(self.heavy)
            .groupBy("uid", "neighbor_id")
            .agg(F.min("rank").alias("rank"))
            .withColumn("k", explode(lit(list(depths))))
            .filter("rank <= k")
        )
        return ordinary.union(heavy.select("uid", "k", "neighbor_id"))

    def _per_heavy_user(self) -> DataFrame:
        """Build one ranking per heavy user, deduplicating first to bound the collected array."""
        per_book = unpack(self.heavy, keep_empty=True).groupBy("uid", "neighbor_id")
        deduplicated = per_book.agg(F.max("similarity").alias("similarity"))
        return pack(deduplicated, ["uid"], keep="neighbor_id IS NOT NULL")


def head_depth(depth: int) -> int:
    """Return the ranking depth that covers ``depth`` recommendations for any ordinary user."""
    return depth + max(depth, MAX_SMALL_HISTORY_SIZE)


def recommend_per_seed(
    history: DataFrame,
    ranking: Ranking,
    depth: int,
    scope: Sequence[str] = (),
    row_counts: DataFrame | None = None,
) -> SeedRecommendations:
    """Recommend ``depth`` books per seed for all users in ``history`` (see ``operators.shelves``).

    ``scope`` lists the user columns, such as the user group, that partition the ranking.
    ``row_counts`` optionally gives each user's history row count, including users with no rows.
    """
    user_rows, top_neighbors = run_concurrently(
        history.sparkSession,
        lambda: UserRows.split(history, row_counts),
        lambda: materialize(ranking(head_depth(depth), None)),
    )
    ordinary = _recommend_from_arrays(
        user_rows.by_user(fan_out=depth), top_neighbors, depth, scope
    )
    if not user_rows.heavy.rows:
        return SeedRecommendations(ordinary, ordinary.limit(0), user_rows.idle)
    return SeedRecommendations(
        ordinary,
        _recommend_from_rows(user_rows.heavy, top_neighbors, ranking, depth, scope),
        user_rows.idle,
    )


def _recommend_from_arrays(
    history: DataFrame, top_neighbors: Sized, depth: int, scope: Sequence[str]
) -> DataFrame:
    candidates_sql = f"slice(ranked, 1, {depth} + size(excluded))"
    eligible_sql = f"filter({candidates_sql}, entry -> NOT array_contains(excluded, entry.book_id))"
    return (
        history.groupBy("uid", *scope)
        .agg(
            expr("collect_set(if(is_seed, book_id, NULL)) AS seeds"),
            expr("collect_list(if(is_excluded, book_id, NULL)) AS excluded"),
        )
        .selectExpr("uid", *scope, "excluded", "explode(seeds) AS book_id")
        .join(top_neighbors.as_lookup(), [*scope, "book_id"], "left")
        .selectExpr(
            "uid",
            "book_id AS liked_book_id",
            f"slice({eligible_sql}, 1, {depth}) AS ranked",
        )
    )


def _recommend_from_rows(
    history: Sized,
    top_neighbors: Sized,
    ranking: Ranking,
    depth: int,
    scope: Sequence[str],
) -> DataFrame:
    """Iteratively deepen the search until each seed has enough results or exhausts its ranking."""
    book_keys = [*scope, "book_id"]
    seed_keys = ["uid", *scope, "book_id"]
    exclusion_cols = "uid", "book_id AS neighbor_id", "is_excluded"
    excluded = history.narrow(
        lambda df: df.filter("is_excluded").selectExpr(*exclusion_cols)
    )
    seeds = history.narrow(lambda df: df.filter("is_seed").select(seed_keys))
    search_depth, completed = head_depth(depth), []
    while True:
        distinct_seeds = seeds.spread(*seed_keys, fan_out=search_depth).distinct()
        with_neighbors = distinct_seeds.join(
            top_neighbors.as_lookup(), book_keys, "left"
        )
        result = materialize(
            _select_eligible_candidates(
                unpack(with_neighbors, keep_empty=True),
                excluded,
                depth,
                search_depth,
                seed_keys,
            ),
            open=count_if("is_open"),
        )
        completed.append(
            result.frame.filter("NOT is_open").select("uid", "book_id", "ranked")
        )
        if not result.figures["open"]:
            return reduce(DataFrame.union, completed).withColumnRenamed(
                "book_id", "liked_book_id"
            )
        search_depth *= DEPTH_GROWTH_FACTOR
        pending_seeds = result.frame.filter("is_open").select(seed_keys)
        seeds = Sized(pending_seeds, result.figures["open"], result.bytes)
        top_neighbors = materialize(ranking(search_depth, seeds.distinct(*book_keys)))


def _select_eligible_candidates(
    candidates: DataFrame,
    excluded: Sized,
    depth: int,
    search_depth: int,
    seed_keys: list[str],
) -> DataFrame:
    """Return each seed's top eligible candidates, setting ``is_open`` if it needs a deeper search.

    Excluded candidates are kept only at ranks 1 and ``search_depth``, and sort after eligible ones.
    A seed with too few recommendations therefore keeps a row that shows whether its ranking
    reached ``search_depth`` and may have more entries.
    """
    is_eligible = "is_excluded IS NULL AND neighbor_id IS NOT NULL"
    filtered = (
        candidates.withColumnRenamed("rank", "place")
        .join(excluded.as_lookup(), ["uid", "neighbor_id"], "left")
        .filter(f"is_excluded IS NULL OR place IN (1, {search_depth})")
    )
    sort_key = expr(f"if({is_eligible}, place, 2L * {search_depth} + 1 - place)")
    is_pending = expr(
        f"max(place) <=> {search_depth} AND count_if({is_eligible}) < {depth} AS is_open"
    )
    return pack(
        top_n_per_key(filtered, seed_keys, [sort_key], depth),
        seed_keys,
        is_pending,
        keep=is_eligible,
    )
