"""Build user recommendation lists: per-seed, score-based, multi-hop and popularity fallback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, desc, expr, flatten, lit, size

from shelfmate.functions.tallies import top_books_by_total_similarity
from shelfmate.operators.ordering import rounded_sort_key_sql, top_n_per_key
from shelfmate.operators.picks import recommend_per_seed
from shelfmate.operators.rankings import RANKED_COLUMN_DDL, Ranking, merge, pack, unpack
from shelfmate.operators.shelves import (
    BUCKET_COLUMNS,
    UserRows,
    count_likes_per_user,
    liked_books,
    history_from_likes,
    build_history,
    users_without_likes,
)
from shelfmate.session import run_concurrently
from shelfmate.sources.scratch import Sized, materialize

SCORE_DECIMALS = 9


def empty_book_array() -> Column:
    return array().cast("array<string>")


def recommend_for_all_users(
    behavior: DataFrame,
    ranking: Ranking,
    depth: int,
    scope: Sequence[str] = (),
    exclude_liked: bool = True,
) -> DataFrame:
    """Return each user's ``recommended_books``: the union of the top ``depth`` per liked book."""
    history = history_from_likes(behavior, scope, exclude_liked)
    recs = recommend_per_seed(
        history, ranking, depth, scope, count_likes_per_user(behavior)
    )
    return recs.lists().union(
        recs.idle.withColumn("recommended_books", empty_book_array())
    )


def empty_lists(behavior: DataFrame) -> DataFrame:
    """Return an empty recommendation list for each user without likes."""
    return users_without_likes(behavior).withColumn(
        "recommended_books", empty_book_array()
    )


def top_scored_books(
    user_books: DataFrame, neighbors: DataFrame, limit: int
) -> DataFrame:
    """Return a packed ranking of each user's top ``limit`` books by score, excluding their own.

    ``user_books`` holds (uid, book_id), and ``neighbors`` a packed ranking per book. A candidate's
    score is the sum of its similarities across the rankings of the user's distinct books.
    """
    users, neighbors, fan_out = _split_and_materialize(
        user_books, neighbors, size("ranked")
    )
    regular_rankings = (
        users.in_buckets(fan_out)
        .join(neighbors.as_lookup(), "book_id", "left")
        .groupBy(*BUCKET_COLUMNS)
        .applyInArrow(
            lambda table: top_books_by_total_similarity(table, limit, SCORE_DECIMALS),
            f"uid string, {RANKED_COLUMN_DDL}",
        )
    )
    if not users.heavy.rows:
        return regular_rankings
    # Add a NaN self-loop per book. NaN propagates through the sum, excluding the user's own books.
    self_loop_sql = "struct(double('nan') AS negated, book_id)"
    scores = (
        users.heavy.spread("uid", "book_id", fan_out=fan_out)
        .join(neighbors.as_lookup(), "book_id", "left")
        .selectExpr(
            "uid", f"array_append(coalesce(ranked, array()), {self_loop_sql}) AS ranked"
        )
        .transform(unpack)
        .groupBy("uid", "neighbor_id")
        .agg(expr("nanvl(sum(similarity), NULL) AS score"))
    )
    order = [expr(rounded_sort_key_sql("score", SCORE_DECIMALS)).desc(), "neighbor_id"]
    entry_sql = "struct(-score AS negated, neighbor_id AS book_id)"
    top_books = top_n_per_key(scores, ["uid"], order, limit).selectExpr(
        "uid", f"if(score IS NULL, NULL, array({entry_sql})) AS ranked"
    )
    return regular_rankings.union(merge(top_books, ["uid"], SCORE_DECIMALS))


def find_reachable_books(
    user_books: DataFrame, paths: DataFrame, max_hops: int
) -> DataFrame:
    """Return the other books reachable from each user's books via ``paths``, with minimum hops.

    ``rings[n]`` holds the books n hops away from a book, and ``rings[0]`` the book itself.
    """
    hops = range(1, max_hops + 1)
    rings_sql = ", ".join(
        f"collect_list(if(hops = {n}, neighbor_id, NULL))" for n in hops
    )
    per_book = paths.groupBy("book_id").agg(expr(f"array({rings_sql}) AS rings"))
    users, per_book, fan_out = _split_and_materialize(
        user_books, per_book, size(flatten("rings"))
    )

    def with_rings(df: DataFrame) -> DataFrame:
        all_rings_sql = (
            "array_prepend(coalesce(rings, array()), array(book_id)) AS rings"
        )
        return df.join(per_book.as_lookup(), "book_id", "left").selectExpr(
            "uid", all_rings_sql
        )

    merged_sql = ", ".join(
        f"flatten(collect_list(get(rings, {n})))" for n in (0, *hops)
    )
    frontiers = (
        f"{n}, array_except(rings[{n}], flatten(slice(rings, 1, {n})))" for n in hops
    )
    regular_results = (
        with_rings(users.by_user(fan_out))
        .groupBy("uid")
        .agg(expr(f"array({merged_sql}) AS rings"))
        .selectExpr(
            "uid", f"stack({max_hops}, {', '.join(frontiers)}) AS (hops, books)"
        )
        .selectExpr("uid", "explode(books) AS book_id", "hops")
    )
    if not users.heavy.rows:
        return regular_results
    return regular_results.union(
        with_rings(users.heavy.spread("uid", "book_id", fan_out=fan_out))
        .selectExpr("uid", "posexplode(rings) AS (hops, books)")
        .selectExpr("uid", "explode(books) AS book_id", "hops")
        .groupBy("uid", "book_id")
        .agg(F.min("hops").alias("hops"))
        .filter("hops > 0")
    )


def popular_lists(
    users: DataFrame, excluded: DataFrame, counts: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` books by ``count`` for each user, skipping their excluded books.

    The popularity ranking is modeled as the neighbors of a dummy seed book shared by all users.
    """

    def rank_by_popularity(depth: int, _: Sized | None) -> DataFrame:
        return _get_most_popular_books(counts, depth).selectExpr(
            "'' AS book_id", "ranked"
        )

    return recommend_per_seed(
        build_history(users.selectExpr("uid", "'' AS book_id"), excluded),
        rank_by_popularity,
        limit,
    ).lists()


def with_popular_fallback(
    lists: DataFrame, behavior: DataFrame, limit: int
) -> DataFrame:
    """Return one list per user, falling back to the most liked books if it is missing or empty.

    ``lists`` covers the users with likes. ``source`` marks each result as "similar" or "popular".
    """
    likes = liked_books(behavior)
    is_empty = size("recommended_books") == 0
    materialized, counts = run_concurrently(
        lists.sparkSession,
        lambda: materialize(lists, empty=count_if(is_empty)),
        lambda: materialize(likes.groupBy("book_id").count()).frame,
    )
    default_books = (
        _get_most_popular_books(counts, limit).select("ranked.book_id").scalar()
    )
    popular = users_without_likes(behavior).withColumn(
        "recommended_books", default_books
    )
    if materialized.figures["empty"]:
        fallback_users = materialized.frame.filter(is_empty).select("uid")
        excluded = materialize(likes.join(fallback_users, "uid", "left_semi")).frame
        popular = popular.union(popular_lists(fallback_users, excluded, counts, limit))
    personalized = materialized.frame.filter(~is_empty).withColumn(
        "source", lit("similar")
    )
    return personalized.union(popular.withColumn("source", lit("popular")))


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the books that were added to, removed from or moved within each user's list.

    A user missing from either table has an empty list there. Only changed lists are exploded.
    """
    status = "if(old_rank IS NULL, 'added', if(new_rank IS NULL, 'removed', 'moved')) AS status"
    return (
        old.selectExpr("uid", "recommended_books AS old")
        .join(new.selectExpr("uid", "recommended_books AS new"), "uid", "full")
        .filter("NOT old <=> new")
        .selectExpr("uid", "stack(2, false, old, true, new) AS (is_new, books)")
        .selectExpr("uid", "is_new", "posexplode(books) AS (at, book_id)")
        .groupBy("uid", "book_id")
        .agg(
            expr("min(at + 1) FILTER (WHERE NOT is_new) AS old_rank"),
            expr("min(at + 1) FILTER (WHERE is_new) AS new_rank"),
        )
        .filter("NOT old_rank <=> new_rank")
        .selectExpr("uid", "book_id", status, "old_rank", "new_rank")
    )


def _get_most_popular_books(counts: DataFrame, depth: int) -> DataFrame:
    top_books = counts.orderBy(desc("count"), "book_id").limit(depth)
    return pack(
        top_books.selectExpr("book_id AS neighbor_id", "double(count) AS similarity"),
        [],
    )


def _split_and_materialize(
    user_books: DataFrame, per_book: DataFrame, num_targets: Column
) -> tuple[UserRows, Sized, float]:
    """Return ``user_books`` split by user size, materialized ``per_book``, and its max fan-out."""
    users, materialized = run_concurrently(
        user_books.sparkSession,
        lambda: UserRows.split(user_books),
        lambda: materialize(per_book, fan_out=F.max(num_targets)),
    )
    return users, materialized, materialized.figures["fan_out"] or 1
