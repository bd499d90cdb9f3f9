"""Streaming jobs. Each starts a query that resumes from a checkpoint stored with its tables.

Late data must be counted regardless of delay, so no watermark may drop it. Streams that count events
keep one small entry per event ID and key in Spark's state store (RocksDB on a cluster).
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from shelfmate.operators import feeds
from shelfmate.operators.cleaning import KEY_COLUMNS, clean
from shelfmate.operators.features import book_vectors
from shelfmate.operators.lists import empty_book_array
from shelfmate.operators.neighbors import ranking_from_pairs
from shelfmate.operators.ordering import top_n_per_key
from shelfmate.operators.picks import head_depth, recommend_per_seed
from shelfmate.operators.rankings import with_precomputed_top_n
from shelfmate.operators.shelves import select_likes, build_history
from shelfmate.plans import incremental
from shelfmate.session import run_concurrently
from shelfmate.settings import GLOBAL_EXACT, Settings
from shelfmate.sources.live_tables import LiveTables, Table
from shelfmate.sources.scratch import Sized, materialize, new_folder
from shelfmate.streaming.feeds import consume_into

DAILY_LIKE_COUNTS = Table("daily_fans", ("event_date", "book_id"))
TRENDING = Table("trending_books", ("event_date",))

SEEN_FEATURES = replace(incremental.VECTORS, name="seen_book_features")
BOOTSTRAP_BATCH_ID = -1

FAVORITE_RECOMMENDATIONS = Table("favorite_answers", ("event_id",))
# Scratch lookup tables for recommendations, so each batch reads only its own users and books.
USER_LIKES = Table("user_likes", KEY_COLUMNS, looked_up_by=("uid",))
BEST_NEIGHBORS = Table("best_neighbors", ("book_id",), looked_up_by=("book_id",))

_SECONDS_PER_DAY = 86_400


def follow_changes(
    changes_df: DataFrame, tables: LiveTables, interval: str | None = None
) -> StreamingQuery:
    """Merge the CDC feed into the loaded behavior table and its derived tables."""
    process_batch = partial(incremental.apply_latest_changes, tables)
    return consume_into(
        tables, "changes", changes_df, process_batch, interval, feeds.latest_changes
    )


def follow_events(
    events_df: DataFrame,
    tables: LiveTables,
    derived_tables: tuple[Table, ...] = (),
    interval: str | None = None,
    settings: Settings = GLOBAL_EXACT,
    models: str | None = None,
) -> StreamingQuery:
    """Build and incrementally update the behavior table and ``derived_tables`` from raw events."""

    def process_batch(totals: Sized) -> None:
        if tables.has(incremental.BEHAVIOR):
            incremental.upsert_event_totals(tables, totals)
        else:
            incremental.load(tables, totals.frame, derived_tables, settings, models)

    return consume_into(
        tables, "events", feeds.behavior_from_events(events_df), process_batch, interval
    )


def follow_trends(
    events_df: DataFrame,
    tables: LiveTables,
    top_n: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``top_n`` books per UTC date, ranked by distinct users who favorited them."""
    epoch_day = floor(unix_seconds("event_time") / _SECONDS_PER_DAY).cast("int")
    like_counts_df = (
        feeds.favorite_events(events_df)
        .filter(col("event_time").isNotNull())
        .select(date_from_unix_date(epoch_day).alias("event_date"), *KEY_COLUMNS)
        .transform(feeds.first_seen, ["event_date", *KEY_COLUMNS])
        .groupBy(*DAILY_LIKE_COUNTS.key)
        .agg(count("*").alias("users"))
    )

    def process_batch(counts: Sized) -> None:
        tables.upsert(DAILY_LIKE_COUNTS, counts.frame, counts)
        affected_dates = materialize(counts.frame.select("event_date").distinct())
        affected_df = tables.read(DAILY_LIKE_COUNTS).join(
            affected_dates.as_lookup(), "event_date", "left_semi"
        )
        ranked_df = top_n_per_key(
            affected_df, ["event_date"], [desc("users"), "book_id"], top_n
        )
        tables.upsert(
            TRENDING,
            ranked_df.select("event_date", "rank", "book_id", "users"),
            affected_dates,
        )

    return consume_into(tables, "trends", like_counts_df, process_batch, interval)


def collect_new_features(
    changes_df: DataFrame,
    behavior_df: DataFrame,
    tables: LiveTables,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new book vectors to ``SEEN_FEATURES`` with the ``batch_id`` they first appeared in.

    The table is bootstrapped with the vectors from ``behavior_df``.
    """
    if not tables.has(SEEN_FEATURES):
        vectors_df = book_vectors(clean(behavior_df))
        bootstrap_id = lit(BOOTSTRAP_BATCH_ID).cast("bigint")
        with tables.batch():
            tables.overwrite(
                SEEN_FEATURES, vectors_df.withColumn("batch_id", bootstrap_id)
            )

    def process_batch(batch_vectors: Sized) -> None:
        existing_df = tables.look_up(SEEN_FEATURES, batch_vectors)
        new_vectors = materialize(
            batch_vectors.frame.join(existing_df, list(SEEN_FEATURES.key), "left_anti")
        )
        batch_id = lit(tables.last_batch("features") + 1)
        tables.upsert(
            SEEN_FEATURES,
            new_vectors.frame.withColumn("batch_id", batch_id),
            new_vectors,
        )

    return consume_into(
        tables,
        "features",
        feeds.extract_upserts(changes_df),
        process_batch,
        interval,
        book_vectors,
    )


def answer_favorites(
    events_df: DataFrame,
    behavior_df: DataFrame,
    pairs_df: DataFrame,
    tables: LiveTables,
    depth: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Recommend the top neighbors of each favorited book, excluding books the user already likes.

    Results are upserted into ``FAVORITE_RECOMMENDATIONS``. The likes in ``behavior_df`` and the top
    neighbors in ``pairs_df`` are rematerialized on every start. A batch falls back to ``pairs_df``
    only when a user likes nearly all of a book's precomputed neighbors.
    """
    full_ranking = ranking_from_pairs(pairs_df)
    precomputed_depth = head_depth(depth)
    lookups = LiveTables(tables.spark, new_folder(tables.spark))
    run_concurrently(
        tables.spark,
        lambda: lookups.overwrite(USER_LIKES, select_likes(behavior_df)),
        lambda: lookups.overwrite(
            BEST_NEIGHBORS, full_ranking(precomputed_depth, None)
        ),
    )

    def process_batch(favorites: Sized) -> None:
        likes = materialize(lookups.look_up(USER_LIKES, favorites.distinct("uid")))
        top_neighbors_df = lookups.look_up(
            BEST_NEIGHBORS, favorites.distinct("book_id")
        )
        ranking = with_precomputed_top_n(
            full_ranking, top_neighbors_df, precomputed_depth
        )
        recommendations = recommend_per_seed(
            build_history(favorites.frame, likes.frame), ranking, depth
        )
        per_seed_lists = materialize(
            recommendations.per_seed().withColumnRenamed("liked_book_id", "book_id")
        )
        books_col = coalesce("recommended_books", empty_book_array()).alias(
            "recommended_books"
        )
        joined_df = favorites.frame.join(
            per_seed_lists.as_lookup(), list(KEY_COLUMNS), "left"
        )
        tables.upsert(
            FAVORITE_RECOMMENDATIONS,
            joined_df.select("event_id", *KEY_COLUMNS, books_col),
            favorites,
        )

    favorites_df = feeds.once_per_event(
        feeds.favorite_events(events_df).select("event_id", *KEY_COLUMNS)
    )
    return consume_into(tables, "favorites", favorites_df, process_batch, interval)
