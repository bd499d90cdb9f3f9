"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmate.operators.similarity import EXACT_MATCH, ranked_pairs
from shelfmate.plans import incremental, stages
from shelfmate.queries import common, sql
from shelfmate.sources import inputs
from shelfmate.streaming import jobs
from shelfmate.streaming.feeds import read_parquet_stream


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, common.table_path(data_dir, "reading_events"), inputs.EVENTS_SCHEMA
    )


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, common.table_path(data_dir, "behavior_changes"), inputs.CHANGES_SCHEMA
    )


def stream_behavior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reading event stream into the behavior table."""
    tables = common.new_live_tables(spark)
    jobs.follow_events(_read_event_stream(spark, data_dir), tables).awaitTermination()
    return incremental.current_behavior(tables).drop("change_id")


EVENT_TOTALS_SQL = sql.EVENT_TOTALS


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored behavior table and return the result."""
    tables = common.load_behavior(spark, data_dir)
    jobs.follow_changes(_read_change_stream(spark, data_dir), tables).awaitTermination()
    return incremental.current_behavior(tables)


CHANGED_BEHAVIOR_SQL = sql.CHANGED_BEHAVIOR


def stream_new_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vectors appended to the feature table from the change feed."""
    tables = common.new_live_tables(spark)
    changes = _read_change_stream(spark, data_dir)
    behavior = common.read_raw_behavior(spark, data_dir)
    jobs.collect_new_features(changes, behavior, tables).awaitTermination()
    new_features = tables.read(jobs.SEEN_FEATURES).filter(
        col("batch_id") > jobs.BOOTSTRAP_BATCH_ID
    )
    return new_features.drop("batch_id")


NEW_VECTORS_SQL = (
    f"{sql.vectors(sql.UPSERTS)} EXCEPT {sql.vectors(sql.CURRENT_BEHAVIOR)}"
)


def stream_refresh_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each book's ten nearest neighbors from the change feed."""
    tables = common.load_behavior(spark, data_dir, incremental.NEIGHBORS)
    jobs.follow_changes(_read_change_stream(spark, data_dir), tables).awaitTermination()
    return tables.read(incremental.NEIGHBORS)


CHANGED_NEIGHBORS_SQL = f"""{sql.with_pairs(sql.CHANGED_BEHAVIOR)}
    SELECT book_id, rank, neighbor_id, similarity FROM ({sql.ranked(10)})"""


def stream_recommend_on_favorite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten similar books from the stored pairs for each favorite event in the stream."""
    warehouse = common.new_warehouse(spark)
    behavior = common.behavior(spark, data_dir)
    profiles = common.profiles(behavior)
    pairs = warehouse.overwrite(stages.PAIRS, ranked_pairs(profiles, {0: EXACT_MATCH}))
    events = _read_event_stream(spark, data_dir)
    tables = common.new_live_tables(spark)
    jobs.answer_favorites(events, behavior, pairs, tables).awaitTermination()
    return tables.read(jobs.FAVORITE_RECOMMENDATIONS)


_FAVORITES = """
    SELECT DISTINCT event_id, event_time, uid, book_id FROM reading_events
    WHERE event_type = 'favorite' AND uid IS NOT NULL AND book_id IS NOT NULL"""
FAVORITE_RECOMMENDATIONS_SQL = f"""{sql.with_pairs()}
    SELECT event_id, uid, book_id,
        coalesce((SELECT list(book2_id ORDER BY similarity DESC, book2_id)[1:10] FROM pairs p
                  WHERE p.book1_id = l.book_id AND {sql.NOT_LIKED}), []) AS recommended_books
    FROM ({_FAVORITES}) l"""


def stream_trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten most favorited books per day from the event stream."""
    tables = common.new_live_tables(spark)
    jobs.follow_trends(_read_event_stream(spark, data_dir), tables).awaitTermination()
    return tables.read(jobs.TRENDING)


TRENDING_BOOKS_SQL = f"""
    SELECT event_date,
        row_number() OVER (PARTITION BY event_date ORDER BY users DESC, book_id)::INT AS rank,
        book_id, users
    FROM (SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, book_id,
              count(DISTINCT uid) AS users
          FROM ({_FAVORITES}) WHERE event_time IS NOT NULL GROUP BY ALL)
    QUALIFY rank <= 10"""


def stream_events_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update behavior, pairs and recommendations from the event stream; return every user's list."""
    tables = common.new_live_tables(spark)
    events = _read_event_stream(spark, data_dir)
    jobs.follow_events(
        events, tables, (incremental.PAIRS, incremental.LISTS)
    ).awaitTermination()
    return tables.read(incremental.LISTS)


EVENT_LISTS_SQL = sql.with_pairs(sql.EVENT_TOTALS) + sql.lists(sql.picks(10))
