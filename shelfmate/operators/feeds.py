"""Aggregate the change feed and the raw event log to one row per user and book.

Both are plain aggregations: they are independent of arrival order, partially aggregate hot keys
before the shuffle, and work on both batch and streaming DataFrames.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from shelfmate.functions.measures import MEASURES, is_valid_rating, positive_or_null
from shelfmate.operators.cleaning import KEY_COLUMNS, clean, filter_valid_keys
from shelfmate.sources.inputs import BEHAVIOR_SCHEMA
from shelfmate.sources.scratch import materialize

EVENT_TYPES = ("read", "favorite", "unfavorite", "rate", "share", "comment")


def is_delete() -> Column:
    return col("op") == "delete"


def extract_upserts(changes: DataFrame) -> DataFrame:
    """Return the cleaned upserts, including superseded versions and duplicate deliveries."""
    return clean(changes).filter(~is_delete())


def filter_new_keys(df: DataFrame, behavior: DataFrame) -> DataFrame:
    """Return the rows whose (uid, book_id) does not occur in ``behavior``."""
    incoming = materialize(df)
    keys = incoming.distinct(*KEY_COLUMNS)
    existing = (
        behavior.select(*KEY_COLUMNS)
        .distinct()
        .join(keys.as_lookup(), list(KEY_COLUMNS), "left_semi")
    )
    return incoming.frame.join(
        materialize(existing).as_lookup(), list(KEY_COLUMNS), "left_anti"
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest cleaned change per key by (changed_at, change_id), with ``is_deleted``."""
    change = struct(
        "changed_at", "change_id", is_delete().alias("is_deleted"), *MEASURES
    )
    latest = clean(changes).groupBy(*KEY_COLUMNS).agg(F.max(change).alias("change"))
    columns = *BEHAVIOR_SCHEMA.names, "change_id", "changed_at", "is_deleted"
    return latest.select(*KEY_COLUMNS, "change.*").select(*columns)


def apply_changes(behavior: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest upsert or delete for each key into the cleaned ``behavior`` table."""
    latest = materialize(latest_changes(changes))
    unchanged = behavior.join(latest.as_lookup(), list(KEY_COLUMNS), "left_anti")
    return unchanged.unionByName(
        latest.frame.filter("NOT is_deleted").select(BEHAVIOR_SCHEMA.names)
    )


def behavior_from_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them into the behavior table."""
    event_type = col("event_type")

    def latest_value(value: Column, condition: Column) -> Column:
        timestamped = struct("event_time", "event_id", value.alias("value"))
        return coalesce(F.max(when(condition, timestamped))["value"], lit(0))

    read_seconds = when(event_type == "read", positive_or_null("amount"))
    is_favorited = latest_value(
        (event_type == "favorite").cast("int"),
        event_type.isin("favorite", "unfavorite"),
    )
    return (
        filter_valid_keys(events)
        .filter(col("event_time").isNotNull() & event_type.isin(*EVENT_TYPES))
        .transform(once_per_event)
        .groupBy(*KEY_COLUMNS)
        .agg(
            coalesce(F.sum(read_seconds), lit(0.0)).alias("total_reading_duration"),
            is_favorited.alias("is_favorited"),
            latest_value(
                col("amount"), (event_type == "rate") & is_valid_rating("amount")
            ).alias("rating"),
            count_if(event_type == "share").alias("share_count"),
            count_if(event_type == "comment").alias("total_comments"),
        )
    )


def favorite_events(events: DataFrame) -> DataFrame:
    return filter_valid_keys(events).filter(col("event_type") == "favorite")


def once_per_event(events: DataFrame) -> DataFrame:
    """Drop redelivered events, which are exact duplicates.

    Streams deduplicate by id to keep only ids in state. Batch compares whole rows to avoid a sort.
    """
    return first_seen(events, ["event_id"]) if events.isStreaming else events.distinct()


def first_seen(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key."""
    return deduplicate_within_batches(stream).dropDuplicates(key)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Otherwise Spark sends every duplicate to its key's streaming state, overloading a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
