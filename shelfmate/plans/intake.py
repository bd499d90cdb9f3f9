"""Ingestion jobs that prepare behavior data for a run and maintain the id mappings."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfmate.operators import ids
from shelfmate.operators.cleaning import flag_invalid_rows
from shelfmate.operators.feeds import extract_upserts
from shelfmate.session import run_concurrently
from shelfmate.sources.scratch import Sized
from shelfmate.sources.warehouse import Warehouse

BEHAVIOR_TABLE = "user_behavior"
VALID_BEHAVIOR_TABLE = "sound_behavior"
QUARANTINE_TABLE = "quarantined_behavior"


class IdMapping(NamedTuple):
    """A mapping table, its source and numeric id columns, and the numeric id's name downstream."""

    table: str
    column: str
    stored_number: str
    number: str


USER_IDS = IdMapping("user_id_mapping", "uid", "numeric_uid", "numeric_uid")
BOOK_IDS = IdMapping(
    "book_id_mapping", "book_id", "recommend_numeric_book_id", "numeric_book_id"
)


def quarantine_invalid_rows(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Split raw behavior into valid and quarantine tables, and return the quarantined rows."""
    flagged_df = flag_invalid_rows(raw_df)
    valid_df = flagged_df.filter("reason IS NULL").select(raw_df.columns)
    quarantined_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.overwrite(
            QUARANTINE_TABLE, flagged_df.filter("reason IS NOT NULL")
        ),
        lambda: warehouse.overwrite(VALID_BEHAVIOR_TABLE, valid_df),
    )
    return quarantined_df


def build_id_mapping(behavior_df: DataFrame, mapping: IdMapping) -> Sized:
    """Build an id mapping, assigning numeric ids from scratch."""
    return ids.id_mapping(behavior_df, mapping.column, mapping.stored_number)


def store_id_mapping(
    behavior_df: DataFrame, warehouse: Warehouse, mapping: IdMapping
) -> DataFrame:
    return warehouse.overwrite_sized(
        mapping.table, build_id_mapping(behavior_df, mapping).frame
    ).frame


def store_id_mappings(behavior_df: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the user and book id mappings, assigning numeric ids by descending frequency."""
    run_concurrently(
        warehouse.spark,
        lambda: store_id_mapping(behavior_df, warehouse, USER_IDS),
        lambda: store_id_mapping(behavior_df, warehouse, BOOK_IDS),
    )


def extend_id_mapping(df: DataFrame, warehouse: Warehouse, mapping: IdMapping) -> None:
    """Append numeric ids for the unmapped ids in ``df``. Existing mappings never change."""
    existing_df = warehouse.read(mapping.table)
    new_ids = ids.index_new_ids(df, existing_df, mapping.column, mapping.stored_number)
    warehouse.append(mapping.table, new_ids.frame, order=mapping.stored_number)


def extend_id_mappings(changes_df: DataFrame, warehouse: Warehouse) -> None:
    """Deduplicate a change batch and assign numeric ids to its new users and books."""
    upserts_df = (
        extract_upserts(changes_df).select("change_id", "uid", "book_id").distinct()
    )
    run_concurrently(
        warehouse.spark,
        lambda: extend_id_mapping(upserts_df, warehouse, USER_IDS),
        lambda: extend_id_mapping(upserts_df, warehouse, BOOK_IDS),
    )


def encode_ids(df: DataFrame, warehouse: Warehouse, *mappings: IdMapping) -> DataFrame:
    """Add a numeric id column for each mapping, with null for unmapped ids."""
    for mapping in mappings:
        df = ids.encode(
            df, warehouse.read_sized(mapping.table), mapping.column, mapping.number
        )
    return df
