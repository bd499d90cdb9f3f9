"""Cleaning, validation and source reconciliation for behavior data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat_ws, count_if, lit, when

from shelfmate.functions.measures import (
    MEASURES,
    finite_or_zero,
    is_finite,
    presence_mask,
)

KEY_COLUMNS = ("uid", "book_id")


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Return rows with a non-null ``uid`` and ``book_id``. Ids are never trimmed or case-folded."""
    return df.filter("uid IS NOT NULL AND book_id IS NOT NULL")


def clean(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Drop rows with null keys and set null or non-finite measures to 0. Duplicates are kept."""
    return filter_valid_keys(df).withColumns(
        {name: finite_or_zero(name) for name in measures}
    )


def flag_invalid_rows(df: DataFrame) -> DataFrame:
    """Add each raw row's validation failure ``reason`` (null if valid) and its ``bad_measures``."""
    bad_measures = concat_ws(",", *[when(~is_finite(name), name) for name in MEASURES])
    reason = (
        when(col("uid").isNull(), "null_uid")
        .when(col("book_id").isNull(), "null_book_id")
        .when(bad_measures != "", "bad_measure")
        .when(presence_mask() == 0, "all_zero")
    )
    return df.withColumns({"reason": reason, "bad_measures": bad_measures})


def union_sources(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union both inputs by name and tag rows with their ``source``; missing columns are null."""
    return current.select(lit("current").alias("source"), "*").unionByName(
        legacy.select(lit("legacy").alias("source"), "*"), allowMissingColumns=True
    )


def reconcile(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return each key's row count per source and whether the sets of measure vectors match.

    The sets are compared using per-vector counts, which avoids collecting them and needs no join.
    """
    current_rows = col("current_rows")
    legacy_rows = col("legacy_rows")
    vector_counts = (
        union_sources(current, legacy)
        .groupBy(*KEY_COLUMNS, *MEASURES)
        .agg(
            count_if(col("source") == "current").alias("current_rows"),
            count_if(col("source") == "legacy").alias("legacy_rows"),
        )
    )
    key_summary = vector_counts.groupBy(*KEY_COLUMNS).agg(
        bool_and((current_rows > 0) & (legacy_rows > 0)).alias("agree"),
        F.sum(current_rows).alias("current_rows"),
        F.sum(legacy_rows).alias("legacy_rows"),
    )
    status = (
        when(legacy_rows == 0, "only_current")
        .when(current_rows == 0, "only_legacy")
        .when(col("agree"), "same")
        .otherwise("different")
    )
    return key_summary.select(
        *KEY_COLUMNS, current_rows, legacy_rows, status.alias("status")
    )
