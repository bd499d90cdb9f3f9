"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from shelfmate.sources.scratch import Sized, materialize

# Limits each window partition to about a million duplicates of a row.
_SEGMENT_BITS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while existing.intersection(names):
        names = [f"_{name}" for name in names]
    return list(names)


def document_key() -> Column:
    """Return the join key that matches results back to their documents.

    It sorts by ``doc_id``, is null-safe, and distinguishes different texts with the same id. Rows
    with the same id and text count as one document and share a result.
    """
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("version"))


def among(docs: DataFrame, key: Column, key_table: Sized) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column ``key_table`` (semi join)."""
    return _filter_by_keys(docs, key, key_table, "left_semi")


def without(docs: DataFrame, key: Column, key_table: Sized) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column ``key_table`` (anti join)."""
    return _filter_by_keys(docs, key, key_table, "left_anti")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per ``key``, chosen by content hash so that the result is deterministic."""
    min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    keyed_rows = docs.select(key.alias("key"), struct("*").alias("row"))
    return keyed_rows.groupBy("key").agg(min_hash_row).select("row.*")


def running_total(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same key.

    The first of ``order_cols`` must split each key's rows into moderately sized segments. Tasks
    sort segments, never a whole key. The input is read twice, so it must be deterministic.
    """
    segment_cols = [*key_cols, order_cols[0]]
    segment_totals = df.groupBy(*segment_cols).agg(F.sum(value).alias(output_col))
    preceding_total = F.sum(output_col).over(
        Window.partitionBy(*key_cols).orderBy(order_cols[0])
    ) - col(output_col)
    segment_offsets = materialize(
        segment_totals.withColumn(output_col, preceding_total)
    )
    segment_window = Window.partitionBy(*segment_cols).orderBy(*order_cols[1:])
    local_total = (
        F.sum(value).over(segment_window.rowsBetween(Window.unboundedPreceding, 0))
        - value
    )
    return df.join(segment_offsets.as_lookup(), segment_cols).withColumn(
        output_col, col(output_col) + local_total
    )


def number_duplicates(
    df: DataFrame, key: Column, duplicate_keys: Sized, output_col: str
) -> DataFrame:
    """Add ``output_col``, a 0-based row number per key, without sending a whole key to one task.

    ``duplicate_keys`` lists keys with multiple rows. Only those rows are materialized and shuffled.
    """
    zero_numbered = df.withColumn(output_col, lit(0).cast("bigint"))
    if not duplicate_keys.rows:
        return zero_numbered
    key_col, segment_col, row_id_col = unique_column_names(
        zero_numbered, "group", "stretch", "place"
    )
    temp_cols = {key_col: key, row_id_col: monotonically_increasing_id()}
    duplicates = materialize(
        among(df, key, duplicate_keys).withColumns(temp_cols)
    ).frame
    duplicates = duplicates.withColumn(
        segment_col, shiftright(row_id_col, _SEGMENT_BITS)
    )
    numbered = running_total(
        duplicates, [key_col], [segment_col, row_id_col], lit(1), output_col
    )
    return without(zero_numbered, key, duplicate_keys).union(
        numbered.drop(key_col, segment_col, row_id_col)
    )


def _filter_by_keys(
    docs: DataFrame, key: Column, key_table: Sized, how: str
) -> DataFrame:
    (key_col,) = unique_column_names(docs, "listed")
    return docs.join(key_table.as_lookup().toDF(key_col), key == col(key_col), how)
