"""Ranking and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, monotonically_increasing_id

from shelfmate.functions.literals import typed_literal
from shelfmate.sources.scratch import Sized, materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so a hot key shuffles few rows.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {limit}")


def rank_neighbors(
    df: DataFrame,
    depth: int,
    scope: Sequence[str] = (),
    decimals: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each book's top ``depth`` rows by similarity, breaking ties by lowest neighbor id."""
    sort_key = expr(
        "similarity"
        if decimals is None
        else rounded_sort_key_sql("similarity", decimals)
    )
    ranked = top_n_per_key(
        df, ["book_id", *scope], [sort_key.desc(), "neighbor_id"], depth
    )
    return ranked.select(*scope, "book_id", "rank", "neighbor_id", *keep, "similarity")


def rounded_sort_key_sql(value_sql: str, decimals: int) -> str:
    """Build SQL for an integer that sorts like the rounded value, avoiding decimal arithmetic."""
    return f"floor({value_sql} * 1e{decimals} + 0.5D)"


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> Sized:
    """Add ``output_col`` with consecutive row numbers from ``start``, in the given sort order.

    Rows are range-partitioned and numbered within each partition. The partitions are materialized
    before their offsets are computed, so a task retry cannot move a row afterwards.
    """
    partition_id = expr(f"int(shiftright(_place, {_ROW_BITS}))")
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", monotonically_increasing_id()),
        last=F.max(partition_id),
    )
    max_partition_id = partitioned.figures["last"] or 0
    # Collect only one count per partition, and skip the job if there is a single partition.
    row_counts = (
        dict(partitioned.frame.groupBy(partition_id).count().collect())
        if max_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max_partition_id)), initial=start
        )
    )
    local_index = expr(f"_place & {(1 << _ROW_BITS) - 1}")
    row_number = (
        get(typed_literal(offsets, "array<bigint>"), partition_id) + local_index
    )
    return partitioned.narrow(
        lambda stored_df: stored_df.withColumn(output_col, row_number).drop("_place")
    )
