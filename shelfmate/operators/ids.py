"""Dense numeric ids for users and books, stored as tables so that mappings scale to any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from shelfmate.operators.ordering import add_row_numbers
from shelfmate.sources.scratch import Sized


def index_ids(df: DataFrame, id_col: str, index_col: str) -> Sized:
    """Return each id's zero-based index and ``row_count``, indexed by descending count, then id."""
    return _number_by_count(_row_counts(df, id_col), id_col, index_col, start=0)


def id_mapping(df: DataFrame, id_col: str, index_col: str) -> Sized:
    """Return the id-to-index mapping without row counts."""
    return index_ids(df, id_col, index_col).narrow(lambda ids: ids.drop("row_count"))


def index_new_ids(
    df: DataFrame,
    mapping: DataFrame,
    id_col: str,
    index_col: str,
    start: int | None = None,
) -> Sized:
    """Index ids missing from ``mapping`` by frequency, starting after its maximum by default."""
    if start is None:
        start = mapping.agg(coalesce(F.max(index_col) + 1, lit(0))).first()[0]
    unseen = _row_counts(df, id_col).join(mapping, id_col, "left_anti")
    return _number_by_count(unseen, id_col, index_col, start).narrow(
        lambda ids: ids.drop("row_count")
    )


def encode(df: DataFrame, mapping: Sized, id_col: str, index_col: str) -> DataFrame:
    """Add ``index_col`` with the index of each id in ``id_col``, or null for unseen ids.

    ``mapping`` has two columns: the id, then its index.
    """
    return df.join(mapping.as_lookup().toDF(id_col, index_col), id_col, "left").select(
        *df.columns, index_col
    )


def decode(df: DataFrame, mapping: Sized, *columns: str) -> DataFrame:
    """Replace the indices in ``columns`` with their ids, dropping rows with an unmapped index."""
    output_cols = df.columns
    for column in columns:
        ids = mapping.as_lookup().toDF(column, "_number")
        df = (
            df.withColumnRenamed(column, "_number")
            .join(ids, "_number")
            .select(output_cols)
        )
    return df


def decode_lists(entries: DataFrame, mapping: Sized) -> DataFrame:
    """Collect each user's ``numeric_books`` (ascending) and the mapped ones as ``decoded_books``.

    ``entries`` holds distinct (uid, numeric_book_id); a null id only keeps the user in the result.
    """
    numeric_id = col("numeric_book_id")
    ids = mapping.as_lookup().toDF("book_id", "numeric_book_id")
    mapped = when(col("book_id").isNotNull(), struct(numeric_id, "book_id"))
    return (
        entries.join(ids, "numeric_book_id", "left")
        .groupBy("uid")
        .agg(
            sort_array(collect_list(numeric_id)).alias("numeric_books"),
            sort_array(collect_list(mapped))["book_id"].alias("decoded_books"),
        )
    )


def _row_counts(df: DataFrame, id_col: str) -> DataFrame:
    return df.groupBy(id_col).agg(count("*").alias("row_count"))


def _number_by_count(
    counts: DataFrame, id_col: str, index_col: str, start: int
) -> Sized:
    indexed = add_row_numbers(counts, [desc("row_count"), id_col], index_col, start)
    return indexed.narrow(lambda ids: ids.select(id_col, index_col, "row_count"))
