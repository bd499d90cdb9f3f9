"""Assign users or individual rows to groups numbered from 1."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, rand, xxhash64

from shelfmate.operators.ordering import add_row_numbers


def user_group(num_groups: int) -> Column:
    """Hash the uid to a group id, which needs no shuffle and is stable across runs."""
    return expr(
        f"int(bigint(conv(substring(md5(uid), 1, 8), 16, 10)) % {num_groups} + 1)"
    )


def with_user_group(df: DataFrame, num_groups: int) -> DataFrame:
    return df.withColumn("group_id", user_group(num_groups))


def assign_users_round_robin(
    behavior: DataFrame, num_groups: int, seed: int
) -> DataFrame:
    """Assign each distinct user to a group, with group sizes differing by at most one.

    Users are ordered by a seeded hash, so the result depends only on the seed and the set of users.
    """
    users = behavior.select("uid").distinct()
    return _assign_round_robin(users, xxhash64(lit(seed), "uid"), ["uid"], num_groups)


def assign_rows_round_robin(df: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign each row to a group, with group sizes differing by at most one.

    Duplicate rows are assigned independently. ``df`` should be read directly from a table, so that
    a retried task generates the same random numbers.
    """
    return _assign_round_robin(df, rand(seed), [], num_groups)


def _assign_round_robin(
    df: DataFrame, sort_key: Column, tiebreakers: list[str], num_groups: int
) -> DataFrame:
    shuffled = add_row_numbers(
        df.withColumn("_draw", sort_key), ["_draw", *tiebreakers], "_turn", start=1
    )
    return shuffled.frame.select(
        *df.columns, expr(f"int(_turn % {num_groups} + 1) AS group_id")
    )
