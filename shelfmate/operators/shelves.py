"""User histories: the seed books and excluded books that recommendations are built from.

A history has the columns ``uid``, ``book_id``, ``is_seed`` and ``is_excluded``. Duplicates are
allowed; a book is a seed, or is excluded, if that flag is set on any of its rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shelfmate.functions.measures import is_like
from shelfmate.sources.scratch import Sized, materialize, task_count

# Users with more rows than this are heavy users, whose rows are never collected into one task.
MAX_SMALL_HISTORY_SIZE = 32
# The key columns of a user bucket, and its target number of entries after fan-out.
BUCKET_COLUMNS = ("task", "turn")
BUCKET_ENTRIES = 100_000


@dataclass(frozen=True)
class UserRows:
    """Rows with a ``uid`` and a ``book_id``, split by each user's row count to isolate skew."""

    ordinary: DataFrame
    ordinary_rows: int
    heavy: Sized
    # Users that appear in the counts but have no rows.
    idle: DataFrame

    @classmethod
    def split(cls, rows: DataFrame, counts: DataFrame | None = None) -> "UserRows":
        """Split by row ``count`` per ``uid``, deduplicating and materializing heavy users' rows."""
        observation = Observation()
        counts = rows.groupBy("uid").count() if counts is None else counts
        is_heavy = col("count") > MAX_SMALL_HISTORY_SIZE
        observed_counts = counts.observe(observation, F.sum("count").alias("rows"))
        heavy_or_idle = materialize(
            observed_counts.filter(is_heavy | (col("count") == 0)), any=F.max(is_heavy)
        )
        row_count = observation.get["rows"] or 0
        idle_users = heavy_or_idle.frame.filter(~is_heavy).select("uid")
        if not heavy_or_idle.figures["any"]:
            return cls(rows, row_count, Sized(rows.limit(0), 0, 0), idle_users)
        heavy_users = heavy_or_idle.narrow(
            lambda df: df.filter(is_heavy).select("uid")
        ).remeasured()
        heavy_rows = materialize(
            rows.distinct().join(heavy_users.as_lookup(), "uid", "left_semi")
        )
        return cls(
            rows.join(heavy_users.as_lookup(), "uid", "left_anti"),
            row_count,
            heavy_rows,
            idle_users,
        )

    def by_user(self, fan_out: float) -> DataFrame:
        """Repartition the ordinary rows by uid, sized for ``fan_out`` output rows per input row."""
        num_partitions = task_count(
            self.ordinary.sparkSession, self.ordinary_rows * fan_out
        )
        return self.ordinary.repartition(num_partitions, "uid")

    def in_buckets(self, fan_out: float) -> DataFrame:
        """Deduplicate the ordinary rows and hash them into buckets keyed by ``BUCKET_COLUMNS``.

        All of a user's rows share one bucket, and each bucket is small enough to fit in memory.
        """
        num_partitions = task_count(
            self.ordinary.sparkSession, self.ordinary_rows * fan_out
        )
        buckets_per_partition = 1 + int(
            self.ordinary_rows * fan_out / num_partitions / BUCKET_ENTRIES
        )
        bucket_exprs = (
            f"pmod(hash(uid), {num_partitions}) AS task",
            f"pmod(xxhash64(uid), {buckets_per_partition}) AS turn",
        )
        partitioned = self.ordinary.selectExpr("*", *bucket_exprs).repartitionById(
            num_partitions, "task"
        )
        return partitioned.distinct().sortWithinPartitions(*BUCKET_COLUMNS)


def select_likes(behavior: DataFrame) -> DataFrame:
    """Return the (uid, book_id) of every like, including duplicates."""
    return behavior.filter(is_like()).select("uid", "book_id")


def liked_books(behavior: DataFrame) -> DataFrame:
    """Return the distinct (uid, book_id) pairs with at least one like."""
    return select_likes(behavior).distinct()


def count_likes_per_user(behavior: DataFrame) -> DataFrame:
    """Return each user's ``count`` of like rows, including users with none."""
    return behavior.groupBy("uid").agg(count_if(is_like()).alias("count"))


def users_without_likes(behavior: DataFrame) -> DataFrame:
    return count_likes_per_user(behavior).filter("count = 0").select("uid")


def history_from_likes(
    behavior: DataFrame, scope: Sequence[str] = (), exclude_liked: bool = True
) -> DataFrame:
    """Build a history with liked books as the seeds."""
    flags = "true AS is_seed", f"{exclude_liked} AS is_excluded"
    return behavior.filter(is_like()).selectExpr("uid", *scope, "book_id", *flags)


def history_from_interactions(behavior: DataFrame) -> DataFrame:
    """Build a history with liked books as seeds, excluding every book the user interacted with."""
    flags = is_like().alias("is_seed"), lit(True).alias("is_excluded")
    return behavior.select("uid", "book_id", *flags)


def build_history(seeds: DataFrame, excluded: DataFrame) -> DataFrame:
    """Build a history from separate seed and exclusion tables of (uid, book_id)."""
    seeds = seeds.selectExpr(
        "uid", "book_id", "true AS is_seed", "false AS is_excluded"
    )
    return seeds.union(excluded.selectExpr("uid", "book_id", "false", "true"))
