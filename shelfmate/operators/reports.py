"""Reports on a run's input data and the recommendations it produces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmate.functions.measures import is_like, positive_or_null, presence_mask
from shelfmate.operators.cleaning import KEY_COLUMNS
from shelfmate.operators.features import book_vectors
from shelfmate.operators.feeds import extract_upserts
from shelfmate.operators.groups import with_user_group
from shelfmate.operators.shelves import liked_books
from shelfmate.sources.scratch import Sized, materialize

# 2^13 buckets keep the error near 1%, and the sketch counts small sets exactly.
READER_SKETCH_BITS = 13
QUANTILE_ACCURACY = 1000


def book_engagement(behavior: DataFrame) -> DataFrame:
    """Count rows per book and estimate readers and duration quantiles with mergeable sketches."""
    reader_sketch = hll_sketch_agg(xxhash64("uid"), READER_SKETCH_BITS)
    durations = positive_or_null("total_reading_duration")
    per_book = behavior.groupBy("book_id").agg(
        count("*").alias("behavior_rows"),
        hll_sketch_estimate(reader_sketch).alias("readers"),
        percentile_approx(durations, [0.5, 0.95], QUANTILE_ACCURACY).alias("quantiles"),
    )
    return per_book.withColumns(
        {"median_duration": col("quantiles")[0], "p95_duration": col("quantiles")[1]}
    ).drop("quantiles")


def group_workload(grouped_behavior: DataFrame) -> DataFrame:
    """Return the counts that drive each user group's similarity search and recommendation cost."""
    per_key = grouped_behavior.groupBy("group_id", *KEY_COLUMNS).agg(
        count("*").alias("behavior_rows"), bool_or(is_like()).alias("is_liked")
    )
    per_book = per_key.groupBy("group_id", "book_id").agg(
        F.sum("behavior_rows").alias("behavior_rows"),
        count_if("is_liked").alias("likes"),
    )
    vector_counts = (
        book_vectors(grouped_behavior)
        .filter(presence_mask() > 0)
        .groupBy("book_id")
        .count()
    )
    user_counts = grouped_behavior.groupBy("group_id").agg(
        count_distinct("uid").alias("users")
    )
    book_count = count("*")
    return (
        per_book.join(vector_counts, "book_id", "left")
        .groupBy("group_id")
        .agg(
            F.sum("behavior_rows").alias("behavior_rows"),
            book_count.alias("books"),
            F.sum("likes").alias("likes"),
            F.sum(zeroifnull("count")).alias("vectors"),
            (book_count * (book_count - 1)).alias("book_pairs"),
        )
        .join(user_counts, "group_id")
        .select(
            "group_id",
            "behavior_rows",
            "users",
            "books",
            "likes",
            "vectors",
            "book_pairs",
        )
    )


def book_exposure(behavior: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Count the users who like each book and the users it is recommended to."""
    user_count = behavior.agg(count_distinct("uid")).scalar()
    liked_by_count = count_distinct(when(is_like(), col("uid")))
    like_counts = behavior.groupBy("book_id").agg(liked_by_count.alias("liked_by"))
    recommendation_counts = (
        recommendations.selectExpr("explode(recommended_books) AS book_id")
        .groupBy("book_id")
        .count()
    )
    return (
        like_counts.join(recommendation_counts, "book_id", "left")
        .selectExpr("book_id", "liked_by", "zeroifnull(count) AS recommended_to")
        .withColumn("user_share", try_divide("recommended_to", user_count))
    )


def list_overlap(
    global_lists: DataFrame, grouped_lists: DataFrame, num_groups: int
) -> DataFrame:
    """Count the global, grouped and overlapping recommendations for each user group.

    Users missing from ``grouped_lists`` are treated as having an empty list.
    """
    joined = global_lists.toDF("uid", "among_all").join(
        grouped_lists.toDF("uid", "in_group"), "uid", "left"
    )
    arrays_by_alias = {
        "global_picks": "among_all",
        "grouped_picks": "in_group",
        "shared_picks": "array_intersect(among_all, in_group)",
    }
    sums = [
        expr(f"sum(zeroifnull(array_size({array_sql}))) AS {alias}")
        for alias, array_sql in arrays_by_alias.items()
    ]
    return with_user_group(joined, num_groups).groupBy("group_id").agg(*sums)


def get_held_out_likes(behavior: DataFrame, changes: DataFrame) -> Sized:
    """Return the distinct (uid, book_id) pairs newly liked by existing users in ``changes``."""
    return materialize(
        liked_books(extract_upserts(changes))
        .join(liked_books(behavior), list(KEY_COLUMNS), "left_anti")
        .join(behavior.select("uid").distinct(), "uid", "left_semi")
    )


def evaluate_recommendations(
    recommendations: DataFrame,
    targets: Sized,
    depths: Sequence[int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the distinct recommendation count, hits, precision and recall at each depth ``k``.

    ``recommendations`` comes from ``SeedRecommendations.books_by_depth``. ``group_cols`` lists
    additional columns to group by.
    """
    labeled = recommendations.join(
        targets.as_lookup().withColumn("is_hit", lit(True)), list(KEY_COLUMNS), "left"
    )
    structs_sql = ", ".join(
        f"struct({k} AS k, {targets.rows}L AS targets, "
        f"count_if(k = {k}) AS picks, count_if(k = {k} AND is_hit) AS hits)"
        for k in depths
    )
    return (
        labeled.groupBy(*group_cols)
        .agg(expr(f"array({structs_sql}) AS by_depth"))
        .selectExpr(*group_cols, "inline(by_depth)")
        .selectExpr(
            "*",
            "try_divide(hits, picks) AS pick_precision",
            "try_divide(hits, targets) AS target_recall",
        )
    )
