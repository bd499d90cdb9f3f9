"""Book associations: next-read transitions and association rules mined from user likes."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    lead,
    struct,
)

from shelfmate.operators.cleaning import KEY_COLUMNS, filter_valid_keys
from shelfmate.operators.ordering import top_n_per_key
from shelfmate.sources.scratch import materialize, task_count

_RULES_SCHEMA = "given_books array<string>, book_id string, users bigint, confidence double, lift double"


def next_books(events: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` books started directly after each book, ranked by ``users``.

    ``share`` is the fraction of the book's outgoing transitions. Events are first deduplicated to
    the earliest read per user and book, so duplicate deliveries have no effect and each user has at
    most one row per book.
    """
    reads = filter_valid_keys(events).filter(
        "event_type = 'read' AND event_time IS NOT NULL"
    )
    first_reads = reads.groupBy(*KEY_COLUMNS).agg(
        F.min(struct("event_time", "event_id")).alias("start")
    )
    next_book = lead("book_id").over(Window.partitionBy("uid").orderBy("start"))
    transitions = materialize(
        first_reads.withColumn("next_book_id", next_book)
        .filter("next_book_id IS NOT NULL")
        .groupBy("book_id", "next_book_id")
        .agg(count("*").alias("users"))
    ).frame
    outgoing_totals = transitions.groupBy("book_id").agg(
        F.sum("users").alias("leavers")
    )
    top_transitions = top_n_per_key(
        transitions, ["book_id"], [desc("users"), "next_book_id"], depth
    )
    return top_transitions.join(outgoing_totals, "book_id").selectExpr(
        "book_id", "rank", "next_book_id", "users", "users / leavers AS share"
    )


def rules(likes: DataFrame, min_users: int, min_share: Fraction) -> DataFrame:
    """Mine association rules with FP-Growth, one per ``book_id`` in each frequent itemset.

    The itemset's other books form the antecedent, ``given_books``. ``confidence`` is the fraction
    of users liking those books who also like ``book_id``, and ``lift`` is the confidence divided by
    that book's support among all users with a like. ``likes`` must already be deduplicated.
    """
    spark = likes.sparkSession
    likes = materialize(likes).frame
    num_users = likes.select("uid").distinct().count()
    min_count = max(min_users, math.ceil(num_users * min_share))
    frequent_books = materialize(
        likes.groupBy("book_id").count().filter(f"count >= {min_count}")
    )
    if not frequent_books.rows:
        return spark.createDataFrame([], _RULES_SCHEMA)
    filtered_likes = likes.join(frequent_books.as_lookup(), "book_id", "left_semi")
    baskets = materialize(
        filtered_likes.groupBy("uid").agg(collect_list("book_id").alias("items"))
    )
    # Spark rounds minSupport up to a basket count; subtract 0.5 so it yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / baskets.rows,
        numPartitions=task_count(spark, baskets.rows),
    )
    raw_itemsets = fp_growth.fit(baskets.frame).freqItemsets
    itemsets = materialize(
        raw_itemsets.selectExpr("sort_array(items) AS books", "freq AS users")
    )
    return (
        itemsets.frame.filter("size(books) > 1")
        .withColumn("book_id", explode("books"))
        .withColumn("given_books", array_remove("books", col("book_id")))
        .join(itemsets.as_lookup().toDF("given_books", "given_users"), "given_books")
        .join(frequent_books.as_lookup(), "book_id")
        .withColumn("confidence", col("users") / col("given_users"))
        .withColumn("lift", col("confidence") * num_users / col("count"))
        .select("given_books", "book_id", "users", "confidence", "lift")
    )
