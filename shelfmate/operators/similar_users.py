"""Top-k similar users by liked books, without a quadratic self-join on popular books.

The top similarities are exact; only tie-breaking among equally similar users is unspecified.
Identical sets of liked books are deduplicated first. Two searches then cover all pairs of sets:

- Small sets are bucketed by each of their subsets. Among the sets that share exactly a given
  subset with a query set, the smallest are the most similar, so a bucket keeps only those.
- Pairs with a large set use prefix filtering and are matched on their rarest common book. A set
  probes its books from rarest to most popular, and stops once the remaining books cannot beat its
  lower bound (``floor``), the k-th best similarity so far. Popular books are thus rarely probed.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfmate.functions.overlaps import top_similar_sets
from shelfmate.operators.ordering import top_n_per_key
from shelfmate.operators.rankings import RANKING_SCHEMA, unpack
from shelfmate.sources.scratch import Sized, materialize, task_count

# These settings affect performance only, not results.
MAX_SMALL_SET_SIZE = 6
SETS_PER_BLOCK = 1024
# Lower bounds are tightened once, after every set has probed this many of its books.
INITIAL_PREFIX_LENGTH = 2


def similar_users(likes: DataFrame, count: int, min_index: float) -> DataFrame:
    """Return up to ``count`` similar users per user, with a Jaccard index above ``min_index``."""
    likes = materialize(likes).frame
    fingerprint_fields = (
        bit_xor(xxhash64(lit(salt), "book_id")).alias(salt) for salt in ("high", "low")
    )
    users = materialize(
        likes.groupBy("uid").agg(struct(*fingerprint_fields).alias("fingerprint"))
    )
    # Each set is identified by its smallest uid and keeps enough users to fill any user's list.
    max_candidates = count + 1
    sets = materialize(
        top_n_per_key(users.frame, ["fingerprint"], ["uid"], max_candidates)
        .groupBy("fingerprint")
        .agg(F.min("uid").alias("set_id"), collect_list("uid").alias("uids"))
    )
    similar_sets = _find_similar_sets(
        _sort_books_by_frequency(likes, sets), count, min_index
    )
    similar_sets = similar_sets.union(sets.frame.selectExpr("set_id", "set_id", "1D"))

    entries_sql = (
        "transform(uids, other_uid -> struct(-similarity AS negated, other_uid))"
    )
    candidates = materialize(
        similar_sets.join(
            sets.as_lookup().selectExpr("set_id AS other_id", "uids"), "other_id"
        )
        .groupBy("set_id")
        .agg(
            expr(
                f"slice(sort_array(flatten(collect_list({entries_sql}))), 1, {max_candidates}) AS offers"
            )
        )
        .join(sets.as_lookup().select("set_id", "fingerprint"), "set_id")
    )
    exclude_self_sql = (
        f"slice(filter(offers, offer -> offer.other_uid != uid), 1, {count})"
    )
    return (
        users.spread("uid", fan_out=count)
        .join(candidates.as_lookup(), "fingerprint")
        .selectExpr("uid", f"posexplode({exclude_self_sql}) AS (at, offer)")
        .selectExpr(
            "uid", "at + 1 AS rank", "offer.other_uid", "-offer.negated AS similarity"
        )
    )


def _sort_books_by_frequency(likes: DataFrame, sets: Sized) -> Sized:
    """Return the ``size`` and hashed ``books`` of each ``set_id``, by ascending like count."""
    like_counts = materialize(likes.groupBy("book_id").count())
    sorted_books_sql = (
        "sort_array(collect_list(struct(count, xxhash64(book_id) AS book))).book"
    )
    return materialize(
        likes.toDF("set_id", "book_id")
        .join(sets.as_lookup(), "set_id", "left_semi")
        .join(like_counts.as_lookup(), "book_id")
        .groupBy("set_id")
        .agg(expr("int(count(*)) AS size"), expr(f"{sorted_books_sql} AS books")),
        large=count_if(col("size") > MAX_SMALL_SET_SIZE),
    )


def _find_similar_sets(sets: Sized, count: int, min_index: float) -> DataFrame:
    """Return the top ``count`` matches (``other_id``, ``similarity``) for each ``set_id``.

    A pair may be underestimated when matched on a partial intersection or on a book other than its
    rarest common one. On the correct key it is either scored exactly or outranked by ``count``
    other pairs, so no underestimate remains in the result.
    """

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        deduplicated = pairs.groupBy("set_id", "other_id").agg(
            F.max("similarity").alias("similarity")
        )
        order_by = [desc("similarity"), "other_id"]
        return materialize(
            top_n_per_key(deduplicated, ["set_id"], order_by, count)
        ).frame

    top_pairs = select_top_pairs(_find_small_set_pairs(sets, count, min_index))
    for first, end in pairwise(
        (0, INITIAL_PREFIX_LENGTH, math.inf) if sets.figures["large"] else ()
    ):
        lower_bounds = top_pairs.filter(f"rank = {count}").selectExpr(
            "set_id", "similarity AS floor"
        )
        with_bounds = sets.frame.join(lower_bounds, "set_id", "left").fillna(
            min_index, ["floor"]
        )
        large_set_pairs = _find_large_set_pairs(
            with_bounds, count, min_index, first, end
        )
        top_pairs = select_top_pairs(top_pairs.drop("rank").union(large_set_pairs))
    return top_pairs.drop("rank")


def _find_small_set_pairs(sets: Sized, count: int, min_index: float) -> DataFrame:
    """Find similar pairs of small sets by joining on shared subsets.

    A full bucket guarantees enough sets at least as similar as its last candidate, which gives a
    lower bound for pruning.
    """
    subset_hashes = (
        f"if(getbit(subset, {i}) = 1, books[{i}], 0)" for i in range(MAX_SMALL_SET_SIZE)
    )
    small_sets = sets.narrow(lambda df: df.filter(f"size <= {MAX_SMALL_SET_SIZE}"))
    buckets = (
        small_sets.spread("set_id", fan_out=2**MAX_SMALL_SET_SIZE)
        .withColumn("subset", expr("explode(sequence(1, shiftleft(1, size) - 1))"))
        .selectExpr(
            "set_id",
            "size",
            f"{' ^ '.join(subset_hashes)} AS bucket",
            "bit_count(subset) AS shared",
        )
    )
    sorted_candidates = expr(
        "sort_array(collect_list(struct(size AS other_size, set_id AS other_id)))"
    )
    bucket_candidates = materialize(
        top_n_per_key(buckets, ["bucket"], ["size", "set_id"], count + 1)
        .groupBy("bucket")
        .agg(sorted_candidates.alias("offers"))
        .filter("size(offers) > 1")
    )
    lower_bound = expr(f"shared / (size + get(offers, {count}).other_size - shared)")
    return (
        buckets.join(bucket_candidates.as_lookup(), "bucket")
        .withColumn(
            "floor", zeroifnull(F.max(lower_bound).over(Window.partitionBy("set_id")))
        )
        .selectExpr("set_id", "size", "shared", "floor", "inline(offers)")
        .withColumn("similarity", expr("shared / (size + other_size - shared)"))
        .filter(
            f"set_id != other_id AND similarity > {min_index}D AND similarity >= floor"
        )
        .select("set_id", "other_id", "similarity")
    )


def _find_large_set_pairs(
    sets: DataFrame, count: int, min_index: float, first: int, end: float
) -> DataFrame:
    """Find the top pairs involving a large set by probing book positions in ``[first, end)``.

    Each book has one bucket for large candidate sets and one for small ones. Buckets are split
    into tiles of bounded size, and a tile returns only the top matches for each probing set.
    """
    is_large = col("size") > MAX_SMALL_SET_SIZE
    # Upper bound on a pair's similarity if this is its rarest common book.
    upper_bound = expr(f"(size - at) / greatest(size, {MAX_SMALL_SET_SIZE + 1})")
    should_probe = (
        (col("at") >= first) & (col("at") < end) & (upper_bound > col("floor"))
    )
    roles = expr(
        "stack(3, false, is_large, true, true, true, false) AS (is_asking, for_large)"
    )
    entries = (
        sets.select("*", posexplode("books").alias("at", "book"))
        .filter(upper_bound > min_index)
        .withColumns({"is_large": is_large, "asks": should_probe})
        .select("*", roles)
        .filter("NOT is_asking OR asks AND (for_large OR is_large)")
    )
    bucket_keys = ["book", "for_large"]
    bucket_stats = materialize(
        entries.groupBy(bucket_keys)
        .agg(
            count_if("is_asking").alias("asking"),
            expr("count_if(NOT is_asking) AS offered"),
            F.sum("size").alias("all_sizes"),
        )
        .filter("asking > 0 AND offered > 0"),
        cells=expr("sum(double(asking) * offered)"),
    )

    block_sql = (
        f"pmod(hash(set_id), ceil(if(is_asking, asking, offered) / {SETS_PER_BLOCK}))"
    )
    other_blocks_sql = (
        f"sequence(0, (if(is_asking, offered, asking) - 1) div {SETS_PER_BLOCK})"
    )
    tile_sql = (
        "if(is_asking, array(block, other_block), array(other_block, block)) AS tile"
    )
    # Avoid shuffling a very large set to buckets whose other sets combined are too small to match.
    other_sizes = expr("all_sizes - size * if(asks AND is_large AND for_large, 2, 1)")
    suffix_sql = "slice(books, at + 2, size) AS rest"
    ranked = (
        entries.join(bucket_stats.as_lookup(), bucket_keys)
        .filter(other_sizes > min_index * col("size"))
        .withColumn("block", expr(block_sql))
        .withColumn("other_block", explode(expr(other_blocks_sql)))
        .selectExpr(
            *bucket_keys, tile_sql, "is_asking", "set_id", "size", "floor", suffix_sql
        )
        .repartition(
            task_count(sets.sparkSession, bucket_stats.figures["cells"] or 0),
            *bucket_keys,
            "tile",
        )
        .groupBy(*bucket_keys, "tile")
        .applyInArrow(lambda table: top_similar_sets(table, count), RANKING_SCHEMA)
    )
    return unpack(ranked).select("book_id", "neighbor_id", "similarity")
