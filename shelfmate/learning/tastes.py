"""Random-walk collaborative filtering, an alternative to behavior-profile similarity.

A transition goes from a book through one of its readers to another book. A user's scores are the
summed transition probabilities from the books they have interacted with. The transition matrix is
never materialized. Subspace iteration finds its leading factors in passes over the rows, so every
interaction is used, and the cost is linear regardless of history length.

When the book vectors are small enough to broadcast, they are replicated to blocks of users, and no
per-user vector or ranking is shuffled or stored. Larger catalogs get the same results through joins
and tiled scoring.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, count_if, expr, lit

from shelfmate.functions import factors
from shelfmate.functions.histories import top_unseen_books, sum_reader_vectors
from shelfmate.functions.metrics import Cosine
from shelfmate.functions.scoring import top_k_dot_products
from shelfmate.operators import lists, neighbors
from shelfmate.operators.cleaning import KEY_COLUMNS
from shelfmate.operators.feeds import filter_new_keys
from shelfmate.operators.picks import recommend_per_seed
from shelfmate.operators.shelves import build_history
from shelfmate.operators.tiles import Profiles
from shelfmate.sources.scratch import (
    MAX_TASKS,
    Sized,
    materialize,
    compute_table_stats,
    task_count,
)
from shelfmate.sources.warehouse import Warehouse

# Each book's reader ``count`` and two factor vectors. A transition probability is the dot product
# of the source book's ``leads`` and the target book's ``draws``.
BOOK_FACTORS = "book_factors"
NUM_FACTORS = 32
NUM_ITERATIONS = 3
# Approximate number of (uid, book_id) rows held in memory at once.
BLOCK_ROWS = 500_000

# Eigenvalues at or below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-10


def distinct_interactions(behavior: DataFrame) -> DataFrame:
    """Materialize the distinct (uid, book_id) pairs, which are all the other functions need."""
    return materialize(behavior.select(*KEY_COLUMNS).distinct()).frame


def train(
    interactions: DataFrame,
    path: str,
    rank: int = NUM_FACTORS,
    passes: int = NUM_ITERATIONS,
    seed: int = 0,
) -> None:
    random_signs = (f"sign(xxhash64({seed}, {i}, book_id))" for i in range(rank))
    books = interactions.select("book_id").distinct()
    basis = materialize(
        books.selectExpr("book_id", f"array({', '.join(random_signs)}) AS vector")
    )
    propagated = _power_iteration_step(interactions, basis, rank)
    for _ in range(passes - 1):
        basis = _orthonormalize(propagated, rank)
        propagated = _power_iteration_step(interactions, basis, rank)
    model = propagated.frame.withColumnRenamed("vector", "leads").join(
        basis.frame, "book_id"
    )
    target_factors = "transform(vector, value -> value * weight) AS draws"
    warehouse = Warehouse(interactions.sparkSession, path)
    warehouse.overwrite(
        BOOK_FACTORS, model.selectExpr("book_id", "count", "leads", target_factors)
    )


def recommend(interactions: DataFrame, path: str, size: int = 10) -> DataFrame:
    """Return ``size`` unseen books per user, best first, padding short lists with popular books."""
    book_factors = Warehouse(interactions.sparkSession, path).read(BOOK_FACTORS)
    model = compute_table_stats(book_factors, rank=F.max(F.size("leads")))
    top_books = _recommend_unseen(interactions, model, model.figures["rank"] or 1, size)
    scored = materialize(top_books, short=count_if(F.size("books") < size))
    full_lists = scored.frame.filter(F.size("books") == size).toDF(
        "uid", "recommended_books"
    )
    if not scored.figures["short"]:
        return full_lists
    short_lists = materialize(scored.frame.filter(F.size("books") < size))
    excluded = materialize(
        interactions.join(short_lists.as_lookup(), "uid", "left_semi")
    ).frame
    popular = lists.popular_lists(
        short_lists.frame, excluded, book_factors.select("book_id", "count"), size
    )
    padded = F.slice(array_union("books", "recommended_books"), 1, size)
    return full_lists.union(
        popular.join(short_lists.as_lookup(), "uid").select("uid", padded)
    )


def holdout_interactions(interactions: DataFrame, later_behavior: DataFrame) -> Sized:
    """Return the distinct new (uid, book_id) pairs in ``later_behavior``, for known books only."""
    known_books = materialize(interactions.select("book_id").distinct())
    new_keys = filter_new_keys(
        later_behavior.select(*KEY_COLUMNS).distinct(), interactions
    )
    return materialize(new_keys.join(known_books.as_lookup(), "book_id", "left_semi"))


def with_hits(recommendations: DataFrame, targets: Sized) -> DataFrame:
    """Add per-user counts of ``targets`` and ``hits``, the targets that were recommended."""
    recommended_pairs = recommendations.selectExpr(
        "uid", "explode(recommended_books) AS book_id"
    )
    hits = recommended_pairs.join(
        targets.as_lookup(), list(KEY_COLUMNS), "left_semi"
    ).selectExpr("uid", "true")
    counts = (
        targets.frame.selectExpr("uid", "false AS is_hit")
        .union(hits)
        .groupBy("uid")
        .agg(expr("count_if(NOT is_hit) AS targets"), expr("count_if(is_hit) AS hits"))
    )
    return recommendations.join(counts, "uid", "left").fillna(0, ["targets", "hits"])


def _recommend_unseen(
    interactions: DataFrame, model: Sized, rank: int, size: int
) -> DataFrame:
    """Return up to ``size`` unseen ``books`` with a positive score per user, best first."""
    if model.fits_broadcast():
        return _group_by_user_block(interactions, model, "leads", "draws").applyInArrow(
            lambda block: top_unseen_books(block, rank, size),
            "uid string, books array<string>",
        )
    user_vector = _scaled_vector_sum("leads", rank, scale="1").alias("profile")
    users = materialize(
        interactions.join(model.as_lookup(), "book_id", "left")
        .groupBy("uid")
        .agg(user_vector)
    )
    user_profiles = Profiles.of(users.narrow(lambda df: df.toDF("book_id", "profile")))
    book_profiles = Profiles.of(
        model.narrow(lambda df: df.selectExpr("book_id", "draws AS profile"))
    )

    # Treat each user as their own single seed, whose neighbors are the books ranked by dot product.
    def rank_books(depth: int, seeds: Sized | None) -> DataFrame:
        queries = user_profiles.among(seeds) if seeds else user_profiles
        return neighbors.find_neighbors_by_tile(
            queries,
            book_profiles,
            lambda a, b, _: top_k_dot_products(depth, a, b),
            depth,
            Cosine.rank_decimals,
        )

    recommendations = recommend_per_seed(
        build_history(users.frame.selectExpr("uid", "uid AS book_id"), interactions),
        rank_books,
        size,
    )
    return recommendations.per_seed().selectExpr(
        "uid", "coalesce(recommended_books, array()) AS books"
    )


def _power_iteration_step(interactions: DataFrame, basis: Sized, rank: int) -> Sized:
    """Compute each book's mean ``vector`` over its transition targets, and their total ``weight``."""
    mean_vector = _scaled_vector_sum("vector", rank, scale="sum(weight)").alias(
        "vector"
    )
    by_book = _partial_reader_sums(interactions, basis, rank).groupBy("book_id")
    return materialize(
        by_book.agg(
            mean_vector, F.sum("weight").alias("weight"), F.sum("count").alias("count")
        )
    )


def _partial_reader_sums(interactions: DataFrame, basis: Sized, rank: int) -> DataFrame:
    """Return partial sums of ``vector``, ``weight`` and ``count`` over each book's readers.

    Co-occurrence in a long history is a weaker signal, so each reader's contribution is divided by
    the square root of their history length.
    """
    if basis.fits_broadcast():
        return _group_by_user_block(interactions, basis, "vector").applyInArrow(
            lambda block: sum_reader_vectors(block, rank),
            "book_id string, vector array<double>, weight double, count bigint",
        )
    sqrt_count = "sqrt(count(*))"
    users = materialize(
        interactions.join(basis.as_lookup(), "book_id")
        .groupBy("uid")
        .agg(
            _scaled_vector_sum("vector", rank, scale=sqrt_count).alias("vector"),
            expr(f"{sqrt_count} AS weight"),
        )
    )
    return interactions.join(users.as_lookup(), "uid").withColumn("count", lit(1))


def _group_by_user_block(
    interactions: DataFrame, books: Sized, *vector_cols: str
) -> GroupedData:
    """Hash users into blocks and replicate the book rows, flagged ``is_book``, to each block.

    A history has no duplicate books, so even the longest adds no more rows than the catalog does.
    """
    num_rows = interactions.count()
    num_blocks = max(
        task_count(interactions.sparkSession, num_rows),
        math.ceil(num_rows / BLOCK_ROWS),
    )
    user_rows = interactions.selectExpr(
        *KEY_COLUMNS, "false AS is_book", f"pmod(hash(uid), {num_blocks}) AS block"
    )
    replicated_books = books.frame.selectExpr(
        "book_id",
        *vector_cols,
        "true AS is_book",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    # Spark converts long runs of null arrays to Arrow many times slower than empty ones.
    user_rows = user_rows.withColumns(dict.fromkeys(vector_cols, array()))
    combined = user_rows.unionByName(replicated_books, allowMissingColumns=True)
    return combined.repartitionById(min(num_blocks, MAX_TASKS), "block").groupBy(
        "block"
    )


def _orthonormalize(books: Sized, rank: int) -> Sized:
    """Return a basis of the same subspace that is orthonormal under the weighted inner product."""
    partial_products = books.frame.mapInArrow(
        factors.weighted_products, "cell bigint, value double"
    )
    gram = np.zeros((rank, rank))
    for flat_idx, value in partial_products.groupBy("cell").sum("value").collect():
        gram.flat[flat_idx] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues[eigenvalues <= _EPSILON * eigenvalues[-1]] = np.inf
    whitened = factors.times("vector", eigenvectors / np.sqrt(eigenvalues))
    return materialize(books.frame.select("book_id", whitened.alias("vector")))


def _scaled_vector_sum(vector: str, rank: int, scale: str) -> Column:
    """Build an aggregate that sums vectors element-wise and divides by the ``scale`` expression."""
    sums = (f"zeroifnull(sum({vector}[{i}])) / {scale}" for i in range(rank))
    return expr(f"array({', '.join(sums)})")
