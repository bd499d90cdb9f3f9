"""Algorithms on the nearest-neighbor graph, with edges from ``book_id`` to ``neighbor_id``.

Out-degree is small but in-degree is unbounded, so messages to a book are partially aggregated
before the shuffle. Iterative algorithms truncate their lineage with scratch tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    when,
)

from shelfmate.operators.similarity import symmetrize_pairs
from shelfmate.sources.scratch import Sized, materialize

DAMPING = 0.85
CHECKPOINT_INTERVAL = 5


def find_clusters(books: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster books by mutual edges, returning ``cluster_id`` (minimum id) and size per book."""
    endpoints = greatest("book_id", "neighbor_id"), least("book_id", "neighbor_id")
    mutual = (
        edges.groupBy(*endpoints)
        .count()
        .filter("count = 2")
        .drop("count")
        .toDF("high", "low")
    )
    roots = connected_components(mutual).as_lookup().toDF("book_id", "root")
    members = books.join(roots, "book_id", "left").select(
        "book_id", coalesce("root", "book_id").alias("cluster_id")
    )
    members = materialize(members).frame
    sizes = materialize(
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    return members.join(sizes.as_lookup(), "cluster_id").select(
        *members.columns, "cluster_size"
    )


def connected_components(edges: DataFrame) -> Sized:
    """Map each non-root node to its component's minimum id, given edges with ``high`` > ``low``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so long chains converge in a logarithmic number of iterations.
    """
    while True:
        adjacency = symmetrize_pairs(
            materialize(edges).frame.toDF("node", "other"), "node", "other"
        )
        labels = materialize(
            adjacency.groupBy("node").agg(
                least(col("node"), F.min("other")).alias("least"),
                count("*").alias("degree"),
            ),
            unsettled=count_if((col("least") < col("node")) & (col("degree") > 1)),
        )
        if not labels.figures["unsettled"]:
            return labels.narrow(
                lambda nodes: nodes.filter("least < node").select("node", "least")
            )
        large_star = adjacency.filter("other > node").join(labels.as_lookup(), "node")
        large_star = large_star.select(
            col("other").alias("high"), col("least").alias("low")
        )
        min_neighbors = materialize(
            large_star.groupBy("high").agg(F.min("low").alias("least"))
        )
        small_star = large_star.join(min_neighbors.as_lookup(), "high").select(
            when(col("low") == col("least"), col("high")).otherwise(col("low")), "least"
        )
        edges = small_star.toDF("high", "low").distinct()


def compute_pagerank(books: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Compute each book's PageRank ``score`` after exactly ``iterations`` from a uniform start.

    The neighbor relation is symmetric, so dangling nodes have no incoming edges either. They all
    share one score, so their contribution follows from their count, with no extra pass per step.
    """
    targets = edges.groupBy("book_id").agg(collect_list("neighbor_id").alias("targets"))
    nodes = materialize(books.join(targets, "book_id", "left"), linked=count("targets"))
    uniform_score = 1 / max(1, nodes.rows)
    num_dangling = nodes.rows - nodes.figures["linked"]
    base_score = uniform_score
    scores = nodes.frame.select("book_id", lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - DAMPING + DAMPING * num_dangling * base_score) * uniform_score
        # Add a zero-weight self-loop so that books without incoming edges stay in the result.
        receiver = explode(array_append(coalesce("targets", array()), col("book_id")))
        contrib = when(
            col("receiver") != col("book_id"), col("score") / size("targets")
        )
        scores = (
            scores.join(nodes.as_lookup(), "book_id")
            .withColumn("receiver", receiver)
            .groupBy(col("receiver").alias("book_id"))
            .agg((base_score + DAMPING * F.sum(contrib.otherwise(0.0))).alias("score"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores).frame
    return scores


def shortest_paths(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return the minimum ``hops`` from each book to every other book within ``max_hops``."""
    edges = materialize(edges.select("book_id", "neighbor_id"))
    next_edges = edges.as_lookup().toDF("neighbor_id", "next_id")
    paths = edges.narrow(lambda df: df.withColumn("hops", lit(1)))
    for hops in range(2, max_hops + 1):
        extended = paths.frame.filter(col("hops") == hops - 1).join(
            next_edges, "neighbor_id"
        )
        paths = materialize(
            paths.frame.union(extended.select("book_id", "next_id", lit(hops)))
            .filter("book_id != neighbor_id")
            .groupBy("book_id", "neighbor_id")
            .agg(F.min("hops").alias("hops"))
        )
    return paths.frame
