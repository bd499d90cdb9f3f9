"""Vector match reports for tuning the distance threshold and the number of hash tables.

Vector pair counts are derived from totals per mask pair, without enumerating the pairs. As
elsewhere, a count that overflows a bigint is reported as null, while derived metrics stay exact.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, element_at, expr, posexplode

from shelfmate.functions.literals import mask_lookup_array
from shelfmate.functions.scoring import count_related_books
from shelfmate.operators.features import unpack_profiles
from shelfmate.operators.similarity import EXACT_MATCH
from shelfmate.operators.tiles import Profiles, map_tiles
from shelfmate.sources.scratch import materialize


def distance_histogram(profiles: Profiles) -> DataFrame:
    """Count the ordered vector pairs and book pairs at each Jaccard distance."""
    distances = EXACT_MATCH.unit - EXACT_MATCH.index
    labels = {"distance_60ths": distances, "admitted": EXACT_MATCH.admitted}
    vector_pairs = (
        _count_vector_pairs_by_mask(profiles.frame, **labels)
        .groupBy("distance_60ths", col("admitted").cast("boolean"))
        .agg(F.sum("pairs").alias("pairs"))
        .filter("pairs > 0")
        .withColumn("vector_pairs", col("pairs").try_cast("bigint"))
    )
    relations = {
        int(distance): distances == distance for distance in np.unique(distances)
    }
    book_pairs = count_book_pairs(profiles, dict.fromkeys(profiles.sizes, relations))
    histogram = vector_pairs.join(
        book_pairs.toDF("distance_60ths", "book_pairs"), "distance_60ths"
    )
    return histogram.select("distance_60ths", "vector_pairs", "book_pairs", "admitted")


def recall_report(
    profiles: Profiles, signatures: np.ndarray, table_counts: Sequence[int]
) -> DataFrame:
    """Report LSH recall using a model's first n hash tables, for each n in ``table_counts``."""
    match_types = {
        "true_matches": EXACT_MATCH.admitted,
        "sure_matches": EXACT_MATCH.index == EXACT_MATCH.unit,
        **{
            f"found_{n}": EXACT_MATCH.found_by(signatures[:, :n]).admitted
            for n in table_counts
        },
    }
    sums = [
        expr(f"zeroifnull(sum(if({name} = 1, pairs, 0))) AS {name}")
        for name in match_types
    ]
    stack_args = ", ".join(f"{n}, found_{n}" for n in table_counts)
    count_cols = ("true_matches", "sure_matches", "found_matches")
    return (
        _count_vector_pairs_by_mask(profiles.frame, **match_types)
        .agg(*sums)
        .selectExpr(
            "*",
            f"stack({len(table_counts)}, {stack_args}) AS (hash_tables, found_matches)",
        )
        .selectExpr(
            "hash_tables",
            *(f"try_cast({name} AS bigint) AS {name}" for name in count_cols),
            "try_divide(double(found_matches), double(true_matches)) AS recall",
        )
    )


def count_book_pairs(
    profiles: Profiles, relations: dict[int, dict[int, np.ndarray]]
) -> DataFrame:
    """Count the ordered ``book_pairs`` with a vector pair that satisfies each mask ``relation``.

    Each profile partition has its own numbered ``relations``. Only mask presence matters here, so
    books with the same set of masks are collapsed into one weighted row.
    """
    scope = profiles.scope
    mask_sets = materialize(
        profiles.frame.groupBy(
            *scope, expr("transform(profile, weight -> weight > 0) AS masks")
        )
        .agg(F.min("book_id").alias("book_id"), count("*").alias("books"))
        .selectExpr(
            *scope, "book_id", "transform(masks, has -> if(has, books, 0)) AS profile"
        )
    )
    grouped_profiles = profiles.reduced_to(mask_sets.frame, mask_sets.rows)
    counts = map_tiles(
        grouped_profiles,
        grouped_profiles,
        lambda left, right, partition: count_related_books(
            relations[partition], left, right
        ),
        "relation bigint, book_pairs bigint",
    )
    return counts.groupBy(*scope, "relation").agg(
        F.sum("book_pairs").alias("book_pairs")
    )


def _count_vector_pairs_by_mask(
    profiles: DataFrame, **matrices: np.ndarray
) -> DataFrame:
    """Count cross-book vector ``pairs`` per mask pair, as all pairs minus same-book pairs."""
    weight = col("weight").cast("decimal(19, 0)")
    counts = unpack_profiles(profiles.withColumn("whole", col("profile")))
    mask_pairs = (
        counts.select(
            "mask", "weight", posexplode("whole").alias("place", "other_weight")
        )
        .groupBy("mask", (col("place") + 1).alias("other_mask"))
        .agg(
            F.sum(weight).alias("total"),
            F.sum(weight * col("other_weight")).alias("within"),
        )
    )
    # One row per mask, so this is safe to broadcast regardless of input size.
    other_totals = mask_pairs.filter("mask = other_mask").select(
        "other_mask", col("total").alias("other_total")
    )
    cells = mask_lookup_array(
        col("mask"), np.ones_like(EXACT_MATCH.admitted), **matrices
    )
    return (
        mask_pairs.join(broadcast(other_totals), "other_mask")
        .withColumn("pairs", col("total") * col("other_total") - col("within"))
        .withColumn("cell", element_at(cells, col("other_mask")))
        .select("pairs", "cell.*")
    )
