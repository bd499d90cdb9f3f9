"""Exact nearest neighbor search for catalogs too large for an all-pairs comparison.

Similarity depends only on the normalized profile (``shape``). Books with the same normalized
profile share one query, and only those with the smallest ids can be neighbors. The remaining
candidates are partitioned into regions of similar vectors, each summarized by its bounding box.
The first pass searches a few promising regions to get a lower bound (``floor``) on the similarity
of each book's k-th neighbor. The second pass routes the book only to regions whose bounding box
could meet that bound.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    expr,
    floor,
    get,
    lit,
    size,
    sqrt,
    transform,
)

from shelfmate.functions.literals import typed_literal
from shelfmate.functions.metrics import Metric
from shelfmate.functions.regions import (
    RegionSelector,
    Regions,
    top_k_above_threshold,
    most_promising,
    not_ruled_out,
    route_to_regions,
)
from shelfmate.operators.ordering import add_row_numbers, top_n_per_key
from shelfmate.operators.rankings import RANKING_SCHEMA, cut, merge
from shelfmate.operators.tiles import Profiles, map_tiles
from shelfmate.session import run_concurrently
from shelfmate.sources.scratch import Sized, materialize

# Regions grow beyond REGION_BOOKS to cap their number, so their summaries fit in every task.
REGION_BOOKS = 512
MAX_REGIONS = 4096
# Normalized profiles are sorted by their largest components, each quantized into this many steps.
LEADING_COMPONENTS = 4
COMPONENT_STEPS = 8
# Subtracted from lower bounds; exceeds any shift from floating-point error or rank rounding.
LOWER_BOUND_MARGIN = 1e-8


def nearest(
    books: Profiles, candidates: Profiles, depth: int, metric: Metric
) -> DataFrame:
    """Return the ``depth`` most similar ``candidates`` for each book, excluding the book itself."""
    scope = books.scope
    keys = [*books.scope, "book_id"]
    # Fetch one extra neighbor, since a shared ranking may include the book itself.
    reach = depth + 1
    normalized = _with_normalized_profile(books.frame)
    deduplicated = top_n_per_key(normalized, [*scope, "shape"], ["book_id"], 1)
    distinct_profiles, (region_profiles, regions) = run_concurrently(
        normalized.sparkSession,
        lambda: materialize(deduplicated.select(*keys, "profile", "shape")),
        lambda: _partition_into_regions(candidates, reach),
    )
    if not regions:
        return normalized.sparkSession.createDataFrame(
            [], books.with_scope(RANKING_SCHEMA)
        )
    partition_by_region = np.zeros(regions.ids.max() + 1, int)
    partition_by_region[regions.ids] = regions.parts
    partition_id = get(
        typed_literal(partition_by_region.tolist(), "array<int>"), "region"
    )

    def search_regions(queries: Sized, selector: RegionSelector) -> DataFrame:
        routed = _with_lower_bound_appended(
            queries, books.within, len(regions.ids)
        ).mapInArrow(
            lambda batches: route_to_regions(batches, metric, regions, selector),
            "region int, book_id string, profile array<double>",
        )
        tile_rankings = map_tiles(
            _materialize_by_region(routed),
            region_profiles,
            lambda a, b, _: top_k_above_threshold(metric, reach, a, b),
            RANKING_SCHEMA,
        )
        tile_rankings = tile_rankings.filter("size(ranked) > 0").withColumns(
            dict.fromkeys(scope, partition_id)
        )
        return cut(merge(tile_rankings, keys, metric.rank_decimals), reach)

    first_pass = search_regions(
        distinct_profiles.narrow(lambda rows: rows.withColumn("floor", lit(0.0))),
        most_promising,
    )
    kth_similarity = first_pass.selectExpr(
        *keys, f"-get(ranked, {reach - 1}).negated AS last"
    )
    lower_bound_sql = f"greatest(last - {LOWER_BOUND_MARGIN}, 0) AS floor"
    with_bounds = distinct_profiles.frame.join(kth_similarity, keys, "left").selectExpr(
        *keys, "profile", lower_bound_sql
    )
    second_pass = search_regions(materialize(with_bounds), not_ruled_out)
    shared_rankings = materialize(
        second_pass.join(distinct_profiles.frame, keys).select(
            *scope, "shape", "ranked"
        )
    )
    exclude_self_sql = "filter(ranked, entry -> entry.book_id != book_id) AS ranked"
    book_rankings = normalized.join(
        shared_rankings.as_lookup(), [*scope, "shape"]
    ).selectExpr(*keys, exclude_self_sql)
    return cut(book_rankings, depth)


def _materialize_by_region(rows: DataFrame) -> Profiles:
    stored_df = materialize(rows).frame
    return Profiles(
        stored_df, dict(stored_df.groupBy("region").count().collect()), "region"
    )


def _with_normalized_profile(profiles: DataFrame) -> DataFrame:
    """Add the L2-normalized profile as the ``shape`` column."""
    unit_vector = aggregate(
        col("profile").cast("array<double>"),
        lit(0.0),
        lambda acc, x: acc + x * x,
        lambda sum_of_squares: transform("profile", lambda x: x / sqrt(sum_of_squares)),
    )
    return profiles.withColumn("shape", unit_vector)


def _partition_into_regions(
    candidates: Profiles, reach: int
) -> tuple[Profiles, Regions | None]:
    scope = candidates.scope
    pruned = materialize(
        top_n_per_key(
            _with_normalized_profile(candidates.frame),
            [*scope, "shape"],
            ["book_id"],
            reach,
        ),
        width=F.max(size("shape")),
    )
    components_sql = (
        "sort_array(transform(shape, (share, at) -> struct(share, at)), false)"
    )
    leading_sql = f"slice({components_sql}, 1, {LEADING_COMPONENTS})"
    quantized_sql = (
        f"of.at * {COMPONENT_STEPS + 1} + floor(of.share * {COMPONENT_STEPS})"
    )
    locality_key = expr(f"transform({leading_sql}, of -> {quantized_sql})")
    ordered = add_row_numbers(
        pruned.frame.withColumn("locality", locality_key),
        [*scope, "locality", "book_id"],
        "place",
    )
    region_size = max(REGION_BOOKS, math.ceil(pruned.rows / MAX_REGIONS))
    partition_id = col(candidates.within) if candidates.within else lit(0)
    # Both terms are non-decreasing in sort order, so each partition also starts a new region.
    region_id = (floor(col("place") / region_size) + partition_id).cast("int")
    region_profiles = _materialize_by_region(
        ordered.frame.withColumn("region", region_id).drop("locality")
    )
    if not pruned.rows:
        return region_profiles, None
    components = [col("shape")[i] for i in range(pruned.figures["width"])]
    summary_aggs = [array(*map(agg_fn, components)) for agg_fn in (avg, F.min, F.max)]
    summaries = (
        region_profiles.frame.groupBy("region")
        .agg(F.min(partition_id), *summary_aggs)
        .collect()
    )
    return region_profiles, Regions(*map(np.array, zip(*summaries)))


def _with_lower_bound_appended(
    queries: Sized, within: str | None, region_count: int
) -> DataFrame:
    return queries.spread("book_id", fan_out=region_count).selectExpr(
        f"{within or 0} AS part",
        "book_id",
        "book_id AS label",
        "array_append(CAST(profile AS array<double>), floor) AS profile",
    )
