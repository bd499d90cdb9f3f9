"""All-pairs book similarity tables.

Most book pairs match, so these tables grow quadratically with the catalog size (never with the
number of behavior rows), and the cost is proportional to the output size. Jobs that need only the
top-k neighbors use ``operators.neighbors``, which never builds the pairs.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfmate.functions.metrics import MaskMatch, Metrics, get_partition_metric
from shelfmate.functions.scoring import (
    matches_by_distance,
    matching_pairs,
    pairs_by_rank,
)
from shelfmate.operators.tiles import Profiles, map_tiles
from shelfmate.sources.scratch import Sized

EXACT_MATCH = MaskMatch.exact()


def similar_pairs(
    left: Profiles, right: Profiles, metric: Metrics = EXACT_MATCH
) -> DataFrame:
    """Return matching pairs of left (``book1_id``) and right (``book2_id``) books.

    ``vector_pairs`` counts a pair's matches and ``similarity`` is their mean Jaccard index.
    Self-pairs are excluded.
    """
    return map_tiles(
        left,
        right,
        lambda a, b, partition_id: matching_pairs(
            get_partition_metric(metric, partition_id), a, b
        ),
        _pair_schema(left),
    )


def similar_pairs_with_distance_range(
    profiles: Profiles, metric: MaskMatch = EXACT_MATCH
) -> DataFrame:
    """Return all similar pairs with the ``min_distance`` and ``max_distance`` of their matches."""
    return map_tiles(
        profiles,
        profiles,
        lambda a, b, _: matching_pairs(metric, a, b, extremes=True),
        f"{_pair_schema(profiles)}, min_distance double, max_distance double",
    )


def pairs_by_distance(profiles: Profiles, metric: MaskMatch = EXACT_MATCH) -> DataFrame:
    """Return a vector-level similarity join, aggregated to a count per book pair and distance."""
    schema = "book1_id string, book2_id string, distance double, vector_pairs bigint"
    return map_tiles(
        profiles, profiles, lambda a, b, _: matches_by_distance(metric, a, b), schema
    )


def ranked_pairs(
    profiles: Profiles, metrics_by_partition: Mapping[int, MaskMatch]
) -> DataFrame:
    """Return the similar pairs within each profile partition, using that partition's metric.

    ``block_rank`` is a pair's rank for its first book within one block of candidates, so it never
    exceeds the global rank. Rows are clustered by rank, so a top-k query on the stored table can
    skip nearly all Parquet pages and sort only the remaining rows.
    """
    return map_tiles(
        profiles,
        profiles,
        lambda a, b, partition_id: pairs_by_rank(
            metrics_by_partition[partition_id], a, b
        ),
        f"{_pair_schema(profiles)}, block_rank int",
    )


def similar_pairs_for_books(
    profiles: Profiles, books: Sized, metric: Metrics = EXACT_MATCH
) -> DataFrame:
    """Return the similar pairs that have one of ``books`` on either side."""
    selected = profiles.among(books)
    remaining = profiles.without(books)
    return similar_pairs(selected, profiles, metric).union(
        similar_pairs(remaining, selected, metric)
    )


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row and a copy with ``left_col`` and ``right_col`` swapped, in a single pass."""
    other_cols = [name for name in pairs.columns if name not in (left_col, right_col)]
    stack_sql = f"stack(2, {left_col}, {right_col}, {right_col}, {left_col}) AS ({left_col}, {right_col})"
    return pairs.select(expr(stack_sql), *other_cols)


def _pair_schema(profiles: Profiles) -> str:
    id_type = profiles.frame.schema[profiles.label].dataType.simpleString()
    return f"book1_id {id_type}, book2_id {id_type}, vector_pairs bigint, similarity double"
