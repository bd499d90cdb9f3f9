"""Kernels that compute matching pairs, top-k neighbors or pair counts for two profile blocks.

Spark assigns block pairs to tasks (see ``operators.tiles``).
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.functions.blocks import Block, build_rankings
from shelfmate.functions.metrics import OVERFLOW_COUNT, Cosine, MaskMatch, Metric

_COLUMNS_PER_SET = 16


def matching_pairs(
    metric: MaskMatch, left: Block, right: Block, extremes: bool = False
) -> dict:
    """Return matching pairs of distinct books, optionally with their min and max distances."""
    match_counts, similarity = metric.compare(left.profiles, right.profiles)
    match_counts[self_pair_indices(left, right)] = 0
    pair_indices = np.nonzero(match_counts)
    pairs = _gather_pairs(pair_indices, left, right, match_counts, similarity)
    if extremes:
        jaccard_levels = np.unique(metric.index[metric.admitted])
        distances = (metric.unit - jaccard_levels) / metric.unit
        has_match = np.stack(
            [
                _relation_matrix(metric.index == level, left, right)[pair_indices]
                for level in jaccard_levels
            ]
        )
        pairs["min_distance"] = distances[::-1][has_match[::-1].argmax(axis=0)]
        pairs["max_distance"] = distances[has_match.argmax(axis=0)]
    return pairs


def pairs_by_rank(metric: MaskMatch, left: Block, right: Block) -> dict:
    """Return matching pairs ordered by ``block_rank``, their similarity rank per left book."""
    match_counts, similarity = metric.compare(left.profiles, right.profiles)
    similarity[self_pair_indices(left, right)] = 0
    order = np.argsort(-similarity, axis=1, kind="stable")
    neighbor_counts = np.count_nonzero(similarity, axis=1)
    ranks, rows = np.nonzero(np.arange(len(right.ids))[:, None] < neighbor_counts)
    pairs = _gather_pairs(
        (rows, order[rows, ranks]), left, right, match_counts, similarity
    )
    return pairs | {"block_rank": ranks.astype(np.int32) + 1}


def matches_by_distance(metric: MaskMatch, left: Block, right: Block) -> dict:
    """Count the matching vector pairs at each distance for every pair of distinct books."""
    jaccard_levels = np.unique(metric.index[metric.admitted])
    level_metrics = (
        replace(metric, admitted=metric.admitted & (metric.index == level))
        for level in jaccard_levels
    )
    counts = np.stack(
        [
            level_metric.compare(left.profiles, right.profiles)[0]
            for level_metric in level_metrics
        ]
    )
    counts[:, *self_pair_indices(left, right)] = 0
    level_indices, rows, columns = np.nonzero(counts)
    return {
        "book1_id": left.ids.take(rows),
        "book2_id": right.ids.take(columns),
        "distance": (metric.unit - jaccard_levels[level_indices]) / metric.unit,
        "vector_pairs": _to_nullable_counts(counts[level_indices, rows, columns]),
    }


def best_neighbors(metric: Metric, k: int, left: Block, right: Block) -> dict:
    """Return each left book's top ``k`` right books, excluding itself. Ties go to smaller ids."""
    similarity = metric.similarity(left.profiles, right.profiles)
    similarity[self_pair_indices(left, right)] = 0
    return rank_top_k_cells(similarity, metric.rank_decimals, k, left, right)


def rank_top_k_cells(
    similarity: np.ndarray, decimals: int | None, k: int, left: Block, right: Block
) -> dict:
    """Build each left book's ranking from the ``k`` largest positive scores in its row."""
    rows, columns = top_k_indices(similarity, decimals, k)
    rankings = build_rankings(
        rows, columns, similarity[rows, columns], len(left.ids), right.ids, k
    )
    return {"book_id": left.ids, "ranked": rankings}


def top_k_dot_products(k: int, left: Block, right: Block) -> dict:
    """Return each left profile's top ``k`` right profiles by positive dot product."""
    return rank_top_k_cells(
        left.profiles @ right.profiles.T, Cosine.rank_decimals, k, left, right
    )


def top_k_indices(
    similarity: np.ndarray, decimals: int | None, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, columns) of each row's top ``k`` positive scores, sorted by row, then rank."""
    # A score just below the threshold may still tie with it after rounding.
    thresholds = _top_k_lower_bounds(similarity, k) - (
        0 if decimals is None else 2 / 10**decimals
    )
    is_candidate = similarity >= np.maximum(thresholds, np.nextafter(0, 1))
    rows, columns = np.divmod(np.flatnonzero(is_candidate), similarity.shape[1])
    scores = similarity[rows, columns]
    sort_keys = scores if decimals is None else np.floor(scores * 10**decimals + 0.5)
    columns = columns[np.lexsort((-sort_keys, rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], columns[in_top_k]


def self_pair_indices(left: Block, right: Block) -> tuple[np.ndarray, np.ndarray]:
    right_indices = pc.index_in(left.ids, value_set=right.ids).fill_null(-1).to_numpy()
    rows = np.flatnonzero(right_indices >= 0)
    return rows, right_indices[rows]


def count_related_books(
    relations: dict[int, np.ndarray], left: Block, right: Block
) -> dict:
    """For each mask relation, count the pairs of distinct books that have a related vector pair.

    Here each profile represents a group of books, and all its non-zero entries hold the group size.
    """
    left_counts, right_counts = (
        side.profiles.max(axis=1).astype(np.int64) for side in (left, right)
    )
    pair_counts = np.outer(left_counts, right_counts)
    rows, columns = self_pair_indices(left, right)
    pair_counts[rows, columns] -= left_counts[rows]
    return {
        "relation": list(relations),
        "book_pairs": [
            pair_counts[_relation_matrix(mask_relation, left, right)].sum()
            for mask_relation in relations.values()
        ],
    }


def _top_k_lower_bounds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's k-th largest score, using maxima of small column sets."""
    num_rows, num_columns = scores.shape
    set_size = max(1, min(_COLUMNS_PER_SET, num_columns // (4 * k)))
    num_sets = num_columns // set_size
    set_maxima = (
        scores[:, : num_sets * set_size]
        .reshape(num_rows, set_size, num_sets)
        .max(axis=1)
    )
    kth = max(0, num_sets - k)
    return np.partition(set_maxima, kth, axis=1)[:, kth, None]


def _gather_pairs(
    pair_indices: tuple,
    left: Block,
    right: Block,
    match_counts: np.ndarray,
    similarity: np.ndarray,
) -> dict:
    return {
        "book1_id": left.ids.take(pair_indices[0]),
        "book2_id": right.ids.take(pair_indices[1]),
        "vector_pairs": _to_nullable_counts(match_counts[pair_indices]),
        "similarity": similarity[pair_indices],
    }


def _to_nullable_counts(match_counts: np.ndarray) -> pa.Array:
    return pa.array(match_counts, mask=match_counts == OVERFLOW_COUNT)


def _relation_matrix(
    mask_relation: np.ndarray, left: Block, right: Block
) -> np.ndarray:
    """Flag the book pairs with at least one vector pair whose masks satisfy ``mask_relation``."""
    related_masks = (left.profiles @ mask_relation > 0).astype(np.float32)
    return related_masks @ (right.profiles > 0).astype(np.float32).T > 0
