"""Similarity metrics for book profiles, computed as matrix products.

Given profiles a and b and a boolean matrix M of matching masks, two books have ``a @ M @ b``
matching vector pairs.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np

MAX_MEASURES = 10
# Sentinel for a match count that overflows bigint. Reported as null in results.
OVERFLOW_COUNT = -1
_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True, eq=False)
class MaskMatch:
    """Match flags and Jaccard indexes for all pairs of non-empty masks.

    Jaccard indexes are integer multiples of 1 / ``unit``. Sums are exact and a mean needs only one
    division, so equal similarities produce identical doubles and rounding cannot break ties.
    """

    admitted: np.ndarray
    index: np.ndarray
    unit: int
    rank_decimals = None

    @classmethod
    def exact(cls, width: int = 5, max_distance: float = 0.8) -> "MaskMatch":
        """Match all ``width``-bit mask pairs with a distance strictly below ``max_distance``."""
        if not 1 <= width <= MAX_MEASURES:
            raise ValueError(f"profiles hold 1 to {MAX_MEASURES} measures, got {width}")
        masks = np.arange(1, 1 << width)
        unit = math.lcm(*range(1, width + 1))
        intersection_sizes = np.bitwise_count(masks[:, None] & masks).astype(np.int64)
        scaled_jaccard = (
            unit * intersection_sizes // np.bitwise_count(masks[:, None] | masks)
        )
        return cls(
            scaled_jaccard > math.floor((1 - Fraction(str(max_distance))) * unit),
            scaled_jaccard,
            unit,
        )

    def found_by(self, signatures: np.ndarray) -> "MaskMatch":
        """Keep only matches whose LSH signatures (one row per mask) collide in any hash table."""
        has_collision = (signatures[:, None, :] == signatures[None, :, :]).any(axis=2)
        return replace(self, admitted=self.admitted & has_collision)

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match count and mean Jaccard index (0 if no matches) for each profile pair."""
        match_weights = self.index * self.admitted
        float_counts = left @ self.admitted @ right.T
        similarity = left @ match_weights @ right.T
        similarity /= np.maximum(float_counts * self.unit, 1)
        may_lose_precision = float_counts >= _MAX_EXACT_DOUBLE_INT // self.unit
        float_counts[may_lose_precision] = 0
        match_counts = float_counts.astype(np.int64)
        if may_lose_precision.any():
            rows = np.flatnonzero(may_lose_precision.any(axis=1))
            columns = np.flatnonzero(may_lose_precision.any(axis=0))
            a = _to_python_ints(left[rows])
            b = _to_python_ints(right[columns]).T
            exact_counts = a @ _to_python_ints(self.admitted) @ b
            match_counts[np.ix_(rows, columns)] = np.where(
                exact_counts < 2**63, exact_counts, OVERFLOW_COUNT
            )
            similarity[np.ix_(rows, columns)] = (
                a
                @ _to_python_ints(match_weights)
                @ b
                / np.maximum(exact_counts * self.unit, 1)
            )
        return match_counts, similarity

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.compare(left, right)[1]

    def may_reach(
        self,
        left: np.ndarray,
        thresholds: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> np.ndarray:
        """Check whether each bounding box could contain a neighbor above each profile's threshold.

        The mean Jaccard index exceeds the threshold if and only if (index - threshold), summed over
        all matches, is positive. That sum is linear in the neighbor's profile, so its maximum is at
        a corner of the box.
        """
        margins = left @ (self.index * self.admitted) / self.unit - thresholds * (
            left @ self.admitted
        )
        return (
            np.maximum(margins, 0) @ upper_bounds.T
            + np.minimum(margins, 0) @ lower_bounds.T
            > 0
        )


class Cosine:
    """Cosine similarity of L2-normalized profiles. Values equal to nine decimals rank as ties."""

    rank_decimals = 9

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left @ right.T

    def may_reach(
        self,
        left: np.ndarray,
        thresholds: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> np.ndarray:
        """Check whether each box's nearest point is close enough for each profile's threshold."""
        deltas = left[:, None, :] - np.clip(
            left[:, None, :], lower_bounds, upper_bounds
        )
        return 1 - (deltas**2).sum(axis=2) / 2 > thresholds


Metric = MaskMatch | Cosine
# Either one metric shared by all profile partitions, or one metric per partition id.
Metrics = Metric | Mapping[int, Metric]


def get_partition_metric(metrics: Metrics, partition_id: int) -> Metric:
    return metrics[partition_id] if isinstance(metrics, Mapping) else metrics


def group_partitions_by_metric(
    metrics: Metrics, partition_ids: Iterable[int]
) -> dict[Metric, list[int]]:
    partitions_by_metric = {}
    for partition_id in partition_ids:
        partitions_by_metric.setdefault(
            get_partition_metric(metrics, partition_id), []
        ).append(partition_id)
    return partitions_by_metric


def _to_python_ints(counts: np.ndarray) -> np.ndarray:
    """Convert counts to arbitrary-precision Python integers so their products are exact."""
    return counts.astype(np.int64).astype(object)
