"""Executor-side routing of profiles to search regions for ``operators.region_search``.

Each query profile has one extra trailing component: the similarity threshold a neighbor must meet.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmate.functions.blocks import Batches, Block
from shelfmate.functions.metrics import Metric
from shelfmate.functions.scoring import rank_top_k_cells

FIRST_PASS_REGIONS = 3
# Scales a normalized centroid up to approximate a profile of counts.
CENTER_WEIGHT = 1000


class Regions(NamedTuple):
    """Each region's id, partition id, and the centroid and bounds of its normalized profiles."""

    ids: np.ndarray
    parts: np.ndarray
    centers: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


# Returns a boolean matrix of the regions to search for each profile in a block.
RegionSelector = Callable[[Metric, Block, Regions], np.ndarray]


def most_promising(metric: Metric, block: Block, regions: Regions) -> np.ndarray:
    centroid_similarity = metric.similarity(
        _split_profiles_and_thresholds(block)[0],
        np.rint(regions.centers * CENTER_WEIGHT),
    )
    selected = np.zeros(centroid_similarity.shape, bool)
    np.put_along_axis(
        selected, np.argsort(-centroid_similarity)[:, :FIRST_PASS_REGIONS], True, axis=1
    )
    return selected


def not_ruled_out(metric: Metric, block: Block, regions: Regions) -> np.ndarray:
    return metric.may_reach(
        *_split_profiles_and_thresholds(block), regions.lows, regions.highs
    )


def route_to_regions(
    batches: Batches, metric: Metric, regions: Regions, select_regions: RegionSelector
) -> Batches:
    """Replicate each profile to the regions selected for it within its partition."""
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for partition_id in np.intersect1d(partition_ids, regions.parts):
            partition_regions = Regions(
                *(values[regions.parts == partition_id] for values in regions)
            )
            for chunk in Block.of(
                pa.table(batch).filter(partition_ids == partition_id)
            ).strips(len(partition_regions.ids)):
                rows, region_indices = np.nonzero(
                    select_regions(metric, chunk, partition_regions)
                )
                replicated_profiles = chunk.profiles[rows]
                offsets = (
                    np.arange(len(rows) + 1, dtype=np.int32)
                    * replicated_profiles.shape[1]
                )
                yield pa.record_batch(
                    {
                        "region": partition_regions.ids[region_indices].astype(
                            np.int32
                        ),
                        "book_id": chunk.ids.take(rows),
                        "profile": pa.ListArray.from_arrays(
                            offsets, replicated_profiles.ravel()
                        ),
                    }
                )


def top_k_above_threshold(metric: Metric, k: int, left: Block, right: Block) -> dict:
    profiles, thresholds = _split_profiles_and_thresholds(left)
    similarity = metric.similarity(profiles, right.profiles)
    similarity[similarity < thresholds] = 0
    return rank_top_k_cells(similarity, metric.rank_decimals, k, left, right)


def _split_profiles_and_thresholds(block: Block) -> tuple[np.ndarray, np.ndarray]:
    return block.profiles[:, :-1], block.profiles[:, -1:]
