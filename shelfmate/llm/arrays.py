"""Array utilities shared by executor-side code.

Ragged arrays are stored as one flat array plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

ALL_BITS = np.uint64(2**64 - 1)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others; empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(is_start: np.ndarray) -> np.ndarray:
    """Convert a mask of segment starts to offsets."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a length-``size`` mask of the positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class SortedHashes(NamedTuple):
    """A sorted array of distinct, uniformly distributed 64-bit hashes.

    A directory maps the leading bits to a start index, so a lookup takes about one probe.
    """

    hashes: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, sorted_hashes: np.ndarray) -> "SortedHashes":
        prefix_bits = len(sorted_hashes).bit_length() + 1
        bucket_sizes = np.bincount(
            (sorted_hashes >> (64 - prefix_bits)).view(np.int64),
            minlength=1 << prefix_bits,
        )
        return cls(
            np.append(sorted_hashes, ALL_BITS),
            lengths_to_offsets(bucket_sizes)[:-1].astype(np.int32),
        )

    @property
    def absent(self) -> int:
        """The sentinel index that ``find`` returns for a missing hash: one past the last entry."""
        return len(self.hashes) - 1

    def find(self, queries: np.ndarray) -> np.ndarray:
        shift = 65 - len(self.directory).bit_length()
        positions = self.directory[(queries >> shift).view(np.int64)].astype(np.int64)
        candidates = self.hashes[positions]
        pending = np.flatnonzero(candidates < queries)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            candidates[pending] = next_hashes = self.hashes[next_positions]
            pending = pending[next_hashes < queries[pending]]
        return np.where(candidates == queries, positions, self.absent)
