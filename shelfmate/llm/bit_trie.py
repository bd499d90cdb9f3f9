"""A binary trie of 64-bit keys, with a dual-tree traversal for Hamming distance search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ROOT = 0

# The traversal is depth-first in batches of this many pairs, which bounds its memory use.
PAIRS_PER_STEP = 1 << 15


class BitTrie(NamedTuple):
    """A path-compressed trie with one array entry per node. Internal nodes have two children."""

    # The index and value of the first key in the node's subtree.
    first: np.ndarray
    key: np.ndarray
    # Bit mask of the prefix shared by all keys in the subtree.
    fixed: np.ndarray
    # Index of the 0-bit child, with the 1-bit child stored right after it; 0 for a leaf.
    child: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, leaf_masks: np.ndarray | None = None) -> "BitTrie":
        """Build a trie from distinct ascending keys. With ``leaf_masks``, each key is a prefix."""
        levels, num_nodes = [], 0
        first = np.array([0])
        last = np.array([len(keys) - 1])
        while len(first):
            suffix_mask = keys[first] ^ keys[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = first < last
            num_nodes += len(first)
            child = np.where(is_internal, num_nodes + 2 * np.cumsum(is_internal) - 2, 0)
            prefix_mask = (
                ~suffix_mask
                if leaf_masks is None
                else np.where(is_internal, ~suffix_mask, leaf_masks[first])
            )
            levels.append((first, keys[first], prefix_mask, child))
            split = np.searchsorted(
                keys, (keys[last] & ~(suffix_mask >> 1))[is_internal]
            )
            first = np.column_stack((first[is_internal], split)).ravel()
            last = np.column_stack((split - 1, last[is_internal])).ravel()
        return cls(*map(np.concatenate, zip(*levels)))

    def leaves(self) -> np.ndarray:
        """Return the leaf node of each key, in key order."""
        leaves = np.flatnonzero(self.child == 0)
        return leaves[np.argsort(self.first[leaves])]

    def close_keys(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of keys under these node pairs at most ``max_distance`` bits apart.

        Both subtrees are traversed together, expanding the shallower node first. A pair is pruned
        as soon as the Hamming distance between its prefixes exceeds ``max_distance``.
        """
        stack = [(np.asarray(left), np.asarray(right))]
        while stack:
            left, right = stack.pop()
            left_mask = self.fixed[left]
            right_mask = self.fixed[right]
            distances = np.bitwise_count(
                (self.key[left] ^ self.key[right]) & left_mask & right_mask
            )
            in_range = np.flatnonzero(distances <= max_distance)
            left = left[in_range]
            right = right[in_range]
            left_is_shallower = (left_mask <= right_mask)[in_range]
            left_child = self.child[left]
            right_child = self.child[right]
            both_leaves = (left_child == 0) & (right_child == 0)
            if both_leaves.any():
                yield self.first[left[both_leaves]], self.first[right[both_leaves]]

            expand_left = (right_child == 0) | ((left_child != 0) & left_is_shallower)
            is_cross_pair = ~both_leaves & (left != right)
            left_idx = np.flatnonzero(is_cross_pair & expand_left)
            right_idx = np.flatnonzero(is_cross_pair & ~expand_left)
            shared_child = left_child[~both_leaves & ~is_cross_pair]
            next_pairs = (
                (left_child[left_idx], right[left_idx]),
                (left_child[left_idx] + 1, right[left_idx]),
                (left[right_idx], right_child[right_idx]),
                (left[right_idx], right_child[right_idx] + 1),
                (shared_child, shared_child),
                (shared_child, shared_child + 1),
                (shared_child + 1, shared_child + 1),
            )
            left, right = map(np.concatenate, zip(*next_pairs))
            for start in range(0, len(left), PAIRS_PER_STEP):
                batch = slice(start, start + PAIRS_PER_STEP)
                stack.append((left[batch], right[batch]))
