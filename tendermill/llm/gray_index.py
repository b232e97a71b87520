"""A hierarchical index for Hamming-distance search over the 64-bit fingerprints of one shard.

Fingerprints adjacent in Gray code order differ in few bits, so a contiguous range shares many. Each tree node covers
one such range and stores, as a mask and a pattern, the shared bits not already stored by an ancestor. A search
accumulates the Hamming distance as it descends, and prunes a subtree as soon as it exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
QUERY_BATCH_SIZE = 128


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """Index over a non-empty array of unsigned fingerprints, which `leaves` holds in Gray code order."""

    def __init__(self, fingerprints: np.ndarray):
        self.leaves = fingerprints[np.argsort(gray_rank(fingerprints))]
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = self.leaves, ~self.leaves
        while len(ones) > FAN_OUT:
            group_starts = np.arange(0, len(ones), FAN_OUT)
            parent_ones = np.bitwise_and.reduceat(ones, group_starts)
            parent_zeros = np.bitwise_and.reduceat(zeros, group_starts)
            parent_masks = np.repeat(parent_ones | parent_zeros, FAN_OUT)[: len(ones)]
            self._levels.append(((ones | zeros) & ~parent_masks, ones & ~parent_masks))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append((ones | zeros, ones))

    def search(
        self, queries: np.ndarray, max_distance: int, start_leaf: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and leaf indices of all pairs within `max_distance` bits, skipping leaves before `start_leaf`."""
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        distances = np.zeros(len(queries), np.uint8)
        for height, (masks, patterns) in reversed(list(enumerate(self._levels))):
            children = node_ids[:, None] * FAN_OUT + np.arange(FAN_OUT)
            diff_bits = queries[query_ids, None] ^ patterns.take(children, mode="clip")
            child_distances = distances[:, None] + np.bitwise_count(
                diff_bits & masks.take(children, mode="clip")
            )
            in_range = (children >= start_leaf // FAN_OUT**height) & (
                children < len(masks)
            )
            frontier = np.flatnonzero(in_range & (child_distances <= max_distance))
            query_ids = query_ids[frontier // FAN_OUT]
            node_ids = children.ravel()[frontier]
            distances = child_distances.ravel()[frontier]
        return query_ids, node_ids

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every pair of leaves within `max_distance` at least once, in batches of bounded size."""
        for start in range(0, len(self.leaves), QUERY_BATCH_SIZE):
            query_ids, leaf_ids = self.search(
                self.leaves[start : start + QUERY_BATCH_SIZE], max_distance, start
            )
            yield query_ids + start, leaf_ids

    def roots(self, max_distance: int) -> np.ndarray:
        """Return the lowest leaf index in each leaf's connected component, using union-find."""
        parents = np.arange(len(self.leaves))
        for left, right in self.links(max_distance):
            while (needs_union := parents[left] != parents[right]).any():
                left = parents[left[needs_union]]
                right = parents[right[needs_union]]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := parents[parents], parents):
                    parents = grandparents
        return parents
