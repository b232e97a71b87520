"""Find the maximal repeats in one shard of passages using an enhanced suffix array.

Suffixes that share a prefix form an LCP (longest common prefix) interval. These intervals nest into a tree, which is
traversed bottom-up in a single stack-based scan. An interval's prefix is always right-maximal. It is a maximal repeat
if it is also left-maximal, that is, if its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tendermill.llm.arrays import lengths_to_offsets


class MaximalRepeat(NamedTuple):
    """A maximal repeat whose occurrences are the suffixes in the range `[first, stop)`.

    `origin` is the smallest document id among them. `echoes` are the duplicate occurrences in later documents,
    excluding those where a longer repeat at the same offset also occurs in an earlier document.
    """

    length: int
    first: int
    stop: int
    origin: int
    echoes: list[int]


class _LcpInterval:
    """An open LCP interval tree node. `holders` are its suffixes in `origin`, the smallest document id seen so far."""

    __slots__ = ("length", "first", "origin", "holders", "echoes")

    def __init__(self, length: int, first: int, min_doc: int, suffixes: list[int]):
        self.length = length
        self.first = first
        self.origin = min_doc
        self.holders = suffixes
        self.echoes = []

    def adopt(self, min_doc: int, suffixes: list[int]) -> None:
        """Merge a child node, given its smallest document id and its suffixes in that document."""
        if min_doc < self.origin or (
            min_doc == self.origin and len(suffixes) > len(self.holders)
        ):
            min_doc, suffixes, self.origin, self.holders = (
                self.origin,
                self.holders,
                min_doc,
                suffixes,
            )
        (self.holders if min_doc == self.origin else self.echoes).extend(suffixes)


class RepeatFinder:
    """An enhanced suffix array over `passages`, where `passages[i]` comes from document `doc_ids[i]`.

    Only suffixes that can belong to a maximal repeat of at least `min_length` bytes are retained. Retained suffix
    `i` starts at `offset[i]` in the passage with index `passage[i]`.
    """

    def __init__(self, passages: Sequence[bytes], doc_ids: np.ndarray, min_length: int):
        # Terminate each passage with a unique sentinel so matches cannot cross passages in either direction.
        starts = lengths_to_offsets(
            np.array([len(passage) + 1 for passage in passages])
        )
        symbols = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.int32)
        symbols[starts[1:] - 1] = 256 + np.arange(len(passages))
        suffix_array, ranks = build_suffix_array(symbols)

        lcp = np.append(
            0,
            common_prefix_lengths(
                suffix_array[:-1], suffix_array[1:], ranks[: min_length.bit_length()]
            ),
        )
        is_group_start = lcp < min_length
        group_ids = np.cumsum(is_group_start) - 1
        left_symbols = symbols[suffix_array - 1]
        left_changes = (
            np.append(False, left_symbols[1:] != left_symbols[:-1]) & ~is_group_start
        )
        is_candidate = (
            np.bincount(group_ids[left_changes], minlength=group_ids[-1] + 1)[group_ids]
            > 0
        )

        suffix_array = suffix_array[is_candidate]
        inner_indices = np.flatnonzero(~is_group_start[is_candidate])
        self._shared = np.zeros(len(suffix_array) + 1, np.int64)
        self._shared[inner_indices] = common_prefix_lengths(
            suffix_array[inner_indices - 1], suffix_array[inner_indices], ranks
        )
        self._turns = np.cumsum(left_changes[is_candidate])
        self.passage = np.searchsorted(starts, suffix_array, "right") - 1
        self.offset = suffix_array - starts[self.passage]
        self._documents = doc_ids[self.passage]

    def maximal_repeats(self) -> Iterator[MaximalRepeat]:
        """Yield every maximal repeat of at least the minimum length, each after the longer repeats it prefixes."""
        left_change_counts = self._turns.tolist()
        stack: list[_LcpInterval] = []
        for suffix, (min_doc, lcp) in enumerate(
            zip(self._documents.tolist(), self._shared[1:].tolist())
        ):
            first, min_doc_suffixes = suffix, [suffix]
            while stack and stack[-1].length > lcp:
                interval = stack.pop()
                interval.adopt(min_doc, min_doc_suffixes)
                first = interval.first
                min_doc = interval.origin
                min_doc_suffixes = interval.holders
                if left_change_counts[first] != left_change_counts[suffix]:
                    yield MaximalRepeat(
                        interval.length, first, suffix + 1, min_doc, interval.echoes
                    )
            if stack and stack[-1].length == lcp:
                stack[-1].adopt(min_doc, min_doc_suffixes)
            elif lcp:
                stack.append(_LcpInterval(lcp, first, min_doc, min_doc_suffixes))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling. The sequence must end in a unique symbol.

    Also returns each round's ranks: suffixes have equal ranks in round `k` if their first `2 ** k` symbols match.
    """
    size, ranks = len(symbols), [symbols]
    while True:
        rank = ranks[-1]
        prefix_length = 1 << (len(ranks) - 1)
        rank_pairs = rank.astype(np.int64) * (int(rank.max()) + 1)
        rank_pairs[:-prefix_length] += rank[prefix_length:]
        order, rank_pairs = _sorted(rank_pairs)
        dense_ranks = np.cumsum(rank_pairs[1:] != rank_pairs[:-1], dtype=np.int32)
        if size == 1 or dense_ranks[-1] == size - 1:
            return order, ranks
        ranks.append(np.zeros(size, np.int32))
        ranks[-1][order[1:]] = dense_ranks


def common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at `2 ** len(ranks) - 1`."""
    positions, distance = left.copy(), right - left
    for level, rank in reversed(list(enumerate(ranks))):
        positions += (rank[positions] == rank[positions + distance]) * (1 << level)
    return positions - left


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values of non-negative keys. A packed sort is much faster than argsort."""
    position_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << position_bits | np.arange(len(keys)))
    return packed & ((1 << position_bits) - 1), packed >> position_bits
