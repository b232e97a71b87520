"""The vocabulary of words and character n-grams that a text classifier has embeddings for.

A few thousand labelled documents are too few to train an embedding for every string in them; the network would
overfit. The vocabulary is therefore limited to features that are significantly more frequent in positive documents,
plus the most common words for context. Character n-grams let the classifier handle out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tendermill.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    flatten,
    lengths_to_offsets,
    split_at_punctuation,
)

# N-gram sizes in bytes. N-grams are taken from space-padded words and packed as little-endian integers.
NGRAM_BYTE_SIZES = range(3, 9)
MAX_SELECTED_FEATURES = 4096
NUM_COMMON_WORDS = 128

# G-test threshold, which about one feature in four thousand exceeds by chance.
MIN_SIGNIFICANCE = 12.0

SLOT_BITS = 22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedTexts(NamedTuple):
    """A batch of texts encoded with a lexicon.

    `texts` holds indices into the batch's distinct words. For each distinct word, `word_entries` holds its 1-based
    lexicon index (0 if unknown) and `gram_entries` the indices of its known n-grams. A final empty word is for padding.
    """

    texts: RaggedArray
    word_entries: np.ndarray
    gram_entries: RaggedArray


@dataclass(frozen=True)
class Lexicon:
    """Words and sorted n-grams, each with its log-likelihood ratio of positive to negative documents."""

    words: pa.Array
    word_evidence: np.ndarray
    grams: np.ndarray
    gram_evidence: np.ndarray

    @classmethod
    def learn(cls, texts: pa.Array, labels: np.ndarray) -> Lexicon:
        """Select the vocabulary from texts labelled 0 and 1."""
        distinct_words, word_ids = _forms(texts)
        word_counts = np.zeros((2, len(distinct_words)), np.int32)
        # Count n-grams in hash slots to bound memory. Each slot keeps the last n-gram seen in a positive text.
        slot_counts = np.zeros((2, 1 << SLOT_BITS), np.min_scalar_type(len(labels)))
        slot_ngrams = np.zeros(1 << SLOT_BITS, np.uint64)
        for (start, stop), label in zip(pairwise(word_ids.offsets), labels):
            doc_word_ids = np.unique(word_ids.values[start:stop])
            word_counts[label, doc_word_ids] += 1
            padded = _pad_with_spaces(distinct_words.take(doc_word_ids))
            remaining_bytes = np.repeat(padded.offsets[1:], padded.lengths) - np.arange(
                len(padded.values)
            )
            ngrams = np.concatenate(
                [
                    candidates[remaining_bytes >= size]
                    for size, candidates in zip(
                        NGRAM_BYTE_SIZES, _iter_byte_ngrams(padded.values)
                    )
                ]
            )
            slots = _hash_to_slots(ngrams)
            slot_counts[label][slots] += 1
            if label:
                slot_ngrams[slots] = ngrams

        class_totals = np.bincount(labels, minlength=2)
        common_word_ids = np.argsort(-word_counts.sum(axis=0), kind="stable")[
            :NUM_COMMON_WORDS
        ]
        selected_word_ids = np.union1d(
            _select_features(word_counts, class_totals), common_word_ids
        )
        slots = _select_features(slot_counts, class_totals)
        slots = slots[np.argsort(slot_ngrams[slots])]
        return cls(
            distinct_words.take(selected_word_ids),
            _log_likelihood_ratios(word_counts[:, selected_word_ids], class_totals),
            slot_ngrams[slots],
            _log_likelihood_ratios(slot_counts[:, slots], class_totals),
        )

    def read(self, texts: pa.Array) -> EncodedTexts:
        """Encode `texts`, looking up each distinct word only once."""
        distinct_words, word_ids = _forms(texts)
        word_entries = np.append(
            pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy() + 1, 0
        )

        padded = _pad_with_spaces(distinct_words)
        positions, entries = [], []
        for ngrams in _iter_byte_ngrams(padded.values):
            candidate_positions = np.flatnonzero(
                self._used_slots[_hash_to_slots(ngrams)]
            )
            candidate_entries = (
                np.searchsorted(self.grams, ngrams[candidate_positions], "right") - 1
            )
            is_known = self.grams[candidate_entries] == ngrams[candidate_positions]
            positions.append(candidate_positions[is_known])
            entries.append(candidate_entries[is_known])
        ngram_word_ids = (
            np.searchsorted(padded.offsets, np.concatenate(positions), "right") - 1
        )
        entries_by_word = np.concatenate(entries)[
            np.argsort(ngram_word_ids, kind="stable")
        ]
        offsets = lengths_to_offsets(
            np.bincount(ngram_word_ids, minlength=len(word_entries))
        )
        return EncodedTexts(
            word_ids, word_entries, RaggedArray(entries_by_word, offsets)
        )

    @cached_property
    def _used_slots(self) -> np.ndarray:
        is_used = np.zeros(1 << SLOT_BITS, bool)
        is_used[_hash_to_slots(self.grams)] = True
        return is_used


def _forms(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize and dictionary-encode texts, returning the distinct words and each text's word indices."""
    words, offsets = split_at_punctuation(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)


def _pad_with_spaces(words: pa.Array) -> RaggedArray:
    space = pa.scalar(b" ", words.type)
    return flatten(
        pc.binary_join_element_wise(space, words, space, pa.scalar(b"", words.type))
    )


def _iter_byte_ngrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, yield the n-grams at every byte offset. Those that cross into the next word match no lexicon entry."""
    windows = sliding_uint64(data).copy()
    return (windows & np.uint64(256**size - 1) for size in NGRAM_BYTE_SIZES)


def _hash_to_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams * _HASH_MULTIPLIER >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _select_features(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Select the columns of `counts` (document frequencies by label) most associated with label 1 by G-test."""
    candidates = np.flatnonzero(counts[1] > 2)
    candidates = candidates[
        counts[1, candidates] / class_totals[1]
        > counts[0, candidates] / class_totals[0]
    ]
    g_statistics = np.zeros(len(candidates))
    for observed in (
        counts[:, candidates],
        class_totals[:, None] - counts[:, candidates],
    ):
        expected = np.outer(class_totals, observed.sum(axis=0)) / class_totals.sum()
        g_statistics += 2 * (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    top_indices = np.argsort(-g_statistics, kind="stable")[:MAX_SELECTED_FEATURES]
    return candidates[top_indices[g_statistics[top_indices] >= MIN_SIGNIFICANCE]]


def _log_likelihood_ratios(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    smoothed_rates = counts / class_totals[:, None] + 2 / class_totals.sum()
    return np.log(smoothed_rates[1] / smoothed_rates[0])
