"""Exact byte-pair encoding (BPE) segmentation by backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the BPE encoding of its own text.
The segmentation can therefore be built left to right: take the longest token that is compatible with the
previous one, and backtrack when there is none. Each prefix has only one valid encoding, so a position that
has failed once never needs to be retried.
"""

from collections.abc import Mapping
from functools import lru_cache
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17


class Segmenter:
    """BPE segmenter equivalent to merging the highest-scoring pair first, with ties going to the leftmost.

    A character not covered by any vocabulary token becomes its own token.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = dict(scores)
        self._shorter = {
            token: self._longest_proper_prefix(token)
            for token in scores
            if len(token) > 1
        }
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)
        # On reversed text, the automaton reports the tokens that start at each position, longest first.
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split a non-empty text into tokens."""
        is_compatible = self._compatible
        longest_prefixes = self._shorter
        last_pos = len(text) - 1
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, pos = [""], 0
        token = longest_matches.get(last_pos) or text[0]
        while True:
            end = pos + len(token)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                if end > last_pos:
                    return tokens[1:]
                pos = end
                token = longest_matches.get(last_pos - end) or text[end]
            elif len(token) > 1:
                token = longest_prefixes[token]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= len(token)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE encodes `left + right` as exactly these tokens. `left` is empty at the start of a text."""
        get_score = self._scores.get
        tokens = list(left + right)
        pair_scores = [
            get_score(first + second, -inf) for first, second in zip(tokens, tokens[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            pos = pair_scores.index(best_score)
            tokens[pos] += tokens.pop(pos + 1)
            del pair_scores[pos]
            if pos > 0:
                pair_scores[pos - 1] = get_score(tokens[pos - 1] + tokens[pos], -inf)
            if pos < len(pair_scores):
                pair_scores[pos] = get_score(tokens[pos] + tokens[pos + 1], -inf)
        return tokens == ([left, right] if left else [right])

    def _longest_proper_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), token[0])
