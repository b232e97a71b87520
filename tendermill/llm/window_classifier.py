"""A recurrent classifier of texts that reads them in overlapping windows.

Labels belong to whole documents, while the reason for a positive one may be a single word, or several far apart of
which each alone could be chance. A text's logit is therefore a soft maximum over its highest-scoring windows, in which
their evidence adds up. Training alternates between finding these windows and fitting the network to them. Where the
labels show that long texts have bad windows by chance, the score is tempered by the mean over all windows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tendermill.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tendermill.llm.lexicon import Lexicon, EncodedTexts
from tendermill.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

WINDOW_BATCH_SIZE = 1024

# The weights of a text's pooled logit, the log of its mean probability and a constant, and how firmly they are held.
PRIOR_BLEND_WEIGHTS = (1.0, 0.0, 0.0)
BLEND_L2_PENALTY = 3.0


@dataclass(frozen=True)
class NetworkSettings:
    """The shape of the network and the length of its training."""

    window_words: int = 32
    stride_words: int = 24
    word_size: int = 4
    character_size: int = 8
    hidden_size: int = 12
    attention_size: int = 8
    # A text's logit pools this many of its worst windows. Two equal ones add `pooling_softness` times log 2 to it.
    pooled_windows: int = 6
    pooling_softness: float = 3.0
    rounds: int = 5
    steps_per_round: int = 60
    batch_texts: int = 32
    learning_rate: float = 0.004
    # Both keep the network from leaning on rare strings where a common one explains the same documents.
    embedding_penalty: float = 0.0002
    tolerated_error: float = 0.01
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("Windows must advance, and leave no word out.")


class _Windows:
    """The windows that cover some texts. The last of a text ends with it, and a short text is padded to one."""

    def __init__(self, reading: EncodedTexts, settings: NetworkSettings):
        self._reading = reading
        self._width = settings.window_words
        slack = np.maximum(reading.texts.lengths - settings.window_words, 0)
        self.counts = 1 + -(-slack // settings.stride_words)
        self.offsets = lengths_to_offsets(self.counts)
        self._text_of = owners = np.repeat(np.arange(len(slack)), self.counts)
        advance = np.minimum(
            concat_ranges(0, self.counts) * settings.stride_words, slack[owners]
        )
        self._starts = reading.texts.offsets[owners] + advance
        self._text_ends = reading.texts.offsets[owners + 1]
        self._forms = np.append(reading.texts.values, len(reading.word_entries) - 1)

    def forms(self, chosen: np.ndarray | slice) -> np.ndarray:
        """The words of the chosen windows, by step and window."""
        places = self._starts[chosen] + np.arange(self._width)[:, None]
        return self._forms[np.where(places < self._text_ends[chosen], places, -1)]

    def random_parts(
        self, texts: np.ndarray, random: np.random.Generator
    ) -> np.ndarray:
        """A random window of each text. Half are cut short, so that padding says nothing about a label."""
        forms = self.forms(self.offsets[texts] + random.integers(self.counts[texts]))
        lengths = random.integers(1, 2 * self._width, len(texts))
        return np.where(
            np.arange(self._width)[:, None] < lengths, forms, self._forms[-1]
        )

    def batches(self) -> list[slice]:
        return [
            slice(first, first + WINDOW_BATCH_SIZE)
            for first in range(0, self.offsets[-1], WINDOW_BATCH_SIZE)
        ]

    def highest(self, values: np.ndarray, count: int) -> RaggedArray:
        """Of each text, the `count` windows with the highest values, or all if it has fewer."""
        order = np.lexsort((-values, self._text_of))
        counts = np.minimum(self.counts, count)
        return RaggedArray(
            order[concat_ranges(self.offsets[:-1], counts)], lengths_to_offsets(counts)
        )


@dataclass(frozen=True)
class WindowClassifier:
    """A trained network. Its input at each word is a word embedding beside the pooled embeddings of its grams."""

    lexicon: Lexicon
    weights: Weights
    settings: NetworkSettings
    blend: tuple[float, ...] = PRIOR_BLEND_WEIGHTS

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, settings: NetworkSettings
    ) -> WindowClassifier:
        """Train on whole texts, among whose labels are both 0 and 1. The same input gives the same model."""
        random = np.random.default_rng(settings.seed)
        lexicon = Lexicon.learn(texts, labels)
        inputs = settings.word_size + settings.character_size
        weights = init_weights(
            inputs, settings.hidden_size, settings.attention_size, random
        )
        weights["words"] = _init_embeddings(
            np.append(0, lexicon.word_evidence) / 8, settings.word_size, random
        )
        weights["grams"] = _init_embeddings(
            lexicon.gram_evidence / 32, settings.character_size, random
        )
        model = cls(lexicon, weights, settings)

        reading = lexicon.read(texts)
        windows = _Windows(reading, settings)
        optimiser = Adam(weights)
        by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        for number in range(settings.rounds):
            suspicion = (model._logits if number else model._first_suspicion)(
                reading, windows
            )
            worst = windows.highest(suspicion, settings.pooled_windows)
            for _ in range(settings.steps_per_round):
                batch = np.concatenate(
                    [
                        random.choice(rows, settings.batch_texts // 2)
                        for rows in by_label
                    ]
                )
                counts = worst.lengths[batch]
                forms = windows.forms(
                    worst.values[concat_ranges(worst.offsets[batch], counts)]
                )
                # Any parts of a negative text are negative, so for half of these they are drawn at random.
                at_random = np.repeat(
                    (labels[batch] == 0) & (random.random(len(batch)) < 0.5), counts
                )
                forms = np.where(
                    at_random,
                    windows.random_parts(np.repeat(batch, counts), random),
                    forms,
                )
                gradients = model._gradients(
                    reading, forms, lengths_to_offsets(counts), labels[batch]
                )
                optimiser.step(
                    gradients, settings.learning_rate * (1 - number / settings.rounds)
                )
        blend = _fit_blend_weights(
            model._summaries(reading, windows), labels, settings.tolerated_error
        )
        return replace(model, blend=blend)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """For each text, its probability in the light of all its windows, or 0 if it has no words."""
        reading = self.lexicon.read(texts)
        summaries = self._summaries(reading, _Windows(reading, self.settings))
        return sigmoid(summaries @ self.blend) * (reading.texts.lengths > 0)

    def _summaries(self, reading: EncodedTexts, windows: _Windows) -> np.ndarray:
        """For each text, the three terms that `blend` weighs."""
        logits = self._logits(reading, windows).astype(np.float64)
        firsts = windows.offsets[:-1]
        log_mean = np.logaddexp.reduceat(-np.logaddexp(0, -logits), firsts) - np.log(
            windows.counts
        )
        worst = windows.highest(logits, self.settings.pooled_windows)
        return np.column_stack(
            [
                self._pooled(logits[worst.values], worst.offsets),
                log_mean,
                np.ones(len(firsts)),
            ]
        )

    def _pooled(self, logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The soft maximum of each text's logits."""
        softness = self.settings.pooling_softness
        return softness * np.logaddexp.reduceat(logits / softness, offsets[:-1])

    def _embedded(
        self, reading: EncodedTexts, forms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The input vectors of forms, and the entries of their grams with the positions of the forms they are in."""
        entries, offsets = reading.gram_entries
        counts = offsets[forms + 1] - offsets[forms]
        grams = entries[concat_ranges(offsets[forms], counts)]
        owners = np.repeat(np.arange(len(forms)), counts)
        characters = np.tanh(
            _sum_by_group(owners, self.weights["grams"][grams], len(forms))
        )
        return (
            np.hstack([self.weights["words"][reading.word_entries[forms]], characters]),
            grams,
            owners,
        )

    def _vectors(self, reading: EncodedTexts) -> np.ndarray:
        return self._embedded(reading, np.arange(len(reading.word_entries)))[0]

    def _logits(self, reading: EncodedTexts, windows: _Windows) -> np.ndarray:
        vectors = self._vectors(reading)
        inputs = (
            vectors.take(windows.forms(batch), axis=0).transpose(0, 2, 1)
            for batch in windows.batches()
        )
        return np.concatenate(
            [ForwardPass(self.weights, batch).logits for batch in inputs]
        )

    def _first_suspicion(self, reading: EncodedTexts, windows: _Windows) -> np.ndarray:
        """Before training, a window is as suspect as the word in it whose embeddings hold most evidence."""
        evidence = self._vectors(reading).sum(axis=1)
        return np.concatenate(
            [evidence[windows.forms(batch)].max(axis=0) for batch in windows.batches()]
        )

    def _gradients(
        self,
        reading: EncodedTexts,
        forms: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> Weights:
        """The gradients of the mean cross-entropy of some texts, whose windows start at `offsets` in `forms`."""
        vectors, grams, owners = self._embedded(reading, forms.ravel())
        run = ForwardPass(
            self.weights,
            vectors.reshape(*forms.shape, -1).transpose(0, 2, 1),
            training=True,
        )
        pooled = self._pooled(run.logits, offsets)
        text_of = np.repeat(np.arange(len(labels)), np.diff(offsets))
        shares = np.exp((run.logits - pooled[text_of]) / self.settings.pooling_softness)
        errors = (
            shares
            * _residuals_beyond_tolerance(
                sigmoid(pooled), labels, self.settings.tolerated_error
            )[text_of]
        )
        gradients, at_inputs = run.gradients(
            (errors / len(labels)).astype(vectors.dtype)
        )

        split = self.settings.word_size
        at_vectors = at_inputs.transpose(0, 2, 1).reshape(vectors.shape)
        at_sums = at_vectors[:, split:] * (1 - vectors[:, split:] ** 2)
        words = reading.word_entries[forms.ravel()]
        gradients["words"] = _sum_by_group(
            words, at_vectors[:, :split], len(self.weights["words"])
        )
        gradients["grams"] = _sum_by_group(
            grams, at_sums[owners], len(self.weights["grams"])
        )
        for name in ("words", "grams"):
            gradients[name] += self.settings.embedding_penalty * self.weights[name]
        return gradients


def _residuals_beyond_tolerance(
    chances: np.ndarray, labels: np.ndarray, tolerated: float
) -> np.ndarray:
    """How far probabilities are off beyond what is tolerated. Ample evidence in one text never weakens it in others."""
    errors = chances - labels
    return errors - np.clip(errors, -tolerated, tolerated)


def _fit_blend_weights(
    summaries: np.ndarray, labels: np.ndarray, tolerated: float
) -> tuple[float, ...]:
    """A ridge logistic regression that is pulled toward `WORST_WINDOWS_ONLY`, by damped Newton steps."""
    blend = np.array(PRIOR_BLEND_WEIGHTS)
    for _ in range(30):
        chances = sigmoid(summaries @ blend)
        gradient = summaries.T @ _residuals_beyond_tolerance(
            chances, labels, tolerated
        ) + BLEND_L2_PENALTY * (blend - PRIOR_BLEND_WEIGHTS)
        curvature = (
            summaries.T * chances * (1 - chances)
        ) @ summaries + BLEND_L2_PENALTY * np.eye(len(blend))
        step = np.linalg.solve(curvature, gradient)
        blend -= step / max(2.0, 4 * np.abs(step).max())
    return tuple(blend.tolist())


def _init_embeddings(
    evidence: np.ndarray, size: int, random: np.random.Generator
) -> np.ndarray:
    """Embeddings that start out in proportion to the evidence, so that rare entries share in what is learnt."""
    return (evidence[:, None] * random.uniform(0.5, 1.5, (len(evidence), size))).astype(
        np.float32
    )


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, group_count: int) -> np.ndarray:
    return np.stack(
        [np.bincount(groups, column, group_count) for column in rows.T], axis=1
    ).astype(rows.dtype)
