"""A linear-chain conditional random field with binary tags (Lafferty, McCallum and Pereira, 2001).

A tag sequence's score is the sum of an *emission* score for each positive word (the summed weights of its hashed
features) and a *transition* score for each adjacent positive pair. With two tags this is as general as a full
transition matrix.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wakeline.llm.words import TokenizedTexts, mix64

_PREFIX_LETTERS = (3, 4, 5, 7)
_SUFFIX_LETTERS = 4
_BIAS, _COUPLING = 0, 1
_CONVERGENCE_TOLERANCE = 1e-7
_LEARNING_RATE, _FIRST_SQUARES = 0.5, 0.1


def hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Hash each word and its prefixes, returning one row per feature type."""
    prefixes = [
        words.prefix_hashes(length) * np.uint64(2 * length + 1)
        for length in _PREFIX_LETTERS
    ]
    return np.stack([words.hashes(), *prefixes])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _forward_messages(
    emissions: np.ndarray, transition: float, has_next: np.ndarray
) -> np.ndarray:
    """Compute each word's forward message: the log odds contributed by the preceding words.

    The recurrence is vectorised over all words and reapplied wherever its input changed. Updates decay within a few
    words, so it converges in a few iterations regardless of text length.
    """
    messages = np.zeros(len(emissions))
    senders = np.flatnonzero(has_next)
    while len(senders):
        new_messages = np.log1p(
            np.expm1(transition) * sigmoid(emissions[senders] + messages[senders])
        )
        receivers = senders + 1
        has_changed = (
            np.abs(new_messages - messages[receivers]) > _CONVERGENCE_TOLERANCE
        )
        messages[receivers] = new_messages
        senders = receivers[has_changed & has_next[receivers]]
    return messages


def forward_backward(
    emissions: np.ndarray, transition: float, has_next: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each word's marginal probability of a positive tag and the expected number of adjacent positive pairs."""
    forward = _forward_messages(emissions, transition, has_next)
    backward = _forward_messages(
        emissions[::-1], transition, np.roll(has_next, 1)[::-1]
    )[::-1]
    marginals = sigmoid(emissions + forward + backward)
    next_conditional_probs = sigmoid(emissions[1:] + backward[1:] + transition)
    return marginals, float(
        np.sum(marginals[:-1] * next_conditional_probs, where=has_next[:-1])
    )


class Chain(NamedTuple):
    """Each word's feature indices into the weight table, and a mask of the words that have a successor."""

    features: np.ndarray
    has_next: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts, table_size: int) -> "Chain":
        """Build a chain using each word, its prefixes, its suffix and the previous word as features."""
        has_next = np.ones(len(words), bool)
        has_next[words.bounds[words.bounds > 0] - 1] = False
        word_hashes = hash_word_features(words)
        previous = np.roll(mix64(word_hashes[0]) * has_next, 1)
        hashes = np.vstack(
            [word_hashes, ~words.suffix_hashes(_SUFFIX_LETTERS), previous]
        )
        return cls(
            (hashes & np.uint64(table_size - 1)).view(np.int64).clip(min=_COUPLING + 1),
            has_next,
        )

    def infer(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Run `forward_backward` with the given weights."""
        emissions = (
            weights.take(self.features).sum(axis=0).astype(np.float64) + weights[_BIAS]
        )
        return forward_backward(emissions, float(weights[_COUPLING]), self.has_next)


def init_weights(table_bits: int) -> np.ndarray:
    """Return zero weights with a negative bias, so that positive tags are initially unlikely."""
    weights = np.zeros(1 << table_bits, np.float32)
    weights[_BIAS] = -6
    return weights


def train_adagrad(
    weights: np.ndarray, examples: Sequence[tuple[Chain, np.ndarray]], steps: int
) -> None:
    """Update `weights` in place with AdaGrad to maximise tag likelihood, cycling through one example per step."""
    squared_grad_sums = np.full(len(weights), _FIRST_SQUARES, np.float32)
    for step in range(steps):
        chain, tags = examples[step % len(examples)]
        marginals, expected_pairs = chain.infer(weights)
        errors = tags - marginals
        features, inverse = np.unique(chain.features.ravel(), return_inverse=True)
        pair_error = np.sum(tags[:-1] & tags[1:] & chain.has_next[:-1]) - expected_pairs
        gradient = np.append(
            np.bincount(inverse, np.tile(errors, len(chain.features))),
            [errors.sum(), pair_error],
        )
        features = np.append(features, [_BIAS, _COUPLING])
        squared_grad_sums[features] += np.square(gradient)
        weights[features] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[features])
        )
