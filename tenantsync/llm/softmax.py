"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

Based on Goodman, "Classes for Fast Maximum Entropy Training" (2001), and Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models" (2011). Each token maps to an output slot, and each slot belongs to a class. One
softmax predicts the class and a second predicts the slot within it, so the cost per token is the sum of their sizes
rather than the product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenantsync.llm.arrays import combine_hashes, hash_strings, ragged_indices
from tenantsync.llm.vocabulary import Tokens

_BATCH_TOKENS = 2048
# Logits start as log-probabilities and stay far below this cap, which only guards against overflow.
_MAX_LOGIT = 60.0


@dataclass(frozen=True)
class SoftmaxConfig:
    """Hyperparameters that fix the model size independently of the corpus.

    Half the slots are reserved for the most frequent tokens, one each; all other tokens are hashed into the rest by
    their last two characters. Each feature is a tuple of lags: (1,) and (1, 2) are n-gram features, (2,) and (3,) are
    skip-gram features. Within features, the ``shortlist`` most frequent tokens have their own ids, and other tokens
    are represented by their slot. Features are hashed into ``2 ** bits`` rows of weights.
    """

    classes: int = 16
    class_size: int = 16
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    shortlist: int = 1024
    bits: int = 16

    def __post_init__(self) -> None:
        if self.classes % 2 or self.class_size % 2:
            raise ValueError("classes and class_size must be even")

    @property
    def slots(self) -> int:
        return self.classes * self.class_size

    def zero_weights(self) -> np.ndarray:
        """Return a flat, zero-initialized weight array: the class softmax rows, then the within-class softmax rows."""
        return np.zeros((self.classes + self.class_size) << self.bits, np.float32)

    def place(
        self, tokens: pa.Array, shortlist: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's slot and the context id that represents it in features."""
        ranks = pc.index_in(tokens, shortlist).fill_null(-1).to_numpy()
        suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
        num_reserved = self.slots // 2
        suffix_slots = num_reserved + (
            hash_strings(suffixes.dictionary) % (self.slots - num_reserved)
        ).astype(np.int64)
        slots = np.where(
            (ranks >= 0) & (ranks < num_reserved),
            ranks,
            suffix_slots[suffixes.indices.to_numpy()],
        )
        return (
            slots,
            np.where(ranks >= 0, self.slots + ranks, slots).astype(np.uint64) + 1,
        )

    def examples(
        self, tokens: Tokens, shortlist: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's hashed context features and target slot. Contexts don't cross text boundaries."""
        slots, context_ids = (
            values[tokens.indices] for values in self.place(tokens.distinct, shortlist)
        )
        _, positions = ragged_indices(tokens.per_text)
        features = np.empty((len(slots), len(self.features)), np.int32)
        for feature_index, lags in enumerate(self.features):
            hashes = np.full(1, feature_index + 1, np.uint64)
            for lag in lags:
                hashes = combine_hashes(
                    hashes, np.roll(context_ids, lag) * (positions >= lag)
                )
            features[:, feature_index] = hashes >> (64 - self.bits)
        return features, slots


class FactoredSoftmax:
    """Predicts slots from hashed features. With zero weights, probabilities are proportional to ``slot_priors``."""

    def __init__(
        self, config: SoftmaxConfig, slot_priors: np.ndarray, weights: np.ndarray
    ):
        self.weights = weights
        self._class_size = config.class_size
        tables = np.split(weights, [config.classes << config.bits])
        self._class_weights, self._slot_weights = (
            table.reshape(1 << config.bits, -1) for table in tables
        )
        priors = np.maximum(slot_priors, 1e-12).reshape(
            config.classes, config.class_size
        )
        self._class_bias = np.log(priors.sum(axis=1) / priors.sum()).astype(np.float32)
        self._slot_bias = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(
            np.float32
        )

    def log_probabilities(self, features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        log_probs = np.zeros(len(slots))
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for _, _, exp_logits, sums, targets in self._levels(
                features[batch], slots[batch]
            ):
                log_probs[batch] += np.log(exp_logits[targets] / sums)
        return log_probs

    def learn(self, features: np.ndarray, slots: np.ndarray, rate: float) -> None:
        """Run one epoch of gradient ascent on the log-likelihood, in shuffled minibatches.

        Each weight row's step size is damped by its frequency in the batch, so that a text repeating one word
        thousands of times can't destabilize training.
        """
        order = np.random.default_rng(len(slots)).permutation(len(slots))
        for start in range(0, len(slots), _BATCH_TOKENS):
            batch = order[start : start + _BATCH_TOKENS]
            for weights, active, exp_logits, sums, targets in self._levels(
                features.take(batch, axis=0), slots[batch]
            ):
                gradient = exp_logits / -sums[:, None]
                gradient[targets] += 1
                step_sizes = (
                    rate / (1 + rate * np.bincount(active.ravel())[active])
                ).astype(np.float32)
                for rows, step_size in zip(active, step_sizes, strict=True):
                    _scatter_add(weights, rows, gradient * step_size[:, None])

    def _levels(self, features: np.ndarray, slots: np.ndarray) -> Iterator[tuple]:
        """Yield (weights, active rows, exponentiated logits, their sums, target indices) for each softmax level."""
        classes, slots_in_class = np.divmod(slots, self._class_size)
        class_rows = features.T.astype(np.intp, order="C")
        slot_rows = (class_rows + classes) & (len(self._slot_weights) - 1)
        for weights, active, bias, labels in (
            (self._class_weights, class_rows, self._class_bias, classes),
            (
                self._slot_weights,
                slot_rows,
                self._slot_bias.take(classes, axis=0),
                slots_in_class,
            ),
        ):
            exp_logits = np.exp(
                np.minimum(
                    sum((weights.take(rows, axis=0) for rows in active), bias),
                    _MAX_LOGIT,
                )
            )
            yield weights, active, exp_logits, exp_logits @ np.ones(
                exp_logits.shape[1], np.float32
            ), (np.arange(len(slots)), labels)


def _scatter_add(table: np.ndarray, rows: np.ndarray, updates: np.ndarray) -> None:
    """Apply ``table[rows] += updates``, accumulating over duplicate row indices.

    ``np.add.at`` is only fast on flat arrays and has a per-element cost, so float pairs are packed as complex numbers.
    """
    width = table.shape[1] // 2
    flat_indices = rows[:, None] * width + np.arange(width)
    np.add.at(
        table.view(np.complex64).ravel(),
        flat_indices.ravel(),
        updates.view(np.complex64).ravel(),
    )
