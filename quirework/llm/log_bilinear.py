"""A log-bilinear trigram language model trained with noise-contrastive estimation (NCE).

See Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language Models"
(2012). Trigram arrays have one column per trigram and three rows: the two context tokens, oldest
first, and the target token. The id just past the vocabulary marks the beginning of a text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from quirework.llm.arrays import sigmoid
from quirework.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NOISE_SAMPLES = 16
TOKENS_PER_NOISE_GROUP = 64
TOKENS_PER_STEP = 8192
TOKENS_PER_MATMUL = 8192
CONTEXTS_PER_MATMUL = 256

# Start the sum of squared gradients above zero to keep updates for rare tokens small.
ADAGRAD_INITIAL_ACCUMULATOR = 4.0


@dataclass(frozen=True)
class LogBilinear:
    """Scores a token from its ``unigram`` probability, its bias and an embedding dot product.

    The token's output embedding is multiplied by an embedding predicted from the context's input
    embeddings, using one matrix per position. All parameters are views of ``flat``.
    """

    unigram: np.ndarray
    dimensions: int
    flat: np.ndarray

    @classmethod
    def untrained(cls, unigram: np.ndarray, dimensions: int) -> LogBilinear:
        """Initialise a model that predicts exactly the unigram probabilities."""
        num_params = (2 * len(unigram) + 1 + 2 * dimensions) * dimensions + len(unigram)
        model = cls(unigram, dimensions, np.zeros(num_params, np.float32))
        inputs, position_weights, _, _ = model._parts(model.flat)
        inputs[:] = np.random.default_rng(0).normal(0, 0.1, inputs.shape)
        position_weights[:] = np.eye(dimensions)
        return model

    def trained_on(
        self, trigram_blocks: Iterable[np.ndarray], learning_rate: float, seed: int
    ) -> tuple[LogBilinear, int]:
        """Train a copy for one shuffled AdaGrad epoch and return it with the token count."""
        model = LogBilinear(self.unigram, self.dimensions, self.flat.copy())
        accumulator = np.full_like(model.flat, ADAGRAD_INITIAL_ACCUMULATOR)
        rng, num_tokens = np.random.default_rng(seed), 0
        for block in trigram_blocks:
            order = rng.permutation(block.shape[1])
            for start in range(0, len(order), TOKENS_PER_STEP):
                gradient = model.slope(
                    block.take(order[start : start + TOKENS_PER_STEP], 1), rng
                )
                accumulator += gradient * gradient
                model.flat[:] += learning_rate * gradient / np.sqrt(accumulator)
            num_tokens += len(order)
        return model, num_tokens

    def slope(self, trigrams: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood, using unigram noise samples."""
        inputs, position_weights, outputs, biases = self._parts(self.flat)
        num_tokens = trigrams.shape[1]
        trigrams = np.pad(trigrams, ((0, 0), (0, -num_tokens % TOKENS_PER_NOISE_GROUP)))
        predicted = _predict_embeddings(inputs @ position_weights, trigrams)
        grouped = predicted.reshape(-1, TOKENS_PER_NOISE_GROUP, self.dimensions)
        noise = rng.choice(len(biases), (len(grouped), NOISE_SAMPLES), p=self.unigram)
        positives = outputs.take(trigrams[2], axis=0)
        negatives = outputs.take(noise, axis=0)

        nce_biases = biases - np.float32(np.log(NOISE_SAMPLES))
        pos_grad = sigmoid(
            -np.einsum("ij,ij->i", predicted, positives) - nce_biases.take(trigrams[2])
        )
        neg_grad = -sigmoid(
            grouped @ negatives.transpose(0, 2, 1) + nce_biases[noise][:, None, :]
        )
        pos_grad[num_tokens:] = neg_grad.reshape(-1, NOISE_SAMPLES)[num_tokens:] = 0

        predicted_grad = pos_grad[:, None] * positives + (neg_grad @ negatives).reshape(
            predicted.shape
        )
        projected_grad = np.stack(
            [
                _sum_rows_by_symbol(row, predicted_grad, len(inputs))
                for row in trigrams[:2]
            ]
        )
        gradients = (
            (projected_grad @ position_weights.transpose(0, 2, 1)).sum(axis=0),
            inputs.T @ projected_grad,
            _sum_rows_by_symbol(
                trigrams[2], pos_grad[:, None] * predicted, len(outputs)
            )
            + _sum_rows_by_symbol(
                noise.ravel(), neg_grad.transpose(0, 2, 1) @ grouped, len(outputs)
            ),
            np.bincount(trigrams[2], pos_grad, len(biases))
            + np.bincount(noise.ravel(), neg_grad.sum(axis=1).ravel(), len(biases)),
        )
        return np.concatenate(gradients, axis=None, dtype=np.float32)

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all token scores for every two-token context.

        Scores are additive over the two positions, so their exponentials factorise and a matrix
        product gives the sums for all contexts. This avoids computing a softmax per token.
        """
        inputs, position_weights, outputs, biases = self._parts(
            self.flat.astype(np.float64)
        )
        second_last, last = inputs @ position_weights
        last_factors = np.exp(last @ outputs.T + biases) * self.unigram
        normalisers = np.empty((len(inputs), len(inputs)), np.float32)
        for start in range(0, len(inputs), CONTEXTS_PER_MATMUL):
            batch = slice(start, start + CONTEXTS_PER_MATMUL)
            normalisers[batch] = np.log(
                np.exp(second_last[batch] @ outputs.T) @ last_factors.T
            )
        return normalisers

    def log_probabilities(
        self, trigrams: np.ndarray, normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target token."""
        inputs, position_weights, outputs, biases = self._parts(self.flat)
        projected = inputs @ position_weights
        log_probs = (np.log(self.unigram) + biases)[trigrams[2]] - normalisers[
            *trigrams[:2]
        ]
        for start in range(0, len(log_probs), TOKENS_PER_MATMUL):
            batch = trigrams[:, start : start + TOKENS_PER_MATMUL]
            operands = _predict_embeddings(projected, batch), outputs.take(
                batch[2], axis=0
            )
            log_probs[start : start + TOKENS_PER_MATMUL] += np.einsum(
                "ij,ij->i", *operands
            )
        return log_probs

    def _parts(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split ``flat`` into input embeddings, position matrices, output embeddings and biases."""
        vocab_size = len(self.unigram)
        dimensions = self.dimensions
        rows = flat[:-vocab_size].reshape(-1, dimensions)
        position_weights = rows[vocab_size + 1 : -vocab_size].reshape(
            2, dimensions, dimensions
        )
        return (
            rows[: vocab_size + 1],
            position_weights,
            rows[-vocab_size:],
            flat[-vocab_size:],
        )


def _predict_embeddings(projected: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
    return projected[0].take(trigrams[0], axis=0) + projected[1].take(
        trigrams[1], axis=0
    )


def _sum_rows_by_symbol(
    token_ids: np.ndarray, rows: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Sum ``rows`` grouped by token id."""
    columns = rows.reshape(len(token_ids), -1).T
    return np.array(
        [np.bincount(token_ids, column, vocab_size) for column in columns], np.float32
    ).T
