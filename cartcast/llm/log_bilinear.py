"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models", 2012. The
prediction is the sum of the two previous symbols' embeddings, each multiplied by its position matrix. A symbol's score
is the dot product of the prediction and its output embedding, plus its bias and its log unigram probability.
"""

from __future__ import annotations

import numpy as np

_BATCH_SIZE = 1024
# Each group of _SHARING examples shares _NOISE noise samples, so noise scores reduce to small matrix products.
_SHARING, _NOISE = 16, 8
_LEARNING_RATE = 0.05
_SYMBOLS_PER_BATCH = 1024


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-logits, 50)))


class LogBilinear:
    """Log-bilinear model with all parameters in one ``table``, so tasks can send and average them as a single array.

    The rows hold the context embeddings, the output embeddings and both position matrices. The last two columns hold
    the bias (used only by output rows) and the Adagrad sum of squared gradients.
    """

    def __init__(self, table: np.ndarray, unigram: np.ndarray):
        self.unigram = unigram
        self.dimensions = table.shape[1] - 2
        self._weights = table[:, :-1].astype(np.float32)
        self._squares = table[:, -1].astype(np.float32)
        self._first_position = len(table) - 2 * self.dimensions
        self._first_output = self._first_position - len(unigram)

    @classmethod
    def untrained(
        cls, num_contexts: int, unigram: np.ndarray, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution."""
        embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (num_contexts, dimensions)
        )
        weights = np.vstack(
            [
                embeddings,
                np.zeros((len(unigram), dimensions)),
                np.eye(dimensions),
                np.eye(dimensions),
            ]
        )
        return cls(
            np.column_stack(
                [weights, np.zeros(len(weights)), np.full(len(weights), 0.1)]
            ),
            unigram,
        )

    @property
    def table(self) -> np.ndarray:
        return np.column_stack([self._weights, self._squares])

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings, and the predictions with a trailing 1 for the bias term."""
        inputs = self._weights.take(contexts.ravel(), axis=0)[:, :-1].reshape(
            len(contexts), -1
        )
        predictions = inputs @ self._weights[self._first_position :]
        predictions[:, -1] = 1
        return inputs, predictions

    def _ascend(self, row_indices: np.ndarray, gradients: np.ndarray) -> None:
        width = gradients.shape[1]
        np.add.at(
            self._squares,
            row_indices,
            np.einsum("ij,ij->i", gradients, gradients) / width,
        )
        updates = (
            gradients * (_LEARNING_RATE / np.sqrt(self._squares[row_indices]))[:, None]
        )
        flat_indices = (row_indices * self._weights.shape[1])[:, None] + np.arange(
            width
        )
        np.add.at(self._weights.reshape(-1), flat_indices.ravel(), updates.ravel())

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> None:
        """Take one gradient ascent step on the NCE objective. The unigram terms cancel in the log odds."""
        inputs, predictions = self._predict(contexts)
        targets = targets + self._first_output
        noise = noise + self._first_output
        width = predictions.shape[1]
        target_weights = self._weights.take(targets, axis=0)
        noise_weights = self._weights.take(noise, axis=0)
        grouped = predictions.reshape(len(noise), _SHARING, width)
        log_noise_ratio = np.float32(np.log(_NOISE))
        target_grads = _sigmoid(
            log_noise_ratio - np.einsum("ij,ij->i", predictions, target_weights)
        )[:, None]
        noise_grads = -_sigmoid(
            grouped @ noise_weights.transpose(0, 2, 1) - log_noise_ratio
        )
        prediction_grads = (
            target_grads * target_weights
            + (noise_grads @ noise_weights).reshape(-1, width)
        )[:, :-1]
        input_grads = prediction_grads @ self._weights[self._first_position :, :-1].T
        self._ascend(targets, target_grads * predictions)
        self._ascend(
            noise.ravel(), (noise_grads.transpose(0, 2, 1) @ grouped).reshape(-1, width)
        )
        self._ascend(contexts.ravel(), input_grads.reshape(-1, self.dimensions))
        self._ascend(
            np.arange(self._first_position, len(self._weights)),
            inputs.T @ prediction_grads,
        )

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch over the shuffled examples. A few examples are repeated to pad the last group."""
        num_groups = -(-len(targets) // _SHARING)
        groups_per_batch = _BATCH_SIZE // _SHARING
        shuffled_indices = np.resize(
            rng.permutation(len(targets)), (num_groups, _SHARING)
        )
        samples = np.repeat(
            np.arange(len(self.unigram)),
            rng.multinomial(num_groups * _NOISE, self.unigram),
        )
        noise = rng.permutation(samples).reshape(num_groups, _NOISE)
        for start in range(0, num_groups, groups_per_batch):
            batch = shuffled_indices[start : start + groups_per_batch].ravel()
            self._step(
                contexts.take(batch, axis=0),
                targets[batch],
                noise[start : start + groups_per_batch],
            )

    def log_normalisers(self) -> np.ndarray:
        """Return the log of the exact softmax denominator for every pair of context symbols.

        A score is a sum of one term per position, so its exponential factorizes. Summing over all output symbols for
        all context pairs is therefore a single matrix product, computed here in batches of symbols.
        """
        embeddings = self._weights[: self._first_output, :-1].astype(np.float64)
        outputs = self._weights[self._first_output : self._first_position].astype(
            np.float64
        )
        lag1_proj, lag2_proj = embeddings @ self._weights[
            self._first_position :, :-1
        ].reshape(2, self.dimensions, -1)
        sums = np.zeros((len(embeddings), len(embeddings)))
        for start in range(0, len(outputs), _SYMBOLS_PER_BATCH):
            batch = slice(start, start + _SYMBOLS_PER_BATCH)
            weights = outputs[batch, :-1].T
            bias = outputs[batch, -1]
            sums += (np.exp(lag1_proj @ weights + bias) * self.unigram[batch]) @ np.exp(
                lag2_proj @ weights
            ).T
        return np.log(sums).astype(np.float32)

    def log_lifts(
        self, contexts: np.ndarray, targets: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return each target's normalized log probability given its context, minus its log unigram probability."""
        scores = np.zeros(len(targets))
        for start in range(0, len(targets), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            outputs = self._weights.take(targets[batch] + self._first_output, axis=0)
            scores[batch] = np.einsum(
                "ij,ij->i", self._predict(contexts[batch])[1], outputs
            )
        return scores - log_normalisers[contexts[:, 0], contexts[:, 1]]
