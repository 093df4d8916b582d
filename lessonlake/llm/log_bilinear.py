"""The log-bilinear model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The model predicts the next symbol's embedding as a linear function of the preceding symbols' embeddings.
A symbol's logit is the dot product of its output embedding with that prediction, plus its bias and its log prior.
An untrained model therefore predicts the unigram frequencies, and training learns only the effect of the context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lessonlake.llm.arrays import concat_ranges

NOISE_SAMPLES = 16

# Each training batch is split into groups of tokens that share their noise samples.
_GROUP_TOKENS = 32
_BATCH_TOKENS = 2_048
_SCORING_BATCH_TOKENS = 512


@dataclass(frozen=True)
class LogBilinear:
    """A model over the symbols `0 .. len(prior) - 1`. One extra symbol pads the start of each text."""

    prior: np.ndarray
    context: int
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> LogBilinear:
        """Initialize a model that predicts `prior` in every context."""
        num_params = (2 * len(prior) + 1 + context * dimensions) * dimensions + len(
            prior
        )
        model = cls(prior, context, dimensions, np.zeros(num_params, np.float32))
        input_emb, context_weights, _, _ = model._layers(model.weights)
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        context_weights[:] = np.eye(dimensions) / np.sqrt(context)
        return model

    def trained(
        self,
        symbols: np.ndarray,
        sizes: np.ndarray,
        epochs: int,
        learning_rate: float,
        seed: int,
    ) -> LogBilinear:
        """Return a copy trained with Adam on texts of the given sizes, decaying `learning_rate` linearly to zero."""
        rng = np.random.default_rng(seed)
        weights = self.weights.copy()
        padded, token_idx = self._spaced(symbols, sizes)
        num_groups = -(-len(token_idx) // _GROUP_TOKENS)
        order = np.concatenate(
            [
                np.resize(rng.permutation(token_idx), num_groups * _GROUP_TOKENS)
                for _ in range(epochs)
            ]
        )
        momentum, variance = np.zeros((2, len(weights)), np.float32)
        prior_cdf = np.cumsum(self.prior)
        for step, start in enumerate(range(0, len(order), _BATCH_TOKENS), 1):
            batch = order[start : start + _BATCH_TOKENS]
            uniform_samples = (
                rng.random((len(batch) // _GROUP_TOKENS, NOISE_SAMPLES)) * prior_cdf[-1]
            )
            gradient = self._gradient(
                weights,
                padded,
                batch,
                np.searchsorted(prior_cdf, uniform_samples, "right"),
            )
            momentum += 0.1 * (gradient - momentum)
            variance += max(0.01, 1 / step) * (gradient * gradient - variance)
            weights += (
                learning_rate
                * (1 - start / len(order))
                * momentum
                / (np.sqrt(variance) + 1e-3)
            )
        return LogBilinear(self.prior, self.context, self.dimensions, weights)

    def log_probabilities(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol given its context, using a full softmax."""
        input_emb, context_weights, output_emb, bias = self._layers(self.weights)
        padded, token_idx = self._spaced(symbols, sizes)
        logit_offset = bias + np.log(
            self.prior, out=np.full(len(bias), -np.inf), where=self.prior > 0
        ).astype(np.float32)
        projected_emb = input_emb @ context_weights
        log_probs = np.empty(len(token_idx))
        for start in range(0, len(token_idx), _SCORING_BATCH_TOKENS):
            batch = token_idx[start : start + _SCORING_BATCH_TOKENS]
            logits = output_emb @ self._predict(projected_emb, padded, batch).T
            logits += logit_offset[:, None]
            logits -= logits.max(axis=0)
            target_logits = logits[padded[batch], np.arange(len(batch))]
            log_probs[start : start + len(batch)] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _layers(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, per-position context matrices, output embeddings and biases."""
        vocab_size, dim = len(self.prior), self.dimensions
        rows = flat_params[:-vocab_size].reshape(-1, dim)
        context_weights = rows[vocab_size + 1 : -vocab_size].reshape(-1, dim, dim)
        return [
            rows[: vocab_size + 1],
            context_weights,
            rows[-vocab_size:],
            flat_params[-vocab_size:],
        ]

    def _spaced(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text with `context` start symbols. Return the padded array and the indices of the real tokens."""
        token_idx = concat_ranges(np.cumsum(sizes + self.context) - sizes, sizes)
        padded = np.full(
            len(symbols) + self.context * len(sizes), len(self.prior), np.uint16
        )
        padded[token_idx] = symbols
        return padded, token_idx

    def _predict(
        self, projected_emb: np.ndarray, padded: np.ndarray, batch: np.ndarray
    ) -> np.ndarray:
        return sum(
            emb.take(padded[batch - lag], axis=0)
            for lag, emb in enumerate(projected_emb, 1)
        )

    def _gradient(
        self,
        weights: np.ndarray,
        padded: np.ndarray,
        batch: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood, which contrasts each target with noise sampled from the prior."""
        input_emb, context_weights, output_emb, bias = self._layers(weights)
        targets = padded[batch]
        pred = self._predict(input_emb @ context_weights, padded, batch)
        grouped_pred = pred.reshape(len(noise), _GROUP_TOKENS, -1)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)

        def data_posterior(logit: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(
                0.5 * (logit - np.float32(np.log(NOISE_SAMPLES)))
            )

        d_pos = 1 - data_posterior(
            np.einsum("ij,ij->i", pred, target_emb) + bias[targets]
        )
        d_neg = -data_posterior(
            grouped_pred @ noise_emb.transpose(0, 2, 1) + bias[noise][:, None]
        )
        d_pred = d_pos[:, None] * target_emb + (d_neg @ noise_emb).reshape(pred.shape)
        d_projected = np.stack(
            [
                _scatter_add_rows(d_pred, padded[batch - lag], len(input_emb))
                for lag in range(1, self.context + 1)
            ]
        )
        d_noise = (d_neg.transpose(0, 2, 1) @ grouped_pred).reshape(noise.size, -1)

        gradient = np.empty_like(weights)
        noise = noise.ravel()
        vocab_size = len(bias)
        d_input, d_context, d_output, d_bias = self._layers(gradient)
        d_input[:] = (d_projected @ context_weights.transpose(0, 2, 1)).sum(axis=0)
        d_context[:] = input_emb.T @ d_projected
        d_output[:] = _scatter_add_rows(
            d_pos[:, None] * pred, targets, vocab_size
        ) + _scatter_add_rows(d_noise, noise, vocab_size)
        d_bias[:] = np.bincount(targets, d_pos, vocab_size) + np.bincount(
            noise, d_neg.sum(axis=1).ravel(), vocab_size
        )
        return gradient


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter-add `rows` into a zero matrix of `num_rows` rows at the given row `indices`."""
    sums = np.zeros((num_rows, rows.shape[1]), rows.dtype)
    flat_idx = np.arange(sums.size).reshape(sums.shape).take(indices, axis=0)
    np.add.at(sums.ravel(), flat_idx.ravel(), rows.ravel())
    return sums
