"""A fixed-size neural network that predicts each token of a sequence from its left and right context.

The concatenated context embeddings feed a single tanh layer. The output is a hierarchical softmax: a token id is split
into a few digits and predicted digit by digit, with the hidden layer scaling each digit's corpus prior given the
preceding digits. This yields an exact distribution over the vocabulary at the cost of a few small softmaxes.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Adam's beta1, beta2 and epsilon.
_MOMENTUM, _SMOOTHING, _FLOOR = 0.9, 0.999, 1e-8
# Adagrad's step size decays with every embedding update, so its learning rate is this multiple of Adam's.
_EMBEDDING_MULTIPLIER = 20
# Logits are clipped to this magnitude to keep their exponentials within float32 range.
_MAX_LOGIT = 30
# BLAS multiplies up to this many rows without copying; larger inputs are first packed into its internal layout.
_MATMUL_BATCH_ROWS = 128


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    digit_weights: np.ndarray
    embeddings: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture for a vocabulary of ``side ** levels`` tokens, with ``reach`` context tokens on each side.

    The first and last ``reach`` positions of a sequence serve only as context. The `edge` token separates texts and is
    never a prediction target.
    """

    side: int = 32
    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    levels: int = 3

    def __post_init__(self) -> None:
        if self.side < 2 or self.levels < 3 or self.edge >= 2**31:
            raise ValueError(
                "A token needs at least three digits of two or more values, and has to fit in 31 bits."
            )

    @property
    def edge(self) -> int:
        """The separator token id, one past the last vocabulary id."""
        return self.side**self.levels

    def initial(self, seed: int) -> np.ndarray:
        """Return initial parameters that predict each token from its prior, regardless of context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden_weights[:] = rng.normal(
            0, len(layers.hidden_weights) ** -0.5, layers.hidden_weights.shape
        )
        return parameters

    def priors(self, counts: np.ndarray) -> np.ndarray:
        """Compute the next-digit distribution for each prefix of low-order digits from token counts."""
        table = np.vstack(
            [
                (counts + 0.1).reshape(-1, self.side, span).sum(axis=0).T
                for span in self._spans()
            ]
        )
        return (table / table.sum(axis=1, keepdims=True)).astype(np.float32, order="C")

    def layers(self, parameters: np.ndarray) -> Layers:
        """Split ``parameters`` into named views without copying."""
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes()])
        )
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes()))
        )

    def log_probabilities(
        self, layers: Layers, priors: np.ndarray, sequence: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each interior token given its context."""
        *_, scores, totals, target_indices = self._forward(layers, priors, sequence)
        digit_probs = (scores.take(target_indices) / totals.astype(float)).reshape(
            -1, self.levels
        )
        return np.log(math.prod(digit_probs.T))

    def gradient(
        self, layers: Layers, priors: np.ndarray, sequence: np.ndarray
    ) -> Layers:
        """Return the gradient of the targets' total negative log-likelihood. ``embeddings`` has a row per position."""
        inputs, hidden, logit_grads, totals, target_indices = self._forward(
            layers, priors, sequence
        )
        logit_grads *= (1 / totals).repeat(self.side).reshape(logit_grads.shape)
        logit_grads.reshape(-1)[target_indices] -= 1
        logit_grads = logit_grads.reshape(len(hidden), -1)
        logit_grads[sequence[self.reach : -self.reach] == self.edge] = 0
        hidden_grads = _batched_matmul(logit_grads, layers.digit_weights.T)
        hidden_grads *= 1 - hidden**2
        position_grads = np.zeros((len(sequence), self.embedding), hidden.dtype)
        context_weights = layers.hidden_weights.reshape(-1, self.embedding, self.hidden)
        for positions, weights in zip(self._neighbours(sequence), context_weights):
            position_grads[positions] += _batched_matmul(hidden_grads, weights.T)
        bias_grad = np.ones(len(hidden), hidden.dtype) @ hidden_grads
        return Layers(
            inputs.T @ hidden_grads, bias_grad, hidden.T @ logit_grads, position_grads
        )

    def descend(
        self,
        parameters: np.ndarray,
        priors: np.ndarray,
        sequences: Iterable[np.ndarray],
        rate: float,
    ) -> tuple[np.ndarray, int]:
        """Run one optimizer step per sequence. Return the updated parameters and the number of targets processed.

        The dense layers use Adam. Embeddings use sparse row-wise Adagrad, which updates only the rows used in a step.
        """
        parameters, num_targets = parameters.copy(), 0
        layers = self.layers(parameters)
        dense_params = parameters[: -layers.embeddings.size]
        m, v = np.zeros((2, len(dense_params)), dense_params.dtype)
        accumulator = np.full(self.edge + 1, 1e-3, dense_params.dtype)
        slots = np.empty(self.edge + 1, np.intp)
        for step, sequence in enumerate(sequences, 1):
            *layer_grads, position_grads = self.gradient(layers, priors, sequence)
            # The offset keeps the moments from decaying into subnormal numbers, which are slow.
            dense_grad = (
                np.concatenate([layer_grad.ravel() for layer_grad in layer_grads])
                + 1e-12
            )
            m += (1 - _MOMENTUM) * (dense_grad - m)
            v += (1 - _SMOOTHING) * (dense_grad**2 - v)
            dense_params -= (
                rate
                * math.sqrt(1 - _SMOOTHING**step)
                / (1 - _MOMENTUM**step)
                * m
                / (np.sqrt(v) + _FLOOR)
            )

            rows, row_grad = _sum_by_row(sequence, position_grads, slots)
            accumulator[rows] = sum_sq = (
                accumulator[rows]
                + np.einsum("ij,ij->i", row_grad, row_grad) / self.embedding
            )
            row_grad *= (_EMBEDDING_MULTIPLIER * rate / np.sqrt(sum_sq))[:, None]
            _as_records(layers.embeddings).put(
                rows, _as_records(layers.embeddings.take(rows, axis=0) - row_grad)
            )
            num_targets += np.count_nonzero(
                sequence[self.reach : -self.reach] != self.edge
            )
        return parameters, num_targets

    def _spans(self) -> np.ndarray:
        """Return the number of possible prefixes at each digit position."""
        return self.side ** np.arange(self.levels, dtype=np.int32)

    def _shapes(self) -> Layers:
        return Layers(
            hidden_weights=(2 * self.reach * self.embedding, self.hidden),
            hidden_bias=(self.hidden,),
            digit_weights=(self.hidden, self.levels * self.side),
            embeddings=(self.edge + 1, self.embedding),
        )

    def _neighbours(self, sequence: np.ndarray) -> list[slice]:
        """Return one slice per context offset, covering all targets. The target position itself is masked."""
        num_targets = len(sequence) - 2 * self.reach
        return [
            slice(start, start + num_targets)
            for start in range(2 * self.reach + 1)
            if start != self.reach
        ]

    def _forward(
        self, layers: Layers, priors: np.ndarray, sequence: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return inputs, hidden activations, unnormalized digit scores, their sums, and true digits' flat indices."""
        windows = np.array(
            [sequence[positions] for positions in self._neighbours(sequence)]
        ).T
        inputs = layers.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        preactivations = _batched_matmul(inputs, layers.hidden_weights)
        preactivations += layers.hidden_bias
        hidden = np.tanh(preactivations.astype(priors.dtype, copy=False))
        logits = (
            _batched_matmul(hidden, layers.digit_weights)
            .astype(priors.dtype, copy=False)
            .reshape(-1, self.side)
        )
        # Hidden activations are in [-1, 1], so clipping is only needed when the weights are large.
        if np.abs(layers.digit_weights).sum(axis=0).max() > _MAX_LOGIT - 1:
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
        nodes, digits = (
            table.take(sequence[self.reach : -self.reach], axis=0).ravel()
            for table in _build_token_paths(self)
        )
        scores = np.exp(logits, out=logits)
        scores *= priors.take(nodes, axis=0)
        target_indices = digits + np.arange(0, scores.size, self.side)
        return (
            inputs,
            hidden,
            scores,
            scores @ np.ones(self.side, scores.dtype),
            target_indices,
        )


@lru_cache(maxsize=1)
def _build_token_paths(network: WindowNetwork) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax tree node (row in the priors) and value of each digit of every token, including `edge`."""
    spans = network._spans()
    suffixes, prefixes = np.divmod(
        np.arange(network.edge + 1, dtype=np.int32)[:, None], spans
    )
    nodes = spans.cumsum() - spans + prefixes
    digits = suffixes % network.side
    return nodes.astype(np.min_scalar_type(spans.sum())), digits.astype(
        np.min_scalar_type(network.side)
    )


def _batched_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights``, in small batches if the row count is a multiple of the batch size."""
    if len(rows) % _MATMUL_BATCH_ROWS:
        return rows @ weights
    batches = rows.astype(weights.dtype, copy=False).reshape(
        -1, _MATMUL_BATCH_ROWS, len(weights)
    )
    return (batches @ np.ascontiguousarray(weights)).reshape(len(rows), -1)


def _as_records(table: np.ndarray) -> np.ndarray:
    """View each row as a single record, so NumPy copies whole rows instead of individual elements."""
    return table.view(f"V{table.shape[1] * table.itemsize}")


def _sum_by_row(
    rows: np.ndarray, values: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ``rows`` and their summed ``values``. ``slots`` is a scratch buffer indexed by row id."""
    positions = np.arange(len(rows))
    width = values.shape[1]
    slots[rows] = len(rows)
    np.minimum.at(slots, rows, positions)
    is_first = slots.take(rows) == positions
    unique_rows = rows.compress(is_first)
    sums = values.compress(is_first, axis=0)
    slots[unique_rows] = positions[: len(unique_rows)]
    # Only duplicate rows need the element-wise scatter-add.
    flat_indices = (
        np.arange(sums.size)
        .reshape(-1, width)
        .take(slots.take(rows.compress(~is_first)), axis=0)
    )
    np.add.at(
        sums.reshape(-1),
        flat_indices.ravel(),
        values.compress(~is_first, axis=0).ravel(),
    )
    return unique_rows, sums
