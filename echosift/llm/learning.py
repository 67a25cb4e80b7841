"""Gradient descent utilities shared by the language identifier and the language model."""

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - _max_logits(logits))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def log_probability(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the log-softmax of each row at its target index."""
    shifted = logits - _max_logits(logits)
    target_logits = shifted[np.arange(len(targets)), targets]
    return target_logits - np.log(
        np.exp(shifted, out=shifted) @ np.ones(logits.shape[1], logits.dtype)
    )


def loss_gradient(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the logits."""
    grad_logits = softmax(logits)
    grad_logits[np.arange(len(targets)), targets] -= 1
    return grad_logits / len(targets)


def add_to_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add in place: like ``table[rows] += values``, but duplicate row indices accumulate."""
    flat_idx = rows[..., None].astype(np.int64) * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(
        table.reshape(-1),
        flat_idx.ravel(),
        np.broadcast_to(values, flat_idx.shape).astype(table.dtype).ravel(),
    )


def _max_logits(logits: np.ndarray) -> np.ndarray:
    # On short rows, NumPy's argmax is several times faster than its max.
    return np.take_along_axis(logits, logits.argmax(axis=-1, keepdims=True), axis=-1)
