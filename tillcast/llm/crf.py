"""A binary linear-chain conditional random field (CRF) over hashed features.

The score of a tag sequence is the sum of the feature weights of every token tagged 1, plus ``coupling`` for
each adjacent pair of tokens both tagged 1. With two tags, this term and a bias can express any transition matrix.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0
_LBFGS_HISTORY_SIZE = 8


class LinearChainCRF(NamedTuple):
    """The parameters of a CRF model."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability of tag 1. ``features`` has one row of weight indices per feature template."""
        scores = self.weights.take(features).sum(axis=0, dtype=float) + self.bias
        return forward_backward(scores, self.coupling, offsets)[0]


def forward_backward(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals of tag 1 and of 1-to-1 transitions, and the log partition summed over all sequences."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    transitions = np.full(len(odds) + 1, math.exp(min(coupling, _MAX_SCORE)))
    transitions[offsets] = 1
    forward = _compute_forward_odds(odds, transitions[:-1])
    backward = _compute_forward_odds(odds[::-1], transitions[:0:-1])[::-1]
    prev_forward = np.roll(forward, 1)
    product = forward * backward
    transitions[offsets] = 0
    pairwise = prev_forward * transitions[:-1] * backward
    return (
        product / (product + odds),
        pairwise / (1 + prev_forward + backward + pairwise),
        np.log1p(forward).sum(),
    )


def _compute_forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 given the tokens so far: ``odds * (1 + transition * previous) / (1 + previous)``.

    Each step is a 2x2 matrix. The matrix products are vectorized across blocks of tokens, so a text of
    n tokens takes about sqrt(n) array operations.
    """
    block_size = math.isqrt(len(odds) // 32) + 1
    padding = -len(odds) % block_size
    odds, transitions = (
        np.append(values, np.ones(padding)).reshape(-1, block_size).T.copy()
        for values in (odds, transitions)
    )
    alpha0, alpha1 = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
    for step_odds, transition in zip(odds, transitions):
        alpha0, alpha1 = alpha0 + alpha1, step_odds * (alpha0 + transition * alpha1)
        scale = 1 / alpha0[0]
        alpha0, alpha1 = alpha0 * scale, alpha1 * scale
    initial_odds = [0.0]
    for m00, m10, m01, m11 in zip(*alpha0.tolist(), *alpha1.tolist()):
        initial_odds.append(
            (m01 + m11 * initial_odds[-1]) / (m00 + m10 * initial_odds[-1])
        )
    previous = np.array(initial_odds[:-1])
    for step_odds, transition in zip(odds, transitions):
        step_odds *= (1 + transition * previous) / (1 + previous)
        previous = step_odds
    return odds.T.ravel()[: odds.size - padding]


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    buckets: int,
    penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF to tagged sequences by maximum likelihood with an L2 ``penalty``."""
    active_features, feature_indices = np.unique(features, return_inverse=True)
    feature_indices = feature_indices.reshape(features.shape)
    prev_tags = np.append(False, tags)
    prev_tags[offsets] = False
    num_positive_pairs = np.count_nonzero(tags & prev_tags[:-1])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = parameters[:-2], parameters[-2:]
        scores = np.clip(
            weights.take(feature_indices).sum(axis=0) + bias, -_MAX_SCORE, _MAX_SCORE
        )
        marginals, pair_marginals, log_partition = forward_backward(
            scores, coupling, offsets
        )
        errors = marginals - tags
        weight_gradient = sum(
            np.bincount(template, errors, len(weights)) for template in feature_indices
        )
        gradient = np.append(
            weight_gradient, [errors.sum(), pair_marginals.sum() - num_positive_pairs]
        )
        return (
            log_partition - scores[tags].sum() - coupling * num_positive_pairs,
            gradient,
        )

    parameters = minimize_lbfgs(loss, len(active_features) + 2, penalty)
    weights = np.zeros(buckets, np.float32)
    weights[active_features] = parameters[:-2]
    return LinearChainCRF(weights, *parameters[-2:].tolist())


def minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    penalty: float,
    max_iterations: int = 50,
) -> np.ndarray:
    """Minimize a convex loss plus an L2 penalty with L-BFGS, starting from zero. ``loss`` returns value and gradient."""

    def dot(a: np.ndarray, b: np.ndarray) -> float:
        return np.einsum("i,i", a, b)

    def regularized_loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = loss(point)
        return value + penalty * dot(point, point) / 2, gradient + penalty * point

    point, history = np.zeros(num_params), []
    value, gradient = regularized_loss(point)
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(dot(step, direction) / dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / math.sqrt(dot(gradient, gradient)), gradient)
        )
        direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff))
                * step
            )
        while (trial := regularized_loss(point + direction))[0] > value + 1e-4 * dot(
            gradient, direction
        ):
            direction /= 2
        if dot(direction, trial[1] - gradient) <= 0:
            break
        history = [
            *history[1 - _LBFGS_HISTORY_SIZE :],
            (direction, trial[1] - gradient),
        ]
        point, (value, gradient) = point + direction, trial
    return point
