"""A linear-chain conditional random field over tokens that each have a fixed number of indicator features."""

from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """CRF parameters: emission weights `weights[tag, feature]` and transition scores `transitions[prev, next]`.

    Every sequence has an implicit start token with tag 0.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores indexed `[tag, ...]` for features indexed `[template, ...]`."""
        return np.stack(
            [
                sum(weights.take(template) for template in features)
                for weights in self.weights
            ]
        )

    def decode(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the most probable tags for concatenated sequences that begin at the offsets in `starts`."""
        emissions = self.emissions(features)
        scores = self.transitions[:, :, None] + emissions
        starts = starts[starts < emissions.shape[1]]
        scores[:, :, starts] = scores[0][:, starts]
        return viterbi(scores)


def viterbi(scores: np.ndarray) -> np.ndarray:
    """Return the best tag path from tag 0, where `scores[i, j, t]` is the score of tag j at token t after tag i.

    The max-plus recurrence is associative, so adjacent steps are reduced pairwise until one remains,
    and backtracking recovers the tag between each pair (Hassan, Särkkä and García-Fernández,
    2021). This finds the exact Viterbi path in linear time without a Python loop over the tokens.
    """
    num_tags, _, num_tokens = scores.shape
    if not num_tokens:
        return np.empty(0, np.int8)
    levels = []
    while (length := scores.shape[2]) > 1:
        left = scores[:, :, 0 : length - 1 : 2]
        right = scores[:, :, 1:length:2]
        best = left[:, :1] + right[:1]
        backpointers = np.zeros(left.shape, np.int8)
        for tag in range(1, num_tags):
            candidate = left[:, tag : tag + 1] + right[tag : tag + 1]
            backpointers[candidate > best] = tag
            np.maximum(best, candidate, out=best)
        levels.append(backpointers)
        # Subtracting each step's maximum preserves precision in long sums without changing the best path.
        scores = np.concatenate(
            [best - best.max(axis=(0, 1)), scores[:, :, length - length % 2 :]], axis=2
        )

    path = np.array([0, scores[0, :, 0].argmax()], np.int8)
    for backpointers in reversed(levels):
        num_pairs = backpointers.shape[2]
        middle_tags = backpointers[
            path[:num_pairs], path[1 : num_pairs + 1], np.arange(num_pairs)
        ]
        path = np.append(
            np.column_stack([path[:num_pairs], middle_tags]), path[num_pairs:]
        )
    return path[1:]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    tags: int,
    num_steps: int = 400,
    batch_size: int = 64,
    learning_rate: float = 0.3,
    l2_penalty: float = 1e-3,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of `labels[sequence, token]` using AdaGrad with L2 regularization.

    `features[template, sequence, token]` holds feature indices below `num_features`.
    """
    model = LinearChainCRF(np.zeros((tags, num_features)), np.zeros((tags, tags)))
    accumulators = [np.full(param.shape, 1e-4) for param in model]
    for batch in np.random.default_rng(0).integers(
        len(labels), size=(num_steps, batch_size)
    ):
        for param, acc, grad in zip(
            model,
            accumulators,
            compute_gradients(model, features[:, batch], labels[batch]),
        ):
            grad = grad / batch_size - l2_penalty * param
            acc += grad**2
            param += learning_rate * grad / np.sqrt(acc)
    return LinearChainCRF(*(param.astype(np.float32) for param in model))


def compute_gradients(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray
) -> LinearChainCRF:
    """Compute the log-likelihood gradient (observed minus expected feature counts) using forward-backward."""
    emissions = np.moveaxis(model.emissions(features), 0, -1)
    exp_emit = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    exp_trans = np.exp(model.transitions)
    batch_size, length, num_tags = exp_emit.shape
    forward = np.zeros((batch_size, length + 1, num_tags))
    backward = np.ones((batch_size, length + 1, num_tags))
    forward[:, 0, 0] = 1
    for pos in range(length):
        alpha = forward[:, pos] @ exp_trans * exp_emit[:, pos]
        forward[:, pos + 1] = alpha / alpha.sum(axis=1, keepdims=True)
    for pos in reversed(range(length)):
        beta = backward[:, pos + 1] * exp_emit[:, pos] @ exp_trans.T
        backward[:, pos] = beta / beta.sum(axis=1, keepdims=True)
    joint = (
        forward[:, :-1, :, None]
        * exp_trans
        * (exp_emit * backward[:, 1:])[:, :, None, :]
    )

    observed = np.eye(num_tags)[np.pad(labels, ((0, 0), (1, 0)))]
    residuals = observed[:, :-1, :, None] * observed[
        :, 1:, None, :
    ] - joint / joint.sum(axis=(2, 3), keepdims=True)
    tag_grads = residuals.sum(axis=2).reshape(-1, num_tags).T
    weight_grads = [
        np.bincount(features.ravel(), np.tile(g, len(features)), model.weights.shape[1])
        for g in tag_grads
    ]
    return LinearChainCRF(np.stack(weight_grads), residuals.sum(axis=(0, 1)))
