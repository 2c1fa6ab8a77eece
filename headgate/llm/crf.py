"""Linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

# Names of the active features at each position in a sequence.
Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCRF:
    """Binary CRF: `weights` scores the features at positions labelled 1, and `transitions[a][b]` scores a -> b."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[tuple[Features, list[int]]],
        penalty: float = 0.1,
        steps: int = 120,
    ) -> "ChainCRF":
        """Fit labelled sequences by maximising the L2-regularised conditional log-likelihood with Adam."""
        position_features = [active for features, _ in chains for active in features]
        feature_names, columns = np.unique(
            list(chain.from_iterable(position_features)), return_inverse=True
        )
        rows = np.repeat(
            np.arange(len(position_features)),
            [len(active) for active in position_features],
        )
        lengths = np.array([len(labels) for _, labels in chains])
        mask = np.arange(lengths.max()) < lengths[:, None]
        targets = np.zeros(mask.shape, int)
        targets[mask] = np.concatenate([labels for _, labels in chains])
        true_counts = np.bincount(
            (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
        )

        params, avg_grad, avg_sq_grad = np.zeros((3, len(feature_names) + 4))
        scores = np.zeros(mask.shape)
        for step in range(1, steps + 1):
            scores[mask] = np.bincount(rows, params[columns], len(position_features))
            marginals, expected_counts = _compute_marginals(
                scores, mask, params[-4:].reshape(2, 2)
            )
            residuals = (targets - marginals)[mask]
            grad = (
                np.append(
                    np.bincount(columns, residuals[rows]), true_counts - expected_counts
                )
                - penalty * params
            )
            avg_grad = 0.8 * avg_grad + 0.2 * grad
            avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
            params += (
                0.3
                * (1 - step / (steps + 1))
                * avg_grad
                / np.sqrt(avg_sq_grad / (1 - 0.9**step) + 1e-12)
            )
        weights = dict(zip(feature_names.tolist(), params[:-4].tolist(), strict=True))
        return cls(weights, params[-4:].reshape(2, 2).tolist())

    def decode(self, features: Features) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers = []
        for position, active in enumerate(features):
            if position:
                paths_0 = (score_0 + trans_00, score_1 + trans_10)
                paths_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append(
                    (int(paths_0[1] > paths_0[0]), int(paths_1[1] > paths_1[0]))
                )
                score_0, score_1 = max(paths_0), max(paths_1)
            score_1 += sum(map(self.weights.get, active, repeat(0.0)))
        labels = [int(score_1 > score_0)] if features else []
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


def _compute_marginals(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded sequences. Return P(label = 1) per position and expected transition counts."""
    scores = scores.T.clip(-60, 60)
    mask = mask.T
    exp_trans = np.exp(transitions)
    emissions = np.stack([np.exp(-scores / 2), np.exp(scores / 2)], axis=1)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for t in range(1, len(scores)):
        forward[t] *= exp_trans.T @ (forward[t - 1] / forward[t - 1].sum(axis=0))
    for t in range(len(scores) - 1, 0, -1):
        evidence = emissions[t] * backward[t]
        message = exp_trans @ evidence
        expected_counts += exp_trans * (
            (forward[t - 1] * mask[t] / (forward[t - 1] * message).sum(axis=0))
            @ evidence.T
        )
        backward[t - 1] = np.where(mask[t], message / message.sum(axis=0), 1)
    beliefs = forward * backward
    return (beliefs[:, 1] / beliefs.sum(axis=1)).T, expected_counts.ravel()
