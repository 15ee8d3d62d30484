"""A linear-chain conditional random field (CRF) with binary labels.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_STEPS = 200
_STEP_SIZE = 1.0


@dataclass(frozen=True)
class ChainField:
    """A CRF that scores a label sequence by summing ``features @ weights`` for each item with
    label 1 and ``transitions[a, b]`` for each transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for one sequence. Ties resolve to label 0."""
        if not len(features):
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        first_emission, *emissions = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_emission
        backpointers = []
        for emission in emissions:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + emission
        labels = [best_1 > best_0]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]

    def fit(
        self, sequences: Sequence[tuple[np.ndarray, np.ndarray]], penalty: float = 0.1
    ) -> "ChainField":
        """Maximize the likelihood of (features, labels) sequences using AdaGrad.

        The current parameters are both the initial values and the centre of the L2 ``penalty``, so
        weights with no signal in the training data stay unchanged.
        """
        if not sequences:
            return self
        lengths = np.array([len(labels) for _, labels in sequences])
        mask = np.arange(lengths.max()) < lengths[:, None]
        features = np.concatenate([features for features, _ in sequences]).astype(float)
        labels = np.zeros(mask.shape, int)
        labels[mask] = np.concatenate([labels for _, labels in sequences])
        transition_ids = (2 * labels[:, :-1] + labels[:, 1:])[mask[:, 1:]]
        observed = np.concatenate(
            [labels[mask] @ features, np.bincount(transition_ids, minlength=4)]
        )

        prior = np.concatenate([self.weights, self.transitions.ravel()])
        params = prior
        squared_grad_sum = np.full(len(prior), 1e-8)
        model = self
        for _ in range(_STEPS):
            gradient = (
                observed - model._expected(features, mask) - penalty * (params - prior)
            )
            squared_grad_sum += gradient**2
            params = params + _STEP_SIZE * gradient / np.sqrt(squared_grad_sum)
            model = ChainField(params[:-4], params[-4:].reshape(2, 2))
        return model

    def _expected(self, features: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Compute expected feature sums and transition counts using forward-backward."""
        emissions = np.ones((*mask.shape, 2))
        emissions[mask, 1] = np.exp(np.clip(features @ self.weights, -50, 50))
        exp_transitions = np.exp(self.transitions)
        forward = _normalize(emissions)
        backward = np.ones_like(emissions)
        for step in range(1, mask.shape[1]):
            forward[:, step] = _normalize(
                forward[:, step - 1] @ exp_transitions * emissions[:, step]
            )
        for step in range(mask.shape[1] - 1, 0, -1):
            active = mask[:, step]
            message = emissions[active, step] * backward[active, step]
            backward[active, step - 1] = _normalize(message @ exp_transitions.T)
        marginals = _normalize((forward * backward)[mask])[:, 1]
        left = forward[:, :-1][mask[:, 1:]]
        right = (emissions * backward)[:, 1:][mask[:, 1:]]
        totals = (left @ exp_transitions * right).sum(axis=1, keepdims=True)
        return np.concatenate(
            [
                marginals @ features,
                ((left / totals).T @ right * exp_transitions).ravel(),
            ]
        )


def _normalize(scores: np.ndarray) -> np.ndarray:
    return scores / (scores[..., :1] + scores[..., 1:])
