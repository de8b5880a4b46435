"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A label sequence's score is the weighted feature sum of its positive lines, plus the transition score
`switch` for every label change. With two labels, each message is a scalar: a log-odds or a margin.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.15
_PRIOR_PRECISION = 0.2


@dataclass(frozen=True)
class LineCrf:
    weights: tuple[float, ...]
    switch: float

    def viterbi(self, features: np.ndarray, chain_lengths: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring labels for concatenated chains of lines. Ties favor fewer positive labels."""
        emissions = iter((features @ self.weights).tolist())
        switch = self.switch
        labels = []
        for length in chain_lengths.tolist():
            margins, margin = [], 0.0
            for _ in range(length):
                margin = (
                    next(emissions) + max(margin, switch) - max(0.0, margin + switch)
                )
                margins.append(margin)
            backtrace, transition_bias = [], 0.0
            for margin in reversed(margins):
                backtrace.append(margin + transition_bias > 0)
                transition_bias = -switch if backtrace[-1] else switch
            labels += reversed(backtrace)
        return np.array(labels, bool)

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positive-label and label-change marginals by forward-backward over a (line, chain, feature) array."""
        emissions = features @ self.weights
        switch = self.switch
        forward = emissions.copy()
        backward = emissions.copy()
        for log_odds in (forward, backward[::-1]):
            for line in range(1, len(log_odds)):
                log_odds[line] += np.logaddexp(
                    log_odds[line - 1], switch
                ) - np.logaddexp(0, log_odds[line - 1] + switch)
        change_log_odds = (
            switch
            + np.logaddexp(forward[:-1], backward[1:])
            - np.logaddexp(0, forward[:-1] + backward[1:])
        )
        return _sigmoid(forward + backward - emissions), _sigmoid(change_log_odds)

    def fitted(self, features: np.ndarray, labels: np.ndarray) -> "LineCrf":
        """Return the MAP estimate for labeled chains, using Adam and a Gaussian prior centered on this model."""
        prior = np.array([*self.weights, self.switch])
        params = prior.copy()
        first_moment = 0.0
        second_moment = 0.0
        n_changes = np.count_nonzero(labels[1:] != labels[:-1])
        for step in range(1, _TRAINING_STEPS + 1):
            label_probs, change_probs = LineCrf(
                tuple(params[:-1]), params[-1]
            ).expectations(features)
            gradient = np.append(
                np.tensordot(labels - label_probs, features),
                n_changes - change_probs.sum(),
            )
            gradient -= _PRIOR_PRECISION * (params - prior)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            learning_rate = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
            params += (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return LineCrf(tuple(params[:-1].tolist()), float(params[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
