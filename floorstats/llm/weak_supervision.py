"""Weak supervision from votes, without ground truth (Dawid and Skene, 1979; Ratner et al., 2016).

Votes are +1, -1 or 0 (abstain), with one column per labeling function.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A prior of 16 correct votes out of 20 per labeling function breaks the label symmetry in EM.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_RIDGE = 0.05


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probs: np.ndarray) -> np.ndarray:
    return np.log(probs / (1 - probs))


@dataclass(frozen=True)
class LabelModel:
    """The accuracy of each labeling function and the positive-class prior of each group."""

    reliabilities: np.ndarray
    priors: np.ndarray

    def posterior(self, groups: np.ndarray, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _logit(self.priors)[groups] + votes @ _logit(self.reliabilities)
        )


def fit_label_model(
    groups: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    n_groups: int,
    iterations: int = 200,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on distinct vote patterns and their counts.

    Accuracies are floored at 0.5, so a worse-than-chance labeling function is ignored, not flipped.
    """
    model = LabelModel(
        np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES), np.full(n_groups, 0.5)
    )
    for _ in range(iterations):
        n_positive = counts * model.posterior(groups, votes)
        n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
        reliabilities = (n_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        totals = np.bincount(groups, counts, n_groups)
        priors = (np.bincount(groups, n_positive, n_groups) + 1) / (totals + 2)
        model = LabelModel(np.maximum(reliabilities, 0.5), priors)
    return model


class Examples(NamedTuple):
    """One row of ``votes`` per example; ``owners`` maps each feature entry to its example index."""

    votes: np.ndarray
    features: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on votes and hashed features."""

    vote_weights: np.ndarray
    feature_weights: np.ndarray

    def feature_logits(self, examples: Examples) -> np.ndarray:
        weights = self.feature_weights[examples.features]
        return np.bincount(examples.owners, weights, len(examples.votes))

    def probabilities(self, examples: Examples) -> np.ndarray:
        return _sigmoid(
            examples.votes @ self.vote_weights + self.feature_logits(examples)
        )


def fit_classifier(
    examples: Examples, targets: np.ndarray, n_features: int, steps: int = 150
) -> Classifier:
    """Fit a classifier to soft labels with Adagrad.

    An auxiliary loss with weight 0.1 masks the votes, so the model learns to predict from features
    alone when the labeling functions abstain.
    """
    model = Classifier(np.zeros(examples.votes.shape[1]), np.zeros(n_features))
    parameters = (model.vote_weights, model.feature_weights)
    accumulators = [np.ones_like(weights) for weights in parameters]
    for _ in range(steps):
        errors = model.probabilities(examples) - targets
        feature_only_errors = _sigmoid(model.feature_logits(examples)) - targets
        per_feature = (errors + 0.1 * feature_only_errors)[examples.owners]
        gradients = errors @ examples.votes, np.bincount(
            examples.features, per_feature, n_features
        )
        for weights, accumulator, gradient in zip(parameters, accumulators, gradients):
            gradient = gradient + _RIDGE * weights
            accumulator += gradient**2
            weights -= gradient / np.sqrt(accumulator)
    return model
