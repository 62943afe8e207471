"""Noisy-OR multiple-instance learning: only bags are labelled, and a bag is positive if any instance is.

An instance's probability of being positive is the sigmoid of a bias plus its feature weights. A bag is
negative only if all its instances are negative and a small leak term, for unobserved causes, is inactive.

Feature f has two separately weighted variants: 2f when it occurs once in its bag, and 2f + 1 when it occurs
more than once. This lets an ambiguous feature carry little weight unless it is repeated.
"""

from dataclasses import dataclass

import numpy as np

from ridelake.llm.arrays import mix64, unique_counts

# Per-instance probabilities at which candidate features are evaluated. They are low so that no single feature
# fully explains a bag, and features that only co-occur with others can still be selected.
_CANDIDATE_PROBABILITIES = (0.03, 0.2)
# Prior pseudo-counts of positive and negative single-instance bags for each selected feature.
_PRIOR_BAGS = (1.0, 0.25)


@dataclass(frozen=True)
class Bags:
    """Training data: label, weight and instance count per bag; bag, instance and variant per occurrence."""

    positive: np.ndarray
    weight: np.ndarray
    instances: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    variant: np.ndarray


@dataclass(frozen=True)
class NoisyOr:
    """Model parameters: per-variant weights (mostly 0), the instance bias and the leak logit."""

    weights: np.ndarray
    bias: float
    leak: float

    def instance_logits(
        self, instance_ids: np.ndarray, variant_ids: np.ndarray, n_instances: int
    ) -> np.ndarray:
        """Compute each instance's logit from its variant occurrences."""
        return self.bias + np.bincount(
            instance_ids, self.weights[variant_ids], n_instances
        )

    def bag_chances(
        self, logits: np.ndarray, bag_ids: np.ndarray, n_bags: int
    ) -> np.ndarray:
        """Return the probability that each bag is positive, given each instance's logit and bag id."""
        return -np.expm1(
            -softplus(self.leak) - np.bincount(bag_ids, softplus(logits), n_bags)
        )


def softplus(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to ``-log P(negative)``, which is additive under noisy-OR."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-softplus(-logits))


def single_feature_gain(
    is_positive: np.ndarray, occurrences: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return a feature's log-likelihood gain over a leak-only model, for each bag that contains it."""
    log_prob_inactive = np.log1p(-np.mean(_CANDIDATE_PROBABILITIES)) * occurrences
    return np.where(
        is_positive,
        np.log((1 - (1 - positive_rate) * np.exp(log_prob_inactive)) / positive_rate),
        log_prob_inactive,
    )


def fit_noisy_or(
    bags: Bags, n_features: int, min_gain: float, iterations: int = 400
) -> NoisyOr:
    """Select features that each add at least ``min_gain`` to the log-likelihood, then maximise it with Adam."""
    selected = np.repeat(_select_features(bags, n_features, min_gain), 2)
    occurrence_mask = selected[bags.variant]
    variant_ids = bags.variant[occurrence_mask]
    instance_keys, instance_ids = np.unique(
        bags.bag[occurrence_mask] << 32 | bags.instance[occurrence_mask],
        return_inverse=True,
    )
    bag_ids = instance_keys >> 32
    n_featureless = bags.instances - np.bincount(bag_ids, minlength=len(bags.instances))

    def compute_gradient(model: NoisyOr) -> np.ndarray:
        logits = model.instance_logits(instance_ids, variant_ids, len(instance_keys))
        background_rate = softplus(model.leak) + n_featureless * softplus(model.bias)
        total_rate = background_rate + np.bincount(
            bag_ids, softplus(logits), len(background_rate)
        )
        bag_grad = bags.weight * np.where(
            bags.positive, np.exp(-total_rate) / -np.expm1(-total_rate), -1
        )
        instance_grad = bag_grad[bag_ids] * sigmoid(logits)
        prior_grad = selected * (
            _PRIOR_BAGS[0] - sum(_PRIOR_BAGS) * sigmoid(model.bias + model.weights)
        )
        bias_grad = (
            instance_grad.sum()
            + prior_grad.sum()
            + bag_grad @ n_featureless * sigmoid(model.bias)
        )
        leak_grad = bag_grad.sum() * sigmoid(model.leak)
        return np.append(
            np.bincount(variant_ids, instance_grad[instance_ids], len(selected))
            + prior_grad,
            [bias_grad, leak_grad],
        )

    parameters = np.append(12.0 * selected, [-12.0, -5.0])
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for iteration in range(1, iterations + 1):
        grad = compute_gradient(NoisyOr(parameters[:-2], *parameters[-2:]))
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        step = (
            first_moment
            / (1 - 0.9**iteration)
            / (np.sqrt(second_moment / (1 - 0.99**iteration)) + 1e-3)
        )
        parameters += 0.2 * (1 - iteration / iterations) * step
    return NoisyOr(parameters[:-2], *parameters[-2:].tolist())


def _select_features(bags: Bags, n_features: int, min_gain: float) -> np.ndarray:
    """Run greedy forward selection, since the likelihood is too flat at zero weights for gradient ascent.

    Among features with identical counts in every bag, only the first is selected.
    """
    pair_keys, occurrences = unique_counts(bags.bag << 32 | bags.variant >> 1)
    bag_ids, feature_ids = pair_keys >> 32, pair_keys & 0xFFFFFFFF
    fingerprints = np.bincount(
        feature_ids,
        mix64((bag_ids << 32 | occurrences).view(np.uint64)) >> 24,
        n_features,
    )
    is_positive = bags.positive[bag_ids]
    negative_counts = np.bincount(
        feature_ids, ~is_positive * bags.weight[bag_ids] * occurrences, n_features
    )
    bag_ids, feature_ids, occurrences = (
        bag_ids[is_positive],
        feature_ids[is_positive],
        occurrences[is_positive],
    )

    rates = -np.log1p(-np.array(_CANDIDATE_PROBABILITIES))
    (selected, excluded), explained_rate = np.zeros((2, n_features), bool), np.zeros(
        len(bags.positive)
    )
    while not excluded.all():
        unexplained_weights = bags.weight * (explained_rate == 0)
        total_rate = explained_rate - np.log1p(
            -(unexplained_weights @ bags.positive + 0.5)
            / (unexplained_weights.sum() + 1)
        )
        base_log_prob = np.log(-np.expm1(-total_rate))[bag_ids]
        deltas = (
            bags.weight[bag_ids]
            * (
                np.log(-np.expm1(-total_rate[bag_ids] - rate * occurrences))
                - base_log_prob
            )
            for rate in rates
        )
        gains = np.array(
            [np.bincount(feature_ids, delta, n_features) for delta in deltas]
        ) - np.outer(rates, negative_counts)
        gains[:, excluded] = -np.inf
        rate_index, best_feature = np.unravel_index(gains.argmax(), gains.shape)
        if gains[rate_index, best_feature] < min_gain:
            break
        selected[best_feature] = True
        excluded |= fingerprints == fingerprints[best_feature]
        explained_rate[bag_ids[feature_ids == best_feature]] += (
            rates[rate_index] * occurrences[feature_ids == best_feature]
        )
    return selected
