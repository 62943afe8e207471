"""Gibbs step for a Pitman-Yor Chinese restaurant process: resample one dish's seating given the other dishes.

Predictions depend on the seating arrangement only through each dish's table count, so that count is sampled
directly. With n customers and discount d, the total weight of all arrangements with t tables is

    S(n, t) * (concentration * base_prob) * ... * ((concentration + (t - 1) * d) * base_prob)

S is the generalised Stirling number, ``base_prob`` is the dish's probability in the parent restaurant, and
``concentration`` is the effective concentration: the strength parameter plus d for each table serving
another dish. See Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006.
"""

import numpy as np

from ridelake.llm.arrays import GOLDEN_GAMMA, mix64

_MAX_PRECOMPUTED_COUNT = 512


class TableCountSampler:
    """Vectorised sampler of per-dish table counts. Each sample is deterministic given its 64-bit seed."""

    def __init__(self, discount: float):
        self._discount = discount
        self._log_stirling = np.full(
            (_MAX_PRECOMPUTED_COUNT + 1, _MAX_PRECOMPUTED_COUNT + 1), -np.inf
        )
        self._log_stirling[0, 0] = 0
        for n, (row, next_row) in enumerate(
            zip(self._log_stirling, self._log_stirling[1:])
        ):
            existing_table_terms = row[1 : n + 1] + np.log(
                n - discount * np.arange(1, n + 1)
            )
            next_row[1 : n + 2] = np.logaddexp(
                row[: n + 1], np.append(existing_table_terms, -np.inf)
            )

    def draw(
        self,
        customer_counts: np.ndarray,
        concentration: np.ndarray,
        base_prob: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample a table count for each dish, between 1 and its customer count."""
        table_counts = np.ones(len(customer_counts), np.int64)
        for width in 2 ** np.arange(1, _MAX_PRECOMPUTED_COUNT.bit_length()):
            bucket = np.flatnonzero(
                (customer_counts > width // 2) & (customer_counts <= width)
            )
            for chunk in np.array_split(bucket, 1 + len(bucket) * width // 2**20):
                table_counts[chunk] = self._draw_tabulated(
                    customer_counts[chunk],
                    concentration[chunk],
                    base_prob[chunk],
                    seeds[chunk],
                    width,
                )
        large_idx = np.flatnonzero(customer_counts > _MAX_PRECOMPUTED_COUNT)
        if len(large_idx):
            table_counts[large_idx] = self._draw_in_the_limit(
                customer_counts[large_idx],
                concentration[large_idx],
                base_prob[large_idx],
                seeds[large_idx],
            )
        return table_counts

    def _draw_tabulated(
        self,
        customer_counts: np.ndarray,
        concentration: np.ndarray,
        base_prob: np.ndarray,
        seeds: np.ndarray,
        width: int,
    ) -> np.ndarray:
        new_table_terms = np.log(
            (concentration[:, None] + self._discount * np.arange(width))
            * base_prob[:, None]
        )
        log_weights = self._log_stirling[customer_counts, 1 : width + 1] + np.cumsum(
            new_table_terms, axis=1
        )
        cum_weights = np.cumsum(
            np.exp(log_weights - log_weights.max(axis=1, keepdims=True)), axis=1
        )
        return 1 + np.sum(
            cum_weights < cum_weights[:, -1:] * _hash_to_uniform(seeds)[:, None], axis=1
        )

    def _draw_in_the_limit(
        self,
        customer_counts: np.ndarray,
        concentration: np.ndarray,
        base_prob: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample from a normal approximation for large counts, since Stirling numbers have quadratic cost.

        Excluding the first table, the number of tables of size k is approximately Poisson with a rate tilted
        by z ** k. Bisection finds the tilt at which their expected occupancy equals the remaining customers.
        """
        discount = self._discount
        remaining_customers = customer_counts - 1
        logit = np.zeros(len(customer_counts))
        for step in 256 / 2.0 ** np.arange(40):
            tilt = 1 / (1 + np.exp(-logit))
            one_minus_tilt = 1 / (1 + np.exp(logit))
            prob = np.minimum(
                base_prob * -np.expm1(discount * np.log(one_minus_tilt)), 1 - 1e-12
            )
            mean = concentration / discount * prob / (1 - prob)
            expected_customers = (
                (concentration + discount * mean)
                * base_prob
                * tilt
                * one_minus_tilt ** (discount - 1)
            )
            logit += np.where(expected_customers < remaining_customers, step, -step)
        variance = np.maximum(
            mean - remaining_customers / (1 + (1 - discount) * tilt / one_minus_tilt), 0
        )
        normal = np.sqrt(-2 * np.log(_hash_to_uniform(seeds))) * np.cos(
            2 * np.pi * _hash_to_uniform(seeds + GOLDEN_GAMMA)
        )
        return np.clip(
            np.rint(1 + mean + np.sqrt(variance) * normal), 1, customer_counts
        )


def _hash_to_uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix64(seeds) >> 12) + 0.5) / 2**52
