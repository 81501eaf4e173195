"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

Prediction needs only the table count of each dish, so individual table assignments are marginalised
out. For a restaurant with ``T`` tables in total, where a dish has ``c`` customers at ``t`` tables,
the probability is then proportional to

    strength (strength + discount) ... (strength + (T - 1) discount)  x  prod S(c, t) parent(dish)^t

where S are the generalised Stirling numbers (Teh, 2006). The first factor is a gamma integral.
Sampling its auxiliary variable, the restaurant's *rate*, makes the dishes conditionally
independent, so many tasks can resample one restaurant in parallel.
"""

import numpy as np

# Above this many customers per dish, use a saddle-point approximation of the conditional.
MAX_EXACT_CUSTOMERS = 256

_BISECTION_STEPS = 50
_POISSON_LIMIT_PROBABILITY = 1e-3


def sample_rates(
    tables: np.ndarray | int, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's rate given its table count."""
    return discount * rng.gamma(strength / discount + tables)


def sample_table_counts(
    customers: np.ndarray,
    dish_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. A dish's rate is its restaurant's rate times ``parent(dish)``."""
    dish_rates = np.maximum(dish_rates, 1e-30)
    tables = np.ones(len(customers), np.int64)
    order = np.argsort(customers, kind="stable")
    bounds = np.searchsorted(customers[order], np.arange(MAX_EXACT_CUSTOMERS + 2))
    log_stirling = np.zeros(1)
    for count in range(2, min(customers.max(initial=0), MAX_EXACT_CUSTOMERS) + 1):
        support = np.arange(1, count + 1)
        log_existing_table = log_stirling + np.log(count - 1 - discount * support[:-1])
        log_stirling = np.logaddexp(
            np.append(-np.inf, log_stirling), np.append(log_existing_table, -np.inf)
        )
        dishes = order[bounds[count] : bounds[count + 1]]
        log_weights = log_stirling[:, None] + np.outer(
            support, np.log(dish_rates[dishes])
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cum_weights < cum_weights[-1] * rng.random(len(dishes))).sum(
            axis=0
        )
    approx_idx = order[bounds[-1] :]
    tables[approx_idx] = _sample_approx_table_counts(
        customers[approx_idx], dish_rates[approx_idx], discount, rng
    )
    return tables


def _sample_approx_table_counts(
    customers: np.ndarray,
    dish_rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one plus a binomial matched to the conditional's asymptotic mean and variance.

    The saddle point ``1 - gap`` is found by bisection, solving
    ``dish_rates (1 - gap) gap^(discount - 1) = customers - 1``.
    """
    extra_customers = customers - 1
    low = np.full(len(extra_customers), -700.0)
    high = np.zeros(len(extra_customers))
    for _ in range(_BISECTION_STEPS):
        log_gap = (low + high) / 2
        log_expected = (
            np.log(-dish_rates * np.expm1(log_gap)) + (discount - 1) * log_gap
        )
        gap_too_small = log_expected > np.log(extra_customers)
        low = np.where(gap_too_small, log_gap, low)
        high = np.where(gap_too_small, high, log_gap)
    gap = np.exp(log_gap)
    mean = -dish_rates * np.expm1(discount * log_gap) / discount
    mean_minus_variance = extra_customers * gap / (1 - discount * (1 - gap))
    success_prob = np.maximum(mean_minus_variance / mean, _POISSON_LIMIT_PROBABILITY)
    trials = np.maximum(np.rint(mean / success_prob), np.ceil(mean)).astype(np.int64)
    return 1 + np.minimum(rng.binomial(trials, mean / trials), extra_customers)
