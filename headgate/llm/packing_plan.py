"""Plan which chunk lengths share a sequence by solving and rounding the Gilmore-Gomory configuration LP.

    minimise the sum of x[c] over the configurations c that fit in one sequence
    subject to the configurations covering the demand (chunk count) for every length

Each length has a dual price. A configuration's weight x[c] grows exponentially with the total price of its chunks, and
an under-covered length scales up the weight of every configuration containing it. New configurations are generated
from a knapsack table at the current prices. Runtime depends only on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import chain

import numpy as np

# The chunk lengths in one sequence, in descending order.
Configuration = tuple[int, ...]

# Per-round sensitivity of weights to prices: one schedule to explore, one to re-solve the residual after rounding.
INITIAL_SHARPNESS_SCHEDULE = np.geomspace(20, 2000, 24)
WARM_START_SHARPNESS_SCHEDULE = np.geomspace(100, 2000, 8)
UPDATES_PER_ROUND = 30
ROUNDING_FRACTION = 0.6
MAX_RETRIES = 6
NEGLIGIBLE_WASTE = 1e-4


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly `demand[n]` chunks of each length n >= 1.

    The LP is solved, partially rounded, then re-solved for the remaining chunks. Each rounding is evaluated by
    completing it with best-fit decreasing; one that wastes sequences is rejected and the solve is retried.
    The capacity is the last index of `demand`. The plan is deterministic for a given demand.
    """
    capacity = len(demand) - 1
    lengths = np.arange(len(demand))
    plan: Counter[Configuration] = Counter({(capacity,): int(demand[capacity])})
    remaining = np.where(lengths < capacity, demand, 0)
    prices = lengths / capacity
    sharpness_schedule = INITIAL_SHARPNESS_SCHEDULE
    rng = np.random.default_rng(0)
    lower_bound = -(-(demand @ lengths) // capacity)
    upper_bound = _best_fit_decreasing(+plan, remaining).total()
    candidate_plans, retries_left = [], MAX_RETRIES
    while remaining.any():
        weights, prices = solve_relaxation(remaining, prices, sharpness_schedule, rng)
        rounded, residual = _round_solution(weights, remaining)
        candidate_plans.append(_best_fit_decreasing(plan + rounded, residual))
        num_sequences = candidate_plans[-1].total()
        sharpness_schedule = WARM_START_SHARPNESS_SCHEDULE
        if not rounded or num_sequences <= (1 + NEGLIGIBLE_WASTE) * lower_bound:
            break
        if retries_left and num_sequences > (1 + NEGLIGIBLE_WASTE) * upper_bound:
            retries_left -= 1
        else:
            plan = plan + rounded
            remaining = residual
            upper_bound = min(upper_bound, num_sequences)
    return min(candidate_plans, key=Counter.total, default=+plan)


def solve_relaxation(
    demand: np.ndarray,
    prices: np.ndarray,
    sharpness_schedule: np.ndarray,
    rng: np.random.Generator,
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Return fractional sequence counts that approximately cover `demand`, along with the final dual prices."""
    lengths = np.flatnonzero(demand)
    prices = prices.copy()
    pool: dict[Configuration, float] = {}
    for sharpness in sharpness_schedule:
        configurations = list(
            dict.fromkeys(
                [*pool, *_best_configurations(demand, prices, 2 / sharpness, rng)]
            )
        )
        chunks = np.fromiter(chain.from_iterable(configurations), int)
        sizes = np.fromiter(map(len, configurations), int)
        config_ids = np.repeat(np.arange(len(configurations)), sizes)
        max_copies = np.minimum.reduceat(demand[chunks], np.cumsum(sizes) - sizes)
        for _ in range(UPDATES_PER_ROUND):
            weights = max_copies * np.exp(
                np.clip(
                    sharpness * (np.bincount(config_ids, prices[chunks]) - 1), -200, 200
                )
            )
            coverage = np.bincount(chunks, weights[config_ids], len(demand))[lengths]
            # Every chunk in a configuration moves its weight, so lengths packed with many chunks take smaller steps.
            damping = (
                np.bincount(chunks, (weights * sizes)[config_ids], len(demand))[lengths]
                / coverage
            )
            prices[lengths] = np.maximum(
                0,
                prices[lengths]
                + np.log(demand[lengths] / coverage) / damping / sharpness,
            )
        pool = {
            configurations[index]: weights[index]
            for index in np.flatnonzero(weights > max_copies / 1000)
        }
    return pool, prices


def _best_configurations(
    demand: np.ndarray,
    prices: np.ndarray,
    tie_tolerance: float,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Return the highest-priced configuration containing each demanded length, using one unbounded-knapsack table.

    Ties within `tie_tolerance` are broken randomly; otherwise every configuration would use the same filler length.
    """
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand)
    feasible_counts = np.searchsorted(lengths, np.arange(capacity), "right").tolist()
    jitter = tie_tolerance * rng.random(2 * capacity)
    shifts = rng.integers(capacity, size=capacity).tolist()
    values = prices[lengths]
    best_values = np.zeros(capacity)
    choices = [0] * capacity
    for slack in range(lengths[0], capacity - lengths[0] + 1):
        count = feasible_counts[slack]
        totals = values[:count] + best_values[slack - lengths[:count]]
        best_index = (totals + jitter[shifts[slack] : shifts[slack] + count]).argmax()
        best_values[slack], choices[slack] = totals[best_index], int(
            lengths[best_index]
        )

    configurations = []
    for length in lengths.tolist():
        chunks, slack = [length], capacity - length
        while choices[slack]:
            chunks.append(choices[slack])
            slack -= choices[slack]
        configurations.append(tuple(sorted(chunks, reverse=True)))
    return configurations


def _round_solution(
    weights: dict[Configuration, float], demand: np.ndarray
) -> tuple[Counter[Configuration], np.ndarray]:
    """Round all weights down, then the largest fractions up. Return the sequence counts and the residual demand."""
    remaining, allocated = demand.copy(), Counter()
    tokens_to_allocate = ROUNDING_FRACTION * (demand @ np.arange(len(demand)))

    def allocate(configuration: Configuration, copies: int) -> int:
        length_counts = Counter(configuration)
        copies = min(
            copies,
            *(
                int(remaining[length]) // count
                for length, count in length_counts.items()
            )
        )
        for length, count in length_counts.items():
            remaining[length] -= copies * count
        allocated[configuration] += copies
        return copies * sum(configuration)

    for configuration in sorted(weights, reverse=True):
        if weights[configuration] >= 1:
            tokens_to_allocate -= allocate(configuration, int(weights[configuration]))
    for configuration in sorted(
        weights, key=lambda configuration: -(weights[configuration] % 1)
    ):
        if tokens_to_allocate <= 0:
            break
        tokens_to_allocate -= allocate(configuration, 1)
    return +allocated, remaining


def _best_fit_decreasing(
    plan: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Add the remaining chunks, longest first, each to the sequence with the least free space that still fits it."""
    capacity = len(remaining) - 1
    by_slack: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for configuration, copies in [*plan.items(), ((), int(remaining.sum()))]:
        by_slack[capacity - sum(configuration)][configuration] = copies
    slacks = sorted(by_slack)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        pending = int(remaining[length])
        while pending:
            slack = slacks[bisect_left(slacks, length)]
            configuration, copies = by_slack[slack].popitem()
            per_sequence = min(slack // length, pending)
            filled = min(copies, pending // per_sequence)
            pending -= per_sequence * filled
            if filled < copies:
                by_slack[slack][configuration] = copies - filled
            if not by_slack[slack]:
                slacks.remove(slack)
            if not by_slack[slack - per_sequence * length]:
                insort(slacks, slack - per_sequence * length)
            by_slack[slack - per_sequence * length][
                tuple(sorted(configuration + (length,) * per_sequence, reverse=True))
            ] += filled
    return Counter(
        {
            chunks: copies
            for group in by_slack.values()
            for chunks, copies in group.items()
            if chunks
        }
    )
