"""Plan the bin packing of chunks into sequences, using only a histogram of chunk lengths.

A configuration is a multiset of lengths that fits in one sequence. The cutting-stock linear program of
Gilmore and Gomory (1961) chooses how often to use each, so that all chunks are covered by the fewest
sequences. Its size depends on the capacity and not on the corpus.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import chain, compress

import numpy as np

# (length, chunk count) pairs, longest first.
Configuration = tuple[tuple[int, int], ...]

PRICING_ROUNDS = 24
UPDATES_PER_PRICING = 60
FINAL_UPDATES = 240
LEARNING_RATE = 0.03

# A new configuration starts by covering INITIAL_SHARE of its scarcest length, and is pruned below MIN_SHARE.
INITIAL_SHARE = 0.05
MIN_SHARE = 1e-5


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Return the number of sequences per configuration, such that each chunk has exactly one slot.

    The fractional weights are rounded in descending order, capped by the chunks that remain. The few
    leftover chunks are packed with best-fit decreasing.
    """
    remaining, plan = Counter(histogram), {}
    for configuration, weight in sorted(
        solve_relaxation(histogram, capacity).items(), key=lambda item: -item[1]
    ):
        if count := min(
            round(weight),
            *(remaining[length] // copies for length, copies in configuration),
        ):
            plan[configuration] = count
            remaining.subtract(
                {length: copies * count for length, copies in configuration}
            )
    return best_fit_decreasing(plan, remaining, capacity)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Approximately solve the LP relaxation by multiplicative weights, returning fractional sequence counts.

    Every length has a dual price, initially its fraction of the capacity. The price rises while the length
    is under-covered and falls while it is over-covered, and a configuration's weight is multiplied by the
    total value of its chunks. At convergence, every configuration in use has value 1 and none has more,
    which is the optimality condition. Between updates, a knapsack pricing step finds the highest-value
    configurations. As usual in column generation, the initial configurations come from a greedy packing.
    """
    if not histogram:
        return {}
    demand = np.zeros(capacity + 1)
    demand[list(histogram)] = list(histogram.values())
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    weights = best_fit_decreasing({}, histogram, capacity)
    for _ in range(PRICING_ROUNDS):
        candidates = [
            candidate
            for candidate in find_best_configurations(prices, histogram)
            if candidate not in weights
        ]
        total_copies = Counter()
        for candidate in candidates:
            total_copies.update(dict(candidate))
        for candidate in candidates:
            weights[candidate] = INITIAL_SHARE * min(
                histogram[length] / total_copies[length] for length, _ in candidate
            )
        weights, prices = _update_weights(weights, prices, demand, UPDATES_PER_PRICING)
    return _update_weights(weights, prices, demand, FINAL_UPDATES)[0]


def find_best_configurations(
    prices: np.ndarray, histogram: Mapping[int, int]
) -> list[Configuration]:
    """Return the highest-value configuration containing each length, using one knapsack table over all capacities.

    ``prices`` has an entry for every length up to the capacity. Chunk counts are capped at those in the histogram.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    solutions = [{}]
    for size in range(1, capacity + 1):
        candidate_values = prices[size:0:-1] + best_values[:size]
        remainder = int(candidate_values.argmax())
        # A small per-chunk penalty breaks ties in favour of fewer chunks.
        best_values[size] = candidate_values[remainder] - 1e-12
        solutions.append(
            _add_pieces(solutions[remainder], size - remainder)
            if size - remainder in histogram
            else solutions[remainder]
        )
    candidates = (
        _add_pieces(solutions[capacity - length], length)
        for length in sorted(histogram)
    )
    feasible = (
        {length: min(copies, histogram[length]) for length, copies in candidate.items()}
        for candidate in candidates
    )
    return list(dict.fromkeys(map(_to_configuration, feasible)))


def best_fit_decreasing(
    plan: Mapping[Configuration, int], chunk_counts: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Add chunks to a plan, longest first, each where it leaves the least free space. Identical sequences are batched."""
    by_free_space: dict[int, list[tuple[Configuration, int]]] = defaultdict(list)
    has_free_space = bytearray(capacity + 1)

    def add_sequences(configuration: Configuration, count: int) -> None:
        if count:
            free_space = capacity - sum(
                length * copies for length, copies in configuration
            )
            by_free_space[free_space].append((configuration, count))
            has_free_space[free_space] = True

    for configuration, count in {**plan, (): sum(chunk_counts.values())}.items():
        add_sequences(configuration, count)
    for length, remaining in sorted(chunk_counts.items(), reverse=True):
        while remaining:
            free_space = has_free_space.index(True, length)
            configuration, count = by_free_space[free_space].pop()
            has_free_space[free_space] = bool(by_free_space[free_space])
            copies = min(free_space // length, remaining)
            filled_count = min(count, remaining // copies)
            add_sequences(configuration, count - filled_count)
            add_sequences(
                _to_configuration(_add_pieces(dict(configuration), length, copies)),
                filled_count,
            )
            remaining -= filled_count * copies

    result = Counter()
    for configuration, count in chain.from_iterable(
        by_free_space[free_space] for free_space in range(capacity)
    ):
        result[configuration] += count
    return dict(result)


def _update_weights(
    weights: dict[Configuration, float],
    prices: np.ndarray,
    demand: np.ndarray,
    iterations: int,
) -> tuple[dict[Configuration, float], np.ndarray]:
    sizes = np.fromiter(map(len, weights), np.int64)
    starts = np.cumsum(sizes) - sizes
    config_indices = np.repeat(np.arange(len(sizes)), sizes)
    lengths, copies = (
        np.fromiter(chain.from_iterable(chain.from_iterable(weights)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
    new_weights = np.fromiter(weights.values(), float)
    for _ in range(iterations):
        demand_ratio = demand / np.bincount(
            lengths, copies * new_weights[config_indices], len(demand)
        ).clip(min=1e-12)
        new_weights *= np.bincount(
            config_indices, copies * (prices * demand_ratio)[lengths]
        )
        prices = prices * demand_ratio**LEARNING_RATE
    keep_mask = (
        np.maximum.reduceat(
            copies * new_weights[config_indices] / demand[lengths], starts
        )
        > MIN_SHARE
    )
    return dict(compress(zip(weights, new_weights.tolist()), keep_mask)), prices


def _add_pieces(
    chunk_counts: dict[int, int], length: int, copies: int = 1
) -> dict[int, int]:
    return chunk_counts | {length: chunk_counts.get(length, 0) + copies}


def _to_configuration(chunk_counts: Mapping[int, int]) -> Configuration:
    return tuple(sorted(chunk_counts.items(), reverse=True))
