"""Bin packing for a histogram of item lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one bin. The LP minimizes the number of bins
needed to cover the demand for every length, allowing fractional configuration counts. Its size
depends only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice
from math import exp

import numpy as np

Configuration = tuple[int, ...]

# Step size: the maximum fraction of a length's demand covered by one update.
_STEP = 0.1
# Learning rate: covering a length's full demand lowers its log price by this amount.
_RATE = 0.5
# Configurations within this relative tolerance of the highest price are selected together to save knapsack solves.
_TOLERANCE = 0.01


def knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem for every capacity.

    Return the maximum total price per capacity, and one item length from each solution (0 if it is
    empty). ``prices[length]`` is 0 for unavailable lengths.
    """
    best = np.zeros(len(prices))
    choice = [0] * len(prices)
    reversed_prices = np.where(prices > 0, prices, -np.inf)[::-1].copy()
    for capacity in range(1, len(prices)):
        totals = best[:capacity] + reversed_prices[-capacity - 1 : -1]
        free_space = int(totals.argmax())
        if totals[free_space] > 0:
            best[capacity], choice[capacity] = totals[free_space], capacity - free_space
    return best, choice


def _highest_price_configurations(prices: np.ndarray) -> Iterator[Configuration]:
    """Yield the highest-priced configuration, then others within ``_TOLERANCE`` of it that have disjoint lengths."""
    best, choice = knapsack(prices)
    totals = np.where(prices > 0, prices + best[::-1], 0)
    used_lengths = set()
    candidates = np.flatnonzero(totals >= totals.max() * (1 - _TOLERANCE))
    for length in candidates[np.argsort(-totals[candidates], kind="stable")].tolist():
        config = [length]
        free_space = len(prices) - 1 - length
        while choice[free_space] and config[-1] not in used_lengths:
            config.append(choice[free_space])
            free_space -= choice[free_space]
        if config[-1] not in used_lengths:
            used_lengths.update(config)
            yield tuple(sorted(config, reverse=True))


def fractional_packings(demand: np.ndarray) -> Iterator[dict[Configuration, float]]:
    """Yield successively refined fractional LP solutions using the multiplicative weights method.

    Each length's price starts at the fraction of a bin it occupies. A pass repeatedly adds a small
    amount of the highest-priced configurations and discounts their lengths by the fraction of demand
    covered, until all demand is met. Lengths covered late start the next pass at a higher price.
    """
    required = demand.astype(float).tolist()
    initial_prices = np.where(demand > 0, np.arange(len(demand)) / (len(demand) - 1), 0)
    while True:
        prices, remaining, bins = (
            initial_prices.copy(),
            list(required),
            defaultdict(float),
        )
        total_bins, lateness = 0.0, np.zeros(len(demand))
        while prices.any():
            for config in _highest_price_configurations(prices.copy()):
                counts = Counter(config).items()
                amount = min(
                    min(remaining[length], max(_STEP * required[length], 0.5)) / freq
                    for length, freq in counts
                )
                bins[config] += amount
                total_bins += amount
                for length, freq in counts:
                    coverage = amount * freq / required[length]
                    remaining[length] -= amount * freq
                    lateness[length] += total_bins * coverage
                    prices[length] *= (
                        exp(-_RATE * coverage)
                        if remaining[length] > 1e-12 * required[length]
                        else 0
                    )
        yield bins
        initial_prices *= np.exp(_RATE * (lateness / total_bins - 0.5))


def best_fit(bins: Counter, demand: np.ndarray) -> Counter:
    """Add items to ``bins`` using best-fit decreasing, opening a new bin when an item fits in no existing one."""
    capacity = len(demand) - 1
    bins_by_free_space = defaultdict(list)
    for config, count in bins.items():
        bins_by_free_space[capacity - sum(config)].append((config, count))
    free_spaces = sorted(bins_by_free_space)

    def add_bins(config: Configuration, count: int) -> None:
        if count:
            if not bins_by_free_space[free_space := capacity - sum(config)]:
                insort(free_spaces, free_space)
            bins_by_free_space[free_space].append((config, count))

    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            config, count, free_space = (), remaining, capacity
            if (idx := bisect_left(free_spaces, length)) < len(free_spaces):
                config, count = bins_by_free_space[free_space := free_spaces[idx]].pop()
                if not bins_by_free_space[free_space]:
                    free_spaces.pop(idx)
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(count, remaining // items_per_bin)
            add_bins(config + (length,) * items_per_bin, num_filled)
            add_bins(config, count - num_filled if config else 0)
            remaining -= items_per_bin * num_filled
    packed = Counter()
    for config, count in (
        entry for entries in bins_by_free_space.values() for entry in entries
    ):
        packed[tuple(sorted(config, reverse=True))] += count
    return packed


def _round_solution(
    fractional_bins: dict[Configuration, float], demand: np.ndarray
) -> Counter:
    """Round bin counts down, round up by largest remainder while items remain, and pack the rest with `best_fit`."""
    remaining, bins = demand.tolist(), Counter()

    def allocate_bins(config: Configuration, max_count: int) -> None:
        if count := min(
            max_count,
            *(remaining[length] // freq for length, freq in Counter(config).items()),
        ):
            bins[config] += count
            for length in config:
                remaining[length] -= count

    for config, amount in fractional_bins.items():
        allocate_bins(config, int(amount + 1e-9))
    for config in sorted(
        fractional_bins, key=lambda config: bins[config] - fractional_bins[config]
    ):
        allocate_bins(config, 1)
    return best_fit(bins, np.array(remaining))


def pack_histogram(demand: np.ndarray, max_passes: int = 8) -> Counter:
    """Pack exactly ``demand[length]`` items of each length >= 1 and return the bin count per configuration.

    The bin capacity is ``len(demand) - 1``. The result is the best of up to ``max_passes`` rounded solutions.
    """
    lower_bound = -(
        -sum(length * count for length, count in enumerate(demand.tolist()))
        // (len(demand) - 1)
    )
    solutions = []
    for fractional_bins in islice(fractional_packings(demand), max_passes):
        solutions.append(_round_solution(fractional_bins, demand))
        if solutions[-1].total() == lower_bound:
            break
    return min(solutions, key=Counter.total)
