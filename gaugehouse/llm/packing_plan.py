"""Plans which piece lengths to pack into each sequence, using only the length histogram.

The configuration linear program (Gilmore and Gomory, 1961) has a variable for each way to fill a sequence
and minimises the number of sequences that cover the histogram. It is solved by multiplicative weights (Garg and
Könemann, 1998): every length has a dual price, a knapsack solver finds the highest-value configuration, a
small amount of it is added to the solution, and the prices of the lengths it covers decay by a factor. The
fractional solution is then rounded.

The cost depends on the capacity, not on the number of documents.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

MAX_CLASSES = 96
# One iteration covers at most `step` of a length's demand and scales its price by e^(-decay * step). Each pass
# is warm-started from the previous pass's prices, and only the final pass's solution is used.
_PASSES = ((1 / 2, 0.2), (1 / 4, 0.2), (1 / 24, 0.3))
_MIN_SOLVER_STEPS = 1500
# The solution is rounded down by each of these factors in turn. Remaining pieces are packed by best fit.
_ROUNDING_FACTORS = (1.0, 0.85, 0.7, 0.5)

Configuration = tuple[int, ...]


@dataclass(frozen=True)
class Layout:
    """A packing pattern: the ordered piece `lengths` and the number of `sequences` that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_layouts(histogram: np.ndarray, max_classes: int = MAX_CLASSES) -> list[Layout]:
    """Return layouts that hold exactly `histogram[n]` pieces of each length n. The last index is the capacity.

    With more than `max_classes` distinct lengths, adjacent lengths are bucketed into one constraint of the linear
    program. Rounding always uses the exact lengths.
    """
    if not histogram.any():
        return []
    classes = _build_length_classes(histogram, max_classes)
    demand = np.array([histogram[lengths].sum() for lengths in classes])
    sizes = np.array(
        [round(np.average(lengths, weights=histogram[lengths])) for lengths in classes]
    )
    solution = solve_configurations(sizes, demand, len(histogram) - 1)
    candidate_plans = (
        _round_to_layouts(solution, factor, classes, histogram)
        for factor in _ROUNDING_FACTORS
    )
    return min(
        candidate_plans, key=lambda layouts: sum(layout.sequences for layout in layouts)
    )


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> dict[Configuration, float]:
    """Return a near-optimal fractional sequence count per configuration (class indices in descending order)."""
    prices = sizes / capacity
    step_divisor = max(1.0, _MIN_SOLVER_STEPS / len(sizes) * _PASSES[-1][0])
    for step, decay in _PASSES:
        solution: dict[Configuration, float] = defaultdict(float)
        coverage = np.zeros(len(sizes))
        while np.average(coverage, weights=prices * demand) < 1:
            counts = solve_bounded_knapsack(sizes, prices, demand, capacity)
            increment = step / step_divisor / (counts / demand).max()
            solution[
                tuple(np.repeat(np.arange(len(sizes)), counts)[::-1].tolist())
            ] += increment
            coverage += increment * counts / demand
            prices *= np.exp(
                -decay * np.sqrt(step_divisor) * increment * counts / demand
            )
    return solution


def solve_bounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, limits: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item counts that maximise total value, subject to the per-item limits and the capacity."""
    bundles = []
    for item, max_count in enumerate(np.minimum(limits, capacity // sizes).tolist()):
        # Binary splitting: bundles of 1, 2, 4, ... plus a remainder can represent any count up to the limit.
        bundles += [
            (item, min(1 << power, max_count + 1 - (1 << power)))
            for power in range(max_count.bit_length())
        ]
    best_value = np.zeros(capacity + 1)
    selected = np.zeros((len(bundles), capacity + 1), bool)
    for is_selected, (item, count) in zip(selected, bundles):
        size = sizes[item] * count
        value_with_bundle = best_value[:-size] + prices[item] * count
        np.greater(value_with_bundle, best_value[size:], out=is_selected[size:])
        np.maximum(value_with_bundle, best_value[size:], out=best_value[size:])
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    for is_selected, (item, count) in zip(selected[::-1], bundles[::-1]):
        if is_selected[free_space]:
            counts[item] += count
            free_space -= sizes[item] * count
    return counts


def _build_length_classes(histogram: np.ndarray, max_classes: int) -> list[np.ndarray]:
    """Group the observed lengths into the narrowest equal-width buckets that give at most `max_classes` classes."""
    lengths = np.flatnonzero(histogram)
    candidate_splits = (
        np.flatnonzero(np.diff((lengths - 1) // width)) + 1
        for width in range(1, len(histogram))
    )
    return np.split(
        lengths,
        next(splits for splits in candidate_splits if len(splits) < max_classes),
    )


def _round_to_layouts(
    solution: dict[Configuration, float],
    factor: float,
    classes: list[np.ndarray],
    histogram: np.ndarray,
) -> list[Layout]:
    """Round the fractional solution to layouts with integer sequence counts.

    Classes are processed longest first. Each class's pieces are divided among the configurations that start with it.
    """
    remaining, layouts = histogram.copy(), []
    for class_idx in reversed(range(len(classes))):
        configurations = sorted(
            (config for config in solution if config[0] == class_idx), key=solution.get
        )
        weights = np.array(
            [solution[config] * config.count(class_idx) for config in configurations]
        )
        # Target number of pieces remaining in this class after each configuration is filled.
        targets = remaining[classes[class_idx]].sum() * (
            1 - factor * np.cumsum(weights) / weights.sum()
        )
        for config, target in zip(configurations, targets):
            quota = round(
                (remaining[classes[class_idx]].sum() - target) / config.count(class_idx)
            )
            layouts += _fill_sequences(config, quota, classes, remaining)
        layouts += _fill_sequences(
            (class_idx,), int(remaining[classes[class_idx]].sum()), classes, remaining
        )
    return layouts


def _fill_sequences(
    config: Configuration, quota: int, classes: list[np.ndarray], remaining: np.ndarray
) -> list[Layout]:
    """Fill up to `quota` sequences of one configuration, decrementing the `remaining` piece counts in place.

    Every slot except the last takes the longest piece of its class. The free space is then filled by best fit,
    which recovers the capacity lost by bucketing lengths into classes.
    """
    layouts = []
    while quota > 0 and remaining[classes[config[0]]].any():
        lengths, free_space = [], len(remaining) - 1
        max_lengths = iter(
            [classes[class_idx][-1] for class_idx in config[:-1] or config]
        )
        while (
            candidates := np.flatnonzero(
                remaining[: min(free_space, next(max_lengths, free_space)) + 1]
            )
        ).size:
            lengths.append(int(candidates[-1]))
            remaining[lengths[-1]] -= 1
            free_space -= lengths[-1]
        repeats = min(
            quota - 1,
            *(
                int(remaining[length]) // count
                for length, count in Counter(lengths).items()
            ),
        )
        np.subtract.at(remaining, lengths, repeats)
        layouts.append(Layout(tuple(sorted(lengths, reverse=True)), repeats + 1))
        quota -= repeats + 1
    return layouts
