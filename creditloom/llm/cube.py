"""Balanced sampling within one task, using the cube method (Deville and Tillé, 2004).

Each unit has a size (`sizes`) and an inclusion probability (`chances`). A sample is balanced if it
has the expected unit count and the expected total size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np

# Maximum undecided units after the flight phase, which limits landing to 4096 candidate samples.
MAX_LANDING_UNITS = 12

# Maximum undecided units left by one block of a larger sample.
MAX_UNDECIDED_PER_BLOCK = 3 * MAX_LANDING_UNITS

# A unit is an outlier if it accounts for over this fraction of the undecided units' size variance.
OUTLIER_SHARE = 0.1

# Simplex iteration limit. The landing phase's linear programme is near optimal well before this.
MAX_PIVOTS = 300

_ROUNDING, _SLACK = 1e-12, 1e-6


def find_undecided_indices(chances: np.ndarray) -> np.ndarray:
    """Return the indices of inclusion probabilities strictly between 0 and 1."""
    return np.flatnonzero((chances > 0) & (chances < 1))


def draw(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Draw a balanced sample by running the flight and landing phases over all units."""
    return land(
        run_flight_phase(resolve_outliers(chances, sizes, rng), sizes, rng), sizes, rng
    )


def resolve_outliers(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve size outliers first, since three-unit flight steps would leave them undecided.

    Each outlier is resolved in one step along a null-space direction that involves all undecided
    units. This preserves both totals and every unit's expected inclusion probability.

    A unit can be so large that exact probabilities and balance are incompatible. If exact
    probabilities would give a size error above half the mean unit size, balance takes priority; see
    `_rebalance_for_outlier`.
    """
    chances = chances.astype(float)
    while len(undecided := find_undecided_indices(chances)) > 2:
        largest, *others = undecided[np.argsort(-sizes[undecided], kind="stable")]
        sum_of_squares = sizes[undecided].var() * len(undecided)
        if (
            sizes[largest] - sizes[undecided].mean()
        ) ** 2 <= OUTLIER_SHARE * sum_of_squares:
            break
        outlier_prob = chances[largest]
        other_probs = chances[others]
        outcome = int(rng.random() < outlier_prob)
        # Bound the direction so that the other probabilities stay in [0, 1] for either outcome.
        lower = np.maximum(
            -other_probs / (1 - outlier_prob), (other_probs - 1) / outlier_prob
        )
        upper = np.minimum(
            (1 - other_probs) / (1 - outlier_prob), other_probs / outlier_prob
        )
        direction = _find_bounded_adjustment(
            lower, upper, sizes[others], -1, -sizes[largest]
        )
        size_error = abs(direction @ sizes[others] + sizes[largest])
        count_error = abs(direction.sum() + 1)
        if max(size_error, count_error) < _SLACK:
            adjustment = (outcome - outlier_prob) * direction
        elif size_error + count_error * np.median(sizes[others]) > sizes.mean() / 2:
            outcome, adjustment = _rebalance_for_outlier(
                outcome, outlier_prob, sizes[largest], other_probs, sizes[others]
            )
        else:
            break
        updated = np.clip(other_probs + adjustment, 0, 1)
        chances[others] = np.where(
            abs(updated - updated.round()) < _ROUNDING, updated.round(), updated
        )
        chances[largest] = outcome
    return chances


def _rebalance_for_outlier(
    sampled_outcome: int,
    outlier_prob: float,
    outlier_size: float,
    chances: np.ndarray,
    sizes: np.ndarray,
) -> tuple[int, np.ndarray]:
    """Return an outlier's outcome and the adjustment to other units that restores both totals.

    Keeps `sampled_outcome` unless the opposite one has a lower size error, with ties broken by
    count error.
    """

    def evaluate_outcome(outcome: int) -> tuple[float, float, int, np.ndarray]:
        residual = outlier_prob - outcome
        adjustment = _find_bounded_adjustment(
            -chances, 1 - chances, sizes, residual, residual * outlier_size
        )
        errors = (
            abs(adjustment @ sizes - residual * outlier_size),
            abs(adjustment.sum() - residual),
        )
        return *(max(error, _SLACK) for error in errors), outcome, adjustment

    return min(
        map(evaluate_outcome, (sampled_outcome, 1 - sampled_outcome)),
        key=lambda candidate: candidate[:2],
    )[2:]


def _find_bounded_adjustment(
    lower: np.ndarray,
    upper: np.ndarray,
    sizes: np.ndarray,
    count_delta: float,
    size_delta: float,
) -> np.ndarray:
    """Find the bounded adjustment that best matches `size_delta` first and `count_delta` second.

    The bounds must contain 0, and `sizes` must be sorted in descending order. Starts with an
    adjustment proportional to the bounds that matches the size. Then interpolates toward the one
    that matches it using the largest units (lowest count) or the smallest units (highest count).
    """
    size_delta = np.clip(size_delta, lower @ sizes, upper @ sizes)
    bound = upper if size_delta > 0 else lower
    baseline = bound * (size_delta / (bound @ sizes) if size_delta else 0)
    fill_order = slice(None, None, 1 if baseline.sum() > count_delta else -1)
    capacity = ((upper - lower) * sizes)[fill_order]
    remaining = size_delta - lower @ sizes - (np.cumsum(capacity) - capacity)
    default_fill = np.full(len(capacity), float(baseline.sum() <= count_delta))
    fill_fraction = np.clip(
        np.divide(remaining, capacity, out=default_fill, where=capacity > 0), 0, 1
    )
    correction = lower + fill_fraction[fill_order] * (upper - lower) - baseline
    if abs(correction.sum()) < _ROUNDING:
        return baseline
    return baseline + correction * np.clip(
        (count_delta - baseline.sum()) / correction.sum(), 0, 1
    )


def fly_part(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the flight phase on one block, whose undecided units are later pooled with other blocks.

    Units at geometrically spaced size ranks, from largest to smallest, are reserved so that the
    pool has units that can offset each large one.
    """
    undecided = find_undecided_indices(chances)
    reserved_ranks = (
        np.geomspace(
            1, len(undecided) + 1, MAX_UNDECIDED_PER_BLOCK - MAX_LANDING_UNITS
        ).astype(int)
        - 1
    )
    active = np.delete(
        undecided[np.argsort(-sizes[undecided], kind="stable")],
        reserved_ranks[reserved_ranks < len(undecided)],
    )
    result = chances.copy()
    result[active] = run_flight_phase(chances[active], sizes[active], rng)
    return result


def run_flight_phase(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve inclusion probabilities to 0 or 1 until at most `MAX_LANDING_UNITS` are undecided.

    Preserves both totals and every unit's expected inclusion probability. Any three units have a
    direction that changes neither total. A random step along it, to one of the two cube faces it
    intersects, resolves at least one of them (Chauvet and Tillé, 2006).

    Each step uses the two largest undecided units to balance size and the smallest to balance the
    count, so large units are resolved early. A few units of varied sizes are reserved so that the
    landing phase can make both coarse and fine adjustments.
    """
    undecided = find_undecided_indices(chances)
    by_size = undecided[np.argsort(sizes[undecided], kind="stable")].tolist()
    reserved = by_size[:: max(len(by_size) // MAX_LANDING_UNITS, 1)][
        : MAX_LANDING_UNITS - 2
    ]
    pending = deque(unit for unit in by_size if unit not in reserved)
    probs = chances.tolist()
    unit_sizes = sizes.tolist()
    while len(pending) + len(reserved) > MAX_LANDING_UNITS:
        smallest, largest, second_largest = triple = (
            pending.popleft(),
            pending.pop(),
            pending.pop(),
        )
        updated = _take_flight_step(
            [probs[unit] for unit in triple], [unit_sizes[unit] for unit in triple], rng
        )
        probs[smallest], probs[largest], probs[second_largest] = updated
        pending.extend(
            unit for unit in (second_largest, largest) if 0 < probs[unit] < 1
        )
        if 0 < probs[smallest] < 1:
            pending.appendleft(smallest)
    return np.array(probs, float)


def _take_flight_step(
    probs: Sequence[float], sizes: Sequence[float], rng: np.random.Generator
) -> list[float]:
    """Move three probabilities to a cube face along the null space of the two constraints."""
    a, b, c = sizes
    direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
    step_bounds = [
        (-prob / rate, (1 - prob) / rate)
        for prob, rate in zip(probs, direction)
        if rate
    ]
    max_step = min(map(max, step_bounds))
    min_step = max(map(min, step_bounds))
    step = max_step if rng.random() * (max_step - min_step) < -min_step else min_step
    updated = (prob + step * rate for prob, rate in zip(probs, direction))
    return [
        round(prob) if abs(prob - round(prob)) < _ROUNDING else prob for prob in updated
    ]


def land(
    chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Run the landing phase: randomly choose a 0/1 assignment for the remaining undecided units.

    A candidate sample is balanced if its count is within one of the expected count and its size
    error is either at most half the mean unit size or the lowest achievable. The sampling design
    preserves every inclusion probability while minimizing first the probability of unbalanced
    candidates and then the expected squared error. If exact probabilities would require unbalanced
    candidates, balance takes priority and those candidates are excluded.
    """
    undecided = find_undecided_indices(chances)
    if not len(undecided):
        return chances
    undecided = undecided[np.argsort(-chances[undecided], kind="stable")]
    candidates = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    deviations = candidates - chances[undecided]
    size_error = abs(deviations @ sizes[undecided])
    has_valid_count = abs(deviations.sum(axis=1)) <= 1 + _SLACK
    is_balanced = has_valid_count & (
        size_error <= max(sizes.mean() / 2, size_error[has_valid_count].min() + _SLACK)
    )
    costs = (size_error / max(sizes[undecided].sum(), 1)) ** 2 + ~is_balanced
    basis, basis_probs = _solve_landing_lp(candidates, chances[undecided], costs)
    weights = is_balanced * (
        np.bincount(basis, basis_probs, len(candidates)) + _ROUNDING
    )
    result = chances.copy()
    result[undecided] = candidates[
        rng.choice(len(candidates), p=weights / weights.sum())
    ]
    return result


def _solve_landing_lp(
    candidates: np.ndarray, chances: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Use the simplex method to find a minimum-cost distribution over `candidates`.

    Returns candidate indices and their probabilities. The weighted mean of those candidates equals
    `chances`, which must be sorted in descending order. The initial basis holds the candidates that
    select the first 0, 1, 2, ... units. Every pivot preserves the inclusion probabilities.
    """
    constraints = np.vstack([candidates.T, np.ones(len(candidates))])
    targets = np.append(chances, 1)
    basis = 2 ** np.arange(len(targets)) - 1
    for pivots_left in reversed(range(MAX_PIVOTS)):
        basis_inverse = np.linalg.inv(constraints[:, basis])
        basis_probs = np.maximum(basis_inverse @ targets, 0)
        cost_reductions = costs[basis] @ basis_inverse @ constraints - costs
        cost_reductions[basis] = 0
        entering = cost_reductions.argmax()
        if cost_reductions[entering] < _ROUNDING or not pivots_left:
            return basis, basis_probs
        pivot_column = basis_inverse @ constraints[:, entering]
        eligible_rows = np.flatnonzero(pivot_column > _SLACK)
        basis[
            eligible_rows[
                np.argmin(basis_probs[eligible_rows] / pivot_column[eligible_rows])
            ]
        ] = entering
