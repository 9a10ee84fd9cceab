"""Plan sequence packing from a length histogram, whose size depends on the context window rather than the corpus.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

import bisect
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many size classes for the least-squares solver. Later steps use exact lengths.
NUM_SIZE_CLASSES = 256


class PackingStrategy(NamedTuple):
    """A sequence layout that is used `repeats` times.

    Each sequence holds `copies` chunks for every `(length, copies)` in `parts`, leaving `room` tokens unused.
    """

    room: int
    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(
    histogram: Mapping[int, int], max_length: int, max_depth: int
) -> list[PackingStrategy]:
    """Return packing strategies that cover exactly the chunks in `histogram`, which maps length to count."""
    remaining = Counter(histogram)
    class_width = math.ceil(max_length / NUM_SIZE_CLASSES)
    lengths_by_class: dict[int, list[int]] = {}
    for length in sorted(remaining, reverse=True):
        lengths_by_class.setdefault(math.ceil(length / class_width), []).append(length)
    counts = {
        size: sum(remaining[length] for length in lengths)
        for size, lengths in lengths_by_class.items()
    }

    strategies = []
    for sizes, repeats in solve_mixture(counts, max_length // class_width, max_depth):
        while repeats and (
            parts := _pick_longest_available(sizes, lengths_by_class, remaining)
        ):
            num_sequences = min(
                repeats,
                *(remaining[length] // copies for length, copies in parts.items()),
            )
            remaining.subtract(
                {length: num_sequences * copies for length, copies in parts.items()}
            )
            strategies.append(
                PackingStrategy(
                    max_length - sum(parts.elements()),
                    tuple(parts.items()),
                    num_sequences,
                )
            )
            repeats -= num_sequences
    return _add_by_best_fit(strategies, remaining, max_length)


def solve_mixture(
    counts: Mapping[int, int], capacity: int, max_depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return combinations of up to `max_depth` sizes that sum to `capacity`, with repeat counts fitted to `counts`."""
    combinations = list(
        _enumerate_size_combinations(capacity, sorted(counts, reverse=True), max_depth)
    )
    if not combinations:
        return []
    row_by_size = {size: row for row, size in enumerate(counts)}
    # Weight rows by token count, since long leftover chunks are harder to pack than short ones.
    packing_matrix = np.zeros((len(counts), len(combinations)))
    for column, sizes in enumerate(combinations):
        for size in sizes:
            packing_matrix[row_by_size[size], column] += size
    token_counts = np.array([size * count for size, count in counts.items()], float)
    repeats = np.rint(nonnegative_least_squares(packing_matrix, token_counts))
    return [
        (combinations[column], int(repeats[column]))
        for column in np.flatnonzero(repeats)
    ]


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimises `||matrix @ x - target||`, using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    is_free = np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * np.abs(target @ matrix).max(initial=0)
    previous_error = np.inf
    while True:
        residual = target - matrix[:, is_free] @ solution[is_free]
        neg_gradient = np.where(is_free, -np.inf, residual @ matrix)
        if neg_gradient.max() <= tolerance or residual @ residual >= previous_error:
            return solution
        previous_error, is_free[neg_gradient.argmax()] = residual @ residual, True
        while is_free.any():
            columns = matrix[:, is_free]
            current = solution[is_free]
            trial = np.linalg.solve(columns.T @ columns, target @ columns)
            if (trial > 0).all():
                solution[is_free] = trial
                break
            # Step towards the trial solution until a variable reaches zero, then move that variable to the active set.
            step_sizes = np.where(
                trial > 0, np.inf, current / np.maximum(current - trial, 1e-100)
            )
            updated = np.where(
                step_sizes == step_sizes.min(),
                0,
                current + step_sizes.min() * (trial - current),
            )
            solution[is_free] = updated.clip(0)
            is_free &= solution > 0


def _enumerate_size_combinations(
    capacity: int, sizes_desc: list[int], max_depth: int
) -> Iterator[tuple[int, ...]]:
    for i, size in enumerate(sizes_desc):
        if size * max_depth < capacity:
            return
        if size == capacity:
            yield (size,)
        elif size < capacity:
            yield from (
                (size, *rest)
                for rest in _enumerate_size_combinations(
                    capacity - size, sizes_desc[i:], max_depth - 1
                )
            )


def _pick_longest_available(
    sizes: tuple[int, ...], lengths_by_class: dict[int, list[int]], remaining: Counter
) -> Counter | None:
    """Pick the longest available length from each size class in `sizes`, or return None if a class is exhausted."""
    parts = Counter()
    for size in sizes:
        length = next(
            (
                length
                for length in lengths_by_class[size]
                if remaining[length] > parts[length]
            ),
            None,
        )
        if length is None:
            return None
        parts[length] += 1
    return parts


def _add_by_best_fit(
    strategies: list[PackingStrategy], remaining: Counter, max_length: int
) -> list[PackingStrategy]:
    """Pack the `remaining` chunks using best-fit decreasing, filling identical sequences in bulk."""
    strategies = sorted(
        [*strategies, PackingStrategy(max_length, (), remaining.total())]
    )
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit = strategies.pop(bisect.bisect_left(strategies, (length,)))
            copies = min(best_fit.room // length, count)
            num_sequences = min(best_fit.repeats, count // copies)
            bisect.insort(
                strategies,
                PackingStrategy(
                    best_fit.room - copies * length,
                    (*best_fit.parts, (length, copies)),
                    num_sequences,
                ),
            )
            if num_sequences < best_fit.repeats:
                bisect.insort(
                    strategies,
                    best_fit._replace(repeats=best_fit.repeats - num_sequences),
                )
            count -= num_sequences * copies
    return [strategy for strategy in strategies if strategy.parts]
