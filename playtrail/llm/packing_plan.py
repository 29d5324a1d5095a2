"""Plans which piece lengths are packed into the same sequence, using only a length histogram.

Implements the histogram packing of Krell et al., "Efficient Sequence Packing without Cross-contamination"
(2021). Its cost depends on the sequence length, not on the corpus size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The solver stops when no combination could improve the fit by more than the rounding error.
_MIN_GAIN = 0.25


class Slot(NamedTuple):
    """Placement of a rank range of equal-length pieces. Positions are token offsets from the first sequence's start."""

    length: int
    first_rank: int
    end_rank: int
    first_position: int
    stride: int


def plan_slots(histogram: dict[int, int], sequence_length: int) -> list[Slot]:
    """Assign slots to all pieces in a histogram of lengths from 1 to ``sequence_length``.

    Combinations that fill a sequence exactly are repeated to best fit the histogram. Pieces left over
    after rounding are appended greedily, longest first, and may cross sequence boundaries.
    """
    counts = np.zeros(sequence_length + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    combinations = find_exact_fit_combinations(counts > 0)
    selected, repeat_counts = non_negative_least_squares(
        combinations, counts.astype(float), _MIN_GAIN
    )

    slots = []
    placed_counts = dict.fromkeys(histogram, 0)
    position = 0
    for index in np.argsort(-repeat_counts, kind="stable"):
        lengths = [
            length for length in combinations[selected[index]].tolist() if length
        ]
        repeat_limits = (
            (histogram[length] - placed_counts[length]) // lengths.count(length)
            for length in lengths
        )
        if sequence_count := min(round(repeat_counts[index]), *repeat_limits):
            for i, length in enumerate(lengths):
                first_rank = placed_counts[length]
                slots.append(
                    Slot(
                        length,
                        first_rank,
                        first_rank + sequence_count,
                        position + sum(lengths[:i]),
                        sequence_length,
                    )
                )
                placed_counts[length] += sequence_count
            position += sequence_count * sequence_length
    for length in sorted(histogram, reverse=True):
        if remaining := histogram[length] - placed_counts[length]:
            slots.append(
                Slot(length, placed_counts[length], histogram[length], position, length)
            )
            position += remaining * length
    return slots


def find_exact_fit_combinations(is_present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three present lengths that sum to the mask's last index, as zero-padded rows."""
    sequence_length = len(is_present) - 1
    is_usable = np.concatenate([[True], is_present[1:]])
    lengths = np.flatnonzero(is_usable)
    grids = np.meshgrid(
        lengths[2 * lengths <= sequence_length], lengths[3 * lengths <= sequence_length]
    )
    middle, shortest = (grid.ravel() for grid in grids)
    candidates = np.column_stack(
        [sequence_length - middle - shortest, middle, shortest]
    )
    return candidates[
        (candidates[:, 0] >= middle)
        & (middle >= shortest)
        & is_usable[candidates[:, 0]]
    ]


def non_negative_least_squares(
    combinations: np.ndarray, target: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and positive repeat counts of the combinations that best fit the target histogram.

    Uses the Lawson-Hanson active-set method, which selects no more combinations than there are lengths.
    The inverse Gram matrix is updated incrementally as combinations enter and leave the active set.
    """
    size = len(target)
    columns = np.ascontiguousarray(combinations.T)
    tolerance = max(tolerance, 1e-7 * target.max())
    inverse_gram = np.zeros((size, size))
    active = np.zeros(0, np.int64)
    repeat_counts = np.zeros(0)

    def compute_histogram(indexes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            combinations[indexes].ravel(), np.repeat(weights, len(columns)), size
        )
        counts[0] = 0
        return counts

    for _ in range(10 * size if len(combinations) else 0):
        gains = (target - compute_histogram(active, repeat_counts))[columns].sum(axis=0)
        gains[active] = 0
        entering = gains.argmax(keepdims=True)
        active_count = len(active)
        entering_histogram = compute_histogram(entering, np.ones(1))
        dot_products = entering_histogram[columns[:, active]].sum(axis=0)
        direction = np.append(
            -inverse_gram[:active_count, :active_count] @ dot_products, 1.0
        )
        schur_complement = (
            entering_histogram @ entering_histogram + dot_products @ direction[:-1]
        )
        if gains[entering[0]] <= tolerance or schur_complement < 1e-9:
            break
        inverse_gram[active_count, : active_count + 1] = inverse_gram[
            : active_count + 1, active_count
        ] = 0
        _add_outer_product(inverse_gram, direction, 1 / schur_complement)
        active = np.append(active, entering)
        repeat_counts = np.append(repeat_counts, 0.0)
        unconstrained = (
            repeat_counts + direction * gains[entering[0]] / schur_complement
        )
        while len(negative := np.flatnonzero(unconstrained < -1e-9)):
            step_sizes = repeat_counts[negative] / (
                repeat_counts[negative] - unconstrained[negative]
            )
            leaving = negative[step_sizes.argmin()]
            last = len(active) - 1
            repeat_counts += step_sizes.min() * (unconstrained - repeat_counts)
            pivot_row = inverse_gram[leaving, : last + 1].copy()
            unconstrained -= pivot_row * unconstrained[leaving] / pivot_row[leaving]
            _add_outer_product(inverse_gram, pivot_row, -1 / pivot_row[leaving])
            for values in (
                inverse_gram,
                inverse_gram.T,
                active,
                repeat_counts,
                unconstrained,
            ):
                values[leaving] = values[last]
            active = active[:last]
            repeat_counts = repeat_counts[:last]
            unconstrained = unconstrained[:last]
        repeat_counts = np.maximum(unconstrained, 0)
    return active, repeat_counts


def _add_outer_product(matrix: np.ndarray, vector: np.ndarray, factor: float) -> None:
    """Add a scaled outer product to the top-left block of a matrix in place. The vector is usually sparse."""
    rows = np.flatnonzero(np.abs(vector) > 1e-12)
    if 3 * len(rows) > len(vector):
        rows = slice(len(vector))
    matrix[rows, : len(vector)] += np.outer(factor * vector[rows], vector)
