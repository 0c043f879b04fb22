"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

The signs of the pivots of an LDL^T factorization of ``A - shift * I`` tell how
many eigenvalues lie above the shift.  Halving intervals by these counts
isolates one eigenvalue after the other; Rayleigh quotient iteration then
finds it to full precision in a few steps.  A result counts only if it lies in
its interval, so no eigenvalue is skipped or numbered wrongly.
"""

from __future__ import annotations

import numpy as np

#: A diagonal entry this large against the largest other entry is a stable pivot by itself.
PIVOT_RATIO = (1 + 17**0.5) / 8


def count_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues of `symmetric` are larger than `shift`."""
    left = symmetric - shift * np.eye(len(symmetric))
    above = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        beside = np.abs(np.triu(left, 1))
        row, column = np.unravel_index(beside.argmax(), beside.shape)
        best = int(diagonal.argmax())
        single = diagonal[best] >= PIVOT_RATIO * beside[row, column]
        pivot = [best] if single else [row, column]
        block = left[np.ix_(pivot, pivot)]
        if single and not block[0, 0]:
            break  # nothing but zeros is left
        above += int(block[0, 0] > 0) if single else 1  # a block of two has one eigenvalue of each sign
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T)
    return above


def _refined(symmetric: np.ndarray, value: float, known: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration finds from `value`, at right angles to the `known` vectors."""
    vector = np.random.default_rng(len(known)).standard_normal(len(symmetric))
    for step in range(12):
        try:
            vector = np.linalg.solve(symmetric - value * np.eye(len(symmetric)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = np.linalg.solve(symmetric - (value + tolerance) * np.eye(len(symmetric)), vector)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        if step:  # the first solution only turns the random start towards the shift
            value = float(vector @ symmetric @ vector)
            if np.linalg.norm(symmetric @ vector - value * vector) <= tolerance:
                break
    return value, vector


def leading_eigenpairs(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `count` positive eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that are zero but for rounding are left out.  Equal ones get
    vectors at right angles to each other.
    """
    reach = float(np.abs(symmetric).sum(axis=1).max(initial=0.0))
    tolerance = reach * max(len(symmetric), 1) * np.finfo(float).eps
    above = {tolerance: count_above(symmetric, tolerance), reach + tolerance: 0}
    values, vectors = [], np.empty((0, len(symmetric)))
    for number in range(min(count, above[tolerance])):
        while True:
            low = max(shift for shift, larger in above.items() if larger > number)
            high = min(shift for shift, larger in above.items() if larger <= number)
            narrow = high - low <= 4 * tolerance
            if narrow or above[low] - above[high] == 1:
                value, vector = _refined(symmetric, (low + high) / 2, vectors, tolerance)
                if narrow or low <= value <= high:
                    break
            above[(low + high) / 2] = count_above(symmetric, (low + high) / 2)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
