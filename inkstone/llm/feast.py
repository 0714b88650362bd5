"""The leading eigenpairs of a symmetric matrix by contour integration (FEAST).

An interval around the wanted eigenvalues is found by bisection over inertia counts: the
negative pivots of a symmetric factorisation of ``A - x`` say how many eigenvalues
lie below x. A circle around the interval then filters a random subspace: the solutions
of complex shifted systems, weighted by a quadrature rule, keep what belongs to
eigenvalues inside and damp the rest. Rayleigh-Ritz on the subspace gives the pairs, and
the filter is applied again until the residuals are as small as rounding allows. In the end the
inertia count is held against the number of pairs found, so that none is missing.

This works on one covariance matrix, whose size depends on the length of the vectors alone.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature rule on the upper half of the circle.
POINTS = 8
#: Filter rounds before giving up; usually two to four are enough.
ROUNDS = 60
#: Pivots of one row are taken while they are this large beside the largest other entry (Bunch and Parlett).
_PIVOT = (1 + 17**0.5) / 8


def count_below(matrix: np.ndarray, x: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` lie below ``x``, by the signs of its pivots."""
    left = matrix - x * np.eye(len(matrix))
    below = 0
    while n := len(left):
        size = np.abs(left)
        one = int(size.diagonal().argmax())
        largest = size[one, one]
        np.fill_diagonal(size, 0)
        i, j = divmod(int(size.argmax()), n)
        if largest >= _PIVOT * size[i, j]:
            chosen = [one]
            below += int(left[one, one] < 0)
            if not largest:
                return below
        else:
            chosen = [i, j]  # such a block has one positive and one negative eigenvalue
            below += 1
        rest = np.delete(np.arange(n), chosen)
        side = left[np.ix_(rest, chosen)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(chosen, chosen)], side.T)
    return below


def lower_end(matrix: np.ndarray, wanted: int, top: float) -> tuple[float, int]:
    """A point with at least ``wanted`` eigenvalues of a matrix without negative ones above it, few more if possible, and their number."""
    low, high = -1e-6 * top, top
    count = len(matrix)
    while count > wanted + wanted // 4 and high - low > 1e-9 * top:
        middle = (low + high) / 2
        above = len(matrix) - count_below(matrix, middle)
        if above >= wanted:
            low, count = middle, above
        else:
            high = middle
    return low, count


def leading_pairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Each vector's largest entry is positive. Eigenvalues that are zero up to rounding are left out.
    """
    n = len(matrix)
    scale = float(np.abs(matrix).sum(1).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((0, n))
    a = (matrix + matrix.T) / (2 * scale)
    low, count = lower_end(a, min(wanted, n), 1 + 1e-6)
    centre, radius = (low + 1 + 1e-6) / 2, (1 + 1e-6 - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    inverses = [(w * radius * t / 2, np.linalg.inv((centre + radius * t) * np.eye(n) - a)) for t, w in zip(turns, weights, strict=True)]
    space = np.random.default_rng(n).standard_normal((n, min(n, 2 * count + 4)))
    before = np.inf
    for _ in range(ROUNDS):
        space = np.linalg.qr(sum((w * (inverse @ space)).real for w, inverse in inverses))[0]
        values, turn = np.linalg.eigh(space.T @ a @ space)
        values, space = values[::-1], (space @ turn)[:, ::-1]
        inside = values > low
        residual = np.abs(a @ space[:, inside] - space[:, inside] * values[inside]).max(initial=0)
        if inside.sum() == count and residual < 50 * n * np.finfo(float).eps and residual >= before / 4:
            break  # right, and another round would gain nothing
        before = residual
    else:
        raise ArithmeticError(f"{count} eigenvalues lie above {low * scale}, but {int(inside.sum())} were found, with a residual of {residual * scale}")
    keep = np.flatnonzero(values > n * np.finfo(float).eps)[:wanted]
    found = space[:, keep].T
    found *= np.sign(found[np.arange(len(keep)), np.abs(found).argmax(1)])[:, None]
    return values[keep] * scale, found
