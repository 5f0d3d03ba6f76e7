"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

An LDLᵀ factorisation of ``matrix - shift`` has as many positive pivots as there are
eigenvalues above the shift.  Such counts close in on each eigenvalue until it is alone
in an interval; Rayleigh quotient iteration then converges to it with cubic speed, and
the interval's counts prove which number it has.
"""

from __future__ import annotations

import numpy as np

#: Pivot choice that bounds the growth of the factorisation best.
_PIVOT = (1 + 17**0.5) / 8


def positive_pivots(matrix: np.ndarray) -> int:
    """Positive eigenvalues of a symmetric matrix, counted from its LDLᵀ factorisation with full pivoting."""
    rest, count = matrix.copy(), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        p = int(diagonal.argmax())
        sizes = np.abs(rest)
        np.fill_diagonal(sizes, 0)
        r, s = np.unravel_index(int(sizes.argmax()), sizes.shape)
        if diagonal[p] == sizes[r, s] == 0:
            break
        if diagonal[p] >= _PIVOT * sizes[r, s]:
            pivots = [p]
            count += int(rest[p, p] > 0)
        else:  # a block of two, with one eigenvalue on each side of zero
            pivots = [r, s]
            count += 1
        others = np.delete(np.arange(len(rest)), pivots)
        beside = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(pivots, pivots)], beside.T)
    return count


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    At most ``wanted`` are returned, and none that rounding cannot tell from zero.
    Repeated eigenvalues get an orthonormal basis of their space.  The result
    depends on ``matrix`` alone.
    """
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    values: list[float] = []
    vectors = np.zeros((size, 0))
    if reach == 0 or not np.isfinite(reach):
        return np.zeros(0), vectors
    scaled = matrix / reach  # all eigenvalues lie between -1 and 1
    finest = 4 * size * np.finfo(float).eps
    above = {finest: positive_pivots(scaled - finest * np.eye(size)), 1.0 + finest: 0}
    wanted = min(wanted, above[finest])
    while len(values) < wanted:
        number = len(values)
        while True:
            low = max(shift for shift, count in above.items() if count > number)
            high = min(shift for shift, count in above.items() if count <= number and shift > low)
            alone = above[low] - above[high] == 1
            close = high - low <= finest
            if alone or close:
                found = _inverse_iteration(scaled, (low + high) / 2, vectors, above[low] - number)
                if close:
                    break
                value, vector = _rayleigh(scaled, found[:, 0])
                if low < value < high:
                    found = vector[:, None]
                    break
            middle = (low + high) / 2
            above[middle] = positive_pivots(scaled - middle * np.eye(size))
        vectors = np.linalg.qr(np.hstack([vectors, found]))[0]
        values += [float(v @ scaled @ v) for v in vectors[:, number:].T]
    values_, vectors = np.array(values[:wanted]), vectors[:, :wanted]
    return values_ * reach, vectors


def _solve(matrix: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve with ``matrix - shift``; a shift that hits an eigenvalue exactly moves by a rounding error."""
    eye = np.eye(len(matrix))
    for nudge in (0.0, 1e-16, 1e-15, 1e-14):
        try:
            solved = np.linalg.solve(matrix - (shift + nudge) * eye, right)
        except np.linalg.LinAlgError:
            continue
        if np.isfinite(solved).all():
            return solved
    return right


def _inverse_iteration(matrix: np.ndarray, shift: float, known: np.ndarray, count: int) -> np.ndarray:
    """``count`` orthonormal vectors near the eigenvectors whose eigenvalues lie next to ``shift``."""
    block = np.random.default_rng(0).standard_normal((len(matrix), count))
    for _ in range(4):
        block = _solve(matrix, shift, block)
        block /= np.abs(block).max()
        block = np.linalg.qr(block - known @ (known.T @ block))[0]
    return block


def _rayleigh(matrix: np.ndarray, vector: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``vector`` until the residual stops shrinking."""
    value = float(vector @ matrix @ vector)
    residual = np.linalg.norm(matrix @ vector - value * vector)
    for _ in range(20):
        new = _solve(matrix, value, vector)
        new /= np.linalg.norm(new)
        new_value = float(new @ matrix @ new)
        new_residual = np.linalg.norm(matrix @ new - new_value * new)
        if new_residual >= residual:
            break
        value, vector, residual = new_value, new, new_residual
    return value, vector
