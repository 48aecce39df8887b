"""Leading eigenpairs of a symmetric matrix by tridiagonalisation, bisection and inverse iteration."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix' norm get their vectors made orthogonal to one another.
_CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors that reduce ``matrix``; each vector acts on the last rows."""
    a = np.array(matrix, float)
    vectors = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        scale = np.abs(v).max()
        if scale > 0:
            v /= scale
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            v /= np.linalg.norm(v)
            rest = a[k + 1 :, k + 1 :]
            w = rest @ v
            w -= (v @ w) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            column = a[k + 1 :, k]
            column -= 2 * (v @ column) * v
        vectors.append(v)
    return a.diagonal().copy(), a.diagonal(-1).copy(), vectors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, each bisected by counting negative pivots (Sturm)."""
    size = len(diagonal)
    reach = np.concatenate([[0], np.abs(off)]) + np.concatenate([np.abs(off), [0]])
    squares = off**2
    tiny = np.finfo(float).tiny + _EPS**2 * np.max(np.abs(diagonal) + reach)
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    wanted = size - np.arange(count)  # so many eigenvalues lie at or below the one looked for
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        pivot = diagonal[0] - middle
        below = (pivot < 0).astype(int)
        for i in range(1, size):
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            pivot = diagonal[i] - middle - squares[i - 1] / pivot
            below += pivot < 0
        enough = below >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges; vanishing pivots become ``tiny``."""
    size = len(diagonal)
    rows = []
    main, upper, upper2, b = diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0, right[0]
    for i in range(1, size):
        below = (off[i - 1], diagonal[i] - shift, off[i] if i < size - 1 else 0.0, right[i])
        if abs(below[0]) > abs(main):
            rows.append(below)
            factor = main / below[0]
            main, upper, upper2, b = upper - factor * below[1], upper2 - factor * below[2], 0.0, b - factor * below[3]
        else:
            main = main or tiny
            rows.append((main, upper, upper2, b))
            factor = below[0] / main
            main, upper, upper2, b = below[1] - factor * upper, below[2] - factor * upper2, 0.0, below[3] - factor * b
    rows.append((main if abs(main) > tiny else tiny, 0.0, 0.0, b))
    x = np.zeros(size + 2)
    for i in range(size - 1, -1, -1):
        main, upper, upper2, b = rows[i]
        x[i] = (b - upper * x[i + 1] - upper2 * x[i + 2]) / main
    return x[:size]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    A vector's largest entry is positive. Of equal eigenvalues, any orthogonal
    vectors of their space are returned, the same ones for the same matrix.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).max()) if size else 0.0
    if scale == 0:
        return np.zeros(count), np.eye(size)[:count]
    diagonal, off, reflectors = tridiagonal(np.asarray(matrix) / scale)
    values = leading_eigenvalues(diagonal, off, count)
    norm = float(np.max(np.abs(diagonal)) + np.max(np.abs(off), initial=0))
    random = np.random.default_rng(3)
    vectors = np.zeros((count, size))
    start = 0
    shift = np.inf
    for i in range(count):
        if i and values[i - 1] - values[i] > _CLUSTER * norm:
            start = i
        shift = min(values[i], shift - 4 * _EPS * norm) if i > start else values[i]
        x = random.normal(size=size)
        for _ in range(5):
            x = _solve_shifted(diagonal, off, shift, x / np.linalg.norm(x), _EPS * norm)
            x /= np.abs(x).max()
            for _ in range(2):  # the second pass removes what rounding left in the first
                x -= vectors[start:i].T @ (vectors[start:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        tail = vectors[:, k + 1 :]
        tail -= 2 * np.outer(tail @ v, v)
    largest = vectors[np.arange(count), np.abs(vectors).argmax(axis=1)]
    return values * scale, vectors * np.sign(largest)[:, None]
