"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to upper bidiagonal form, the differential quotient
difference algorithm with shifts (dqds) finds its singular values to high relative accuracy,
and twisted factorisations of the shifted tridiagonal matrix give the vectors, each from its
value alone.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and V with ``A = U B V'``."""
    a, n = a.copy(), len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        scale = np.abs(x).max()
        if scale == 0:
            return np.zeros_like(x)
        x = x / scale
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        return x / np.linalg.norm(x)

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return a.diagonal().copy(), a.diagonal(1).copy(), v


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, given the squares of its entries.

    Each step factors the matrix anew, less a shift. A shift above the least value shows in a
    negative pivot, and the step is then repeated with less. Off-diagonal entries that have become
    negligible split the matrix into parts with values of their own.
    """
    values: list[float] = []
    parts = [(q.astype(float), e.astype(float), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        least, tries = 0.0, 0
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS**2 * (q[:-1] + moved))
            if len(small):
                cut = int(small[-1]) + 1
                if cut == len(q) - 1:  # the last value has separated
                    values.append(q[-1] + moved)
                    q, e, least = q[:-1], e[:-1], 0.0
                    continue
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e, least = q[cut:], e[cut:], 0.0
                continue
            shift = least if tries < 4 else 0.0
            new, off, d = np.empty_like(q), np.empty_like(e), q[0] - shift
            pivots = [d]
            for k in range(len(e)):
                new[k] = d + e[k]
                ratio = q[k + 1] / new[k] if new[k] else 0.0
                off[k] = e[k] * ratio
                d = d * ratio - shift
                pivots.append(d)
                if d < 0 and shift:
                    break
            if shift and min(pivots) < 0:
                least, tries = shift / 4, tries + 1
                continue
            new[-1] = d
            q, e, moved, tries = new, off, moved + shift, 0
            # The least pivot bounds the least value from above; the last row's own bound comes close once it converges.
            least = max(0.0, min(min(pivots), q[-1] - np.sqrt(e[-1] * q[-1])) * (1 - 1e-3)) if len(e) else 0.0
        values += [x + moved for x in q]
    return np.sort(np.maximum(values, 0.0))[::-1]


def twisted_vector(diagonal: np.ndarray, off: np.ndarray, value: float) -> np.ndarray:
    """Vector of a symmetric tridiagonal matrix for an accurate eigenvalue.

    The shifted matrix is factored from the top and from the bottom. Both meet where their joint
    pivot is least, and the vector follows from there outwards by products alone.
    """
    n, tiny = len(diagonal), EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * EPS or 1e-300
    down, up = diagonal - value, diagonal - value
    for k in range(1, n):
        down[k - 1] = down[k - 1] or tiny
        down[k] -= off[k - 1] ** 2 / down[k - 1]
    for k in range(n - 2, -1, -1):
        up[k + 1] = up[k + 1] or tiny
        up[k] -= off[k] ** 2 / up[k + 1]
    at = int(np.argmin(np.abs(down + up - (diagonal - value))))
    z = np.zeros(n)
    z[at] = 1
    for k in range(at - 1, -1, -1):
        z[k] = -off[k] / down[k] * z[k + 1]
    for k in range(at + 1, n):
        z[k] = -off[k - 1] / up[k] * z[k - 1]
    return z / np.linalg.norm(z)


def right_singular(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of ``a``, falling, and its right singular vectors as columns.

    Vectors of values that agree to almost all digits are only determined together; steps of
    inverse iteration find the ones that are orthogonal to those before.
    """
    scale = np.abs(a).max(initial=0)
    if scale == 0:
        return np.zeros(len(a)), np.eye(len(a))
    b, c, v = bidiagonalise(a / scale)
    c[np.abs(c) <= EPS * (np.abs(b[:-1]) + np.abs(b[1:]))] = 0.0
    diagonal, off = b**2, b[:-1] * c
    diagonal[1:] += c**2
    cuts = [0, *(np.flatnonzero(c == 0) + 1).tolist(), len(b)]
    found = [(x, i, j) for i, j in zip(cuts, cuts[1:]) for x in dqds(b[i:j] ** 2, c[i : j - 1] ** 2).tolist()]
    found.sort(reverse=True)
    z = np.zeros_like(v)
    rng = np.random.default_rng(0)
    for k, (value, i, j) in enumerate(found):
        own = np.diag(diagonal[i:j] - value) + np.diag(off[i : j - 1], 1) + np.diag(off[i : j - 1], -1)
        z[i:j, k] = twisted_vector(diagonal[i:j], off[i : j - 1], value)
        for _ in range(20):
            for _ in range(3):  # what is left of a small remainder is rounding, which the next step removes
                z[:, k] -= z[:, :k] @ (z[:, :k].T @ z[:, k])
                z[i:j, k] += 0 if z[i:j, k].any() else rng.standard_normal(j - i)
                z[:, k] /= np.linalg.norm(z[:, k])
            if np.linalg.norm(own @ z[i:j, k]) <= 64 * EPS * found[0][0]:
                break
            z[i:j, k] = np.linalg.solve(own - 16 * EPS * found[0][0] * np.eye(j - i), z[i:j, k])
            z[:, k] /= np.linalg.norm(z[:, k])
        else:
            z[:, k] -= z[:, :k] @ (z[:, :k].T @ z[:, k])
            z[:, k] /= np.linalg.norm(z[:, k])
    return np.array([x for x, _, _ in found]) * scale**2, v @ z
