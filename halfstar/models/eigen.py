"""Matrix-free eigensolver for the top eigenvectors of a covariance matrix."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

BLOCK_SIZE = 32

_MAX_BASIS_SIZE = 8 * BLOCK_SIZE
# Eigenvalues below either threshold (relative to the largest, or absolute) are treated as rounding noise.
_RELATIVE_NOISE, _ABSOLUTE_NOISE = 1e-12, 1e-24
# Smallest residual achievable in double precision, relative to the largest eigenvalue.
_ROUNDING_TOLERANCE = 2e-14


def positive_eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a small symmetric matrix's positive eigenvalues, descending, and their eigenvectors as columns."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_positive = _is_above_noise(eigvals)
    return eigvals[is_positive][::-1], eigvecs[:, is_positive][:, ::-1]


def top_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray],
    dim: int,
    n_vectors: int,
    max_error: float,
) -> np.ndarray:
    """Return up to ``n_vectors`` unit eigenvectors as columns, accurate to ``max_error`` unless eigenvalues are tied.

    Uses the restarted block Lanczos method. ``matmul`` receives at most ``BLOCK_SIZE`` vectors at a time,
    and each product extends the Krylov subspace, so a small matrix needs only one call. By the Davis-Kahan
    theorem, a vector's error is bounded by its residual divided by the gap to the nearest other eigenvalue;
    iteration continues until that bound is below ``max_error``.
    """
    basis = products = np.zeros((dim, 0))
    if not dim:
        return basis
    block = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dim, min(dim, BLOCK_SIZE)))
    ).Q
    while True:
        basis = np.hstack([basis, block])
        products = np.hstack([products, matmul(block)])
        eigvals, rotation = np.linalg.eigh(basis.T @ products)
        basis_size = (
            _MAX_BASIS_SIZE // 2 if len(eigvals) >= _MAX_BASIS_SIZE else len(eigvals)
        )
        eigvals = eigvals[::-1][:basis_size]
        rotation = rotation[:, ::-1][:, :basis_size]
        basis = basis @ rotation
        products = products @ rotation
        residuals = _orthogonalise(basis, products[:, :BLOCK_SIZE])
        residual_norms = np.linalg.norm(residuals, axis=0)

        gaps = -np.diff(
            eigvals[: len(residual_norms)], prepend=np.inf, append=-np.inf
        ) - np.append(residual_norms, 0)
        tolerances = np.maximum(
            max_error * np.minimum(gaps[:-1], gaps[1:]),
            _ROUNDING_TOLERANCE * eigvals[0],
        )
        top_indices = np.flatnonzero(_is_above_noise(eigvals)[:n_vectors])
        if (
            residual_norms[top_indices] <= tolerances[top_indices]
        ).all() or basis.shape[1] == dim:
            return basis[:, top_indices]
        unconverged = np.flatnonzero(residual_norms > _ROUNDING_TOLERANCE * eigvals[0])[
            : dim - basis.shape[1]
        ]
        block = np.linalg.qr(
            _orthogonalise(basis, np.linalg.qr(residuals[:, unconverged]).Q)
        ).Q


def _is_above_noise(eigvals: np.ndarray) -> np.ndarray:
    return eigvals > max(_ABSOLUTE_NOISE, _RELATIVE_NOISE * eigvals.max(initial=0))


def _orthogonalise(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthogonalise ``vectors`` against the orthonormal ``basis``. A second pass removes rounding error."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
    return vectors
