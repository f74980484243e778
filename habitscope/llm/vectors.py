"""Executor-side utilities for embedding vectors, in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array, dim: int | None = None) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to `dim` (default: the longest vector).

    Rows are scaled by a power of two, which preserves cosine similarity and prevents overflow when
    values are squared.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), dim or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])[:, :dim]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def paired_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between corresponding rows of `left` and `right`."""
    norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return np.einsum("ij,ij->i", left, right) / norms


def cross_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity matrix between all rows of `left` and `right`."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
