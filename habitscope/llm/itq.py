"""Binary codes from iterative quantization (ITQ), split into keys for multi-index hashing.

ITQ (Gong and Lazebnik, 2011) rotates the principal components of centred vectors towards the
vertices of the binary hypercube, which balances the bits and makes them stable. Several rotations
are concatenated into a long code, whose disjoint substrings each key a hash table (Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from habitscope.llm.vectors import normalize_rows

ROTATION_BITS = 64
# A code's leading bits are not used in keys. Every entry stores them to filter out false positives.
SKETCH_BITS = 128
MIN_TABLES, MAX_TABLES = 32, 1024
MIN_KEY_BITS, MAX_KEY_BITS = 8, 32

_ITERATIONS = 20
# Prior weight, in rows, that regularizes a rotation towards its random initialization. Otherwise
# all rotations fitted on a small sample would be similar and miss the same pairs.
_PRIOR_ROWS = 256
# Centring separates similar vectors near the centre, so the centre is shrunk towards the origin with
# this prior weight in rows (significant for tiny samples) and its norm is capped well below 1.
_CENTRE_PRIOR_ROWS = 32
_MAX_CENTRE_LENGTH = 0.5
_CALIBRATION_PAIRS = 4096
_SKETCH_RECALL = 0.999


class BinaryQuantizer(NamedTuple):
    """Encodes unit vectors. Matching vectors' sketches nearly always differ by at most `radius` bits."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int

    @property
    def tables(self) -> int:
        return (self.planes.shape[1] - SKETCH_BITS) // self.key_bits

    def bits(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre).astype(np.float32) @ self.planes > 0

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's sketch as 64-bit words, and its keys packed with their table indices."""
        bits = self.bits(unit_vectors)
        sketches = np.packbits(bits[:, :SKETCH_BITS], axis=1).view(np.int64)
        substrings = bits[:, SKETCH_BITS:].reshape(
            len(unit_vectors), self.tables, self.key_bits
        )
        keys = np.tile(np.arange(self.tables) << MAX_KEY_BITS, (len(unit_vectors), 1))
        for bit in range(self.key_bits):
            keys |= substrings[:, :, bit].astype(np.int64) << bit
        return sketches, keys


def learn_rotation(points: np.ndarray, initial_rotation: np.ndarray) -> np.ndarray:
    """Learn a rotation by alternating binary quantization and orthogonal Procrustes updates."""
    rotation = initial_rotation
    for _ in range(_ITERATIONS):
        cross_covariance = points.T @ np.sign(points @ rotation)
        prior_weight = (
            _PRIOR_ROWS
            / len(points)
            * np.linalg.norm(cross_covariance)
            / np.linalg.norm(initial_rotation)
        )
        u, _, vt = np.linalg.svd(
            cross_covariance + prior_weight * initial_rotation, full_matrices=False
        )
        rotation = u @ vt
    return rotation


def fit_quantizer(
    sample: np.ndarray, total_rows: int, threshold: float, recall: float, seed: int = 0
) -> BinaryQuantizer:
    """Fit a quantizer on a sample from a dataset of `total_rows` vectors.

    The key space is sized to roughly the row count. Half the sample trains the rotations. The
    other half is paired with vectors at exactly the `threshold` cosine, and hash tables are added
    until these worst-case pairs reach the target `recall`. If they never do, keys are shortened.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = _drop_near_duplicates(normalize_rows(sample), threshold)
    training = unit_vectors[::2]
    held_out = unit_vectors[min(1, len(unit_vectors) - 1) :: 2]
    mean = training.sum(axis=0) / (len(training) + _CENTRE_PRIOR_ROWS)
    centre = mean / max(1, np.linalg.norm(mean) / _MAX_CENTRE_LENGTH)
    axes = _principal_axes(training - centre, rng)
    points = ((training - centre) @ axes).astype(np.float32)
    anchors, positives = (
        vectors - centre
        for vectors in _generate_pairs_at_cosine(threshold, held_out, unit_vectors, rng)
    )

    planes: list[np.ndarray] = []
    bit_matches: list[np.ndarray] = []

    def compute_bit_matches(num_bits: int) -> np.ndarray:
        while len(planes) * ROTATION_BITS < num_bits:
            initial_rotation = np.linalg.qr(
                rng.normal(size=(ROTATION_BITS, axes.shape[1]))
            )[0].T
            planes.append(
                axes @ learn_rotation(points, initial_rotation.astype(np.float32))
            )
            bit_matches.append(
                (anchors @ planes[-1] > 0) == (positives @ planes[-1] > 0)
            )
        return np.hstack(bit_matches)[:, :num_bits]

    distances = (~compute_bit_matches(SKETCH_BITS)).sum(axis=1)
    radius = math.ceil(np.quantile(distances, _SKETCH_RECALL))
    target_key_bits = min(max(total_rows.bit_length(), MIN_KEY_BITS), MAX_KEY_BITS)
    for key_bits in range(target_key_bits, 0, -1):
        for num_tables in np.geomspace(MIN_TABLES, MAX_TABLES, 21).round().astype(int):
            code_bits = SKETCH_BITS + num_tables * key_bits
            substring_matches = compute_bit_matches(code_bits)[:, SKETCH_BITS:].reshape(
                len(anchors), num_tables, key_bits
            )
            if substring_matches.all(axis=2).any(axis=1).mean() >= recall:
                selected_planes = np.hstack(planes)[:, :code_bits].astype(np.float32)
                return BinaryQuantizer(centre, selected_planes, key_bits, radius)
    raise ValueError(f"No index reaches a recall of {recall} at cosine {threshold}")


def _drop_near_duplicates(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates so that a large cluster cannot dominate the centre and rotations."""
    vectors_f32 = unit_vectors.astype(np.float32)
    block_starts = range(0, len(unit_vectors), 512)
    earlier_matches = (
        np.tril(vectors_f32[i : i + 512] @ vectors_f32.T >= threshold, i - 1)
        for i in block_starts
    )
    return unit_vectors[
        ~np.concatenate([block.any(axis=1) for block in earlier_matches])
    ]


def _principal_axes(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    # Rows of low-magnitude noise supply the axes that a tiny sample does not span.
    noise = 1e-6 * rng.normal(size=(ROTATION_BITS, centred.shape[1]))
    return np.linalg.svd(np.vstack([centred, noise]), full_matrices=False)[2][
        :ROTATION_BITS
    ].T


def _generate_pairs_at_cosine(
    cosine: float, anchors: np.ndarray, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled anchors with copies rotated to `cosine` along directions in which the data vary."""
    anchors = rng.choice(anchors, _CALIBRATION_PAIRS)
    directions = rng.choice(sample, len(anchors)) - rng.choice(sample, len(anchors))
    directions += 0.1 * normalize_rows(rng.normal(size=anchors.shape))
    orthogonal = normalize_rows(
        directions - anchors * np.sum(directions * anchors, axis=1, keepdims=True)
    )
    return anchors, normalize_rows(
        cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    )
