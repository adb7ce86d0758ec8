"""Binary quantisation of unit vectors, for estimating cosine similarity with a known error bound.

A code is the vertex of a randomly rotated hypercube that is nearest to the vector. Its inner product
with any direction, divided by its inner product with the vector itself (the stored correction
factor), is an unbiased estimate of the vector's inner product with that direction. Each vector has
two codes under independent rotations, so both sides of a pair can be estimated from codes alone.

See Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound for
approximate nearest neighbor search", SIGMOD 2024.
"""

from typing import NamedTuple

import numpy as np

_MIN_BITS = 256
_ROTATION_STEPS = 3


class Codes(NamedTuple):
    """Packed sign ``bits`` and correction ``factors`` for each vector and rotation."""

    bits: np.ndarray
    factors: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        """Return the codes of the vectors at ``indices``."""
        return Codes(self.bits[indices], self.factors[indices])


class Codec:
    """Encodes vectors of a fixed ``dimension``. Rotations are deterministic given the arguments.

    Each rotation is a few rounds of random sign flips and a Hadamard transform, so no rotation
    matrix is stored. Vectors are zero-padded to a power of two, which also improves precision.
    """

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.width = max(_MIN_BITS, 1 << (dimension - 1).bit_length())
        rng = np.random.default_rng([seed, dimension])
        self._flips = rng.choice(np.float32([-1, 1]), (2, _ROTATION_STEPS, self.width))
        outer_size = 1 << self.width.bit_length() // 2
        self._hadamards = _hadamard(outer_size), _hadamard(self.width // outer_size)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        """Encode a matrix with one unit vector per row."""
        padded = np.pad(
            unit_vectors.astype(np.float32), [(0, 0), (0, self.width - self.dimension)]
        )
        rotated = np.stack([padded, padded], axis=1)
        for step in range(_ROTATION_STEPS):
            rotated = self._transform(rotated * self._flips[:, step])
        factors = np.abs(rotated).sum(axis=2) / np.float32(self.width**0.5)
        return Codes(np.packbits(rotated >= 0, axis=2), factors)

    def estimate(self, left: Codes, right: Codes) -> np.ndarray:
        """Return unbiased estimates of the cosine similarity of every left-right pair."""
        return self._reconstruct(left, 0) @ self._reconstruct(right, 1).T

    def error_bound(self, left: Codes, right: Codes, z_score: float) -> np.ndarray:
        """Return each estimate's error bound, allowing ``z_score`` standard errors per code."""

        def standard_error(factors: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(1 - factors**2, 0) / (self.width - 1)) / factors

        left_error = standard_error(left.factors[:, 0])
        right_error = standard_error(right.factors[:, 1])
        # The left error scales with the norm of the right reconstruction, which exceeds 1.
        return (
            np.outer(z_score * left_error, 1 / right.factors[:, 1])
            + z_score * right_error
        )

    def _reconstruct(self, codes: Codes, rotation: int) -> np.ndarray:
        vertices = (
            2 * np.unpackbits(codes.bits[:, rotation], axis=1).astype(np.float32) - 1
        )
        for flips in self._flips[rotation, ::-1]:
            vertices = self._transform(vertices) * flips
        scale = codes.factors[:, [rotation]] * np.float32(self.width**0.5)
        return vertices[:, : self.dimension] / scale

    def _transform(self, vectors: np.ndarray) -> np.ndarray:
        """Apply the self-inverse Hadamard transform as a Kronecker product of two smaller ones."""
        outer, inner = self._hadamards
        matrices = vectors.reshape(-1, len(outer), len(inner))
        return (outer @ matrices @ inner).reshape(vectors.shape)


def _hadamard(size: int) -> np.ndarray:
    index = np.arange(size)
    is_odd = np.bitwise_count(index[:, None] & index) % 2 == 1
    return np.where(is_odd, -(size**-0.5), size**-0.5).astype(np.float32)
