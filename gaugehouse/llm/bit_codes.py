"""One-bit quantisation of randomly rotated vectors, with unbiased estimates and error bounds (Gao and Long, 2024).

Each unit vector is decomposed into a centroid and a residual. The residual is randomly rotated into a
higher-dimensional space, and only its signs are kept. The sign vector approximates the residual's direction; their
cosine similarity determines the scale factor and error bound stored with each code.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np


@dataclass(frozen=True)
class QuantisedVectors:
    """Packed sign bits for each vector, with the scalars needed to compute an estimate and its standard error."""

    bits: np.ndarray
    offset: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @cached_property
    def signs(self) -> np.ndarray:
        """The bits unpacked to 1 and -1, so that many queries can be scored in one matrix multiplication."""
        return np.unpackbits(self.bits, axis=1).astype(np.float32) * 2 - 1


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser defined by a centroid and a rotation matrix of shape (input dimensions, code bits)."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, least_bits: int, seed: int) -> Self:
        """Build a quantiser whose code length is a multiple of 64 bits, with at least one bit per dimension."""
        num_bits = -(-max(len(centre), least_bits) // 64) * 64
        orthonormal, triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, len(centre)))
        )
        return cls(centre, (orthonormal * np.sign(np.diag(triangular))).T)

    def encode(self, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise unit vectors to binary codes."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        num_bits = rotated.shape[1]
        l2_norm = np.linalg.norm(rotated, axis=1)
        l1_norm = np.abs(rotated).sum(axis=1)
        # Cosine similarity of each residual and its sign vector. A vector at the centroid has zero residual and error.
        cosine = np.divide(
            l1_norm,
            l2_norm * np.sqrt(num_bits),
            out=np.ones(len(vectors)),
            where=l2_norm > 0,
        )
        return QuantisedVectors(
            bits=np.packbits(rotated > 0, axis=1),
            offset=residuals @ self.centre,
            scale=l2_norm / cosine / np.sqrt(num_bits),
            error=l2_norm
            * np.sqrt(np.maximum(1 - cosine**2, 0) / (num_bits - 1))
            / cosine,
        )

    def estimate(
        self, queries: np.ndarray, codes: QuantisedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate inner products of unit query vectors (rows) and quantised vectors (columns), with standard errors."""
        residuals = queries - self.centre
        products = (
            (residuals @ self.rotation).astype(np.float32) @ codes.signs.T
        ) * codes.scale
        products += codes.offset
        products += (queries @ self.centre)[:, None]
        return products, np.outer(np.linalg.norm(residuals, axis=1), codes.error)
