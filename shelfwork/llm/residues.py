"""Exact integer matrix multiplication on float32 BLAS using a residue number system.

Matrices are multiplied modulo a few small primes, so every sum is exactly representable in
float32. The signed products are then reconstructed with the Chinese remainder theorem.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# The largest primes below 256. Residues are kept between -125 and 125.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)

# A sum of this many residue products stays below 2 ** 22, where float32 modular reduction is exact.
TERMS_PER_SUM = 256


@dataclass(frozen=True)
class ResidueSystem:
    """Prime moduli whose product exceeds twice the magnitude of any result."""

    primes: tuple[int, ...]

    @classmethod
    def covering(cls, bound: float) -> ResidueSystem:
        """Return the smallest system that can represent results from ``-bound`` to ``bound``."""
        for count in range(1, len(PRIMES) + 1):
            if math.prod(PRIMES[:count]) > 2 * bound:
                return cls(PRIMES[:count])
        raise ValueError(
            f"inner products of up to {bound:.3g} are too large to be kept exactly"
        )

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Return the matrix modulo each prime, stacked along a new first axis."""
        residues = np.empty((len(self.primes), *matrix.shape), np.float32)
        for channel, prime in zip(residues, self.primes):
            channel[:] = (matrix + prime // 2) % prime - prime // 2
        return residues

    def inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute pairwise inner products of the rows of encoded matrices ``left`` and ``right``.

        Garner's algorithm converts the residues to mixed-radix digits. The digits are balanced
        around zero, so negative results need no special handling.
        """
        digits: list[np.ndarray] = []
        for prime, left_residues, right_residues in zip(self.primes, left, right):
            digit = _product_modulo(left_residues, right_residues, prime)
            for radix, lower_digit in zip(self.primes, digits):
                digit -= lower_digit
                digit *= pow(radix, -1, prime)
                _reduce_modulo(digit, prime)
            digits.append(digit)
        products = digits.pop().astype(np.int64)
        while digits:
            products *= self.primes[len(digits) - 1]
            products += digits.pop().astype(np.int64)
        return products


def _product_modulo(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    sums = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], TERMS_PER_SUM):
        terms = slice(start, start + TERMS_PER_SUM)
        sums += left[:, terms] @ right[:, terms].T
        _reduce_modulo(sums, prime)
    return sums


def _reduce_modulo(values: np.ndarray, prime: int) -> None:
    """Reduce each value in place to its least absolute residue modulo ``prime``."""
    multiples = values / prime
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
