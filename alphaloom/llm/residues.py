"""Exact integer matrix multiplication using float32 operations in a residue number system.

Signed residues modulo a prime below 256 lie in [-125, 125], so float32 can sum hundreds of products without rounding.
The result is reconstructed from its residues modulo several primes using the Chinese remainder theorem.
"""

from dataclasses import dataclass
from math import prod

import numpy as np

# The largest primes below 256. Their product exceeds 2 ** 64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

# Keeps each sum of residue products below 2 ** 23, where modular reduction in float32 is still exact.
_TERMS_PER_BATCH = 512


@dataclass(frozen=True)
class ResidueSystem:
    """Arithmetic modulo each of ``primes``, using signed residues centered on zero."""

    primes: tuple[int, ...]

    @classmethod
    def covering(cls, max_abs: int) -> "ResidueSystem":
        """Return the system with the fewest primes that can represent all integers in ``[-max_abs, max_abs]``."""
        if max_abs >= 2**63:
            raise OverflowError(f"products of up to {max_abs} don't fit in 64 bits")
        return next(
            cls(PRIMES[:count])
            for count in range(1, len(PRIMES) + 1)
            if prod(PRIMES[:count]) > 2 * max_abs
        )

    def encode(self, matrix: np.ndarray) -> np.ndarray:
        """Return one float32 matrix of residues per prime."""
        return np.stack(
            [
                _reduce_mod((matrix % prime).astype(np.float32), prime)
                for prime in self.primes
            ]
        )

    def inner_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each left row with each right row. Both inputs must come from ``encode``.

        Garner's algorithm converts the residues to mixed-radix digits, with the primes as radices. Signed digits
        cover a range that is symmetric about zero, so negative products need no correction.
        """
        digits = []
        for prime, left_residues, right_residues in zip(self.primes, left, right):
            digit = _matmul_mod(left_residues, right_residues, prime)
            for prev_prime, prev_digit in zip(self.primes, digits):
                digit = _reduce_mod(
                    (digit - prev_digit) * pow(prev_prime, -1, prime), prime
                )
            digits.append(digit)
        products = np.zeros(digits[0].shape, np.int64)
        for prime, digit in zip(reversed(self.primes), reversed(digits)):
            products *= prime
            products += digit.astype(np.int8)
        return products


def _matmul_mod(left: np.ndarray, right: np.ndarray, prime: int) -> np.ndarray:
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, left.shape[1], _TERMS_PER_BATCH):
        terms = slice(start, start + _TERMS_PER_BATCH)
        total = _reduce_mod(total + left[:, terms] @ right[:, terms].T, prime)
    return total


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    return values - np.rint(values / prime) * prime
