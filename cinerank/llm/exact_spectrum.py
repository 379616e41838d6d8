"""Largest eigenvalues and their vectors of an integer matrix, from its exact characteristic polynomial.

The matrix is symmetric without negative eigenvalues, so its polynomial has
real roots only.  Everything here is integer arithmetic; sizes depend on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import isqrt, log2, prod

import numpy as np

#: Bits of a root and of a vector's entries, far more than a double holds.
ROOT_BITS = 256


def primes() -> Iterator[int]:
    """The primes below 2 ** 31, largest first; products of two residues fit into 64 bits."""
    for n in range((1 << 31) - 1, 2, -2):
        odd = (n - 1) // ((n - 1) & (1 - n))
        if all(_passes(n, base, odd) for base in (2, 3, 5, 7)):  # These bases suffice for 32 bits.
            yield n


def _passes(n: int, base: int, odd: int) -> bool:
    power = pow(base, odd, n)
    while odd < n - 1 and power not in (1, n - 1):
        power, odd = power * power % n, 2 * odd
    return power == n - 1 or odd % 2 == 1


def primes_for(matrix: np.ndarray) -> list[int]:
    """Enough primes to tell the coefficients of the characteristic polynomial from their residues.

    With eigenvalues of mean m, no coefficient of d dimensions exceeds (1 + m) ** d.
    """
    size = len(matrix)
    bits = size * log2(1 + int(np.trace(matrix)) / size) + 2
    return list(islice(primes(), int(bits / 30.9) + 1))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo ``prime``, the constant first.

    Row and column steps bring the matrix to Hessenberg form, whose leading
    blocks give the polynomial one dimension after the other.
    """
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        filled = np.flatnonzero(h[k + 1 :, k])
        if not len(filled):
            continue
        pivot = k + 1 + filled[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    blocks = np.zeros((size + 1, size + 1), dtype=np.int64)
    blocks[0, 0] = 1
    for m in range(size):
        weights, below = np.zeros(m + 1, dtype=np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = int(h[i, m]) * below % prime
            below = below * int(h[i, i - 1]) % prime
        blocks[m + 1, 1:] = blocks[m, :-1]
        blocks[m + 1] = (blocks[m + 1] - (weights[:, None] * blocks[: m + 1] % prime).sum(axis=0)) % prime
    return blocks[size].tolist()


def join_residues(residues: dict[int, list[int]]) -> list[int]:
    """The integers that have the given residues modulo each prime, by Chinese remaindering."""
    whole = prod(residues)
    parts = {p: whole // p * pow(whole // p, -1, p) for p in residues}
    sums = [sum(parts[p] * values[i] for p, values in residues.items()) % whole for i in range(len(next(iter(residues.values()))))]
    return [s - whole if 2 * s > whole else s for s in sums]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots exceed ``at``: the sign changes of the polynomial moved there, as all roots are real."""
    moved = list(coefficients)
    for i in range(len(moved) - 1):
        for k in range(len(moved) - 2, i - 1, -1):
            moved[k] += at * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(coefficients: list[int], count: int) -> tuple[list[tuple[int, int]], int]:
    """The ``count`` largest positive roots, falling, as (root, how often it counts), and the bits behind their point.

    Intervals are halved until they hold one root, and then further until it
    is known to ``ROOT_BITS`` bits.  Roots that still share an interval then
    are taken as one.
    """
    total = -coefficients[-2]
    bits = max(0, ROOT_BITS - total.bit_length())
    size = len(coefficients) - 1
    scaled = [c << bits * (size - i) for i, c in enumerate(coefficients)]

    def positive(at: int) -> bool:
        value = 0
        for c in reversed(scaled):
            value = value * at + c
        return value > 0

    found: list[tuple[int, int]] = []
    # Intervals (low, high] with the number of roots above each end, the highest interval last.
    waiting = [(0, total + 1 << bits, _roots_above(scaled, 0), 0)]
    while waiting:
        low, high, above_low, above_high = waiting.pop()
        if above_low == above_high or above_high >= count:
            continue
        if high - low == 1:
            found.append((high, min(above_low, count) - above_high))
            continue
        if above_low - above_high == 1:
            sign = positive(high) if above_high % 2 == 0 else not positive(high)
            if sign:  # The root lies inside, where the polynomial changes its sign.
                upper = positive(high)
                while high - low > 1:
                    middle = (low + high) // 2
                    low, high = (low, middle) if positive(middle) == upper else (middle, high)
            found.append((high, 1))
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found, bits


def null_vectors(matrix: np.ndarray, root: int, bits: int, count: int) -> list[list[float]]:
    """``count`` orthogonal unit vectors that the matrix only stretches, by ``root / 2 ** bits``.

    Inverse iteration: the nearly singular system is solved twice from fixed
    right sides, each time leaving what belongs to other eigenvalues smaller
    by many digits.
    """
    size = len(matrix)
    system = matrix.astype(object) * (1 << bits)
    system[np.arange(size), np.arange(size)] -= root
    sides = np.array([[pow(3, (i + 1) * (k + 2), 65537) for k in range(count)] for i in range(size)], dtype=object)
    for _ in range(2):
        sides = _solve(system, sides * (1 << ROOT_BITS))
        for k in range(count):
            for earlier in range(k):
                along = int(sides[:, k] @ sides[:, earlier])
                sides[:, k] -= sides[:, earlier] * along >> 2 * ROOT_BITS
            length = isqrt(int(sides[:, k] @ sides[:, k])) or 1
            sides[:, k] = (sides[:, k] << ROOT_BITS) // length
    return [[x / (1 << ROOT_BITS) for x in sides[:, k]] for k in range(count)]


def _solve(system: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Solve for several right sides by elimination, rounding to integers."""
    rows, size = np.concatenate([system, sides], axis=1), len(system)
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(rows[i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1  # The root is exact: any tiny pivot will do.
        factors = (rows[k + 1 :, k] << ROOT_BITS) // rows[k, k]
        rows[k + 1 :] -= factors[:, None] * rows[k] >> ROOT_BITS
        rows[k + 1 :, k] = 0
    found = np.zeros_like(sides)
    for k in range(size - 1, -1, -1):
        found[k] = ((rows[k, size:] << ROOT_BITS) - rows[k, k + 1 : size] @ found[k + 1 :]) // rows[k, k]
    return found
