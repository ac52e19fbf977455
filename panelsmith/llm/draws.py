"""Exact random allocations that every task can compute for itself."""

from __future__ import annotations

import math

import numpy as np

# NumPy draws from populations below this size only.
_LARGEST_POPULATION = 10**9


def _log_factorial_rest(n: int) -> float:
    """What log(n!) exceeds Stirling's formula by."""
    if n < 1000:
        return math.lgamma(n + 1) - (n + 0.5) * math.log(n) + n - math.log(2 * math.pi) / 2 if n else 0.0
    return 1 / (12 * n)


def log_binomial(count: int, trials: int, chance: float) -> float:
    """Log probability of ``count`` successes. Large terms are never subtracted
    from each other, so it is as accurate for 10**15 trials as for few."""

    def excess(found: int, expected: float) -> float:
        part = (found - expected) / expected
        return expected * ((1 + part) * math.log1p(part) - part) if found else expected

    rest = trials - count
    out = -excess(count, trials * chance) - excess(rest, trials * (1 - chance))
    if count and rest:
        out += (math.log(trials / count) - math.log(2 * math.pi * rest)) / 2
        out += _log_factorial_rest(trials) - _log_factorial_rest(count) - _log_factorial_rest(rest)
    return out


def _two_colours(rng: np.random.Generator, colour: int, rest: int, draws: int) -> int:
    """How many of ``draws`` balls have the first of two colours.

    Binomial counts of both colours that add up to ``draws`` follow the same law
    as draws without replacement. So the smaller colour's count is proposed from
    its binomial law, and accepted with the other's probability of the remainder
    relative to its highest one.
    """
    if colour > rest:
        return draws - _two_colours(rng, rest, colour, draws)
    if not colour or not draws or draws == colour + rest:
        return colour if draws else 0
    chance = draws / (colour + rest)
    highest = log_binomial(min(int((rest + 1) * chance), rest), rest, chance)
    while True:
        count = int(rng.binomial(colour, chance))
        if 0 <= draws - count <= rest and math.log(1 - rng.random()) <= log_binomial(draws - count, rest, chance) - highest:
            return count


def hypergeometric(rng: np.random.Generator, colours: np.ndarray, draws: int) -> np.ndarray:
    """Counts per colour of ``draws`` balls taken without replacement."""
    total = int(colours.sum())
    if total < _LARGEST_POPULATION:
        return rng.multivariate_hypergeometric(colours, draws, method="marginals")
    taken = np.zeros(len(colours), np.int64)
    for i, colour in enumerate(colours.tolist()):
        total -= colour
        taken[i] = _two_colours(rng, colour, total, draws)
        draws -= int(taken[i])
    return taken


def matrix_row(sizes: np.ndarray, targets: np.ndarray, row: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Row ``row`` of a random matrix of counts with the given row sums
    (``sizes``) and column sums (``targets``), and the sum of the rows above.

    The matrix is halved row-wise; each half's column sums are one
    hypergeometric draw seeded by its place. A task therefore finds its own
    row in log(rows) draws, and all tasks agree without exchanging the matrix.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = 0, len(sizes)
    left, above = np.asarray(targets, np.int64), np.zeros(len(targets), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        upper = hypergeometric(np.random.default_rng([seed, low, high]), left, int(ends[middle] - ends[low]))
        if row < middle:
            high, left = middle, upper
        else:
            low, left, above = middle, left - upper, above + upper
    return left, above


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Image of each index under a pseudorandom permutation of 0..size-1 chosen
    by key: a four-round Feistel network over the next even power of two,
    applied again while a value lies outside. No table is built."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, key, limit = index.astype(np.uint64), key.astype(np.uint64), size.astype(np.uint64)
    todo = np.ones(len(value), bool)
    while todo.any():
        left, right, m = value[todo] >> half[todo], value[todo] & mask[todo], mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, (left ^ (mixed >> np.uint64(32))) & m
        value[todo] = (left << half[todo]) | right
        todo[todo] = value[todo] >= limit[todo]
    return value.astype(np.int64)


def least_matches(trials: int, chance: float, missed: float) -> int:
    """Largest count that a binomial variable falls short of with a
    probability of at most ``missed``."""
    below, count = 0.0, 0
    while count < trials:
        below += math.comb(trials, count) * chance**count * (1 - chance) ** (trials - count)
        if below > missed:
            break
        count += 1
    return count
