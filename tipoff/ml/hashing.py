"""Deterministic random numbers hashed from IDs, unaffected by task retries and partitioning."""

from __future__ import annotations

import math

import numpy as np

# Constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])
_COMPARED_STEPS = 5


def uniform(*ids: int | np.ndarray) -> np.ndarray:
    """Broadcast ``ids`` together and hash each combination to a uniform value in [0, 1)."""
    state = np.zeros(1, np.uint64)
    for id_values in ids:
        state = (state ^ np.asarray(id_values, np.int64).astype(np.uint64)) + _INCREMENT
        state = (state ^ (state >> np.uint64(30))) * _MULTIPLIERS[0]
        state = (state ^ (state >> np.uint64(27))) * _MULTIPLIERS[1]
        state ^= state >> np.uint64(31)
    return (state >> np.uint64(11)) * 2.0**-53


def poisson(*ids: int | np.ndarray) -> np.ndarray:
    """Return a Poisson(1) sample for each combination of ``ids``, hashed as in ``uniform``."""
    uniform_samples = uniform(*ids)
    # Comparing against the first few CDF values resolves most samples faster than a binary search.
    samples = sum(
        (uniform_samples >= threshold).view(np.uint8)
        for threshold in _POISSON_CDF[:_COMPARED_STEPS]
    )
    is_tail = samples == _COMPARED_STEPS
    samples[is_tail] = _POISSON_CDF.searchsorted(uniform_samples[is_tail], "right")
    return samples.astype(np.intp)
