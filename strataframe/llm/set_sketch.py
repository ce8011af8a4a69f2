"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive set sketch with 16-bit registers.

Each element generates an exponentially distributed value for every register. A register stores the
minimum, quantised on a logarithmic scale so that a lower minimum gives a higher register value. The
probability that two sets match in a register approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from strataframe.llm.arrays import splitmix64, offsets_to_row_indices

NUM_REGISTERS = 128

# The paper's parameters for two-byte registers, which support sets of up to 10**18 elements.
BASE = 1.001
RATE = 20
MAX_REGISTER_VALUE = 65535


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element generates ascending points with exponential spacings, each for a random register.
    It stops once its points exceed every register minimum of its set, so most elements generate
    very few.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_indices = offsets_to_row_indices(offsets)
    last_points = np.zeros(len(elements))
    n_emitted, batch_size = 0, 2
    while len(elements):
        random_bits = splitmix64(
            elements
            ^ splitmix64(np.arange(n_emitted, n_emitted + batch_size, dtype=np.uint64))[
                :, None
            ]
        )
        points = np.log(((random_bits >> np.uint64(12)) + 0.5) / 2.0**52) / (
            -RATE * NUM_REGISTERS
        )
        points[0] += last_points
        points = points.cumsum(axis=0)
        flat_indices = set_indices * NUM_REGISTERS + (
            random_bits & np.uint64(NUM_REGISTERS - 1)
        ).astype(np.int64)
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        n_emitted += batch_size
        batch_size = min(n_emitted // 2, 64)
    registers = np.floor(1 - np.log(minima) / np.log(BASE))
    return registers.clip(0, MAX_REGISTER_VALUE).astype("<u2")


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate at `threshold` within `miss_rate`."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (w for w in widths if (1 - threshold**w) ** (NUM_REGISTERS // w) <= miss_rate),
        default=1,
    )


class JointLikelihood:
    """Likelihood of sketch pairs as a function of Jaccard similarity, given the set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._higher = (left > right).sum(axis=1)
        self._lower = (left < right).sum(axis=1)
        self._share = left_sizes / (left_sizes + right_sizes)
        self.ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of the counts of higher, lower and equal registers."""
        left_fraction = self._share
        right_fraction = 1 - self._share
        p_higher, p_lower = (
            -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
            for exclusive_fraction in (
                left_fraction - right_fraction * similarity,
                right_fraction - left_fraction * similarity,
            )
        )
        counts = np.stack(
            [self._higher, self._lower, NUM_REGISTERS - self._higher - self._lower]
        )
        probabilities = np.stack([p_higher, p_lower, 1 - p_higher - p_lower])
        return (counts * np.log(probabilities.clip(min=1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, by bisection on the concave log-likelihood."""
        low = np.zeros_like(self.ceiling)
        high = self.ceiling
        for _ in range(12):
            middle = (low + high) / 2
            is_increasing = self.log_at(middle + 1e-7) > self.log_at(middle)
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2

    def may_reach(self, threshold: float, miss_rate: float) -> np.ndarray:
        """Test whether each pair's similarity could be at least `threshold`.

        Returns False where the estimate is below the threshold and more than `1 / miss_rate` times
        as likely.
        """
        estimate = self.estimate()
        log_likelihood_ratio = self.log_at(
            np.minimum(threshold, self.ceiling)
        ) - self.log_at(estimate)
        return (estimate >= threshold) | (log_likelihood_ratio >= np.log(miss_rate))
