"""SetSketch (Ertl, 2021): a sketch for estimating set similarity, mergeable by element-wise maximum.

Each element draws an exponential value per register, and the register stores the minimum, quantised on a logarithmic
scale: ``floor(1 - log_BASE(minimum))``. The probability that two sets match in a register is at least their Jaccard
similarity, so bands of registers can be used as locality-sensitive hashing (LSH) keys.
"""

import numpy as np

from farewind.llm.support.arrays import GOLDEN_GAMMA, mix64, lengths_to_segment_ids

NUM_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
# With this base and rate, 16-bit registers support cardinalities from 1 to 10**18.
BASE, _RATE = 1.001, 20


def compute_set_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set from the concatenated 64-bit element ``hashes``. Empty sets get zeros.

    Each element generates ascending, exponentially spaced points, each assigned to a random register. It stops once a
    point exceeds all of its set's register minima, so most elements of a large set generate only one point.
    """
    minima = np.full((len(sizes), NUM_REGISTERS), np.inf)
    set_ids = lengths_to_segment_ids(sizes)
    last_points = np.zeros(len(hashes))
    num_draws = 0
    while len(hashes):
        steps = np.arange(
            num_draws + 1, num_draws + num_draws // 3 + 2, dtype=np.uint64
        )
        random_bits = mix64(hashes + GOLDEN_GAMMA * steps[:, None])
        spacings = -np.log(
            ((random_bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        )
        points = last_points + np.cumsum(spacings, axis=0)
        register_idx = set_ids * NUM_REGISTERS + (
            random_bits.view(np.int64) & NUM_REGISTERS - 1
        )
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        hashes = hashes[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_draws = int(steps[-1])
    with np.errstate(divide="ignore"):
        levels = np.floor(1 - np.log(minima / (_RATE * NUM_REGISTERS)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width with a false negative rate of at most ``miss_rate`` at ``similarity``, or 1."""
    valid_widths = (
        width
        for width in range(1, NUM_REGISTERS + 1)
        if (1 - similarity**width) ** (NUM_REGISTERS // width) <= miss_rate
    )
    return max(valid_widths, default=1)


class JointLikelihood:
    """Likelihood model for the Jaccard similarity of one set to several others, given their registers and sizes."""

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._higher = (registers > other_registers).sum(axis=1, dtype=np.int32)
        self._lower = (registers < other_registers).sum(axis=1, dtype=np.int32)
        self._equal = NUM_REGISTERS - self._higher - self._lower
        self._own_share = size / (size + other_sizes)
        self._other_share = 1 - self._own_share

    def estimate(self) -> np.ndarray:
        """Return maximum-likelihood similarity estimates, using the closed form that holds for a base near 1."""
        own_term = self._own_share**2 * (self._equal + self._lower)
        other_term = self._other_share**2 * (self._equal + self._higher)
        share_product = self._own_share * self._other_share
        sqrt_term = np.sqrt(
            (own_term - other_term) ** 2
            + 4 * self._lower * self._higher * share_product**2
        )
        return (own_term + other_term - sqrt_term) / (2 * NUM_REGISTERS * share_product)

    def could_reach(self, similarity: float, miss_rate: float) -> np.ndarray:
        """Return False where the set sizes or a likelihood-ratio test rule out ``similarity``.

        The false negative rate is at most ``miss_rate``.
        """
        estimate = self.estimate()
        sizes_compatible = (
            self._own_share * self._other_share * (1 + 1e-9)
            >= similarity / (1 + similarity) ** 2
        )
        is_plausible = self._log_likelihood(similarity) - self._log_likelihood(
            estimate
        ) >= np.log(miss_rate)
        return sizes_compatible & ((estimate >= similarity) | is_plausible)

    def _log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -(share - other_share * similarity).clip(0) * (BASE - 1) / BASE
            ) / np.log(BASE)

        p_higher = prob_greater(self._own_share, self._other_share)
        p_lower = prob_greater(self._other_share, self._own_share)
        log_probs = np.log(
            np.clip([p_higher, p_lower, 1 - p_higher - p_lower], 1e-300, None)
        )
        return (
            self._higher * log_probs[0]
            + self._lower * log_probs[1]
            + self._equal * log_probs[2]
        )
