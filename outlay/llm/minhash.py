"""Shingling, MinHash signatures, and the sequential and exact similarity tests for candidate pairs.

The sequential test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for
fast similarity search" (VLDB 2012).
"""

from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

# Signatures are compared incrementally, up to each of these prefix lengths.
_BATCH_ENDS = (32, 64, 128, 256)
_NUM_HASHES = _BATCH_ENDS[-1]
_SHINGLES_PER_STEP = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SIGNATURE_TYPE = np.dtype("<u2")
SIGNATURE_BYTES = _NUM_HASHES * SIGNATURE_TYPE.itemsize
NARROW_BAND_LENGTH = 2


class MinHashScheme:
    """MinHash LSH scheme for finding pairs with Jaccard similarity of at least ``threshold``.

    ``miss_probability`` bounds both the probability that such a pair shares no band and the
    probability that it shares fewer than ``narrow_bands_shared`` narrow bands. A pair is pruned
    only once its posterior probability of meeting the threshold is below the same bound.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.75,
        miss_probability: float = 1e-6,
    ):
        self.shingle_words = shingle_words
        self.threshold = Fraction(str(threshold))
        valid_band_lengths = [
            length
            for length in range(1, _NUM_HASHES + 1)
            if (1 - threshold**length) ** (_NUM_HASHES // length) <= miss_probability
        ]
        if not valid_band_lengths or not 0 < threshold <= 1:
            raise ValueError(
                f"No banding finds similarity {threshold} as surely as that"
            )
        self.band_length = max(valid_band_lengths)
        self.bands = _NUM_HASHES // self.band_length
        self.narrow_bands_shared = _binomial_quantile(
            _NUM_HASHES // NARROW_BAND_LENGTH,
            self.threshold**NARROW_BAND_LENGTH,
            miss_probability,
        )
        alpha = miss_probability / len(_BATCH_ENDS)
        self.matches_needed = [
            _min_matches(n, self.threshold, alpha) for n in _BATCH_ENDS
        ]
        seeds = np.array(
            [xxh3_64_intdigest(b"", seed) for seed in range(_NUM_HASHES)], np.uint64
        )
        self._multipliers = seeds.astype(np.uint32) | 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. A text shorter than a shingle gives one."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: 16 bits of the minimum value under each hash function."""
        values = (shingles >> 32).astype(np.uint32)[:, None] | 1
        min_hashes = np.full(_NUM_HASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            hashed = values[start : start + _SHINGLES_PER_STEP] * self._multipliers
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_TYPE)

    def plausible(
        self, signatures: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that pass the sequential signature test against ``probe``."""
        n_matches = 0
        for (start, end), min_matches in zip(
            pairwise((0, *_BATCH_ENDS)), self.matches_needed
        ):
            n_matches += (
                signatures[candidates, start:end] == signatures[probe, start:end]
            ).sum(axis=1)
            keep_mask = n_matches >= min_matches
            candidates = candidates[keep_mask]
            n_matches = n_matches[keep_mask]
            if not len(candidates):
                break
        return candidates

    def similar(
        self, sets: list[np.ndarray], probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity to ``probe`` meets the threshold.

        The shingle sets being compared must be non-empty.
        """
        if not len(candidates):
            return candidates
        probe_set = sets[probe]
        other_sets = [sets[candidate] for candidate in candidates]
        sizes = np.fromiter(map(len, other_sets), np.int64)
        shingles = np.concatenate(other_sets)
        is_shared = (
            probe_set.take(probe_set.searchsorted(shingles), mode="clip") == shingles
        )
        overlap = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
        union = len(probe_set) + sizes - overlap
        return candidates[
            overlap * self.threshold.denominator >= union * self.threshold.numerator
        ]


def _min_matches(n_hashes: int, threshold: Fraction, alpha: float) -> int:
    """Return the fewest matching hashes for which ``P(similarity >= threshold) >= alpha``.

    Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior. Its mass
    above t is the probability of at most m successes in n + 1 trials of probability t.
    """
    return min(n_hashes, _binomial_quantile(n_hashes + 1, threshold, alpha))


def _binomial_quantile(n_trials: int, p: Fraction, alpha: float) -> int:
    """Return the smallest m with ``P(X <= m) >= alpha``, where ``X ~ Binomial(n_trials, p)``."""
    pmf = (
        comb(n_trials, m) * p**m * (1 - p) ** (n_trials - m) for m in range(n_trials)
    )
    return next((m for m, cdf in enumerate(accumulate(pmf)) if cdf >= alpha), n_trials)
