"""Shingle sets and their b-bit MinHash sketches (Li and König, 2010).

LSH bands over the full min-hashes generate candidate pairs. The signature stores only the lowest bits of each
min-hash, which makes it 16 times smaller, and two signatures are compared using XOR and popcount.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# The odd multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_SHINGLES_PER_BATCH = 256
# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# A candidate is dropped if its estimated similarity is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the MinHash sketch used to detect them.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set holds its distinct
    n-grams of `shingle_words` words, as 64-bit hashes. A shorter text forms a single shingle, and a text with
    no words has an empty set. Texts are near-duplicates if their Jaccard similarity is at least `percent` / 100.
    """

    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 256
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and percent must lie between 1 and 100"
            )
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "a signature must fill whole 64-bit words with 1, 2, 4 or 8 bits per hash"
            )

    @cached_property
    def rows_per_band(self) -> int:
        """The largest band size (fewest false positives) that meets the false negative limit at the threshold."""
        band_sizes = range(1, self.n_hashes + 1)
        miss_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** (self.n_hashes // rows)
            for rows in band_sizes
        }
        return max(
            (
                rows
                for rows in band_sizes
                if miss_rates[rows] <= _MAX_FALSE_NEGATIVE_RATE
            ),
            default=1,
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate."""
        p_collision = 2.0**-self.bits
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        return self.percent / 100 - _MARGIN_STDDEVS * math.sqrt(
            p_match * (1 - p_match) / self.n_hashes
        ) / (1 - p_collision)

    @cached_property
    def _salts(self) -> np.ndarray:
        return _mix_hash(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64)
            + np.uint64(self.seed * self.n_hashes)
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        return self._salts.astype(np.uint32) | 1, (self._salts >> 32).astype(np.uint32)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        n_shingles = max(len(word_hashes) - self.shingle_words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = (
                hashes * _MIX_MULTIPLIERS[0] + word_hashes[offset : offset + n_shingles]
            )
        hashes = np.sort(_mix_hash(hashes))
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def sketch(
        self, text: bytes
    ) -> tuple[int, bytes | None, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, digest, packed signature and band keys (the last three are None if empty)."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None, None
        multipliers, offsets = self._permutations
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH, None].astype(np.uint32)
                * multipliers
            )
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)

        # Rehash so that the low bits of different min-hashes collide only by chance.
        min_hashes = _mix_hash(min_hashes + self._salts)
        low_bits = (min_hashes & (2**self.bits - 1)).reshape(-1, 64 // self.bits)
        signature = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(
            axis=1
        )
        bands = (
            min_hashes[self.n_hashes % self.rows_per_band :]
            .reshape(-1, self.rows_per_band)
            .sum(axis=1)
        )
        return (
            len(shingles),
            xxh3_128_digest(shingles),
            signature.tobytes(),
            bands.view(np.int64),
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of `signature` to each row of `others`, correcting for random collisions."""
        diff_bits = signature ^ others
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            diff_bits |= diff_bits >> shift
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatch_rate = (
            np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1) / self.n_hashes
        )
        return 1 - mismatch_rate / (1 - 2.0**-self.bits)


class SetComparison:
    """Exact Jaccard similarity checks over a collection of shingle sets.

    Each set is stored as its symmetric difference from the shingles found in a majority of the sets. This
    preserves pairwise symmetric differences and leaves only a few shingles to compare per near-duplicate.
    """

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        majority_ids = np.flatnonzero(2 * counts > len(sets))
        ids_per_set = np.split(shingle_ids, np.cumsum(self._sizes[:-1]))
        self._unusual = [
            np.setxor1d(ids, majority_ids, assume_unique=True) for ids in ids_per_set
        ]
        self._n_unusual = np.array([len(ids) for ids in self._unusual])
        self._marked = np.zeros(len(counts), bool)

    def reaches(self, percent: int, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidates` whose Jaccard similarity to set `index` is at least `percent` / 100."""
        self._marked[self._unusual[index]] = True
        shared = np.flatnonzero(
            self._marked[
                np.concatenate([self._unusual[other] for other in candidates.tolist()])
            ]
        )
        self._marked[self._unusual[index]] = False
        n_shared = np.diff(
            np.searchsorted(shared, np.cumsum(self._n_unusual[candidates])), prepend=0
        )
        sym_diff_size = (
            self._n_unusual[index] + self._n_unusual[candidates] - 2 * n_shared
        )
        total_size = self._sizes[index] + self._sizes[candidates]
        return 100 * (total_size - sym_diff_size) >= percent * (
            total_size + sym_diff_size
        )
