"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

A sketch has ``t`` bins. In each round, every element of a set is hashed to a bin and a value, and a
bin keeps the minimum value from the earliest round that hit it. Rounds ``0`` to ``t - 1`` choose
the bin by hash. Round ``t + i`` assigns all elements to bin ``i``, so every bin is eventually filled.

The probability that two sets agree in a bin equals their Jaccard similarity, and the number of
matching bins is as concentrated as with ``t`` independent MinHash values. However, a set of ``n``
elements needs only about ``n + t log t`` hashes instead of ``n t``, because later rounds cannot
change a full sketch.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from playtide.llm import arrays
from playtide.llm.shingles import FlatSets

EMPTY_BIN = np.iinfo(np.uint64).max

# A hash's low bits are the value. Its high bits select the bin and are then replaced by the round number.
_VALUE_BITS = 40
_VALUE_MASK = np.uint64((1 << _VALUE_BITS) - 1)

# Total bins in a batch of sketches, sized so that the batch fits in a CPU core's cache.
_MAX_BINS_PER_BATCH = 1 << 15


def compute_sketches(sets: FlatSets, n_bins: int) -> np.ndarray:
    """Return one row of ``n_bins`` values per set. Only empty sets have ``EMPTY_BIN`` values.

    Extra rounds do not change the result, so small sets run many rounds per iteration.
    """
    sketches = np.full((len(sets.sizes), n_bins), EMPTY_BIN, np.uint64)
    starts = arrays.lengths_to_offsets(sets.sizes)
    rounds_done = np.zeros(len(sets.sizes), np.int64)
    pending = np.flatnonzero(sets.sizes)
    while len(pending):
        n_new = np.minimum(
            -(-2 * n_bins // sets.sizes[pending]), 2 * n_bins - rounds_done[pending]
        )
        set_idx = np.repeat(pending, n_new)
        rounds = arrays.concat_ranges(rounds_done[pending], n_new).view(np.uint64)
        sizes = sets.sizes[set_idx]
        seeds = np.repeat(arrays.mix64(rounds + arrays.GOLDEN_GAMMA), sizes)
        rounds = np.repeat(rounds, sizes)
        hashes = arrays.mix64(
            sets.elements[arrays.concat_ranges(starts[set_idx], sizes)] + seeds
        )
        hashed_bins = ((hashes >> _VALUE_BITS) * n_bins) >> (64 - _VALUE_BITS)
        bin_idx = np.where(rounds < n_bins, hashed_bins, rounds - n_bins).view(np.int64)
        bin_idx += np.repeat(set_idx * n_bins, sizes)
        np.minimum.at(
            sketches.reshape(-1),
            bin_idx,
            (rounds << _VALUE_BITS) | (hashes & _VALUE_MASK),
        )
        rounds_done[pending] += n_new
        pending = pending[sketches[pending].max(axis=1) == EMPTY_BIN]
    return sketches


@dataclass(frozen=True)
class LshBanding:
    """Splits a sketch into ``bands`` bands of ``rows`` bins. Sets that agree on a whole band share a bucket."""

    rows: int
    bands: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_probability: float, max_bins: int = 1024
    ) -> Self:
        """Choose the longest bands that fit in ``max_bins`` and satisfy ``miss_probability``.

        ``miss_probability`` caps the false negative rate for pairs at ``threshold``. Longer bands give
        fewer false positives. If even single-bin bands do not fit, the sketch exceeds ``max_bins``.
        """
        if not 0 < miss_probability < 1:
            raise ValueError("miss_probability must lie between 0 and 1")

        def build_banding(rows: int) -> Self:
            if threshold == 1:
                return cls(rows, 1)
            return cls(
                rows,
                math.ceil(math.log(miss_probability) / math.log1p(-(threshold**rows))),
            )

        banding = build_banding(1)
        while (candidate := build_banding(banding.rows + 1)).bins <= max_bins:
            banding = candidate
        return banding

    @property
    def bins(self) -> int:
        """The total number of bins in the sketch."""
        return self.rows * self.bands

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, sets: FlatSets) -> np.ndarray:
        """Return 64-bit bucket keys, with one row per set and one column per band."""
        keys = np.empty((len(sets.sizes), self.bands), np.uint64)
        offsets = arrays.lengths_to_offsets(sets.sizes)
        bin_salts = arrays.mix64(np.arange(1, self.bins + 1, dtype=np.uint64))
        for batch in arrays.slices_by_weight(
            np.maximum(sets.sizes, self.bins), _MAX_BINS_PER_BATCH
        ):
            batch_sets = FlatSets(
                sets.elements[offsets[batch.start] : offsets[batch.stop]],
                sets.sizes[batch],
            )
            salted_hashes = arrays.mix64(
                compute_sketches(batch_sets, self.bins) + bin_salts
            )
            keys[batch] = salted_hashes.reshape(-1, self.bands, self.rows).sum(axis=2)
        return keys
