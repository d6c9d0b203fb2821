"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of 64-bit hashes.

Two sets of similar size with high Jaccard similarity have a small Hamming distance. The hash domain is
partitioned into groups, and each group into ``NUM_PARTS`` parts. Each signature omits one part of a
group and hashes the set's elements in the remaining parts. Two sets therefore share all signatures of
a group in which they are identical, and one signature if they differ there by a single element. If the
number of groups exceeds half the maximum Hamming distance, similar sets always share a signature.

The number of groups depends on set size, so sizes are bucketed into bands. A pair is matched in the
band of its larger set.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from playtide.llm import arrays

NUM_PARTS = 3
BAND_RATIO = 1.5

# Allocate more groups than required so that a set can skip its most frequent signatures.
SPARE_RATIO = 1.25
SPARE_GROUPS = 4


@dataclass(frozen=True)
class Signatures:
    """One row per set, band and group. ``values`` and ``is_empty`` have one column per omitted part."""

    owner: np.ndarray
    in_own_band: np.ndarray
    values: np.ndarray
    is_empty: np.ndarray


class PartEnum:
    """PartEnum signature scheme for a given Jaccard similarity ``threshold``."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * BAND_RATIO))
        self.band_tops = np.array(upper_bounds)
        min_groups = self.max_distance(self.band_tops) // 2 + 1
        self.band_groups = (
            np.ceil(min_groups * SPARE_RATIO).astype(np.int64) + SPARE_GROUPS
        )

    def max_distance(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between each set and a similar set of equal or smaller size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return 2 * sizes * (denominator - numerator) // (denominator + numerator)

    def sign(self, elements: np.ndarray, sizes: np.ndarray) -> Signatures:
        """Compute signatures for concatenated sets, in each set's own band and those of any larger similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        own_band = np.searchsorted(self.band_tops, sizes)
        band_counts = (
            np.searchsorted(self.band_tops[:-1], sizes * denominator // numerator)
            - own_band
            + 1
        )
        set_idx = arrays.owners(band_counts)
        band = arrays.concat_ranges(own_band, band_counts)
        group_counts = self.band_groups[band]
        set_sizes = sizes[set_idx]

        hashes = elements[
            arrays.concat_ranges(arrays.lengths_to_offsets(sizes)[set_idx], set_sizes)
        ]
        part_idx = (
            (
                (hashes >> 32)
                * np.repeat(group_counts * NUM_PARTS, set_sizes).view(np.uint64)
            )
            >> 32
        ).view(np.int64)
        part_idx += np.repeat(
            arrays.lengths_to_offsets(group_counts * NUM_PARTS)[:-1], set_sizes
        )
        part_sums = np.zeros((group_counts.sum(), NUM_PARTS), np.uint64)
        np.add.at(part_sums.reshape(-1), part_idx, arrays.mix64(hashes))
        leave_one_out_sums = part_sums.sum(axis=1, keepdims=True) - part_sums
        part_ids = (
            arrays.concat_ranges(band << 40, group_counts * NUM_PARTS)
            .view(np.uint64)
            .reshape(-1, NUM_PARTS)
        )
        return Signatures(
            owner=np.repeat(set_idx, group_counts),
            in_own_band=np.repeat(band == own_band[set_idx], group_counts),
            values=arrays.mix64(leave_one_out_sums + arrays.mix64(part_ids)).view(
                np.int64
            ),
            is_empty=leave_one_out_sums == 0,
        )

    def probes(
        self, signatures: Signatures, sizes: np.ndarray, costs: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cheapest signatures each set must probe to find all similar sets up to its size.

        A mismatch on one signature of a group implies at least one differing element in that group, and
        a mismatch on all of them implies at least two. Probes are added until missing all of them would
        imply a distance greater than ``max_distance``.
        """
        own_rows = np.flatnonzero(signatures.in_own_band)
        set_idx = np.tile(signatures.owner[own_rows], 2)
        order = np.lexsort(
            (
                np.concatenate(
                    [costs[own_rows].min(axis=1), costs[own_rows].max(axis=1)]
                ),
                set_idx,
            )
        )
        rank = arrays.concat_ranges(0, np.bincount(set_idx, minlength=len(sizes)))
        selected = order[rank <= self.max_distance(sizes)[set_idx[order]]]
        single_probe_rows = own_rows[selected[selected < len(own_rows)]]
        full_probe_rows = own_rows[selected[selected >= len(own_rows)] - len(own_rows)]
        is_probe = np.zeros(costs.shape, bool)
        is_probe[single_probe_rows, costs[single_probe_rows].argmin(axis=1)] = True
        is_probe[full_probe_rows] = True
        return is_probe
