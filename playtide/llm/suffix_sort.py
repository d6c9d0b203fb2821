"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

Suffixes are sorted one bucket at a time, by their first ``PERIOD`` bytes. Breaking the remaining
ties bytewise would take time proportional to the repeat length, so a sample of the suffixes is
ranked up front instead. The sample is a difference cover: for any two suffixes, some common shift
below ``PERIOD`` moves both to sampled positions, so comparing two ranks orders them. Only the text,
the ranks and one bucket are held in memory.
"""

from collections.abc import Iterator

import numpy as np

from playtide.llm import arrays

PERIOD = 64
# A minimum difference cover modulo 64: every residue is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

BUCKET_SUFFIXES = 1 << 16

_LANE_BYTES = 8
_IS_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_IS_SAMPLED_AT_SHIFT = _IS_SAMPLED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
_COMMON_SHIFT = (_IS_SAMPLED_AT_SHIFT[:, None] & _IS_SAMPLED_AT_SHIFT[None, :]).argmax(
    axis=2
)


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._length = len(text)
        self._lanes = arrays.read_at_byte_offsets(np.pad(text, (0, PERIOD)), ">u8")
        self._rank_sample()

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the suffixes at ``starts``, in consecutive buckets."""
        for suffixes, is_group_start in self._by_prefix(starts):
            yield self._break_ties(suffixes, is_group_start)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes match.

        All suffixes must be at least ``length`` bytes long.
        """
        pair_idx = np.arange(len(left))
        for offset in range(0, length, _LANE_BYTES):
            diff_bits = (
                self._lanes[left[pair_idx] + offset]
                ^ self._lanes[right[pair_idx] + offset]
            )
            pair_idx = pair_idx[
                diff_bits >> 8 * max(0, offset + _LANE_BYTES - length) == 0
            ]
        return pair_idx

    def _by_prefix(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bucket suffixes by their first two bytes and sort each bucket by the first ``PERIOD`` bytes.

        Yields each bucket with a mask that marks the start of every group of tied suffixes.
        """
        prefixes = (self._lanes[starts] >> 48).astype(np.uint16)
        starts = starts[np.argsort(prefixes, kind="stable")]
        sizes = np.bincount(prefixes)
        sizes = sizes[sizes > 0]
        offsets = arrays.lengths_to_offsets(sizes)
        for bucket in arrays.slices_by_weight(sizes, BUCKET_SUFFIXES):
            suffixes = starts[offsets[bucket.start] : offsets[bucket.stop]]
            first_lanes = self._lanes[suffixes].astype(np.uint64)
            order = np.argsort(first_lanes)
            suffixes = suffixes[order]
            is_group_start = arrays.run_start_mask(first_lanes[order])
            for depth in range(_LANE_BYTES, PERIOD, _LANE_BYTES):
                _split_ties(
                    suffixes,
                    is_group_start,
                    self._lanes[suffixes + depth].astype(np.uint64),
                )
            yield suffixes, is_group_start

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by their first ``PERIOD`` bytes, then refine by prefix doubling."""
        period_starts = np.arange(0, self._length, PERIOD)
        sample = np.add.outer(period_starts, DIFFERENCE_COVER).ravel()
        self._ranks = np.zeros(len(sample), np.int32)
        if not self._length:
            return
        buckets = self._by_prefix(sample[sample < self._length])
        sample, is_group_start = (
            np.concatenate(parts) for parts in zip(*buckets, strict=True)
        )
        prefix_length = PERIOD
        while True:
            self._ranks[_sample_index(sample)] = np.cumsum(is_group_start)
            if is_group_start.all():
                return
            _split_ties(sample, is_group_start, self._rank(sample + prefix_length))
            prefix_length *= 2

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sampled ranks. Ranks decrease past the end of the text, so shorter suffixes sort first."""
        ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(positions < self._length, ranks, self._length - positions)

    def _break_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all tied groups at once, comparing each suffix with its pivot by their sampled ranks."""
        while len(
            tied_idx := np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        ):
            tied_suffixes = suffixes[tied_idx]
            is_tie_start = is_group_start[tied_idx]
            starts = np.flatnonzero(is_tie_start)
            sizes = np.diff(starts, append=len(tied_suffixes))
            pivot = np.repeat(tied_suffixes[starts + sizes // 2], sizes)
            shift = _COMMON_SHIFT[tied_suffixes % PERIOD, pivot % PERIOD]
            comparison = np.sign(
                self._rank(tied_suffixes + shift) - self._rank(pivot + shift)
            )
            _split_ties(tied_suffixes, is_tie_start, comparison.astype(np.int8))
            suffixes[tied_idx], is_group_start[tied_idx] = tied_suffixes, is_tie_start
        return suffixes


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % PERIOD]
    )


def _split_ties(
    suffixes: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each tied group by ``keys`` in place, and mark the new group boundaries in ``is_group_start``."""
    group_ids = np.cumsum(is_group_start) - 1
    needs_split = np.zeros(len(is_group_start), bool)
    needs_split[group_ids[arrays.run_start_mask(keys) & ~is_group_start]] = True
    split_idx = np.flatnonzero(needs_split[group_ids])
    order = split_idx[np.lexsort((keys[split_idx], group_ids[split_idx]))]
    suffixes[split_idx] = suffixes[order]
    is_group_start[split_idx] |= arrays.run_start_mask(keys[order])
