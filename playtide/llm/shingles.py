"""Sets of word shingles as 64-bit hashes, and their exact Jaccard similarity."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays
from playtide.llm.execution import skew_join_aggregate
from playtide.llm.words import TokenizedTexts

_MAX_VALUES_PER_BATCH = 1 << 22

# Matrix multiplication processes about this many set pairs in the time it takes to enumerate one.
_MATMUL_SPEEDUP = 256


class FlatSets(NamedTuple):
    """A batch of sets, stored as their concatenated elements and the size of each set."""

    elements: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Split the elements into one array per set."""
        return np.split(self.elements, arrays.lengths_to_offsets(self.sizes)[1:-1])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests if their elements are sorted."""
        return [xxhash.xxh3_128_digest(elements) for elements in self.each()]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> FlatSets:
    """Return each text's distinct shingles of ``shingle_words`` words, ASCII-lowercased and sorted by hash.

    A shorter text has a single shingle, and a text with no words has none.
    """
    words = TokenizedTexts(texts, fold_case=True)
    # Zero-pad between texts so that a short text's only shingle does not extend into the next text.
    positions = np.arange(len(words.text)) + words.text * shingle_words
    padded = np.zeros(len(positions) + len(texts) * shingle_words, np.uint64)
    padded[positions] = words.hashes
    is_start = (words.remaining >= shingle_words) | (words.position == 0)
    shingles = arrays.window_hashes(padded, shingle_words)[positions[is_start]]
    text_idx = words.text[is_start]
    arrays.sort_within_runs(shingles, text_idx)
    is_distinct = arrays.run_start_mask(text_idx, shingles)
    return FlatSets(
        shingles[is_distinct], np.bincount(text_idx[is_distinct], minlength=len(texts))
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that comparisons at the boundary are exact."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def is_similar(overlap, left_size, right_size, threshold: Fraction):
    """Check Jaccard similarity >= ``threshold`` with integer arithmetic, on Spark columns or NumPy arrays."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


def find_canonical_docs(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``first_copy``, the smallest id with the same ``content``.

    Documents with no shingles are never treated as duplicates.
    """
    canonical_df = (
        docs.filter("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"))
    )
    return skew_join_aggregate(docs, canonical_df, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first_copy")
    )


def compute_intersection_sizes(left: FlatSets, right: FlatSets) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Frequent shingles are counted by multiplying incidence matrices. For rare shingles it is cheaper
    to enumerate the few pairs of sets that contain them.
    """
    shared = np.intersect1d(
        _sorted_unique(left.elements),
        _sorted_unique(right.elements),
        assume_unique=True,
    )
    left_index = _InvertedIndex(left, shared)
    right_index = _InvertedIndex(right, shared)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    n_pairs = left_index.counts * right_index.counts
    is_rare = n_pairs * _MATMUL_SPEEDUP < overlaps.size
    rare = np.flatnonzero(is_rare)
    frequent = np.flatnonzero(~is_rare)
    for batch in arrays.slices_by_weight(n_pairs[rare], _MAX_VALUES_PER_BATCH):
        posting_shingles = np.repeat(rare[batch], left_index.counts[rare[batch]])
        rows = np.repeat(
            left_index.of(rare[batch]), right_index.counts[posting_shingles]
        )
        np.add.at(
            overlaps.reshape(-1),
            rows * overlaps.shape[1] + right_index.of(posting_shingles),
            1,
        )
    batch_size = _MAX_VALUES_PER_BATCH // max(overlaps.shape)
    for start in range(0, len(frequent), batch_size):
        shingles = frequent[start : start + batch_size]
        overlaps += (
            left_index.matrix(shingles) @ right_index.matrix(shingles).T
        ).astype(np.int64)
    return overlaps


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[arrays.run_start_mask(sorted_values)]


class _InvertedIndex:
    """Maps each shingle in ``listed`` to the sets containing it. Methods take indices into ``listed``."""

    def __init__(self, sets: FlatSets, listed: np.ndarray):
        order = np.argsort(sets.elements)
        elements = sets.elements[order]
        self.owners = arrays.owners(sets.sizes)[order]
        self.starts = np.searchsorted(elements, listed)
        self.n_sets = len(sets.sizes)
        self.counts = np.searchsorted(elements, listed, "right") - self.starts

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists (set indices) of the given shingles."""
        return self.owners[
            arrays.concat_ranges(self.starts[shingles], self.counts[shingles])
        ]

    def matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Return the 0/1 incidence matrix, with one row per set and one column per shingle."""
        incidence = np.zeros((self.n_sets, len(shingles)), np.float32)
        incidence[self.of(shingles), arrays.owners(self.counts[shingles])] = 1
        return incidence
