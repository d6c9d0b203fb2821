"""Substring deduplication: remove repeated passages, using fixed-size blocks as anchors.

Each text is indexed by its non-overlapping blocks of half a window. Regardless of alignment, a
window covers one whole block, so probing the index with every n-gram of that length finds every
repeat. Each hit is then extended to a full window, trying every split of the remaining words
between its left and right. Windows that also occur earlier are merged into maximal repeats.

All occurrences of an anchor are extended together, by grouping equal windows. The cost of a passage
shared by a million documents is therefore linear in its occurrences rather than quadratic.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays, shared_keys
from playtide.llm.corpus import deduplicate_by_id, total_text_bytes, select_texts
from playtide.llm.execution import (
    arrow_schema,
    checkpoint,
    to_record_batch,
    text_slices,
)
from playtide.llm.words import BYTES_PER_WORD, TokenizedTexts

RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"

_BLOCK, _PROBE = range(2)

# Larger groups of equal probes count as hits without an index lookup, so hot keys don't skew a shard.
_CROWD = 4


def dedup_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs earlier.

    Earlier means starting in a document with a smaller id, or at a smaller position in the same one.
    Sequences are matched against the original input, not the deduplicated output, and compared by
    fingerprints of more than 96 bits. Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats``
    (the maximal removed spans, as word offsets ``[start, end)``) and ``text``, which preserves the
    whitespace between the remaining words.

    A null or empty text has no words, a text under ``window`` words is never changed, and long texts
    are not truncated. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other
    columns are ignored, and empty input gives an empty result.
    """
    texts = select_texts(deduplicate_by_id(docs))
    block_size = (window + 1) // 2
    n_words = total_text_bytes(texts) / BYTES_PER_WORD
    hits = shared_keys.find_matching_occurrences(
        texts,
        lambda rows: _hash_anchor_blocks(rows, block_size, window),
        n_words,
        _hits,
    )
    repeated_windows = shared_keys.find_matching_occurrences(
        texts.join(_checkpoint_match_positions(hits), "doc_id"),
        lambda rows: _extend_hits_to_windows(rows, block_size, window),
        n_words,
        shared_keys.all_but_first,
        shared_keys.EXACT_LAYOUT,
    )
    schema = arrow_schema(RESULT_SCHEMA)

    # Unlike a map over batches, a scalar UDF preserves the partitioning by doc_id.
    @F.arrow_udf(RESULT_SCHEMA)
    def remove_repeats(text: pa.Array, positions: pa.Array) -> pa.Array:
        slices = text_slices([pa.record_batch({"text": text, "positions": positions})])
        results = [
            to_record_batch(_remove_repeated_windows(rows, window), schema)
            for rows in slices
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    texts_with_positions = texts.join(
        _checkpoint_match_positions(repeated_windows), "doc_id", "left"
    )
    return texts_with_positions.select(
        "doc_id", F.inline(F.array(remove_repeats("text", "positions")))
    )


def _checkpoint_match_positions(matches: DataFrame) -> DataFrame:
    return checkpoint(
        matches.select("doc_id", F.col("tags").cast("array<int>").alias("positions"))
    )


def _hash_anchor_blocks(
    rows: pa.RecordBatch, block_size: int, window: int
) -> dict[str, np.ndarray]:
    """Hash every n-gram of ``block_size`` words. Block-aligned n-grams form the index."""
    words = TokenizedTexts(rows["text"])
    ngram_starts = np.flatnonzero(
        (words.remaining >= block_size) & (words.counts[words.text] >= window)
    )
    return {
        "hash": arrays.window_hashes(words.hashes, block_size)[ngram_starts],
        "doc_id": rows["doc_id"].to_numpy()[words.text[ngram_starts]],
        "tag": words.position[ngram_starts],
        "rank": np.where(
            words.position[ngram_starts] % block_size == 0, _BLOCK, _PROBE
        ),
    }


def _hits(places: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask selecting both sides of every hit: the indexed blocks and their matching probes."""
    is_indexed = places["rank"][starts] == _BLOCK
    return np.repeat((is_indexed & (lengths > 1)) | (lengths > _CROWD), lengths)


def _positions_to_word_indices(
    rows: pa.RecordBatch, words: TokenizedTexts
) -> np.ndarray:
    """Convert the ``positions`` of all rows to indices into ``words``."""
    row_indices = pc.list_parent_indices(rows["positions"]).to_numpy()
    return words.offsets[row_indices] + pc.list_flatten(rows["positions"]).to_numpy()


def _extend_hits_to_windows(
    rows: pa.RecordBatch, block_size: int, window: int
) -> dict[str, np.ndarray]:
    """Hash every full window that contains a hit and fits within its text, once per window."""
    words = TokenizedTexts(rows["text"])
    hits = _positions_to_word_indices(rows, words)
    leftmost = hits - np.minimum(words.position[hits], window - block_size)
    starts, ends = arrays.merge_spans(leftmost, hits + 1)
    window_starts = arrays.concat_ranges(starts, ends - starts)
    window_starts = window_starts[words.remaining[window_starts] >= window]
    return {
        "hash": arrays.window_hashes(words.hashes, window)[window_starts],
        "check": arrays.window_hashes(arrays.mix64(words.hashes), window)[
            window_starts
        ],
        "doc_id": rows["doc_id"].to_numpy()[words.text[window_starts]],
        "tag": words.position[window_starts],
    }


def _remove_repeated_windows(rows: pa.RecordBatch, window: int) -> Sequence:
    """Remove the windows starting at each text's ``positions`` and return the ``RESULT_SCHEMA`` columns."""
    words = TokenizedTexts(rows["text"])
    window_starts = _positions_to_word_indices(rows, words)
    text_idx, starts, ends = arrays.merge_spans_by(
        words.text[window_starts], window_starts, window_starts + window
    )
    # Remove a repeat's trailing whitespace too, or its leading whitespace if the repeat ends the text.
    is_first = starts == words.offsets[text_idx]
    is_last = ends == words.offsets[text_idx + 1]
    prev_word_ends = np.where(
        is_first, words.text_offsets[text_idx], words.ends[starts - 1]
    )
    byte_starts = np.where(is_last, prev_word_ends, words.starts[starts])
    byte_ends = np.where(
        is_last, words.text_offsets[text_idx + 1], words.starts.take(ends, mode="clip")
    )
    return (
        words.counts,
        np.bincount(text_idx, ends - starts, len(rows)).astype(np.int64),
        arrays.to_span_lists(
            text_idx,
            starts - words.offsets[text_idx],
            ends - words.offsets[text_idx],
            len(rows),
        ),
        arrays.remove_spans(words.data, words.text_offsets, byte_starts, byte_ends),
    )
