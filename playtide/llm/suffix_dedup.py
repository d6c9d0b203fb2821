"""Suffix-array deduplication: remove every long byte string that occurs more than once in the corpus.

In a suffix array, suffixes with a common prefix are adjacent. The array for a whole corpus does not
fit in one task, so it is built in buckets that keep such suffixes together. A suffix's bucket key is
the minimizer of its first ``min_bytes`` bytes: the n-gram with the smallest hash. Consecutive
suffixes usually share a minimizer and are shuffled as a single text segment.

A segment that is alone in its bucket contains no repeats and is never shuffled. Identical segments
are counted and sorted once. A bucket that is too large for a task, caused by a passage shared by
many documents, is re-bucketed using longer n-grams.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays, shared_keys
from playtide.llm.corpus import (
    deduplicate_by_id,
    bind_once,
    total_text_bytes,
    select_texts,
)
from playtide.llm.execution import checkpoint, map_texts, get_shuffle_partitions
from playtide.llm.suffix_sort import SuffixSorter

SPANS_TYPE = "array<struct<start: long, end: long>>"
RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
)

# Small buckets are sorted together, in blocks of about this many bytes.
BLOCK_BYTES = 1 << 19

_MAX_SUFFIXES_PER_SEGMENT = 1024
_SCAN_BYTES = 1 << 15
_POSITION_BITS = 24
_PLACEHOLDER = -1


def dedup_by_suffix_array(
    docs: DataFrame, min_bytes: int = 200, max_bucket_bytes: int = 1 << 23
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at any other position.

    All occurrences are removed, including the first, overlapping ones and those within one document.
    Matches never cross documents and are found in the original input, not the deduplicated output.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed spans, as byte
    offsets ``[start, end)``) and ``kept``, which is binary because a span may end inside a character.
    ``max_bucket_bytes`` bounds a task's memory and does not change the result.

    A null text is treated as empty, a text under ``min_bytes`` is never changed, and long texts are
    not truncated. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns
    are ignored, and empty input gives an empty result.
    """
    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    ngram_sizes = sorted(
        {max(1, min_bytes // 3), max(1, min_bytes * 4 // 5), min_bytes}
    )
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, ngram_sizes, max_bucket_bytes
    )
    return map_texts(
        texts.join(repeated_spans, "doc_id", "left"),
        _remove_repeated_spans,
        RESULT_SCHEMA,
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, ngram_sizes: Sequence[int], max_bucket_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and the possibly overlapping repeated ``spans`` of each text that has any."""
    candidates = checkpoint(_find_candidate_segments(texts, min_bytes, ngram_sizes[0]))
    segment_counts = candidates.groupBy("bucket", "digest", "text").agg(
        F.count("*").alias("copies")
    )
    segments = checkpoint(
        segment_counts.withColumn("doc_id", F.monotonically_increasing_id())
    )
    # A duplicated segment is repeated in full, so buckets with only such segments need no sorting.
    buckets = checkpoint(
        segments.groupBy("bucket")
        .agg(
            F.sum(F.length("text")).alias("bytes"),
            F.min("copies").alias("fewest_copies"),
        )
        .filter("fewest_copies = 1")
    )
    # Once the n-gram size reaches min_bytes, a bucket cannot be split any further.
    is_oversized = (F.col("bytes") > max_bucket_bytes) & F.lit(len(ngram_sizes) > 1)
    total_bytes = dict(buckets.groupBy(is_oversized).sum("bytes").collect())
    sortable_segments = segments.join(
        buckets.filter(~is_oversized), "bucket", "left_semi"
    )
    repeats = _find_repeats_in_buckets(
        sortable_segments, min_bytes, total_bytes.get(False, 0)
    )
    if total_bytes.get(True):
        skewed_segments = checkpoint(
            segments.join(buckets.filter(is_oversized), "bucket", "left_semi")
        )
        rebucketed_spans = _find_repeated_spans(
            skewed_segments.select("doc_id", "text"),
            min_bytes,
            ngram_sizes[1:],
            max_bucket_bytes,
        )
        repeats = repeats.unionByName(
            skewed_segments.join(rebucketed_spans, "doc_id").select("digest", "spans")
        )
    full_span = F.array(F.struct(F.lit(0), F.length("text"))).cast(SPANS_TYPE)
    repeats = repeats.unionByName(
        segments.filter("copies > 1").select("digest", full_span.alias("spans"))
    )
    doc_span = F.expr("struct(offset + start AS start, offset + end AS end)")
    return checkpoint(
        candidates.join(repeats, "digest")
        .select("doc_id", "offset", F.inline("spans"))
        .groupBy("doc_id")
        .agg(F.collect_list(doc_span).alias("spans"))
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, ngram_size: int
) -> DataFrame:
    """Return ``doc_id``, ``offset``, ``bucket``, ``text`` and ``digest`` of segments that share a bucket."""
    estimated_segments = 2 * total_text_bytes(texts) / (min_bytes - ngram_size + 2)
    matches = shared_keys.find_matching_occurrences(
        texts,
        lambda rows: _split_by_minimizer(rows, min_bytes, ngram_size),
        estimated_segments,
    )
    sorted_occurrences = F.sort_array(F.arrays_zip("tags", "keys"))
    valid_occurrences = F.filter(
        sorted_occurrences, lambda occurrence: occurrence["tags"] != _PLACEHOLDER
    )
    occurrences = matches.select("doc_id", valid_occurrences.alias("places"))

    def extract_segment(text: Column, occurrence: Column) -> Column:
        offset = F.floor(occurrence["tags"] / _MAX_SUFFIXES_PER_SEGMENT)
        length = occurrence["tags"] % _MAX_SUFFIXES_PER_SEGMENT + min_bytes
        content = text.substr((offset + 1).cast("int"), length.cast("int"))
        return F.struct(
            offset.alias("offset"),
            occurrence["keys"].alias("bucket"),
            content.alias("text"),
        )

    segments = bind_once(
        F.col("text"),
        lambda text: F.transform(
            "places", lambda occurrence: extract_segment(text, occurrence)
        ),
    )
    return (
        texts.join(occurrences, "doc_id")
        .select("doc_id", F.inline(segments))
        .withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    )


def _split_by_minimizer(
    rows: pa.RecordBatch, min_bytes: int, ngram_size: int
) -> dict[str, np.ndarray]:
    """Split texts into runs of suffixes that share a minimizer, each tagged with its offset and length."""
    data, offsets = arrays.flatten_bytes(rows["text"])
    change_points, minimizers = _find_minimizers(data, min_bytes, ngram_size)
    # Split where the minimizer changes, where a text begins, and where its suffixes get too short.
    stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [change_points[arrays.run_start_mask(minimizers)], offsets, stops]
        )
    )
    segments_per_run = (
        np.diff(boundaries) + _MAX_SUFFIXES_PER_SEGMENT - 1
    ) // _MAX_SUFFIXES_PER_SEGMENT
    starts = (
        np.repeat(boundaries[:-1], segments_per_run)
        + arrays.concat_ranges(0, segments_per_run) * _MAX_SUFFIXES_PER_SEGMENT
    )
    ends = np.append(starts, len(data))[1:]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    valid_idx = np.flatnonzero(starts < stops[text_idx])
    first_change, last_change = (
        np.searchsorted(change_points, positions, "right") - 1
        for positions in (starts, ends - 1)
    )
    tags = (starts - offsets[text_idx]) * _MAX_SUFFIXES_PER_SEGMENT + ends - starts - 1
    # A segment containing its minimizer twice may match itself, so add a placeholder to keep it a candidate.
    self_match_idx = valid_idx[first_change[valid_idx] != last_change[valid_idx]]
    output_idx = np.concatenate([valid_idx, self_match_idx])
    return {
        "hash": arrays.mix64(minimizers[first_change[output_idx]]),
        "doc_id": rows["doc_id"].to_numpy()[text_idx[output_idx]],
        "tag": np.concatenate(
            [tags[valid_idx], np.full(len(self_match_idx), _PLACEHOLDER)]
        ),
    }


def _find_minimizers(
    data: np.ndarray, min_bytes: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix offsets at which the leftmost minimizer changes position, and its hash at each."""
    change_points = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    prev_position = -1
    for chunk_start in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        ngram_hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _SCAN_BYTES + min_bytes - 1], ngram_size
        )
        window_min = (ngram_hashes << _POSITION_BITS) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, min_bytes - ngram_size + 1):
            window_min = np.minimum(window_min[:-step], window_min[step:])
        run_starts = np.flatnonzero(arrays.run_start_mask(window_min))
        positions = (window_min[run_starts] % (1 << _POSITION_BITS)).astype(np.int64)
        is_new = positions + chunk_start != prev_position
        prev_position = positions[-1] + chunk_start
        change_points.append(run_starts[is_new] + chunk_start)
        hashes.append(ngram_hashes[positions[is_new]])
    return np.concatenate(change_points), np.concatenate(hashes)


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    lane_bytes = 8 if ngram_size >= 8 else 1
    hashes = arrays.read_at_byte_offsets(data, f"<u{lane_bytes}")[
        : len(data) - lane_bytes + 1
    ].astype(np.uint64)
    for step in _doubling_steps(lane_bytes, ngram_size):
        prefix_hashes = hashes[:-step] * arrays.GOLDEN_GAMMA
        hashes = (prefix_hashes ^ (prefix_hashes >> 32)) + hashes[step:]
    return arrays.mix64(hashes)


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that combine windows of ``width`` into windows of ``target_width``."""
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _find_repeats_in_buckets(
    segments: DataFrame, min_bytes: int, total_bytes: int
) -> DataFrame:
    """Return ``digest`` and the repeated ``spans`` of each segment that has any."""

    def find_repeats(block: pa.Table) -> pa.Table:
        spans = _find_repeats_in_block(block["text"].combine_chunks(), min_bytes)
        repeats = pa.table({"digest": block["digest"], "spans": spans})
        return repeats.filter(pc.greater(pc.list_value_length(spans), 0))

    block_id = F.pmod(F.xxhash64("bucket"), F.lit(total_bytes // BLOCK_BYTES + 1)).cast(
        "int"
    )
    partitioned = segments.select(
        block_id.alias("block"), "digest", "text"
    ).repartitionById(get_shuffle_partitions(segments), "block")
    return partitioned.groupBy("block").applyInArrow(
        find_repeats, f"digest binary, spans {SPANS_TYPE}"
    )


def _find_repeats_in_block(segments: pa.Array, min_bytes: int) -> pa.Array:
    """Return each segment's spans whose suffixes share a ``min_bytes`` prefix with a suffix-array neighbour."""
    data, offsets = arrays.flatten_bytes(segments)
    sorter = SuffixSorter(data)
    is_repeated = np.zeros(len(data), bool)
    sorted_suffixes = np.empty(0, np.int64)
    for bucket in sorter.sorted_buckets(
        arrays.concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    ):
        sorted_suffixes = np.concatenate([sorted_suffixes[-1:], bucket])
        match_idx = sorter.share_prefix(
            sorted_suffixes[:-1], sorted_suffixes[1:], min_bytes
        )
        is_repeated[sorted_suffixes[match_idx]] = is_repeated[
            sorted_suffixes[match_idx + 1]
        ] = True
    starts = np.flatnonzero(is_repeated)
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    starts -= offsets[segment_idx]
    return arrays.to_span_lists(
        *arrays.merge_spans_by(segment_idx, starts, starts + min_bytes), len(segments)
    )


def _remove_repeated_spans(rows: pa.RecordBatch) -> Sequence:
    """Remove each text's repeated ``spans`` and return the ``RESULT_SCHEMA`` columns."""
    data, offsets = arrays.flatten_bytes(rows["text"])
    bounds = (field.to_numpy() for field in pc.list_flatten(rows["spans"]).flatten())
    text_idx, starts, ends = arrays.merge_spans_by(
        pc.list_parent_indices(rows["spans"]).to_numpy(), *bounds
    )
    return (
        rows["doc_id"],
        np.diff(offsets),
        np.bincount(text_idx, ends - starts, len(rows)).astype(np.int64),
        arrays.to_span_lists(text_idx, starts, ends, len(rows)),
        arrays.remove_spans(
            data, offsets, offsets[text_idx] + starts, offsets[text_idx] + ends
        ),
    )
