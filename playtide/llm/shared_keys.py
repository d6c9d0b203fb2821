"""Find the occurrences (``places``) of hashed keys that appear more than once in a corpus.

The deduplication operators generate a key for nearly every word, and almost all keys are unique.
Shuffling them as rows would cost several times the corpus size, so each task emits one packed binary
payload per shard. Matched occurrences are shuffled back the same way and grouped into one row per
document.

Like a map-side combine, each task first resolves the keys that repeat within its own chunk and
forwards a single representative (witness) of each. This limits skew: even a key found in a third of
the corpus is sent to its shard only once per chunk.

A chunk is split into at most about ``FAN_OUT`` payloads, regardless of the number of shards. As in a
radix sort, each shuffle stage narrows a payload's shard range by that factor, and also resolves the
keys it brings together. This keeps payloads large and prevents any shard from receiving a witness
from every chunk.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playtide.llm import arrays
from playtide.llm.execution import (
    arrow_schema,
    map_batches,
    to_record_batch,
    get_shuffle_partitions,
    text_slices,
)

# Approximate number of occurrences a task holds in memory, both before and after the shuffle.
OCCURRENCES_PER_CHUNK = 1 << 19

# One shuffle stage covers enough shards for about 85 GB of text; two stages cover over 2 PB.
FAN_OUT = 1 << 15

MATCH_SCHEMA = "doc_id long, tags array<long>, keys array<long>"

# A key with more occurrences than this is treated as a hot key.
HOT_KEY_THRESHOLD = 64

_SHARD_PAYLOAD_SCHEMA = "shard int, places binary"
_OPEN, _WITNESS, _MATCHED = range(3)
_FIELDS = [("key", "<u4"), ("shard", "<u4"), ("doc_id", "<i8"), ("tag", "<i8")]
_FLAGS = [("rank", "u1"), ("state", "u1")]

# Keys are identified by 32 hash bits plus the shard, so one in a few thousand occurrences collides.
COARSE_DTYPE = np.dtype(_FIELDS + _FLAGS)
# An extra 64-bit hash makes collisions negligible for any corpus size.
EXACT_LAYOUT = np.dtype(_FIELDS + [("check", "<u8")] + _FLAGS)

# Takes occurrences sorted by key, rank, doc_id and tag, plus the start and length of each key's run,
# and returns a mask of the matches. Must be monotonic: adding occurrences of a key never undoes a match.
MatchRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def every_repeat(
    places: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Match all occurrences of a key that appears more than once."""
    return np.repeat(lengths > 1, lengths)


def all_but_first(
    places: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Match all occurrences of a key except the one with the smallest ``doc_id`` and ``tag``."""
    return arrays.concat_ranges(0, lengths) > 0


def in_crowds(
    places: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Match all occurrences of a key that appears more than ``HOT_KEY_THRESHOLD`` times."""
    # A witness represents occurrences that have already matched.
    has_witness = np.logical_or.reduceat(places["state"] == _WITNESS, starts)
    return np.repeat(has_witness | (lengths > HOT_KEY_THRESHOLD), lengths)


def across_tags(
    places: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Match all occurrences of keys with multiple distinct tags, and of hot keys to avoid shard skew."""
    has_multiple_tags = np.logical_or.reduceat(
        places["tag"] != np.repeat(places["tag"][starts], lengths), starts
    )
    return np.repeat(has_multiple_tags, lengths) | in_crowds(places, starts, lengths)


def find_matching_occurrences(
    texts: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    expected_occurrences: float,
    rule: MatchRule = every_repeat,
    dtype: np.dtype = COARSE_DTYPE,
    slices: Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = text_slices,
) -> DataFrame:
    """Return the ``tags`` and ``keys`` of the occurrences matching ``rule``, one row per matched ``doc_id``.

    ``extract_occurrences`` converts a slice of ``texts`` to arrays: the 64-bit ``hash`` and ``doc_id``
    of each occurrence and, optionally, a ``tag`` identifying its position, a ``rank`` for the rule,
    and the ``check`` hash used by ``EXACT_LAYOUT``. ``expected_occurrences`` only determines the number
    of shards. Inputs without a ``text`` column require a custom ``slices`` function.
    """
    n_partitions = get_shuffle_partitions(texts)
    n_shards = n_partitions * max(
        1, math.ceil(expected_occurrences / OCCURRENCES_PER_CHUNK / n_partitions)
    )
    widths = _shard_range_widths(n_shards)

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        occurrences = (
            _build_occurrences(extract_occurrences(batch), dtype, n_shards)
            for batch in slices(batches)
        )
        for chunk in _iter_chunks(occurrences):
            yield _pack_occurrences(
                _resolve_local_matches(chunk, rule), n_shards, widths[0]
            )

    def match_shard(places: np.ndarray) -> Sequence:
        pending_idx = np.flatnonzero(places["state"] != _MATCHED)
        matched_idx = pending_idx[
            _find_match_indices(places.take(pending_idx), rule)[0]
        ]
        places["state"][matched_idx[places["state"][matched_idx] == _OPEN]] = _MATCHED
        return _pack_occurrences(
            places.take(np.flatnonzero(places["state"] == _MATCHED)),
            n_shards,
            widths[0],
        )

    def apply_per_shard(
        payloads: DataFrame, func: Callable[[np.ndarray], Sequence], schema: str
    ) -> DataFrame:
        output_schema = arrow_schema(schema)

        def process_shard(shard: pa.Table) -> pa.Table:
            columns = func(_unpack_occurrences(shard["places"], dtype))
            return pa.Table.from_batches([to_record_batch(columns, output_schema)])

        for width in widths[1:]:
            payloads = _reshuffle_packed(payloads, rule, dtype, n_shards, width)
        return (
            payloads.repartitionById(n_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )

    # An occurrence's target shard depends on its chunk, so sort to keep chunks deterministic on task retry.
    payloads_df = map_batches(
        texts.sortWithinPartitions("doc_id"), emit_payloads, _SHARD_PAYLOAD_SCHEMA
    )
    matched_df = apply_per_shard(payloads_df, match_shard, _SHARD_PAYLOAD_SCHEMA)
    return apply_per_shard(matched_df, _group_by_document, MATCH_SCHEMA)


def _shard_range_widths(n_shards: int) -> list[int]:
    """Return the number of adjacent shards per payload at each shuffle stage. The last is always 1."""
    widths = [math.ceil(n_shards / FAN_OUT)]
    while widths[-1] > 1:
        widths.append(math.ceil(widths[-1] / FAN_OUT))
    return widths


def _reshuffle_packed(
    payloads: DataFrame, rule: MatchRule, dtype: np.dtype, n_shards: int, width: int
) -> DataFrame:
    """Repartition payloads by shard range and repack them into ranges of ``width`` shards."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in _iter_chunks(
            _unpack_occurrences(batch["places"], dtype) for batch in batches
        ):
            yield _pack_occurrences(
                _merge_resolved_matches(chunk, rule), n_shards, width
            )

    repartitioned_df = payloads.repartitionById(
        get_shuffle_partitions(payloads), "shard"
    )
    return map_batches(
        repartitioned_df.sortWithinPartitions("shard", "places"),
        repack,
        _SHARD_PAYLOAD_SCHEMA,
    )


def _build_occurrences(
    columns: dict[str, np.ndarray], dtype: np.dtype, n_shards: int
) -> np.ndarray:
    hashes = columns.pop("hash")
    places = np.zeros(len(hashes), dtype)
    places["key"], places["shard"] = hashes.astype(np.uint32), _hash_to_shard(
        hashes, n_shards
    )
    for name, values in columns.items():
        places[name] = values
    return places


def _hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> 32) * n_shards) >> 32


def _concat_records(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays, copying whole records instead of one field at a time."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _iter_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= OCCURRENCES_PER_CHUNK:
            chunk = _concat_records(buffer)
            buffer = []
            count = 0
            yield chunk
    if count:
        yield _concat_records(buffer)


def _stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 32-bit values and return their indices too. Sorting packed pairs is faster than argsort."""
    packed = (values.astype(np.uint64) << 32) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return packed >> 32, (packed & 0xFFFFFFFF).view(np.int64)


def _find_match_indices(
    places: np.ndarray, rule: MatchRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all matches, and of the matches that are the first occurrence of their key."""
    keys, order = _stable_sort_with_indices(places["key"])
    is_run_start = arrays.run_start_mask(keys)
    indices = order[~(is_run_start & np.roll(is_run_start, -1))]
    candidates = places.take(indices)
    key_fields = [
        name for name in ("key", "shard", "check") if name in places.dtype.names
    ]
    order = np.lexsort(
        [candidates[name] for name in reversed([*key_fields, "rank", "doc_id", "tag"])]
    )
    indices, candidates = indices[order], candidates.take(order)
    starts, lengths = arrays.find_runs(*(candidates[name] for name in key_fields))
    is_match = rule(candidates, starts, lengths)
    return indices[is_match], indices[starts[is_match[starts]]]


def _resolve_local_matches(places: np.ndarray, rule: MatchRule) -> np.ndarray:
    matched_idx, first_idx = _find_match_indices(places, rule)
    witnesses = places.take(first_idx)
    places["state"][matched_idx], witnesses["state"] = _MATCHED, _WITNESS
    return _concat_records([places, witnesses])


def _merge_resolved_matches(places: np.ndarray, rule: MatchRule) -> np.ndarray:
    """Apply ``_resolve_local_matches`` across chunks, collapsing matching witnesses into one per key."""
    is_matched = places["state"] == _MATCHED
    pending = places.compress(~is_matched)
    witness_idx = np.flatnonzero(pending["state"] == _WITNESS)
    resolved = _resolve_local_matches(pending, rule)
    redundant_idx = witness_idx[resolved["state"][witness_idx] == _MATCHED]
    return _concat_records(
        [places.compress(is_matched), np.delete(resolved, redundant_idx)]
    )


def _pack_occurrences(
    places: np.ndarray, n_shards: int, width: int
) -> tuple[np.ndarray, pa.Array]:
    """Pack one payload per range of ``width`` shards, byte-transposed for better shuffle compression.

    Matched occurrences need no further comparison, so they are partitioned by document instead of by key.
    """
    targets = places["shard"].copy()
    is_matched = places["state"] == _MATCHED
    targets[is_matched] = _hash_to_shard(
        arrays.mix64(places["doc_id"][is_matched].view(np.uint64)), n_shards
    )
    targets, order = _stable_sort_with_indices(targets // width)
    starts, lengths = arrays.find_runs(targets)
    records = places.take(order).view(np.uint8).reshape(-1, places.itemsize)
    for payload in np.split(records, starts[1:]):
        payload.ravel()[:] = payload.T.ravel()
    return targets[starts], arrays.to_binary_array(
        records, arrays.lengths_to_offsets(lengths) * places.itemsize
    )


def _unpack_occurrences(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    blocks = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    records = np.empty(
        (sum(block.shape[1] for block in blocks), dtype.itemsize), np.uint8
    )
    return (
        np.concatenate([block.T for block in blocks], out=records).view(dtype).ravel()
    )


def _group_by_document(places: np.ndarray) -> Sequence:
    places = places.take(np.argsort(places["doc_id"], kind="stable"))
    starts, lengths = arrays.find_runs(places["doc_id"])
    keys = (places["shard"].astype(np.int64) << 32) | places["key"]
    tags = arrays.to_list_array(places["tag"].copy(), lengths)
    return places["doc_id"][starts], tags, arrays.to_list_array(keys, lengths)
