"""Best-fit packing of tokenized documents into fixed-capacity sequences.

A sequence can hold at most two pieces longer than a third of its capacity, so those are paired
first by greedy matching. The smaller pieces then fill the gaps using best-fit decreasing.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from
its length histogram, which has at most ``capacity`` rows. Each piece is then placed by its rank among
pieces of the same length. The result matches packing the pieces sequentially on a single machine.
"""

import bisect
import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays, bpe
from playtide.llm.corpus import deduplicate_by_id, select_texts
from playtide.llm.execution import checkpoint, map_texts, get_shuffle_partitions

SEQUENCE_CAPACITY = 4096
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Approximate upper bound on the number of same-length pieces ranked in one window partition.
PIECES_PER_TASK = 100_000


class Placement(NamedTuple):
    """Assignment of ``count`` same-length pieces, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length``
    and ``ids`` in the ``bpe.encode`` format. A null or empty text yields only ``end_id``. Null and
    duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    vocabulary = bpe.broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def chunk_batch(batch: pa.RecordBatch) -> Sequence:
        ids, offsets = vocabulary.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = (doc_lengths + capacity - 1) // capacity
        doc_idx = arrays.owners(piece_counts)
        piece_idx = arrays.concat_ranges(0, piece_counts)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        pieces = arrays.to_binary_array(ids, arrays.lengths_to_offsets(lengths))
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            pieces,
        )

    return map_texts(
        select_texts(deduplicate_by_id(docs)),
        chunk_batch,
        PIECE_SCHEMA,
        bpe.ENCODE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other columns pass
    through, but existing ``sequence_id`` and ``offset`` columns are replaced. Ties in length are
    broken by ``doc_id``, ``piece`` and their hash, so placement is deterministic across retries.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    )
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not from 1 to {capacity} tokens long"
        )
    placements = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )

    max_count = max(histogram.values(), default=0)
    num_salts = max(
        get_shuffle_partitions(pieces), math.ceil(max_count / PIECES_PER_TASK)
    )
    return (
        _rank_within_length(pieces, num_salts)
        .join(F.broadcast(plan), "length")
        .withColumn("nth", F.expr("rank - first_rank"))
        .filter("nth >= 0 AND nth < count")
        .select(
            "row.*",
            F.expr("first_sequence + nth div per_sequence").alias("sequence_id"),
            F.expr("first_offset + nth % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the output of ``pack_pieces`` into one row per ``sequence_id``.

    Each row has the sequence's ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces. The offsets
    mark boundaries that attention must not cross. Empty input produces empty output.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute piece placements from a histogram of piece lengths.

    Identically filled sequences are tracked as one run. Each length adds at most four runs, and a run
    holds fewer than ``sqrt(2 * capacity)`` lengths, so the plan size is bounded by ``capacity`` alone.
    """
    planner = _PackingPlanner(capacity)
    planner.match_large(
        {length: n for length, n in histogram.items() if 3 * length > capacity}
    )
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        planner.best_fit(length, histogram[length])
    return planner.placements


class _PackingPlanner:
    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.placements: list[Placement] = []
        self._placed: Counter[int] = Counter()
        self._gaps: list[int] = []
        self._runs: defaultdict[int, list[range]] = defaultdict(list)

    def match_large(self, remaining: dict[int, int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that still fits, if any."""
        lengths = sorted(remaining)
        while lengths:
            longest = lengths[-1]
            num_candidates = len(lengths) - (remaining[longest] == 1)
            num_fitting = bisect.bisect_right(
                lengths, self.capacity - longest, hi=num_candidates
            )
            pattern = Counter(
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            run = self._open(
                min(
                    remaining[length] // per_sequence
                    for length, per_sequence in pattern.items()
                )
            )
            gap = self.capacity
            for length, per_sequence in pattern.items():
                gap = self._place(length, per_sequence, run, gap)
                remaining[length] -= per_sequence * len(run)
                if not remaining[length]:
                    del lengths[bisect.bisect_left(lengths, length)]
            self._offer(run, gap)

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece in the smallest gap that fits. That gap remains the best fit until it is too small."""
        while count:
            run, gap = self._tightest(length) or (
                self._open(math.ceil(count / (self.capacity // length))),
                self.capacity,
            )
            per_sequence = min(gap // length, count)
            filled = run[: count // per_sequence]
            self._offer(filled, self._place(length, per_sequence, filled, gap))
            self._offer(run[len(filled) :], gap)
            count -= per_sequence * len(filled)

    def _open(self, num_sequences: int) -> range:
        self.sequences += num_sequences
        return range(self.sequences - num_sequences, self.sequences)

    def _place(self, length: int, per_sequence: int, run: range, gap: int) -> int:
        count = per_sequence * len(run)
        offset = self.capacity - gap
        self.placements.append(
            Placement(
                length, self._placed[length], count, run.start, per_sequence, offset
            )
        )
        self._placed[length] += count
        return gap - per_sequence * length

    def _offer(self, run: range, gap: int) -> None:
        if run and gap:
            if not self._runs[gap]:
                bisect.insort(self._gaps, gap)
            self._runs[gap].append(run)

    def _tightest(self, length: int) -> tuple[range, int] | None:
        index = bisect.bisect_left(self._gaps, length)
        if index == len(self._gaps):
            return None
        gap = self._gaps[index]
        run = self._runs[gap].pop()
        if not self._runs[gap]:
            del self._gaps[index]
        return run, gap


def _rank_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Return each piece as a ``row`` struct with its 0-based ``rank`` among pieces of the same ``length``.

    To avoid skew on frequent lengths, each length is salted into ``num_salts`` window partitions, and
    each partition's ranks are offset by the row count of the preceding ones.
    """
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_salts))
    salted = pieces.select("length", salt.alias("share"), F.struct("*").alias("row"))
    preceding_count = F.expr(
        "sum(count) OVER (PARTITION BY length ORDER BY share) - count"
    )
    rank_offsets = (
        salted.groupBy("length", "share")
        .count()
        .select("length", "share", preceding_count.alias("before"))
    )
    local_rank = F.expr(
        "row_number() OVER (PARTITION BY length, share ORDER BY row.doc_id, row.piece)"
    )
    return (
        salted.withColumn("within", local_rank)
        .join(rank_offsets, ["length", "share"])
        .select("length", "row", F.expr("before + within - 1").alias("rank"))
    )
