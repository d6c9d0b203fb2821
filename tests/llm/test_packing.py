"""Tests for document chunking and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtide.llm import queries
from playtide.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_packing,
)
from playtide.llm.vocabulary import default_vocabulary_path
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df


def pack_sequentially(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted token counts of the sequences."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if loads[-1] + length <= capacity), None
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def compute_validated_loads(placements) -> list[int]:
    """Return sorted sequence token counts, checking (sequence, offset, length) tuples for gaps and overlaps."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 24), st.integers(1, 9)), max_size=14))
def test_histogram_plan_matches_sequential_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    placements, ranks = [], Counter()
    for entry in plan_packing(Counter(lengths), 24):
        assert entry.first_rank == ranks[entry.length]
        ranks[entry.length] += entry.count
        for sequence, slot in (
            divmod(n, entry.per_sequence) for n in range(entry.count)
        ):
            placements.append(
                (
                    entry.first_sequence + sequence,
                    entry.first_offset + slot * entry.length,
                    entry.length,
                )
            )
    assert ranks == Counter(lengths)
    assert compute_validated_loads(placements) == pack_sequentially(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(1, 10**12 // length) for length in range(1, 4097)
    }
    assert len(plan_packing(histogram, 4096)) < 10 * 4096


def test_query_matches_reference_tokenizer_on_edge_case_rows(
    spark, odd_docs, odd_rows, tmp_path
):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    expected = []
    for doc_id, text in brute_force.deduplicate_documents(odd_rows).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    actual = queries.packed_pieces(spark, str(tmp_path)).collect()
    assert sorted(tuple(row[:5]) for row in actual) == expected
    loads = compute_validated_loads(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert loads == pack_sequentially([row.length for row in actual], 4096)
    assert len(loads) <= math.ceil(sum(loads) / 4096) + 1


def test_handles_skewed_lengths_and_conflicting_columns(spark):
    length_expr = "IF(id % 2 = 0, 7, 1 + id % 50) AS length"
    pieces = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, "'?' AS rank", "'?' AS offset"
    )
    actual = pack_pieces(pieces, 50).collect()
    loads = compute_validated_loads(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert loads == pack_sequentially([row.length for row in actual], 50)
    assert {row.rank for row in actual} == {"?"}
    assert sorted(pack_pieces(pieces.repartition(3), 50).collect()) == sorted(actual)


def test_sequences_concatenate_piece_token_ids_in_order(spark):
    word_id = Tokenizer.from_file(default_vocabulary_path()).token_to_id("the</w>")
    eos_id = 1
    docs = make_documents_df(spark, [(1, "the " * 7), (2, "the the"), (3, None)])
    sequences = (
        assemble_sequences(pack_pieces(chunk_documents(docs, capacity=6), 6))
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in sequences
    ] == [
        ([word_id] * 6, [1], [0]),
        ([word_id, word_id, eos_id, word_id, eos_id, eos_id], [2, 1, 3], [0, 3, 5]),
    ]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 51L AS length"), 50)


def test_empty_input_returns_no_rows(no_docs):
    assert assemble_sequences(pack_pieces(chunk_documents(no_docs))).collect() == []
