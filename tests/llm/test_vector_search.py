"""Exact top-k search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from playtide.llm import queries, vector_search
from playtide.llm.vector_search import Segment, build_index, quantize, search
from tests.llm import brute_force

SCHEMA = "vec_id long, embedding array<double>"


def quantize_vectors(rows) -> dict[int, list[int]]:
    return {vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows}


def test_nearest_vectors_matches_brute_force(spark, tiny_data):
    table = pq.read_table(f"{tiny_data}/embeddings.parquet").to_pydict()
    vectors = quantize_vectors(zip(table["vec_id"], table["embedding"], strict=True))
    expected = brute_force.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert (
        sorted(map(tuple, queries.nearest_vectors(spark, tiny_data).collect()))
        == expected
    )


def test_search_handles_edge_cases_across_segments_and_query_groups(spark):
    rng = np.random.default_rng(1)
    valid_rows = [(n - 20, (rng.integers(-2, 3, 4) / 4).tolist()) for n in range(150)]
    valid_rows += [(200 + n, [0.5, 0.5, -0.25, 0.0]) for n in range(80)]
    valid_rows += [
        (300, []),
        (301, [0.0] * 4),
        (302, [1.0]),
        (303, [0.1] * 900),
        (304, [1e9 + 0.001, 3.0]),
    ]
    valid_rows += [(305, [3e3 + 0.001, -7.0])]
    invalid_rows = [
        (400, None),
        (401, [None, 1.0]),
        (402, [math.nan]),
        (403, [-math.inf]),
        (None, [9.0]),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + valid_rows[:5] + invalid_rows, SCHEMA
    )
    vectors = quantize(
        embeddings_df.selectExpr("*", "'?' AS weights", "'?' AS segment")
    )
    result_df = search(
        build_index(vectors, 4, weights_per_task=3000), vectors, weights_per_task=3000
    )
    expected = brute_force.top_k(
        quantize_vectors(valid_rows), [vec_id for vec_id, _ in valid_rows]
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_search_avoids_segment_shuffle_and_prunes_hits_using_earlier_results(
    spark, monkeypatch, plan_of
):
    points = np.random.default_rng(3).normal(size=(6400, 8))
    points[::3] = points[0]
    vectors = quantize(spark.createDataFrame(enumerate(points.tolist()), SCHEMA))
    hit_counts = []
    original_hits = vector_search._hits

    def spy_hits(*args):
        hits_df = original_hits(*args)
        assert "Exchange" not in plan_of(hits_df)
        hit_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(vector_search, "_hits", spy_hits)
    num_segments, query_ids = 128, range(0, 6400, 100)
    index = build_index(vectors, 8, weights_per_task=32 * 6400 // num_segments)
    result_df = search(
        index.repartitionByRange(num_segments, "segment"),
        vectors.filter("vec_id % 100 = 0"),
    )
    assert sorted(result_df.collect()) == brute_force.top_k(
        quantize_vectors(enumerate(points.tolist())), query_ids
    )
    assert len(hit_counts) == 3
    assert sum(hit_counts) < num_segments * len(query_ids) * 10 / 8


def test_scores_saturate_and_tie_on_long_overflow(spark):
    vectors = quantize(
        spark.createDataFrame(
            [(1, [1e12]), (2, [1e12]), (3, [2e12]), (4, [-1e12])], SCHEMA
        )
    )
    result_df = search(build_index(vectors), vectors.filter("vec_id = 1"))
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 2**63 - 1),
        (1, 3, 4, -(2**63)),
    ]


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = quantize(spark.createDataFrame([(1, [1.0]), (2, [-1.0])], SCHEMA))
    index = build_index(vectors)
    empty_df = vectors.limit(0)
    assert sorted(search(index, vectors).collect()) == [
        (1, 1, 2, -(1024**2)),
        (2, 1, 1, -(1024**2)),
    ]
    assert search(index, vectors, skip_own_id=False).count() == 4
    assert (
        search(index, empty_df).collect()
        == search(build_index(empty_df), vectors).collect()
        == []
    )


def test_top_k_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(20, 8)).repeat(100, axis=0) + rng.normal(
        0, 0.02, (2000, 8)
    )
    vectors = quantize_vectors(enumerate(points.tolist()))
    blocks = build_index(
        quantize(spark.createDataFrame(enumerate(points.tolist()), SCHEMA)), 8
    ).toArrow()
    segment = Segment(blocks)
    query_ids = list(range(0, 2000, 100))
    hits = segment.top_k(
        np.array(query_ids),
        pa.array([vectors[n] for n in query_ids]),
        10,
        skip_own_id=True,
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force.top_k(vectors, query_ids)
    ]
    assert list(zip(*hits, strict=True)) == expected
    assert segment.blocks_scored < 0.2 * len(query_ids) * blocks.num_rows
