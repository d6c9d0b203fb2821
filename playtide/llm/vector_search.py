"""Exact top-k inner product search with block-max pruning.

Each dimension is treated as a term. The index stores blocks of rows, each with the maximum and
minimum weight of every term and a forward index of its rows' weights. For a query, the sum of the
largest possible product per term is an upper bound on any score in the block. Blocks are scored in
descending order of their bounds, until the bound falls below the current k-th best score.

The index is shuffled only once, when it is built. A search broadcasts queries in groups of bounded
size, and carries each query's k-th score from segment to segment as a pruning threshold.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays
from playtide.llm.execution import (
    arrow_schema,
    checkpoint,
    map_batches,
    to_record_batch,
    ship_library,
)
from playtide.operators.frames import create_empty_df, union_all

INDEX_SCHEMA = (
    "segment long, vec_ids array<long>, maxima array<long>, minima array<long>, "
    "forward array<array<long>>"
)
HIT_SCHEMA = "query_id long, vec_id long, score long"

# A task holds one segment of the index and one group of queries, each of about this many weights.
WEIGHTS_PER_TASK = 1 << 20
QUERY_BATCH_SIZE = 1024
INT64_INFO = np.iinfo(np.int64)

# The number of segments in the first search pass, and the factor by which each later pass grows the total.
FIRST_SEGMENTS, PASS_GROWTH = 4, 8


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``weights``, which is ``floor(scale * x)`` for each component of ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return (
        embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(
            F.max(F.transform(components, lambda x: F.floor(x * scale))).alias(
                "weights"
            )
        )
    )


def build_index(
    vectors: DataFrame, block_rows: int = 32, weights_per_task: int = WEIGHTS_PER_TASK
) -> DataFrame:
    """Index all ``vectors``, as returned by ``quantize``, with one output row per block.

    Vectors are hash-partitioned into segments by id, so duplicate vectors do not cause skew. Within
    a segment, similar vectors are put in the same block, which tightens its bounds.
    """
    ship_library(vectors.sparkSession)
    schema = arrow_schema(INDEX_SCHEMA)

    def index_segment(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        weights = _to_padded_matrix(rows["weights"], _max_list_length(rows["weights"]))
        blocks = list(_split_into_blocks(weights, np.arange(len(weights)), block_rows))
        order = np.concatenate(blocks)
        sizes = np.array([len(block) for block in blocks])
        weights = weights[order]
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        columns = (
            np.full(len(blocks), rows["segment"][0].as_py()),
            arrays.to_list_array(rows["vec_id"].to_numpy()[order], sizes),
            _matrix_to_list_array(np.maximum.reduceat(weights, starts)),
            _matrix_to_list_array(np.minimum.reduceat(weights, starts)),
            arrays.to_list_array(_matrix_to_list_array(weights), sizes),
        )
        return pa.Table.from_batches([to_record_batch(columns, schema)])

    segment_id = _hash_partition_id(_count_partitions(vectors, weights_per_task))
    segmented_vectors = vectors.select(segment_id.alias("segment"), "vec_id", "weights")
    return segmented_vectors.groupBy("segment").applyInArrow(
        index_segment, INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    weights_per_task: int = WEIGHTS_PER_TASK,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are vectors as returned by ``quantize``. They are counted and then broadcast in
    groups of about ``weights_per_task`` weights. Each group scans the index in passes over a growing
    number of segments, and tasks return only hits that beat the k-th score from earlier passes. The
    number of hits per query therefore grows logarithmically with the number of segments.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all.
    Shorter vectors are zero-padded. Scores are exact, and saturate at the range of a long. The
    result is empty if there are no queries or the index is empty.
    """
    spark, index, queries = index.sparkSession, checkpoint(index), checkpoint(queries)
    n_segments = (index.agg(F.max("segment")).first()[0] or 0) + 1
    n_groups = _count_partitions(queries, weights_per_task)
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )

    def search_group(group_id: int) -> DataFrame:
        group_queries = queries.filter(
            _hash_partition_id(n_groups) == group_id
        ).selectExpr("vec_id AS query_id", "weights")
        top_hits = create_empty_df(spark, f"{HIT_SCHEMA}, rank int")
        start_segment = 0
        while start_segment < n_segments:
            queries_with_kth_hit = group_queries.join(
                top_hits.filter(F.col("rank") == k), "query_id", "left"
            )
            broadcast_queries = spark.sparkContext.broadcast(
                queries_with_kth_hit.toArrow()
            )
            end_segment = start_segment * PASS_GROWTH or FIRST_SEGMENTS
            hits = _hits(
                index.filter(F.col("segment").between(start_segment, end_segment - 1)),
                broadcast_queries,
                k,
                skip_own_id,
            )
            ranked = top_hits.drop("rank").union(hits).withColumn("rank", rank)
            top_hits = checkpoint(ranked.filter(F.col("rank") <= k))
            start_segment = end_segment
            broadcast_queries.unpersist()
        return top_hits

    return union_all(map(search_group, range(n_groups))).select(
        "query_id", "rank", "vec_id", "score"
    )


def _hits(
    blocks: DataFrame, asked: Broadcast[pa.Table], k: int, skip_own_id: bool
) -> DataFrame:
    """Return the top ``k`` rows per task and query that outrank the query's current k-th hit.

    ``asked`` holds the broadcast queries, each with the ``score`` and ``vec_id`` of that hit, if any.
    """

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        queries = asked.value.sort_by("query_id")
        query_ids = queries["query_id"].to_numpy()
        kth_scores = queries["score"].fill_null(INT64_INFO.min).to_numpy()
        kth_vec_ids = queries["vec_id"].fill_null(INT64_INFO.max).to_numpy()
        top_hits = np.empty((3, 0), np.int64)
        thresholds = kth_scores.copy()
        for segment in _iter_segments(batches):
            candidates = [top_hits]
            for start in range(0, len(query_ids), QUERY_BATCH_SIZE):
                query_slice = slice(start, start + QUERY_BATCH_SIZE)
                candidates.append(
                    segment.top_k(
                        query_ids[query_slice],
                        queries["weights"][query_slice],
                        k,
                        skip_own_id,
                        thresholds[query_slice],
                    )
                )
            top_hits, kth_hits = _top_k_per_query(np.hstack(candidates), k)
            thresholds[np.searchsorted(query_ids, kth_hits[0])] = kth_hits[2]
        query_idx = np.searchsorted(query_ids, top_hits[0])
        yield list(
            top_hits[
                :,
                (top_hits[2] > kth_scores[query_idx])
                | (top_hits[1] <= kth_vec_ids[query_idx]),
            ].copy()
        )

    return map_batches(blocks, search_segments, HIT_SCHEMA)


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator["Segment"]:
    """Yield a ``Segment`` for each run of consecutive blocks with the same segment id.

    Blocks are self-contained, so a segment may safely arrive in several parts.
    """
    runs = (
        batch.slice(start, length)
        for batch in batches
        for start, length in zip(
            *arrays.find_runs(batch["segment"].to_numpy()), strict=True
        )
    )
    for _, parts in groupby(runs, lambda run: run["segment"][0].as_py()):
        yield Segment(pa.Table.from_batches(list(parts)))


class Segment:
    """The blocks of one index segment, loaded into a task's memory."""

    def __init__(self, blocks: pa.Table):
        self.width = _max_list_length(blocks["maxima"])
        self.extremes = np.hstack(
            [
                _to_padded_matrix(blocks[name], self.width)
                for name in ("maxima", "minima")
            ]
        )
        self.forward = _to_padded_matrix(pc.list_flatten(blocks["forward"]), self.width)
        self.ids = pc.list_flatten(blocks["vec_ids"]).to_numpy()
        self.offsets = arrays.lengths_to_offsets(
            pc.list_value_length(blocks["vec_ids"]).to_numpy()
        )
        self.blocks_scored = 0

    def top_k(
        self,
        query_ids: np.ndarray,
        weights: pa.Array,
        k: int,
        skip_own_id: bool,
        min_scores: np.ndarray | int = INT64_INFO.min,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, vector id and score of each query's top ``k`` rows that reach ``min_scores``.

        Each query visits blocks in descending order of its own upper bounds. All queries advance
        together, in rounds that double in size, so one matrix multiplication scores all queries that
        reach the same block in a round.
        """
        queries = _to_padded_matrix(weights, self.width)
        inner_products = _choose_exact_product_fn(queries, self.extremes)
        upper_bounds = inner_products(
            np.hstack([queries.clip(min=0), queries.clip(max=0)]), self.extremes
        )
        block_order = np.argsort(upper_bounds, axis=1)[:, ::-1]
        top_hits = np.empty((3, 0), np.int64)
        thresholds = np.full(len(queries), min_scores)
        n_visited = 0
        while True:
            round_blocks = block_order[
                :, n_visited : n_visited + min(n_visited + 1, 64)
            ]
            active_queries, block_positions = np.nonzero(
                np.take_along_axis(upper_bounds, round_blocks, 1) >= thresholds[:, None]
            )
            if not len(active_queries):
                return query_ids[top_hits[0]], top_hits[1], top_hits[2]
            candidates = [top_hits]
            for block, block_queries in _group_by_key(
                round_blocks[active_queries, block_positions], active_queries
            ):
                rows = slice(self.offsets[block], self.offsets[block + 1])
                scores = inner_products(queries[block_queries], self.forward[rows])
                is_candidate = scores >= thresholds[block_queries, None]
                if skip_own_id:
                    is_candidate &= self.ids[rows] != query_ids[block_queries, None]
                query_idx, row_idx = np.nonzero(is_candidate)
                candidates.append(
                    np.stack(
                        [
                            block_queries[query_idx],
                            self.ids[rows][row_idx],
                            scores[is_candidate],
                        ]
                    )
                )
            top_hits, kth_hits = _top_k_per_query(np.hstack(candidates), k)
            thresholds[kth_hits[0]] = kth_hits[2]
            n_visited += round_blocks.shape[1]
            self.blocks_scored += len(active_queries)


def _top_k_per_query(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits and its k-th hit, if any. Hits are (query, id, score) columns."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    rank = arrays.concat_ranges(1, arrays.find_runs(hits[0])[1])
    return hits[:, rank <= k], hits[:, rank == k]


def _group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    starts, _ = arrays.find_runs(keys[order])
    return zip(keys[order][starts], np.split(values[order], starts[1:]), strict=True)


def _choose_exact_product_fn(queries: np.ndarray, extremes: np.ndarray) -> Callable:
    """Return an inner product function that uses doubles if no precision can be lost, else Python integers."""
    max_abs_score = np.abs(queries.astype(float)).sum(1).max() * np.abs(
        extremes.astype(float)
    ).max(initial=0)
    if max_abs_score < 2**52:
        return lambda left, right: (left.astype(float) @ right.T.astype(float)).astype(
            np.int64
        )
    return lambda left, right: (
        (left.astype(object) @ right.T.astype(object))
        .clip(INT64_INFO.min, INT64_INFO.max)
        .astype(np.int64)
    )


def _split_into_blocks(
    weights: np.ndarray, rows: np.ndarray, block_rows: int
) -> Iterator[np.ndarray]:
    """Recursively bisect ``rows`` on the highest-variance dimension until each part fits in a block."""
    if len(rows) <= block_rows:
        yield rows
        return
    split_dim = weights[rows].var(axis=0).argmax()
    rows = rows[np.argsort(weights[rows, split_dim], kind="stable")]
    middle = math.ceil(len(rows) / block_rows / 2) * block_rows
    yield from _split_into_blocks(weights, rows[:middle], block_rows)
    yield from _split_into_blocks(weights, rows[middle:], block_rows)


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return max(1, pc.max(pc.list_value_length(lists)).as_py())


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists to a matrix, truncating or zero-padding each to ``width`` values."""
    lists = pc.list_slice(lists, 0, width)
    matrix = np.zeros((len(lists), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return arrays.to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _count_partitions(vectors: DataFrame, weights_per_task: int) -> int:
    total_weights = (
        vectors.agg(F.sum(F.greatest(F.size("weights"), F.lit(32)))).first()[0] or 1
    )
    return math.ceil(total_weights / weights_per_task)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))
