"""Cross-tokenizer alignment: which tokens of tokenizer A cover the same bytes as which tokens of B.

Both tokenizations of a text decode to the same bytes. Each token is keyed by its end offset, and the
offsets common to both sides split the two token lists into *groups*. Within a group, two tokens
whose bytes overlap form a *link*. Counting linked id pairs over a corpus gives a mapping between the
vocabularies, as needed for model distillation or embedding transfer.

Texts are tokenized once, map-side. Only id pair counts are shuffled, pre-aggregated per task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays
from playtide.llm.corpus import deduplicate_by_id, select_texts
from playtide.llm.execution import checkpoint, map_batches, map_texts
from playtide.llm.spelled_tokens import (
    SubwordTokenizer,
    add_prefix_space,
    load_tokenizer,
)

# Broadcast at most this many of the most frequent id pairs, at 17 bytes each. The rest are joined.
MAX_BROADCAST_PAIRS = 1 << 20

# Each distinct word in a slice is encoded once, so larger slices do less work.
_ENCODE_BYTES = 1 << 21
# Sized so that the hash table of token end offsets fits in a core's cache.
_TOKENS_PER_BATCH = 1 << 15
_PAIRS_IN_MEMORY = 1 << 20

# Delimiters in serialized groups: between ids, between sides, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


class TokenizedTexts(NamedTuple):
    """One tokenizer's output for a batch: token ``ids``, per-text ``offsets`` into them, and byte ``ends``."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class Alignment:
    """Token alignment for a batch of texts. Group ``g`` is ``a_cuts[g]:a_cuts[g + 1]`` in A, and likewise in B.

    Every text boundary is a token boundary on both sides, so the batch is aligned in one pass and no
    group spans two texts.
    """

    def __init__(self, a: TokenizedTexts, b: TokenizedTexts):
        self.a, self.b = a, b
        index_in_b = pd.Index(b.ends).get_indexer(a.ends)
        matched = np.flatnonzero(index_in_b >= 0)
        self.a_cuts = np.append(0, matched + 1)
        self.b_cuts = np.append(0, index_in_b[matched] + 1)
        self.group_offsets = np.searchsorted(self.a_cuts, a.offsets)
        # A group of m and n tokens has m + n - 1 links.
        self.link_offsets = a.offsets + b.offsets - self.group_offsets

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token indices of each link, in byte order.

        A group starts by linking its first A and B tokens. Each inner token boundary then advances one side.
        """
        inner_a = np.delete(self.a.ends, self.a_cuts[1:] - 1)
        inner_b = np.delete(self.b.ends, self.b_cuts[1:] - 1)
        is_a_boundary = np.argsort(
            np.concatenate([inner_a, inner_b]), kind="stable"
        ) < len(inner_a)
        is_inner = np.ones(self.link_offsets[-1], bool)
        is_inner[(self.a_cuts + self.b_cuts - np.arange(len(self.a_cuts)))[:-1]] = False
        advance_a, advance_b = ~is_inner, ~is_inner
        advance_a[is_inner], advance_b[is_inner] = is_a_boundary, ~is_a_boundary
        return np.cumsum(advance_a) - 1, np.cumsum(advance_b) - 1

    def linked_pairs(self, n_b_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pair keys (``a_id * n_b_ids + b_id``), text indices and link counts, sorted by pair key."""
        (a_idx, b_idx), n_texts = self.links(), len(self.link_offsets) - 1
        pairs = self.a.ids[a_idx].astype(np.int64) * n_b_ids + self.b.ids[b_idx]
        keys = np.sort(pairs * n_texts + arrays.owners(np.diff(self.link_offsets)))
        starts, counts = arrays.find_runs(keys)
        return *np.divmod(keys[starts], n_texts), counts

    def groups_as_text(self, n_ids: int) -> pa.Array:
        """Serialize each text's groups in the format ``a1,a2|b1;a3|b2,b3``."""
        merged_ids = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        sizes = np.column_stack([np.diff(self.a_cuts), np.diff(self.b_cuts)]).ravel()
        is_a_token = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        merged_ids[is_a_token], merged_ids[~is_a_token] = self.a.ids, self.b.ids
        sep_idx = np.zeros(len(merged_ids), np.int8)
        text_offsets = self.a.offsets + self.b.offsets
        sep_idx[self.a_cuts[1:] + self.b_cuts[:-1] - 1] = _SEPARATORS.index("|")
        sep_idx[self.a_cuts[1:] + self.b_cuts[1:] - 1] = _SEPARATORS.index(";")
        sep_idx[text_offsets[text_offsets > 0] - 1] = _SEPARATORS.index("")
        data, offsets = arrays.flatten_bytes(
            _format_token_ids(n_ids).take(merged_ids * len(_SEPARATORS) + sep_idx)
        )
        return arrays.to_binary_array(data, offsets[text_offsets])


AlignmentSlices = Iterator[tuple[pa.RecordBatch, Alignment]]


@dataclass(frozen=True)
class AlignedCorpus:
    """Result of ``align_tokenizations``. ``tokens`` has ``doc_id``, ``n_a``, ``n_b`` and both packed id lists."""

    tokens: DataFrame
    tokenizers: Broadcast[tuple[SubwordTokenizer, SubwordTokenizer]]
    n_a_ids: int
    n_b_ids: int

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``."""
        n_ids = max(self.n_a_ids, self.n_b_ids)

        def format_groups(slices: AlignmentSlices) -> Iterator[Sequence]:
            for rows, alignment in slices:
                counts = rows["n_a"], rows["n_b"], np.diff(alignment.group_offsets)
                yield rows["doc_id"], *counts, alignment.groups_as_text(n_ids)

        return self._map(
            format_groups,
            "doc_id long, n_a long, n_b long, n_groups long, groups string",
        )

    def links(self) -> DataFrame:
        """Return ``doc_id`` and ``links``, each with zero-based token positions ``a`` and ``b`` and their ids."""

        def build_links(slices: AlignmentSlices) -> Iterator[Sequence]:
            for rows, alignment in slices:
                (a_idx, b_idx), counts = alignment.links(), np.diff(
                    alignment.link_offsets
                )
                a = alignment.a
                b = alignment.b
                text_idx = arrays.owners(counts)
                fields = (
                    a_idx - a.offsets[text_idx],
                    b_idx - b.offsets[text_idx],
                    a.ids[a_idx],
                    b.ids[b_idx],
                )
                links = pa.StructArray.from_arrays(fields, ["a", "b", "a_id", "b_id"])
                yield rows["doc_id"], arrays.to_list_array(links, counts)

        return self._map(
            build_links,
            "doc_id long, links array<struct<a: int, b: int, a_id: int, b_id: int>>",
        )

    def pair_counts(self) -> DataFrame:
        """Return each linked ``a_id`` and ``b_id`` with its document frequency ``n_documents`` and ``is_best``.

        ``is_best`` marks the pair with the highest document frequency for each A id, including ties.
        """
        n_b_ids = self.n_b_ids

        def count_partition(slices: AlignmentSlices) -> Iterator[Sequence]:
            return _merge_pair_counts(
                _count_pairs(alignment.linked_pairs(n_b_ids)[0])
                for _, alignment in slices
            )

        totals = (
            self._map(count_partition, "pair long, n long")
            .groupBy("pair")
            .agg(F.sum("n").alias("n_documents"))
        )
        counts = totals.selectExpr(
            f"int(pair div {n_b_ids}) a_id",
            f"int(pair % {n_b_ids}) b_id",
            "n_documents",
        )
        is_best = F.expr("n_documents = max(n_documents) OVER (PARTITION BY a_id)")
        return checkpoint(counts.withColumn("is_best", is_best))

    def link_scores(
        self, counts: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
    ) -> DataFrame:
        """Score each ``doc_id``: ``n_links``, ``n_best`` (best-pair links) and ``count_sum`` (sum of ``n_documents``).

        ``counts`` is the ``pair_counts`` output of this or another corpus; missing pairs count as 0.
        The most frequent pairs are broadcast and looked up map-side, so the join on the rest has no hot keys.
        """
        n_b_ids = self.n_b_ids
        counts = counts.selectExpr(
            f"a_id * {n_b_ids}L + b_id AS pair", "n_documents", "is_best"
        )
        min_count = _min_broadcast_count(counts, max_broadcast_pairs)
        frequent = counts.where(F.col("n_documents") >= min_count).toArrow()
        lookup_bc = counts.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent.columns]
        )

        def score_partition(slices: AlignmentSlices) -> Iterator[Sequence]:
            pair_keys, *value_columns = lookup_bc.value
            # A lookup miss returns index -1, which selects the appended zero.
            index, (n_documents, is_best) = pd.Index(pair_keys), (
                np.append(column, 0) for column in value_columns
            )
            for rows, alignment in slices:
                pairs, text_idx, link_counts = alignment.linked_pairs(n_b_ids)
                lookup_idx = index.get_indexer(pairs)
                sums = np.zeros((2, len(rows)), np.int64)
                np.add.at(sums[0], text_idx, link_counts * is_best[lookup_idx])
                np.add.at(sums[1], text_idx, link_counts * n_documents[lookup_idx])
                misses = np.flatnonzero(lookup_idx < 0)
                misses = misses[np.argsort(text_idx[misses], kind="stable")]
                rare_pairs = pa.StructArray.from_arrays(
                    [pairs[misses], link_counts[misses]], ["pair", "times"]
                )
                rare_pairs = arrays.to_list_array(
                    rare_pairs, np.bincount(text_idx[misses], minlength=len(rows))
                )
                yield rows["doc_id"], np.diff(alignment.link_offsets), *sums, rare_pairs

        score_schema = "doc_id long, n_links long, n_best long, count_sum long"
        scored = self._map(
            score_partition,
            f"{score_schema}, others array<struct<pair: long, times: long>>",
        )
        return (
            scored.drop("others")
            if min_count == 1
            else _add_rare_pair_scores(checkpoint(scored), counts)
        )

    def _map(
        self, func: Callable[[AlignmentSlices], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        tokenizers = self.tokenizers

        def align_batches(batches: Iterator[pa.RecordBatch]) -> AlignmentSlices:
            a, b = tokenizers.value
            for batch in batches:
                for row_slice in arrays.slices_by_weight(
                    batch["n_b"].to_numpy(), _TOKENS_PER_BATCH
                ):
                    rows = batch[row_slice]
                    yield rows, Alignment(
                        _unpack_tokens(rows["a_ids"], a),
                        _unpack_tokens(rows["b_ids"], b),
                    )

        return map_batches(
            self.tokens, lambda batches: func(align_batches(batches)), schema
        )


def align_tokenizations(
    docs: DataFrame,
    a_path: str = "byte_bpe_50k.json",
    b_path: str = "piece_bpe_32k.model",
) -> AlignedCorpus:
    """Tokenize each full text, prefixed with a space, using two tokenizers loaded by ``load_tokenizer``.

    A text has no tokens, groups or links if it is null or empty, or if either tokenization does not
    round-trip exactly. Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other
    columns are ignored, and empty input gives empty output.
    """
    tokenizer_pair = load_tokenizer(a_path), load_tokenizer(b_path)
    tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizer_pair)

    def tokenize(rows: pa.RecordBatch) -> Sequence:
        expected = add_prefix_space(rows["text"])
        is_valid, counts, packed = pc.greater(pc.binary_length(rows["text"]), 0), [], []
        for tokenizer in tokenizers.value:
            ids, offsets = tokenizer.encode(rows["text"])
            is_valid = pc.and_(
                is_valid, pc.equal(tokenizer.spell(ids, offsets), expected)
            )
            counts.append(np.diff(offsets))
            packed.append(
                arrays.to_binary_array(ids.astype(tokenizer.id_type), offsets)
            )
        counts = [pc.if_else(is_valid, count, 0) for count in counts]
        return (
            rows["doc_id"],
            *counts,
            *(pc.if_else(is_valid, ids, b"") for ids in packed),
        )

    schema = "doc_id long, n_a long, n_b long, a_ids binary, b_ids binary"
    tokens = checkpoint(
        map_texts(
            select_texts(deduplicate_by_id(docs)), tokenize, schema, _ENCODE_BYTES
        )
    )
    return AlignedCorpus(
        tokens, tokenizers, *(len(tokenizer.spellings) for tokenizer in tokenizer_pair)
    )


def _unpack_tokens(packed: pa.Array, tokenizer: SubwordTokenizer) -> TokenizedTexts:
    data, offsets = arrays.flatten_bytes(packed)
    ids = data.view(tokenizer.id_type)
    return TokenizedTexts(
        ids, offsets // ids.itemsize, np.cumsum(tokenizer.lengths.take(ids))
    )


@lru_cache(maxsize=1)
def _format_token_ids(n_ids: int) -> pa.Array:
    """Build a lookup table of every id as a decimal string, with one entry per separator."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(n_ids) for sep in _SEPARATORS],
        pa.large_binary(),
    )


def _count_pairs(ordered_pairs: np.ndarray) -> pa.Table:
    starts, counts = arrays.find_runs(ordered_pairs)
    return pa.table({"pair": ordered_pairs[starts], "n": counts})


def _merge_pair_counts(partial_counts: Iterable[pa.Table]) -> Iterator[Sequence]:
    """Sum counts by pair, flushing partial sums only when needed to keep memory bounded."""

    def sum_by_pair(tables: Sequence[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pair", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select(["pair", "n_sum"]).rename_columns(["pair", "n"])

    buffer, n_rows = [], 0
    for table in partial_counts:
        buffer.append(table)
        n_rows += len(table)
        if n_rows > _PAIRS_IN_MEMORY:
            buffer = [sum_by_pair(buffer)]
            n_rows = len(buffer[0])
            if n_rows > _PAIRS_IN_MEMORY // 2:
                yield from (batch.columns for batch in buffer.pop().to_batches())
                n_rows = 0
    if buffer:
        yield from (batch.columns for batch in sum_by_pair(buffer).to_batches())


def _min_broadcast_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two ``n_documents`` threshold that selects at most ``max_pairs`` pairs."""
    histogram = counts.groupBy(F.expr("length(bin(n_documents))")).count().collect()
    total_pairs = 0
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        total_pairs += n_pairs
        if total_pairs > max_pairs:
            return 1 << bit_length
    return 1


def _add_rare_pair_scores(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the scores of the pairs that were not broadcast (the ``others`` column) to each document's totals."""
    rare_pairs = scored.select("doc_id", F.inline("others")).join(counts, "pair")
    rare_scores = rare_pairs.selectExpr(
        "doc_id", "0L", "IF(is_best, times, 0)", "times * n_documents"
    )
    sums = (F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum"))
    return scored.drop("others").union(rare_scores).groupBy("doc_id").agg(*sums)
