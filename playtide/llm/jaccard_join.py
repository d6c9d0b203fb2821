"""N-gram Jaccard similarity join: cluster documents whose word shingle sets are similar.

The join is exact. PartEnum signatures generate every candidate pair, and each candidate is verified
by counting common shingles. These steps avoid enumerating all pairs in a large cluster of duplicates:

1. Identical sets are deduplicated, and a set is kept only if enough of its shingles occur elsewhere.
2. Each set is compared with one centre, a set that shares its signatures. Sets that link to the
   same centre are already connected and are never compared with each other.
3. A set is kept only if enough of its shingles occur outside the sets it is already connected to,
   which filters out pages that share only a template. An unlinked set stays assigned to its centre
   only if its rarest signatures make it a candidate for a sizeable fraction of the other sets there.
4. The sets of each centre are partitioned into cells of bounded size. Cells are joined on signatures,
   with each set probing by its rarest ones. Two cells are compared only if each is within the other's
   ``reach``, the largest set size that its shared shingles could link to. Each comparison returns at
   most one link per set.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays, shared_keys
from playtide.llm.components import connected_components, spanning_forest_edges
from playtide.llm.corpus import deduplicate_by_id, total_text_bytes, select_texts
from playtide.llm.execution import (
    checkpoint,
    skew_join_aggregate,
    map_batches,
    map_texts,
)
from playtide.llm.partenum import NUM_PARTS, PartEnum, Signatures
from playtide.llm.shingles import (
    FlatSets,
    compute_intersection_sizes,
    threshold_to_fraction,
    find_canonical_docs,
    is_similar,
    build_shingle_sets,
)
from playtide.llm.words import BYTES_PER_WORD

CELL_SHINGLES = 1 << 17

# Minimum weight of a set, in shingles. This also bounds the number of sets per cell.
_MIN_SET_WEIGHT = 128
_SIGNATURE_BATCH_SHINGLES = 1 << 17
_NUM_VOTING_SIGNATURES = 24

# Compare sets cell by cell only if that costs at most this many comparisons per candidate pair.
_CELL_WASTE = 64


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in its component.

    Each document is represented by the 64-bit hashes of its distinct ``shingle_words``-word n-grams,
    with A-Z lowercased; a shorter text yields one shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``threshold``. ``cell_shingles`` bounds memory per task
    and does not affect the result.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Missing and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns are ignored,
    and empty input produces empty output.
    """
    scheme = PartEnum(threshold_to_fraction(threshold))
    documents, sets, members = _build_clustered_sets(docs, scheme, shingle_words)
    candidates = _filter_by_external_overlap(
        sets, members, F.expr("IF(is_linked, centre, doc_id)"), scheme.threshold
    )
    cells = _build_cells(sets, candidates, scheme, cell_shingles)
    family_pairs = _find_candidate_family_pairs(
        cells, scheme, within=cells.where("NOT is_linked")
    )
    cell_edges = _links_between(family_pairs, cells, scheme.threshold)
    centre_edges = members.where("is_linked").selectExpr(
        "doc_id AS node", "centre AS other"
    )
    roots = connected_components(
        centre_edges.unionByName(cell_edges)
    ).withColumnRenamed("node", "first_copy")
    return documents.join(roots, "first_copy", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first_copy").alias("component_id")
    )


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    cell_shingles: int = CELL_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and the mapping of documents to canonical documents.

    Similarity is defined as in ``jaccard_groups``. Pairs are between canonical documents and have
    ``doc_id``, a larger ``other_id`` and ``similarity``. The mapping has ``doc_id``, ``n_shingles``
    and ``first_copy`` (the canonical id) for every document. A cluster of n near-duplicates produces
    up to n^2 pairs, so prefer ``jaccard_groups`` when the groups are sufficient.
    """
    scheme = PartEnum(threshold_to_fraction(threshold))
    documents, sets, members = _build_clustered_sets(docs, scheme, shingle_words)
    candidates = _filter_by_external_overlap(
        sets, members, F.col("doc_id"), scheme.threshold
    )
    cells = _build_cells(sets, candidates, scheme, cell_shingles)

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield [
                np.concatenate(parts)
                for parts in zip(*_links(batch, scheme.threshold), strict=True)
            ]

    cell_pairs = _meetings(
        _find_candidate_family_pairs(cells, scheme, within=cells), cells
    )
    return (
        map_batches(
            cell_pairs, compare_cells, "doc_id long, other_id long, similarity double"
        ),
        documents,
    )


def _build_clustered_sets(
    docs: DataFrame, scheme: PartEnum, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the canonical document mapping, the candidate sets and their centre assignments."""
    texts = select_texts(deduplicate_by_id(docs))
    documents = checkpoint(_find_identical_sets(texts, shingle_words))
    sets = checkpoint(
        _find_candidate_sets(texts, documents, shingle_words, scheme.threshold)
    )
    return documents, sets, checkpoint(_assign_centres(sets, scheme))


def _to_flat_sets(sets: pa.Array) -> FlatSets:
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    return FlatSets(pc.list_flatten(sets).to_numpy().view(np.uint64), sizes)


def _find_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``first_copy``, the smallest id with the same shingle set."""

    def compute_fingerprints(rows: pa.RecordBatch) -> Sequence:
        sets = build_shingle_sets(rows["text"], shingle_words)
        return rows["doc_id"], sets.sizes, sets.fingerprints()

    fingerprints = map_texts(
        texts, compute_fingerprints, "doc_id long, n_shingles long, content binary"
    )
    return find_canonical_docs(checkpoint(fingerprints))


def _find_candidate_sets(
    texts: DataFrame, documents: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``shingles`` for canonical documents with enough shared shingles to link."""

    def extract_occurrences(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles, sizes = build_shingle_sets(rows["text"], shingle_words)
        return {"hash": shingles, "doc_id": np.repeat(rows["doc_id"].to_numpy(), sizes)}

    def build_shingle_lists(rows: pa.RecordBatch) -> Sequence:
        shingles, sizes = build_shingle_sets(rows["text"], shingle_words)
        return rows["doc_id"], arrays.to_list_array(shingles.view(np.int64), sizes)

    canonical_docs = documents.where("doc_id = first_copy").selectExpr(
        "doc_id", "n_shingles AS size"
    )
    matches = shared_keys.find_matching_occurrences(
        texts, extract_occurrences, total_text_bytes(texts) / BYTES_PER_WORD
    )
    candidate_texts = texts.join(
        _filter_by_min_overlap(canonical_docs, matches, threshold),
        "doc_id",
        "left_semi",
    )
    return map_texts(
        candidate_texts, build_shingle_lists, "doc_id long, shingles array<long>"
    )


def _filter_by_external_overlap(
    sets: DataFrame, members: DataFrame, group_id: Column, threshold: Fraction
) -> DataFrame:
    """Keep ``members`` that overlap enough with sets of a different ``group_id``, and add ``reach``."""

    def extract_occurrences(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        shingles, sizes = _to_flat_sets(rows["shingles"])
        doc_ids, tags = (
            np.repeat(rows[name].to_numpy(), sizes) for name in ("doc_id", "circle")
        )
        return {"hash": shingles, "doc_id": doc_ids, "tag": tags}

    tagged = members.select("doc_id", "size", group_id.alias("circle")).join(
        sets, "doc_id"
    )
    n_occurrences = members.agg(F.sum("size")).first()[0] or 0
    matches = shared_keys.find_matching_occurrences(
        tagged,
        extract_occurrences,
        n_occurrences,
        shared_keys.across_tags,
        slices=_slice_batches,
    )
    return _filter_by_min_overlap(members, matches, threshold)


def _filter_by_min_overlap(
    sets: DataFrame, matches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the rows of ``sets`` with enough ``matches`` for their ``size``, and add ``reach``."""
    n_shared, (numerator, denominator) = F.col("n_shared"), threshold.as_integer_ratio()
    return checkpoint(
        sets.join(
            matches.selectExpr("doc_id", "bigint(size(tags)) AS n_shared"), "doc_id"
        )
        .where(is_similar(n_shared, F.col("size"), n_shared, threshold))
        .selectExpr(
            *sets.columns,
            f"n_shared * {numerator + denominator} div {numerator} - size AS reach",
        )
    )


def _assign_centres(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Assign each set a centre, returning ``doc_id``, ``size``, ``centre`` and ``is_linked``.

    Each of a set's smallest signatures votes for the most typical set containing it: the one whose
    signatures are most frequent, with ties going to the smallest set. The choice of centres affects
    only the amount of remaining work, never the result.
    """

    def select_smallest_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        for rows in _slice_batches(
            batches, lambda batch: pc.list_value_length(batch["shingles"])
        ):
            elements, sizes = _to_flat_sets(rows["shingles"])
            signatures = scheme.sign(elements, sizes)
            owners, values = _distinct_signatures(
                signatures, signatures.owner, ~signatures.is_empty
            )
            vote_mask = (
                arrays.concat_ranges(0, arrays.find_runs(owners)[1])
                < _NUM_VOTING_SIGNATURES
            )
            yield rows["doc_id"].take(owners[vote_mask]), sizes[
                owners[vote_mask]
            ], values[vote_mask]

    votes = checkpoint(
        map_batches(
            sets, select_smallest_signatures, "doc_id long, size long, signature long"
        )
    )
    typicality = F.expr("struct(sum(count) OVER (PARTITION BY doc_id), -size)").alias(
        "typicality"
    )
    shared_signatures = checkpoint(
        _filter_repeated_signatures(votes).select("doc_id", "signature", typicality)
    )
    representatives = shared_signatures.groupBy("signature").agg(
        F.expr("max(struct(typicality, doc_id)) AS holder")
    )
    centres = (
        skew_join_aggregate(shared_signatures, representatives, "signature")
        .groupBy("doc_id", "holder")
        .count()
        .groupBy("doc_id")
        .agg(F.expr("max(struct(count, holder)).holder.doc_id AS centre"))
    )
    set_size, centre_size = (
        F.size(name).cast("long") for name in ("shingles", "central")
    )
    overlap = F.size(F.array_intersect("shingles", "central")).cast("long")
    is_linked = F.expr("doc_id = centre") | is_similar(
        overlap, set_size, centre_size, scheme.threshold
    )
    return (
        sets.join(centres, "doc_id", "left")
        .withColumn("centre", F.coalesce("centre", "doc_id"))
        .join(sets.selectExpr("doc_id AS centre", "shingles AS central"), "centre")
        .select(
            "doc_id", set_size.alias("size"), "centre", is_linked.alias("is_linked")
        )
    )


def _filter_repeated_signatures(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``signature`` occurs more than once, and add its total ``count``."""
    return skew_join_aggregate(
        rows, rows.groupBy("signature").count().where("count > 1"), "signature"
    )


def _build_cells(
    sets: DataFrame, members: DataFrame, scheme: PartEnum, cell_shingles: int
) -> DataFrame:
    """Partition sets into cells, returning one row per ``cell`` with its ``sets`` and total ``size``.

    Each centre has up to three families of cells: one for sets linked to it, one for unlinked sets
    whose ``reach`` covers some set of that centre, and one for the rest. Each ``family`` records its
    minimum set size (``smallest``) and maximum reach (``widest``).
    """
    min_sizes = members.groupBy("centre").agg(F.min("size").alias("nearest"))
    is_within_reach = F.expr("is_linked OR reach >= nearest")
    members = checkpoint(
        skew_join_aggregate(members, min_sizes, "centre").withColumn(
            "reaches", is_within_reach
        )
    )
    members = _split_off_outliers(sets, members, scheme)
    family_keys = ["centre", "is_linked", "reaches"]
    weight = F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT)))
    families = members.groupBy(*family_keys).agg(
        F.min("doc_id").alias("family"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
        F.ceil(weight / cell_shingles).alias("parts"),
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.col("parts")).alias("part")
    return checkpoint(
        skew_join_aggregate(members, families, family_keys)
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("family", "is_linked", "smallest", "widest", bucket)
        .agg(
            F.min("doc_id").alias("cell"),
            F.sum("size").alias("size"),
            F.collect_list(F.struct("doc_id", "shingles")).alias("sets"),
        )
    )


def _split_off_outliers(
    sets: DataFrame, members: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Make an unlinked set its own centre if it has far fewer candidates than its family has members.

    It is then matched through its signatures only, avoiding the self-join of an unlinked family.
    """
    unlinked = members.where("reaches AND NOT is_linked")
    large_families = (
        unlinked.groupBy("centre")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > _CELL_WASTE)
    )
    if large_families.isEmpty():
        return members
    unlinked = checkpoint(
        skew_join_aggregate(unlinked, large_families, "centre").join(sets, "doc_id")
    )
    singleton_cells = unlinked.selectExpr(
        "doc_id cell", "doc_id family", "size", "array(struct(doc_id, shingles)) sets"
    )
    probes = _select_probe_signatures(
        singleton_cells, _find_shared_signatures(singleton_cells, scheme), scheme
    )
    candidate_counts = probes.groupBy(F.col("family").alias("doc_id")).agg(
        F.max("holders").alias("holders")
    )
    outliers = unlinked.join(candidate_counts, "doc_id", "left").where(
        f"nvl(holders, 0) * {_CELL_WASTE} < crowd"
    )
    flagged = members.join(
        outliers.selectExpr("doc_id", "doc_id AS own"), "doc_id", "left"
    )
    updates = {
        "centre": F.coalesce("own", "centre"),
        "is_linked": F.expr("is_linked OR own IS NOT NULL"),
    }
    return checkpoint(flagged.withColumns(updates))


def _compute_cell_signatures(
    batches: Iterator[pa.RecordBatch], scheme: PartEnum
) -> Iterator[tuple]:
    """Yield each slice of cells with its signatures, its set sizes and the row index of each signature."""
    for rows in _slice_batches(batches):
        elements, sizes = _to_flat_sets(
            pc.struct_field(pc.list_flatten(rows["sets"]), "shingles")
        )
        signatures = scheme.sign(elements, sizes)
        yield rows, signatures, sizes, pc.list_parent_indices(rows["sets"]).to_numpy()[
            signatures.owner
        ]


def _find_shared_signatures(cells: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return ``cell``, ``family``, ``signature`` and cell ``count`` for signatures in multiple cells."""

    def extract_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, signatures, _, row_indices in _compute_cell_signatures(
            batches, scheme
        ):
            row_indices, values = _distinct_signatures(
                signatures, row_indices, np.ones_like(signatures.is_empty)
            )
            yield rows["cell"].take(row_indices), rows["family"].take(
                row_indices
            ), values

    cell_signatures = map_batches(
        cells, extract_signatures, "cell long, family long, signature long"
    )
    return checkpoint(_filter_repeated_signatures(cell_signatures))


def _select_probe_signatures(
    cells: DataFrame, index: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Select the rarest signatures per ``family`` that still retrieve every match of its sets.

    ``holders`` is the number of cells that contain the signature.
    """

    def select_rarest_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Sequence]:
        for rows, signatures, sizes, row_indices in _compute_cell_signatures(
            batches, scheme
        ):
            values, counts = (
                field.to_numpy() for field in pc.list_flatten(rows["shared"]).flatten()
            )
            frequencies = pd.Series(counts, values)
            frequencies = frequencies[~frequencies.index.duplicated()]
            costs = (
                frequencies.reindex(signatures.values.ravel(), fill_value=0)
                .to_numpy()
                .reshape(-1, NUM_PARTS)
            )
            row_indices, values = _distinct_signatures(
                signatures,
                row_indices,
                scheme.probes(signatures, sizes, costs) & (costs > 0),
            )
            yield rows["family"].take(row_indices), values, frequencies.reindex(
                values
            ).to_numpy()

    shared_by_cell = index.groupBy("cell").agg(
        F.collect_list(F.struct("signature", "count")).alias("shared")
    )
    schema = "family long, signature long, holders long"
    return map_batches(
        cells.join(shared_by_cell, "cell"), select_rarest_signatures, schema
    )


def _find_candidate_family_pairs(
    cells: DataFrame, scheme: PartEnum, within: DataFrame
) -> DataFrame:
    """Return candidate (``family``, ``other_family``) pairs, with self-pairs for families in ``within``."""
    index = _find_shared_signatures(cells, scheme)
    probes = _select_probe_signatures(cells, index, scheme).drop("holders")
    cross_family_pairs = (
        probes.distinct()
        .join(index.selectExpr("family AS holder", "signature").distinct(), "signature")
        .where("family != holder")
        .selectExpr(
            "least(family, holder) AS family",
            "greatest(family, holder) AS other_family",
        )
    )
    bounds = cells.where("cell = family").select("family", "smallest", "widest")
    return (
        cross_family_pairs.unionByName(
            within.selectExpr("family", "family AS other_family")
        )
        .distinct()
        .join(bounds, "family")
        .join(
            bounds.toDF("other_family", "other_smallest", "other_widest"),
            "other_family",
        )
        .where("smallest <= other_widest AND other_smallest <= widest")
    )


def _meetings(families: DataFrame, cells: DataFrame) -> DataFrame:
    """Expand family pairs into cell pairs, returning the sets of the ``smaller`` and ``larger`` cell."""
    cell_keys = cells.selectExpr("family", "struct(size, cell) AS one")
    cell_pairs = checkpoint(
        families.join(cell_keys, "family")
        .join(cell_keys.toDF("other_family", "other"), "other_family")
        .where("family != other_family OR one <= other")
        .selectExpr(
            "inline(array(least(one, other))) AS (weight, cell)",
            "greatest(one, other).cell AS host",
        )
    )
    # Salt the join: replicate a larger cell once per CELL_SHINGLES of smaller cells, not once per pair.
    replica_counts = cell_pairs.groupBy("host").agg(
        F.ceil(F.sum("weight") / CELL_SHINGLES).alias("copies")
    )
    smaller_cells = skew_join_aggregate(cell_pairs, replica_counts, "host").join(
        cells, "cell"
    )
    larger_cells = replica_counts.join(cells, F.col("host") == F.col("cell"))
    salted = smaller_cells.selectExpr(
        "host", "pmod(xxhash64(cell), copies) AS copy", "sets AS smaller"
    )
    replicated = larger_cells.selectExpr(
        "host", "explode(sequence(0, copies - 1)) AS copy", "sets AS larger"
    )
    return salted.join(replicated, ["host", "copy"]).select("smaller", "larger")


def _links_between(
    families: DataFrame, cells: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connectivity as all links of the family pairs."""

    def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield np.hstack(
                [
                    spanning_forest_edges(src, dst)
                    for src, dst, _ in _links(batch, threshold)
                ]
            )

    return map_batches(
        _meetings(families, cells), compare_cells, "node long, other long"
    )


def _links(
    cell_pairs: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each cell pair, yield the smaller ids, larger ids and similarities of its links."""
    for cells in zip(cell_pairs["smaller"], cell_pairs["larger"], strict=True):
        left_ids, right_ids = (cell.values.field("doc_id").to_numpy() for cell in cells)
        left, right = (_to_flat_sets(cell.values.field("shingles")) for cell in cells)
        overlap = compute_intersection_sizes(left, right)
        is_link = is_similar(overlap, left.sizes[:, None], right.sizes, threshold)
        left_idx, right_idx = np.nonzero(
            np.triu(is_link, 1) if left_ids[0] == right_ids[0] else is_link
        )
        endpoints = (left_ids[left_idx], right_ids[right_idx])
        overlap = overlap[left_idx, right_idx]
        yield np.minimum(*endpoints), np.maximum(*endpoints), overlap / (
            left.sizes[left_idx] + right.sizes[right_idx] - overlap
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch],
    shingles_in: Callable[[pa.RecordBatch], pa.Array] = itemgetter("size"),
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in arrays.slices_by_weight(
            shingles_in(batch).to_numpy(), _SIGNATURE_BATCH_SHINGLES
        ):
            yield batch[row_slice]


def _distinct_signatures(
    signatures: Signatures, owners: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the owners and values of the signatures selected by ``mask``, sorted and deduplicated."""
    owners = owners[np.nonzero(mask)[0]]
    values = signatures.values[mask]
    arrays.sort_within_runs(values, owners)
    is_run_start = arrays.run_start_mask(owners, values)
    return owners[is_run_start], values[is_run_start]
