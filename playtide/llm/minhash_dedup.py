"""MinHash near-deduplication: LSH banding finds candidates, which are verified on full shingle sets.

A bucket may hold a third of the corpus. Buckets are neither expanded into all pairs nor capped:

1. Identical shingle sets are deduplicated.
2. Each bucket has a leader, and each set is compared with the leader it shares the most buckets with.
   A leader and the sets that match it form a *star*. A bucket contained in one star is resolved.
3. A set in an unresolved bucket remains a candidate only if enough of its shingles occur in other
   stars. This prunes pages that share only a template.
4. The remaining sets are grouped into *families* by their best leader. Each set (a *visitor*) probes
   every higher-weight family it shares a bucket with. Batches of visitors (*parties*) are compared
   with blocks of that family's members (*hosts*), both of bounded size.
5. A visitor with too few frequent shingles to reach the threshold on those alone does not scan all of
   a large family. It is compared only with the few hosts that contain one of its rare shingles.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm import arrays, shared_keys, shingles
from playtide.llm.components import connected_components, spanning_forest_edges
from playtide.llm.corpus import deduplicate_by_id, select_texts
from playtide.llm.execution import (
    checkpoint,
    skew_join_aggregate,
    map_batches,
    map_texts,
)
from playtide.llm.shingles import FlatSets, is_similar
from playtide.llm.similarity_sketch import LshBanding

BLOCK_SHINGLES = 1 << 18

# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_SET_WEIGHT = 256
_HASH_BYTES = 8


def minhash_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    A document's shingle set holds the 64-bit hashes of its distinct ``shingle_words``-word n-grams,
    with A-Z lowercased; a shorter text yields a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``threshold``. A component's id is its smallest ``doc_id``, and
    that document is kept. There are no false positives, and a pair exactly at the threshold is missed
    with probability ``miss_probability``. ``block_shingles`` bounds task memory.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Null and duplicate ids are handled by ``corpus.deduplicate_by_id``. Other columns are ignored, and
    empty input produces empty output.
    """
    threshold_ratio = shingles.threshold_to_fraction(threshold)
    texts = select_texts(deduplicate_by_id(docs))
    banding = LshBanding.for_threshold(threshold, miss_probability)
    sketches = checkpoint(_compute_sketches(texts, shingle_words, banding))
    documents = checkpoint(shingles.find_canonical_docs(sketches))
    distinct_docs = documents.filter("doc_id = first_copy AND n_shingles > 0")
    buckets = checkpoint(_find_shared_buckets(sketches, distinct_docs, banding))
    leaders = checkpoint(_assign_leaders(buckets))
    sets = checkpoint(
        _build_shingle_sets(texts.join(leaders, "doc_id", "left_semi"), shingle_words)
    )
    stars = checkpoint(_assign_stars(leaders, sets, threshold_ratio))
    unresolved_buckets = checkpoint(_find_multi_star_buckets(buckets, stars))
    cross_star_links = _find_cross_star_links(
        unresolved_buckets, stars, sets, threshold_ratio, block_shingles
    )
    roots = connected_components(
        stars.selectExpr("doc_id AS node", "star AS other").union(cross_star_links)
    )
    component = F.coalesce("root", "first_copy")
    return documents.join(
        roots.withColumnRenamed("node", "first_copy"), "first_copy", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: LshBanding
) -> DataFrame:
    """Compute each document's shingle count, shingle set fingerprint and packed LSH bucket keys."""

    def sketch_batch(batch: pa.RecordBatch) -> Sequence:
        sets = shingles.build_shingle_sets(batch["text"], shingle_words)
        bucket_keys = FlatSets(
            banding.buckets(sets).ravel(), np.full(len(batch), banding.bands)
        )
        return batch["doc_id"], sets.sizes, sets.fingerprints(), _pack_sets(bucket_keys)

    return map_texts(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, content binary, buckets binary",
    )


def _find_shared_buckets(
    sketches: DataFrame, distinct_docs: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return ``doc_id`` and ``bucket`` for the buckets in which ``distinct_docs`` collide.

    ``company`` is the total size of a set's shared buckets. Nearly every bucket holds a single set, so
    only the shared ones are materialized as rows.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        keys, sizes = _unpack_sets(batch["text"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        return {"hash": keys, "doc_id": doc_ids, "tag": keys.view(np.int64)}

    packed = sketches.join(distinct_docs, "doc_id", "left_semi").selectExpr(
        "doc_id", "buckets AS text"
    )
    matches = checkpoint(
        shared_keys.find_matching_occurrences(
            packed, extract_occurrences, distinct_docs.count() * banding.bands
        )
    )
    entries = matches.select("doc_id", F.explode("tags").alias("bucket"))
    shared = skew_join_aggregate(
        entries, entries.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    return shared.selectExpr(
        "doc_id", "bucket", "sum(count) OVER (PARTITION BY doc_id) AS company"
    )


def _assign_leaders(buckets: DataFrame) -> DataFrame:
    """Assign each set a ``partner`` (its most frequent other leader) and a ``home`` (its top-ranked leader).

    A bucket's leader is the set with the highest ``company``, which among near-duplicates is the one
    closest to the original.
    """
    leaders = buckets.groupBy("bucket").agg(
        F.expr("max(struct(company, doc_id)) AS leader")
    )
    leader_counts = (
        skew_join_aggregate(buckets, leaders, "bucket")
        .groupBy("doc_id", "leader")
        .count()
    )
    return leader_counts.groupBy("doc_id").agg(
        F.expr(
            "max_by(leader.doc_id, struct(leader.doc_id != doc_id, count, leader)) AS partner"
        ),
        F.expr("max(leader).doc_id AS home"),
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], _pack_sets(
            shingles.build_shingle_sets(batch["text"], shingle_words)
        )

    return map_texts(texts, shingle_batch, "doc_id long, shingles binary")


def _assign_stars(
    leaders: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's ``size``, ``home`` and ``star``: its partner if they are similar, otherwise itself."""
    verified_pairs = _verify_pairs(leaders, sets, threshold)
    return verified_pairs.selectExpr(
        "doc_id", "size", "home", "IF(is_link, partner, doc_id) AS star"
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the set ``size`` of ``doc_id``, and ``is_link``: whether it and ``partner`` meet the threshold."""
    id_cols = pairs.columns

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            left = _unpack_sets(batch["shingles"])
            right = _unpack_sets(batch["of_partner"])
            set_pairs = zip(left.each(), right.each(), strict=True)
            overlaps = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
            )
            yield *batch.select(id_cols).columns, left.sizes, is_similar(
                overlaps, left.sizes, right.sizes, threshold
            )

    # Join the partner's shingles last so they are not shuffled once per set that references them.
    pairs_with_sets = pairs.join(sets, "doc_id").join(
        sets.toDF("partner", "of_partner"), "partner"
    )
    schema = (
        "".join(f"{name} long, " for name in id_cols) + "size long, is_link boolean"
    )
    return map_batches(pairs_with_sets, verify_batches, schema)


def _find_multi_star_buckets(buckets: DataFrame, stars: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``bucket`` for the buckets that contain more than one star."""
    entries = buckets.join(stars, "doc_id").select("doc_id", "bucket", "star")
    bucket_flags = entries.groupBy("bucket").agg(
        F.expr("min(star) != max(star) AS is_mixed")
    )
    return skew_join_aggregate(
        entries, bucket_flags.filter("is_mixed"), "bucket"
    ).select("doc_id", "bucket")


def _find_cross_star_links(
    unresolved_buckets: DataFrame,
    stars: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    block_shingles: int,
) -> DataFrame:
    """Return the (``node``, ``other``) edges that connect stars through the unresolved buckets."""
    candidates = _filter_by_external_overlap(unresolved_buckets, stars, sets, threshold)
    members = checkpoint(_assign_families(candidates.drop("rare"), block_shingles))
    visits = _assign_host_families(unresolved_buckets, members, threshold)
    n_frequent = F.col("n_frequent")
    can_match_on_frequent = is_similar(
        n_frequent, F.col("size"), F.greatest(n_frequent, "host.smallest"), threshold
    )
    use_full_scan = can_match_on_frequent | (
        F.col("host.members") <= shared_keys.HOT_KEY_THRESHOLD
    )
    pairs = _rare_pairs(
        visits.filter(~use_full_scan),
        members,
        candidates.select("doc_id", "rare"),
        threshold,
    )
    block_links = _links(
        _meetings(members, visits.filter(use_full_scan), sets, block_shingles),
        threshold,
    )
    pair_links = (
        _verify_pairs(checkpoint(pairs), sets, threshold)
        .filter("is_link")
        .select("doc_id", "partner")
    )
    return checkpoint(block_links).union(checkpoint(pair_links))


def _filter_by_external_overlap(
    unresolved_buckets: DataFrame,
    stars: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Filter ``stars`` to the sets that share enough shingles with other stars to reach the threshold.

    ``n_shared`` is an upper bound on that overlap, made up of ``n_frequent`` frequent shingles and the
    shingles listed in ``rare``.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        elements, sizes = _unpack_sets(batch["text"])
        doc_ids, tags = (
            np.repeat(batch[name].to_numpy(), sizes) for name in ("doc_id", "star")
        )
        return {"hash": elements, "doc_id": doc_ids, "tag": tags}

    candidates = checkpoint(stars.join(unresolved_buckets, "doc_id", "left_semi"))
    packed = candidates.join(sets, "doc_id").selectExpr(
        "doc_id", "star", "shingles AS text"
    )
    num_occurrences = candidates.agg(F.sum("size")).first()[0] or 0
    shared, frequent = (
        shared_keys.find_matching_occurrences(
            packed, extract_occurrences, num_occurrences, rule
        ).selectExpr("doc_id", f"keys AS {name}")
        for name, rule in (
            ("shared", shared_keys.across_tags),
            ("frequent", shared_keys.in_crowds),
        )
    )
    overlap_stats = shared.join(frequent, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(size(shared)) AS n_shared",
        "nvl(array_size(frequent), 0L) AS n_frequent",
        "array_except(shared, nvl(frequent, array())) AS rare",
    )
    has_enough_overlap = is_similar(
        *map(F.col, ("n_shared", "size", "n_shared")), threshold
    )
    return checkpoint(
        candidates.join(overlap_stats, "doc_id").filter(has_enough_overlap)
    )


def _assign_families(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add a ``family`` struct, grouping members by ``home`` and by whether they are in that leader's star."""
    members = members.withColumn("is_star", F.expr("star = home"))
    family = F.struct(
        _total_weight().alias("weight"),
        F.min("doc_id").alias("id"),
        F.ceil(_total_weight() / block_shingles).alias("blocks"),
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.expr("min(star) != max(star)").alias("is_mixed"),
    )
    families = members.groupBy("home", "is_star").agg(family.alias("family"))
    return skew_join_aggregate(members, families, ["home", "is_star"])


def _assign_host_families(
    unresolved_buckets: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each set with every ``host`` family it must probe, including its own if that spans several stars."""
    entries = unresolved_buckets.join(members, "doc_id")
    hosts = entries.selectExpr("bucket", "family AS host").distinct()
    return checkpoint(
        skew_join_aggregate(entries, hosts, "bucket")
        .filter("family < host OR (family = host AND host.is_mixed)")
        .filter(
            is_similar(
                F.col("n_shared"), F.col("size"), F.col("host.smallest"), threshold
            )
        )
        .select("doc_id", "size", "n_shared", "n_frequent", "star", "host")
        .distinct()
    )


def _rare_pairs(
    visits: DataFrame, members: DataFrame, rare: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find candidate visitor-host pairs by prefix filtering on rare shingles.

    Each visitor probes with more rare shingles than a similar set can be missing.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_sql = f"explode(slice(rare, 1, int(n_shared - size * {numerator} div {denominator}) + 1)) AS key"
    probe_keys = visits.join(rare, "doc_id").selectExpr(
        "doc_id", "star", "host.id", prefix_sql
    )
    host_members = skew_join_aggregate(
        members, visits.selectExpr("host AS family").distinct(), "family"
    )
    inverted_index = host_members.join(rare, "doc_id").selectExpr(
        "doc_id AS partner", "star AS other_star", "family.id", "explode(rare) AS key"
    )
    matches = probe_keys.join(inverted_index, ["id", "key"]).filter(
        "star != other_star"
    )
    return matches.selectExpr(
        "least(doc_id, partner) doc_id", "greatest(doc_id, partner) partner"
    ).distinct()


def _meetings(
    members: DataFrame, visits: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Within each family, cross join every batch of ``visitors`` with every block of ``hosts``."""
    batch_counts = visits.groupBy("host").agg(
        F.ceil(_total_weight() / block_shingles).alias("parties")
    )
    partition_counts = {"party": F.col("parties"), "block": F.col("host.blocks")}

    def build_join_side(
        df: DataFrame, output_col: str, partition_col: str, replica_col: str
    ) -> DataFrame:
        return (
            skew_join_aggregate(df, batch_counts, "host")
            .join(sets, "doc_id")
            .groupBy(
                "host",
                "parties",
                F.pmod(F.xxhash64("doc_id"), partition_counts[partition_col]).alias(
                    partition_col
                ),
            )
            .agg(F.collect_list(F.struct("star", "shingles")).alias(output_col))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), partition_counts[replica_col] - 1)),
            )
            .select("host.id", "party", "block", output_col)
        )

    hosts = build_join_side(
        members.withColumnRenamed("family", "host"), "hosts", "block", "party"
    )
    return build_join_side(visits, "visitors", "party", "block").join(
        hosts, ["id", "party", "block"]
    )


def _links(meetings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a spanning forest of the linked stars in each row: same connectivity, at most one edge per star."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            pairs = zip(batch["visitors"], batch["hosts"], strict=True)
            yield np.hstack(
                [
                    _find_linked_stars(left.values, right.values, threshold)
                    for left, right in pairs
                ]
            )

    return map_batches(
        meetings.select("visitors", "hosts"), compare_batches, "node long, other long"
    )


def _find_linked_stars(
    visitors: pa.Array, hosts: pa.Array, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    left = _unpack_sets(visitors.field("shingles"))
    right = _unpack_sets(hosts.field("shingles"))
    overlaps = shingles.compute_intersection_sizes(left, right)
    left_idx, right_idx = np.nonzero(
        is_similar(overlaps, left.sizes[:, None], right.sizes, threshold)
    )
    return spanning_forest_edges(
        visitors.field("star").to_numpy()[left_idx],
        hosts.field("star").to_numpy()[right_idx],
    )


def _total_weight() -> Column:
    return F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT)))


def _pack_sets(sets: FlatSets) -> pa.Array:
    return arrays.to_binary_array(sets.elements, arrays.lengths_to_offsets(sets.sizes))


def _unpack_sets(values: pa.Array) -> FlatSets:
    data, offsets = arrays.flatten_bytes(values)
    return FlatSets(data.view(np.uint64), np.diff(offsets) // _HASH_BYTES)
