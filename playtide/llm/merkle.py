"""Merkle manifest of a dataset: a root hash that commits to every row, and an inclusion proof per row.

Each source has a tree over its rows ordered by id, and a top-level tree combines the sources'
subroots. While a level has more than one node, each group of ``arity`` nodes (the last group may be
smaller) is hashed into a parent: the SHA-256 of their concatenated hex digests.

Bitmap ranks assign each leaf a position, which maps to a block and a slot within that block. A block
reduces several levels at once, so a single shuffle of the leaves builds nearly the whole tree. Texts
are hashed map-side and never shuffled. Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm.bitmap_rank import with_ranks
from playtide.llm.execution import checkpoint, skew_join_aggregate
from playtide.operators.joins import split_by_keys
from playtide.operators.ranking import with_row_number
from playtide.sources.tables import TableSetTransaction, TableSet

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level, from leaf to root, holding the left and right siblings.
PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"

# Encode the source so that the tree key is never null and the null source sorts first.
_TREE_KEY_SQL = "coalesce(concat('+', string(source)), '')"
_SOURCE_SQL = "substring(nullif(tree, ''), 2) AS source"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``arity`` children per node. ``block_levels`` bounds task memory and does not affect digests."""

    arity: int = 3
    block_levels: int = 5

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A tree needs an arity of at least 2, and a block at least one level"
            )

    @property
    def slots(self) -> int:
        """Number of input nodes that a full block reduces to a single node."""
        return self.arity**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``leaves`` and their parent ``blocks`` with block proofs; about 200 bytes per row."""

    leaves: DataFrame
    blocks: DataFrame
    fields: Sequence[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        first_row = self.blocks.select("root").first()
        return first_row and first_row.root

    def sources(self) -> DataFrame:
        """Return ``source``, ``n_rows`` and ``subroot``. Compare across manifests to find changed sources."""
        row_counts = self.blocks.groupBy("tree", "subroot").agg(
            F.expr("sum(size(levels[0])) AS n_rows")
        )
        return row_counts.selectExpr(_SOURCE_SQL, "n_rows", "subroot")

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``."""
        return _build_proofs(self, self.leaves)

    def write(self, path: str) -> None:
        """Write the manifest to ``path``, atomically replacing any existing one."""
        transaction = TableSetTransaction(TableSet(self.leaves.sparkSession, path))
        transaction.write("leaves", self.leaves)
        transaction.write("blocks", self.blocks)
        transaction.commit(
            root=self.root(), fields=list(self.fields), shape=vars(self.shape)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Read the latest manifest committed to ``path``."""
        table_set = TableSet(spark, path)
        metadata = table_set.manifest()
        tables = table_set.tables()
        if not metadata:
            raise FileNotFoundError(f"No manifest has been written to {path}")
        return cls(
            tables["leaves"](),
            tables["blocks"](),
            metadata["fields"],
            TreeShape(**metadata["shape"]),
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest over the ``fields`` of ``docs``, which must have ``doc_id`` and ``source`` columns.

    Every row becomes a leaf. Null and empty fields hash differently, and long texts are not truncated.
    Null ids sort first within their source, and rows with duplicate ids are ordered by digest.
    Sources are ordered by their UTF-8 bytes, with the null source first. Other columns are
    ignored. Empty input produces a manifest with no leaves and no root.
    """
    hashed = checkpoint(_build_leaves(docs, fields))
    leaves = checkpoint(with_ranks(hashed, "tree", tie_break="leaf"))
    max_width = leaves.agg(F.max("width")).first()[0] or 1
    nodes = leaves.withColumnRenamed("leaf", "digest")
    blocks = _build_blocks_with_proofs(
        nodes, max_width, shape, lambda subroots: _build_root_proofs(subroots, shape)
    )
    manifest_blocks = checkpoint(
        blocks.select("tree", "position", "levels", "proof", "subroot", "root")
    )
    return Manifest(leaves.drop("width"), manifest_blocks, tuple(fields), shape)


def verify_rows(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Verify ``received`` rows, returning ``Manifest.proofs`` plus ``folded_root`` and ``verified``.

    ``folded_root`` is the root recomputed from a received row and the leaf's proof. Each leaf is matched
    to a received row by digest, falling back to ``doc_id`` (the smallest digest if several rows match).
    An unmatched leaf has a null ``folded_root`` and is not verified. Use ``find_unlisted_rows`` to
    detect added rows.
    """
    received_leaves = checkpoint(_build_leaves(received, manifest.fields).drop("tree"))
    by_digest = received_leaves.selectExpr("leaf", "leaf AS unchanged").distinct()
    by_id = received_leaves.groupBy(F.struct("doc_id").alias("id")).agg(
        F.min("leaf").alias("changed")
    )
    leaves = skew_join_aggregate(manifest.leaves, by_digest, "leaf", "left").withColumn(
        "id", F.struct("doc_id")
    )
    leaves = skew_join_aggregate(leaves, by_id, "id", "left").withColumn(
        "claim", F.coalesce("unchanged", "changed")
    )
    return (
        _build_proofs(manifest, leaves, "claim")
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("claim"), F.col("proof"))
        )
        .withColumn("verified", F.expr("folded_root <=> root"))
        .drop("claim")
    )


def find_unlisted_rows(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for each received row that is new, modified or an extra duplicate."""
    columns = ["doc_id", "leaf"]
    return (
        _build_leaves(received, manifest.fields)
        .select(columns)
        .exceptAll(manifest.leaves.select(columns))
    )


def diff_manifests(before: Manifest, after: Manifest) -> DataFrame:
    """Diff two releases using only their manifests, without reading any text.

    Returns each differing ``doc_id`` with ``rows_lost``, ``rows_gained`` and ``change``: ``added`` if it
    only gained rows (including duplicates), ``removed`` if it only lost rows, otherwise ``changed``.
    Rows with a null id count as one document.

    Blocks with the same digest in both trees contain the same leaves. Those leaves are not shuffled as
    long as the differing blocks, or their sources, can be broadcast. An update or append affects only
    its own block, while an insert or delete shifts all later rows of the same source.
    """
    if tuple(before.fields) != tuple(after.fields):
        raise ValueError("Manifests of different fields have no leaf in common")
    digest_exprs = "tree", "position AS block", "element_at(levels, -1)[0] AS digest"
    block_digests = before.blocks.selectExpr(*digest_exprs).union(
        after.blocks.selectExpr(*digest_exprs)
    )
    changed_blocks = checkpoint(
        block_digests.groupBy(*block_digests.columns).count().filter("count = 1")
    )

    def get_signed_leaves(manifest: Manifest, sign: int) -> DataFrame:
        leaves_with_block = manifest.leaves.withColumn(
            "block", F.expr(f"position div {manifest.shape.slots}")
        )
        candidates, _ = split_by_keys(
            leaves_with_block, changed_blocks, [["tree", "block"], ["tree"]]
        )
        return candidates.selectExpr("doc_id", "leaf", f"{sign} AS sign")

    signed_leaves = get_signed_leaves(before, -1).union(get_signed_leaves(after, 1))
    deltas = (
        signed_leaves.groupBy("doc_id", "leaf")
        .agg(F.expr("sum(sign) AS balance"))
        .filter("balance != 0")
    )
    totals = deltas.groupBy("doc_id").agg(
        F.expr("sum(greatest(-balance, 0)) AS rows_lost"),
        F.expr("sum(greatest(balance, 0)) AS rows_gained"),
    )
    change_sql = "CASE WHEN rows_lost = 0 THEN 'added' WHEN rows_gained = 0 THEN 'removed' ELSE 'changed' END"
    return totals.withColumn("change", F.expr(change_sql))


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row with SHA-256, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from ``leaf`` and the siblings in ``proof``. Returns null for a null leaf."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return F.sha2(
            F.concat(
                F.array_join(siblings["before"], ""),
                node,
                F.array_join(siblings["after"], ""),
            ),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash all siblings in a proof into one digest, level by level and from left to right."""
    return _combine_digests(
        F.flatten(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
        )
    )


def _combine_digests(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs.select(
        F.expr(_TREE_KEY_SQL).alias("tree"),
        F.expr("bigint(doc_id) AS doc_id"),
        leaf_digest(fields).alias("leaf"),
    )


def _build_proofs(manifest: Manifest, leaves: DataFrame, *extra_cols: str) -> DataFrame:
    proofs = _propagate_proofs(leaves, manifest.blocks, manifest.shape)
    return proofs.selectExpr(
        "doc_id",
        _SOURCE_SQL,
        "position",
        "leaf",
        "subroot",
        "root",
        "proof",
        *extra_cols,
    )


def _build_blocks_with_proofs(
    nodes: DataFrame,
    max_width: int,
    shape: TreeShape,
    add_top_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build the blocks over ``nodes`` with their proofs. ``add_top_proofs`` handles each tree's top block."""
    blocks = checkpoint(_build_blocks(nodes, shape))
    if max_width <= shape.slots:
        return add_top_proofs(blocks)
    return _propagate_proofs(
        blocks,
        _build_blocks_with_proofs(
            blocks, math.ceil(max_width / shape.slots), shape, add_top_proofs
        ),
        shape,
    )


def _build_root_proofs(subroots: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each source's top block with its proof in the top-level tree over all sources."""

    def add_empty_proof(root_block: DataFrame) -> DataFrame:
        return root_block.withColumns(
            {"proof": F.array().cast(PROOF_TYPE), "root": F.col("digest")}
        )

    num_sources = subroots.count()
    nodes = with_row_number(
        subroots.select("tree", "digest"), [], ["tree"], "nth"
    ).selectExpr(
        "tree AS own_tree",
        "'' AS tree",
        "nth - 1 AS position",
        f"{num_sources}L AS width",
        "digest",
    )
    proofs = _propagate_proofs(
        nodes,
        _build_blocks_with_proofs(nodes, num_sources, shape, add_empty_proof),
        shape,
    )
    return subroots.join(
        proofs.selectExpr("own_tree AS tree", "proof", "digest AS subroot", "root"),
        "tree",
    )


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into blocks and reduce each block to one digest, keeping the intermediate ``levels``.

    A node is a ``digest`` at a ``position`` among the ``width`` nodes of one level of its ``tree``.
    Output blocks have the same columns. Only a tree's top block stops early, once one node is left.
    """

    def hash_level(level: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(level), F.lit(shape.arity))
        return F.transform(
            starts, lambda start: _combine_digests(F.slice(level, start, shape.arity))
        )

    def append_level(levels: Column, node_span: Column) -> Column:
        extended = F.concat(levels, F.array(hash_level(F.element_at(levels, -1))))
        return F.when(F.col("width") > node_span, extended).otherwise(levels)

    slots = nodes.groupBy(
        "tree", "width", F.expr(f"position div {shape.slots}").alias("block")
    ).agg(
        F.expr(
            f"map_from_entries(collect_list(struct(int(position % {shape.slots}), digest))) AS slots"
        )
    )
    initial_levels = F.expr(
        "array(transform(sequence(0, size(slots) - 1), slot -> slots[slot]))"
    )
    slots_per_node = F.array(
        *(F.lit(shape.arity**level) for level in range(shape.block_levels))
    )
    return slots.withColumn(
        "levels", F.aggregate(slots_per_node, initial_levels, append_level)
    ).selectExpr(
        "tree",
        "block AS position",
        f"(width - 1) div {shape.slots} + 1 AS width",
        "element_at(levels, -1)[0] AS digest",
        "levels",
    )


def _propagate_proofs(
    nodes: DataFrame, blocks: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add each node's roots and proof: its siblings within its block, followed by the block's own proof."""

    def get_siblings(level: Column, height: Column) -> Column:
        index = F.floor(
            F.col("position") % shape.slots / F.pow(F.lit(shape.arity), height)
        ).cast("int")
        offset = index % shape.arity
        before = F.slice(level, index - offset + 1, offset)
        after = F.slice(level, index + 2, shape.arity - 1 - offset)
        return F.struct(before.alias("before"), after.alias("after"))

    renames = {"position": "block", "levels": "around", "proof": "above"}
    nodes_with_block = nodes.withColumn("block", F.expr(f"position div {shape.slots}"))
    joined = nodes_with_block.join(
        blocks.drop("width", "digest").withColumnsRenamed(renames), ["tree", "block"]
    )
    in_block_proof = F.transform(
        F.expr("slice(around, 1, size(around) - 1)"), get_siblings
    )
    return joined.withColumn("proof", F.concat(in_block_proof, "above")).drop(
        *renames.values()
    )
