"""Queries that run each corpus operator on a full table in ``data_dir``, replacing texts and token ids with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.llm import bpe, packing, vector_search
from playtide.llm.alignment import align_tokenizations
from playtide.llm.execution import checkpoint
from playtide.llm.jaccard_join import jaccard_groups
from playtide.llm.license_scan import scan_licenses
from playtide.llm.line_dedup import dedup_lines
from playtide.llm.minhash_dedup import minhash_groups
from playtide.llm.quality_classifier import classify_documents
from playtide.llm.quality_rules import apply_rules
from playtide.llm.substring_dedup import dedup_substrings
from playtide.llm.suffix_dedup import dedup_by_suffix_array
from playtide.session import configure


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a weakly supervised classifier and flag whether it is kept."""
    return classify_documents(read_table(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and line counts and the quality rules it fails."""
    results_df = apply_rules(read_table(spark, data_dir))
    return results_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_stop_words", "n_lines"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 4,096 tokens and return each chunk's position."""
    chunks_df = packing.chunk_documents(read_table(spark, data_dir))
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by inner product for every 100th vector id, excluding self-matches."""
    vectors = checkpoint(
        vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and return counts and a digest of each remaining text."""
    irregular_whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = F.trim(
        F.regexp_replace("text", irregular_whitespace_pattern, " ")
    )
    return dedup_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to token ids, decode it again, and return the token count and both digests."""
    return bpe.decode(bpe.encode(read_table(spark, data_dir))).select(
        "doc_id",
        F.expr(f"length(ids) div {bpe.ID_BYTES}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in an earlier document, and return counts and a digest of each remaining text."""
    return dedup_lines(read_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings, and return counts and a digest of each remaining text."""
    return dedup_by_suffix_array(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir))


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.8 on word bigrams and flag the ones to keep."""
    return minhash_groups(read_table(spark, data_dir), shingle_words=2)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the alignment links by corpus frequency."""
    alignment = align_tokenizations(read_table(spark, data_dir))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    groups_df = alignment.groups().withColumn("groups_sha256", digest).drop("groups")
    return groups_df.join(
        alignment.link_scores(alignment.pair_counts()), "doc_id"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
