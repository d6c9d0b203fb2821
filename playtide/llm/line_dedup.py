"""Line deduplication: keep shared lines, such as menus and footers, only in the first document."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.llm.corpus import deduplicate_by_id, bind_once, select_texts
from playtide.llm.execution import checkpoint, skew_join_aggregate
from playtide.llm.words import WHITESPACE

HASH_COLS = ["hash_high", "hash_low"]


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop each duplicate line from all documents that contain it, except the one with the smallest id.

    Lines are compared after trimming whitespace and lowercasing A-Z. A normalized line is a duplicate
    if it has at least ``min_length`` code points and appears in at least ``min_documents`` documents.
    Returns ``doc_id``, ``n_lines`` (before dropping), ``dropped_lines`` (zero-based positions) and
    ``text``, which holds the remaining lines unchanged.

    The line-level shuffle carries only 128-bit hashes and positions, with partial aggregation in each
    task. Very frequent lines are spread across tasks to handle skew. Texts are shuffled once, by
    ``doc_id``.

    A null or empty text counts as one empty line, and long texts are not truncated. Lines repeated
    only within a single document are kept. Missing and duplicate ids are handled by
    ``corpus.deduplicate_by_id``. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_texts(deduplicate_by_id(docs))
    lines = checkpoint(_hash_lines(texts, min_length))
    duplicate_lines = (
        lines.groupBy(*HASH_COLS)
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("doc_id").alias("keeper"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    dropped_lines = (
        skew_join_aggregate(lines, duplicate_lines, HASH_COLS)
        .filter("doc_id != keeper")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("position")).alias("dropped_lines"))
    )
    all_lines = F.split("text", "\n")
    positions = F.col("dropped_lines")
    deduplicated_text = bind_once(
        all_lines, lambda doc_lines: _remove_lines_at(doc_lines, positions)
    )
    return texts.join(dropped_lines, "doc_id", "left").select(
        "doc_id",
        F.size(all_lines).cast("long").alias("n_lines"),
        F.coalesce(positions, F.array()).alias("dropped_lines"),
        F.when(positions.isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    line = F.col("line")
    # lower() is several times faster than translate() and gives the same result for ASCII lines.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
        .filter(F.length(line) >= min_length)
        .withColumn("key", key)
        .select(
            "doc_id",
            "position",
            *(
                F.xxhash64(F.lit(seed), "key").alias(name)
                for seed, name in enumerate(HASH_COLS)
            ),
        )
    )


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
