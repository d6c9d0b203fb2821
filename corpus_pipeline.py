"""Turn raw documents into packed training sequences: quality filter, three deduplication stages, packing.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full output.
All but the last preserve the input columns, with ``n_chars`` updated to match the text.
Columns other than ``doc_id`` and ``text`` may be null or have any name, and empty input produces
empty output. No stage truncates long texts: each text is processed in full by a single task, so
task memory grows with text length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtide.functions.columns import with_pushdown_barrier
from playtide.llm import corpus, packing
from playtide.llm.jaccard_join import jaccard_groups
from playtide.llm.line_dedup import dedup_lines
from playtide.llm.quality_classifier import filter_by_quality
from playtide.llm.queries import read_table
from playtide.llm.substring_dedup import dedup_substrings
from playtide.llm.words import WORD_PATTERN
from playtide.session import configure, create_session, new_work_dir
from playtide.sources import filesystem

# A document that retains this fraction or less after deduplication is a duplicate; only its edits remain.
MIN_RETAINED_RATIO = 0.2


class InputMismatchError(ValueError):
    """The output directory contains stage results for a different input."""


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows accepted by a quality classifier trained on these documents.

    Null texts and texts without words are dropped. Long texts are scored on all their words, and
    duplicate rows get the same score.
    """
    configure(spark)
    return filter_by_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in its first document.

    This strips a duplicate document's lines before the next stage can detect it, so a document is
    dropped if it retains at most ``MIN_RETAINED_RATIO`` of its text or has no words left. There is
    no limit on line count or length. From this stage on, rows with a null id are dropped and rows
    with the same id are treated as one document.
    """
    configure(spark)
    return _replace_texts_and_drop_remnants(docs, dedup_lines(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    A text that is null or has no words forms its own group. Long texts are compared on all their shingles.
    """
    configure(spark)
    return corpus.filter_documents(
        docs, jaccard_groups(docs).filter("doc_id = component_id")
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, including earlier in the same document.

    A document is dropped if it retains at most ``MIN_RETAINED_RATIO`` of its text or has no words
    left, which includes null texts.
    """
    configure(spark)
    return _replace_texts_and_drop_remnants(docs, dedup_substrings(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position in a sequence.

    Texts longer than a sequence are split into chunks. A null or empty text yields only the end token.
    """
    configure(spark)
    packed = packing.pack_pieces(packing.chunk_documents(docs))
    return packed.select(
        *("doc_id", "piece", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("sequence_id", "offset", "ids"),
    )


def _replace_texts_and_drop_remnants(
    docs: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    texts = deduplicated.select("doc_id", with_pushdown_barrier("text").alias("text"))
    return corpus.replace_texts(
        docs, texts.filter(F.col("text").rlike(WORD_PATTERN)), MIN_RETAINED_RATIO
    )


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages and return the last one's table.

    Each stage is written as Parquet to ``<output>/<stage>`` and read from there by the next.
    Given the same ``output`` again, a run that was stopped goes on after its last finished stage,
    unless the input files are no longer the same. Without one, the tables go to a new folder under
    ``spark.checkpoint.dir``.
    """
    docs = read_table(spark, sf_dir)
    output = output or new_work_dir(spark, "corpus")
    _register_or_verify_input(spark, output, _input_fingerprint(docs))
    for name, stage in STAGES:
        attempts = filesystem.glob(spark, f"{output}/{name}/attempt-*")
        if not (attempts and filesystem.exists(spark, f"{attempts[-1]}/_SUCCESS")):
            attempts.append(f"{output}/{name}/attempt-{len(attempts):04d}")
            stage(spark, docs, sf_dir).write.parquet(attempts[-1])
        docs = spark.read.parquet(attempts[-1])
    return docs


def _input_fingerprint(docs: DataFrame) -> str:
    """Return a fingerprint that changes when a file of ``docs`` is added, removed, moved or rewritten."""
    files = docs.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    agg_exprs = (
        "min(file_path) AS first_file",
        "count(*) AS files",
        "bit_xor(xxhash64(*)) AS listing_hash",
    )
    return (
        files.distinct()
        .selectExpr(*agg_exprs)
        .select(F.to_json(F.struct("*")))
        .first()[0]
    )


def _register_or_verify_input(spark: SparkSession, output: str, record: str) -> None:
    """Store the input fingerprint in ``output``, or verify that it matches the one already stored."""
    path = f"{output}/input.json"
    if filesystem.exists(spark, path):
        if (stored_record := filesystem.read_text(spark, path)) != record:
            raise InputMismatchError(
                f"{output} holds the stages of {stored_record}, not of {record}"
            )
    elif filesystem.find_last_match(spark, f"{output}/*/attempt-*"):
        raise InputMismatchError(
            f"{output} holds stages, but does not say of which input"
        )
    else:
        filesystem.create_file(spark, path, record.encode())


def main() -> None:
    """Run the pipeline as a job and write the training sequences."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "stages", help="folder for the tables of the stages; name it again to resume"
    )
    parser.add_argument("sequences", help="new folder for the training sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(create_session(), args.data, args.stages)
    ).write.parquet(args.sequences)


if __name__ == "__main__":
    main()
