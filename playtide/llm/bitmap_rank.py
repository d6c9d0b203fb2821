"""Rank the rows of each group by id without sorting them.

A group's ids are stored in a sparse bitmap that holds only non-empty 64-bit words. Each task sets
the bits for its own rows, and the words are merged with bitwise OR. A rank directory stores the
number of ids before each word. An id's rank is that count plus the popcount of the lower bits.

The directory is a radix tree over pages of words, with as many levels as the id range requires.
No step gathers more than one page, so groups can be arbitrarily large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.llm.execution import checkpoint, skew_join_aggregate
from playtide.operators.ranking import with_row_number

WORD_BITS = 6
PAGE_BITS = 10

# Sentinel word index for null ids. It sorts before the word of the smallest possible id.
_NULL_WORD = -(1 << (63 - WORD_BITS)) - 1
_BIT_INDEX_SQL = f"int(doc_id & {(1 << WORD_BITS) - 1})"


def with_ranks(df: DataFrame, group_col: str, tie_break: str) -> DataFrame:
    """Add ``position``, the zero-based rank by ``doc_id`` within ``group_col``, and ``width``, the group size.

    ``df`` is read more than once, so it should be materialized; ``group_col`` must not be null. The
    bitmap cannot distinguish rows with duplicate or null ids (nulls rank first). Only words that
    contain such rows are sorted, by id and ``tie_break``, in ranges distributed across tasks.
    """
    word = F.expr(f"coalesce(shiftright(doc_id, {WORD_BITS}), {_NULL_WORD}L)")
    keyed = df.withColumns({"word": word, "serial": F.monotonically_increasing_id()})
    words = checkpoint(
        keyed.groupBy(group_col, "word").agg(
            F.expr(f"coalesce(bit_or(shiftleft(1L, {_BIT_INDEX_SQL})), 0) AS bits"),
            F.expr("count(*) AS size"),
        )
    )
    has_ties = F.expr("size > bit_count(bits)")
    min_word, max_word, any_ties = words.agg(
        F.min("word"), F.max("word"), F.bool_or(has_ties)
    ).first()
    entries = words.withColumn("entry", F.col("word") - (min_word or 0))
    directory = _build_rank_directory(
        entries, group_col, (max_word or 0) - (min_word or 0)
    )
    joined = skew_join_aggregate(
        keyed, directory.hint("shuffle_hash"), [group_col, "word"]
    )
    ranked = joined.withColumn(
        "in_word", F.expr(f"bit_count(bits & ~shiftleft(-1L, {_BIT_INDEX_SQL}))")
    )
    if any_ties:
        tied = with_row_number(
            joined.filter(has_ties),
            [group_col, "word"],
            ["doc_id", tie_break, "serial"],
            "nth",
        )
        tied = tied.withColumn("in_word", F.col("nth") - 1).drop("nth")
        ranked = ranked.filter(~has_ties).unionByName(tied)
    return ranked.select(*df.columns, F.expr("before + in_word AS position"), "width")


def _build_rank_directory(
    entries: DataFrame, group_col: str, max_entry: int
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``size`` within each group, and ``width``, the group total."""
    paged = entries.withColumn("page", F.shiftright("entry", PAGE_BITS))
    page_window = f"PARTITION BY {group_col}, page"
    prefix_sums = paged.withColumn(
        "before", F.expr(f"sum(size) OVER ({page_window} ORDER BY entry) - size")
    )
    if not max_entry >> PAGE_BITS:
        return prefix_sums.withColumn(
            "width", F.expr(f"sum(size) OVER ({page_window})")
        )
    pages = paged.groupBy(group_col, F.col("page").alias("entry")).agg(
        F.sum("size").alias("size")
    )
    parent_level = _build_rank_directory(pages, group_col, max_entry >> PAGE_BITS)
    parent_level = parent_level.selectExpr(
        group_col, "entry AS page", "before AS before_page", "width"
    )
    return prefix_sums.join(parent_level, [group_col, "page"]).withColumn(
        "before", F.expr("before + before_page")
    )
