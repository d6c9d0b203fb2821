"""The document schema and shared helpers for the corpus operators.

Operators read only ``doc_id``, an integer, and ``text``, so other input columns cannot collide with
their internal column names. Row-wise operators return a result for every row. Operators that
compare documents require unique ids: see ``deduplicate_by_id``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among rows that share an id, the one whose text sorts last is
    kept. Ids are usually unique, so checking that column first avoids shuffling the texts in the
    common case.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    n_rows, n_distinct_ids = docs.agg(
        F.count("doc_id"), F.count_distinct("doc_id")
    ).first()
    if n_rows == n_distinct_ids:
        return docs
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    ranked = docs.select(F.struct("*").alias("row")).withColumn(
        "n", F.row_number().over(window)
    )
    return ranked.filter("n = 1").select("row.*")


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to decide how finely to partition their work."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def filter_documents(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_to_keep``, with their columns unchanged."""
    deduplicated = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    return deduplicated.join(
        ids_to_keep.select("doc_id"), "doc_id", "left_semi"
    ).select("row.*")


def replace_texts(
    docs: DataFrame, rewritten: DataFrame, min_retained_ratio: float | None = None
) -> DataFrame:
    """Return the documents in ``rewritten`` with their new ``text``, recomputing ``n_chars`` if present.

    If ``min_retained_ratio`` is set, drop documents that retain at most that fraction of their bytes.
    """
    other_columns = F.struct("*").dropFields("text").alias("row")
    original = deduplicate_by_id(docs).select(
        "doc_id", F.octet_length("text").alias("n_bytes"), other_columns
    )
    joined = original.join(rewritten.select("doc_id", "text"), "doc_id")
    if min_retained_ratio is not None:
        joined = joined.filter(
            F.try_divide(F.octet_length("text"), "n_bytes") > min_retained_ratio
        )
    joined = joined.select("row.*", "text")
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a column into a lambda, re-evaluating it for each element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
