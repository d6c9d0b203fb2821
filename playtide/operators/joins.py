"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.operators.frames import estimate_size_bytes

NUM_SALTS = 32

# Size estimates are based on compressed files; rows take several times more space in memory.
EXPANSION_FACTOR = 8
HASH_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return EXPANSION_FACTOR * estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def split_by_keys(
    df: DataFrame, other_df: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other_df`` and rows that cannot.

    ``candidate_keys`` holds lists of key columns, finest-grained first. The split uses the first whose
    distinct hashes, counted approximately, fit the broadcast threshold. If none fits, every row is
    treated as a possible match.
    """
    key_hashes = [F.xxhash64(*key_cols) for key_cols in candidate_keys]
    distinct_counts = other_df.agg(*map(F.approx_count_distinct, key_hashes)).first()
    for key_hash, distinct_count in zip(key_hashes, distinct_counts, strict=True):
        if distinct_count * HASH_BYTES <= _get_broadcast_threshold(df):
            hashes_df = F.broadcast(
                other_df.select(key_hash.alias("_listed")).distinct()
            )
            join_condition = key_hash == F.col("_listed")
            return df.join(hashes_df, join_condition, "left_semi"), df.join(
                hashes_df, join_condition, "left_anti"
            )
    return df, df.limit(0)


def prefilter_by_broadcast(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Use a broadcast semi join to drop the rows that a later join to ``keys_df`` would drop.

    If ``keys_df`` is too large to broadcast, ``df`` is returned unfiltered, so that join is still needed.
    """
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner join on ``join_key`` without sending all rows of a hot key to one task.

    If ``lookup_df`` is small enough, it is broadcast and ``df`` is not shuffled. Otherwise it is
    replicated once per salt, and ``df`` is salted by ``spread_by``, a column that varies within a key.
    The result is then not partitioned by ``join_key``, so a later aggregation still pre-aggregates
    before its own shuffle, and AQE can still split any partitions that remain skewed after salting.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key)
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), {num_salts})")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {num_salts - 1}))")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
