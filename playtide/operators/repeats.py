"""Duplicate key detection for large tables, without shuffling every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtide.functions.clock import MICROS_PER_MINUTE
from playtide.functions.columns import aliased_columns
from playtide.operators.frames import estimate_task_count

# Candidates are broadcast as hash buckets, so the broadcast stays small however many keys are duplicated.
NUM_BUCKETS = 1 << 20

# Per temporal type: the function that converts it to an integer, and the typical sampling interval.
_TIME_STEPS = {
    "date": ("unix_date", 1),
    "timestamp": ("unix_micros", 5 * MICROS_PER_MINUTE),
}
_HASHABLE_TYPES = {"string", "int", "bigint", *_TIME_STEPS}


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its row count in ``copies``. Null is treated as a regular value.

    For a large table, a hash-based first pass selects candidate rows, and only those are compared in full.
    """
    key_types = [dtype for _, dtype in df.select(*keys).dtypes]
    if _HASHABLE_TYPES.issuperset(key_types) and estimate_task_count(df) > 1:
        df = _find_duplicate_candidates(df, keys, key_types[-1])
    return (
        df.groupBy(*keys).agg(*aliased_columns(copies="count(*)")).filter("copies > 1")
    )


def _find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], last_key_type: str
) -> DataFrame:
    """Return all rows with a duplicated key, plus a few false positives.

    Keys are shuffled as hashes. If the last key column is a date or timestamp, each key is reduced to one
    bit in the bitmap of a 64-step block, whose start includes the value's offset from the step boundary.
    A block with more rows than set bits contains a duplicate.
    """
    *leading_keys, last_key = map(F.col, keys)
    distinct_count = F.lit(1)
    if last_key_type in _TIME_STEPS:
        epoch_function, step = _TIME_STEPS[last_key_type]
        epoch_value = F.call_function(epoch_function, last_key).cast("long")
        slot = F.floor(F.pmod(epoch_value, 64 * step) / step)
        slot_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.coalesce(slot, F.lit(0)).cast("int")
        )
        last_key = epoch_value - slot * step
        distinct_count = F.bit_count(F.bit_or(slot_bit))
    block_hash = F.xxhash64(*leading_keys, last_key)
    blocks_df = df.groupBy(block_hash.alias("_block")).agg(
        (F.count("*") > distinct_count).alias("_has_repeat")
    )
    buckets_df = (
        blocks_df.filter("_has_repeat")
        .select(F.pmod("_block", NUM_BUCKETS).alias("_bucket"))
        .distinct()
    )
    return df.join(
        F.broadcast(buckets_df),
        F.pmod(block_hash, NUM_BUCKETS) == F.col("_bucket"),
        "left_semi",
    )
