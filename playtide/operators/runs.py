"""Bit-packed encoding of integer samples into runs, reducing shuffle size to a byte or two per sample.

Aggregating rows into runs in Spark would need an extra shuffle and hold a whole split in memory.
Instead, NumPy encodes bounded batches of rows, and Spark decodes the runs after the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playtide.functions.clock import MICROS_PER_HOUR
from playtide.functions.columns import all_not_null, aliased_columns

ROWS_AT_A_TIME = 250_000

# For gaps longer than this many steps, starting a new run is cheaper than storing the empty slots.
MAX_RUN_GAP = 16

# A run covers ``_hours`` hours from ``_start``. Each of its ``_words`` packs the same slot of consecutive
# hours, using ``_bits`` bits per value: 0 for a missing sample, otherwise ``value - _least + 1``.
RUN_SCHEMA = "_start BIGINT, _hours INT, _bits INT, _least BIGINT, _words ARRAY<BIGINT>"


def encode_runs(
    df: DataFrame, timestamp_col: str, value: str, step_micros: int
) -> DataFrame:
    """Encode samples at ``step_micros`` intervals as one row per run, dropping null timestamps and values.

    A run lies within one UTC day, and its samples match on all other columns. It starts in the hour of its
    first sample, at the samples' offset from the step boundary. Duplicates within a batch may be reduced to
    the highest value. The result is correct for any row order, but clustered input produces longer runs.
    Evaluate it inside ``narrow_row_batch_scope``.
    """
    group_df = df.drop(timestamp_col, value)
    steps_per_hour = MICROS_PER_HOUR // step_micros
    micros_per_day = 24 * MICROS_PER_HOUR
    group_cols = group_df.columns
    schema = StructType(
        [*group_df.schema.toNullable(), *StructType.fromDDL(RUN_SCHEMA)]
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        micros = batch[timestamp_col].to_numpy()
        values = batch[value].to_numpy()
        group_codes = (
            batch[name].dictionary_encode("encode").indices.to_numpy()
            for name in reversed(group_cols)
        )
        # Values in a run share their upper 32 bits, so the deltas between them cannot overflow.
        run_keys = np.stack(
            [*group_codes, micros // micros_per_day, micros % step_micros, values >> 32]
        )
        sort_idx = np.lexsort((micros, *run_keys[::-1]))
        run_keys = run_keys.take(sort_idx, axis=1)
        micros = micros[sort_idx]
        gaps = np.diff(micros)
        is_run_start = np.r_[
            True,
            (run_keys[:, 1:] != run_keys[:, :-1]).any(axis=0)
            | (gaps > MAX_RUN_GAP * step_micros),
        ]
        distinct_idx = np.flatnonzero(is_run_start | np.r_[True, gaps != 0])
        values = np.maximum.reduceat(values[sort_idx], distinct_idx)
        sort_idx, micros, is_run_start = (
            sort_idx[distinct_idx],
            micros[distinct_idx],
            is_run_start[distinct_idx],
        )

        first_idx = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        start_micros = (
            micros[first_idx]
            - micros[first_idx] % MICROS_PER_HOUR // step_micros * step_micros
        )
        min_values = np.minimum.reduceat(values, first_idx)
        hour_idx, slot_idx = np.divmod(
            (micros - start_micros[run_ids]) // step_micros, steps_per_hour
        )
        deltas = values - min_values[run_ids] + 1
        hour_counts = np.maximum.reduceat(hour_idx, first_idx).astype(np.int32) + 1
        bit_widths = np.frexp(np.maximum.reduceat(deltas, first_idx))[1]
        offsets = (
            np.r_[0, np.cumsum((hour_counts - 1) // (64 // bit_widths) + 1)]
            * steps_per_hour
        )
        word_idx, lane_idx = np.divmod(hour_idx, (64 // bit_widths)[run_ids])
        words = np.zeros(offsets[-1], np.int64)
        np.add.at(
            words,
            offsets[run_ids] + word_idx * steps_per_hour + slot_idx,
            deltas << lane_idx * bit_widths[run_ids],
        )
        run_arrays = [
            *map(pa.array, (start_micros, hour_counts, bit_widths, min_values)),
            pa.ListArray.from_arrays(offsets, words),
        ]
        return pa.record_batch(
            [
                *(batch[name].take(sort_idx[first_idx]) for name in group_cols),
                *run_arrays,
            ],
            schema.names,
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            if (row_count := row_count + len(batch)) >= ROWS_AT_A_TIME:
                yield encode_batch(pa.concat_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield encode_batch(pa.concat_batches(buffer))

    bigint_cols = aliased_columns(
        **{
            timestamp_col: f"unix_micros({timestamp_col})",
            value: f"CAST({value} AS BIGINT)",
        }
    )
    samples_df = df.filter(all_not_null(timestamp_col, value)).select(
        *group_cols, *bigint_cols
    )
    return samples_df.mapInArrow(encode_partition, schema)


def decode_runs_to_hours(
    runs_df: DataFrame, step_micros: int, value_type: str
) -> DataFrame:
    """Decode each run, without a shuffle, into hourly rows with ``_start`` and one ``_value_<slot>`` per step."""
    steps_per_hour = MICROS_PER_HOUR // step_micros
    bit_position_cols = aliased_columns(
        _word=f"CAST(_hour DIV (64 DIV _bits) * {steps_per_hour} AS INT)",
        _shift="CAST(_hour % (64 DIV _bits) * _bits AS INT)",
        _mask="shiftleft(1L, _bits) - 1",
    )
    delta_exprs = (
        f"shiftrightunsigned(get(_words, _word + {slot}), _shift) & _mask"
        for slot in range(steps_per_hour)
    )
    value_exprs = (
        f"CAST(_least + (nullif({delta_expr}, 0L) - 1) AS {value_type})"
        for delta_expr in delta_exprs
    )
    return (
        runs_df.selectExpr("*", "explode(sequence(0, _hours - 1)) AS _hour")
        .select("*", *bit_position_cols)
        .select(
            *runs_df.drop(*StructType.fromDDL(RUN_SCHEMA).names).columns,
            *aliased_columns(_start=f"_start + _hour * {MICROS_PER_HOUR}L"),
            *aliased_columns(
                **{
                    f"_value_{slot}": value_expr
                    for slot, value_expr in enumerate(value_exprs)
                }
            ),
        )
    )
