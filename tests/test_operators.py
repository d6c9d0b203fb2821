"""Tests for the generic DataFrame operators against brute-force reference results."""

import random
import statistics
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtide.operators import dedup, frames, ranking, timeseries
from playtide.operators.joins import skew_safe_join
from playtide.operators.median import aggregate_with_median
from playtide.session import materialize, session_settings
from tests.rows import (
    BROADCAST_THRESHOLD_KEY,
    collect_by_key,
    day,
    make_df,
    parse_utc,
    collect_sorted_rows,
)

fast_settings = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def test_deduplicate_by_key_sorts_nulls_last_and_keeps_null_key(spark):
    df = make_df(
        spark,
        "k INT, v INT",
        [(1, None), (1, 3), (1, 2), (None, 5), (None, 4), (2, None)],
    )
    assert collect_sorted_rows(dedup.deduplicate_by_key(df, ["k"], ["v"])) == [
        (1, 2),
        (2, None),
        (None, 4),
    ]
    assert collect_sorted_rows(dedup.deduplicate_by_key(df, ["k"], ["v DESC"])) == [
        (1, 3),
        (2, None),
        (None, 5),
    ]


def test_merge_by_priority_selects_whole_rows(spark):
    primary_df = make_df(spark, "k INT, v INT", [(1, None)])
    fallback_df = make_df(spark, "v INT, k INT", [(9, 1), (7, 2), (8, 2)])
    assert collect_sorted_rows(
        dedup.merge_by_priority([primary_df, fallback_df], ["k"], ["v DESC"])
    ) == [(1, None), (2, 8)]


@fast_settings
@given(
    st.lists(
        st.tuples(
            st.integers(1, 2),
            st.sampled_from(
                [-3600, -300, -0.5, 0, 1, 300, 301, 3300, 3600, 86100, 86400]
            ),
            st.none() | st.integers(-2, 3),
            st.sampled_from("abc"),
        ),
        min_size=30,
        max_size=120,
    ),
    st.sampled_from([1, 5, 60]),
)
def test_deduplicate_samples_matches_brute_force_for_aligned_and_unaligned_timestamps(
    spark, samples, step_minutes
):
    epoch = parse_utc("1970-01-01")
    rows = [(k, epoch + timedelta(seconds=s), v, file) for k, s, v, file in samples]
    non_null_rows = sorted(
        (row for row in rows if row[2] is not None), key=lambda row: (row[3], row[2])
    )
    expected = sorted({row[:2]: row for row in non_null_rows}.values())
    df = make_df(spark, "k INT, t TIMESTAMP, v BIGINT, file STRING", rows).repartition(
        3
    )
    assert (
        collect_sorted_rows(
            dedup.deduplicate_samples(df, "k", "t", "v", ["file DESC"], step_minutes)
        )
        == expected
    )


def test_deduplicate_samples_rejects_step_that_does_not_divide_an_hour(spark):
    with pytest.raises(ValueError):
        dedup.deduplicate_samples(spark.range(1), "id", "id", "id", [], step_minutes=7)


@pytest.mark.parametrize("accuracy", [10, 50_000])
def test_median_is_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        "odd": [rng.lognormvariate(0, 3) for _ in range(2001)],
        "even": [rng.gauss(0, 1) for _ in range(3000)],
        "two_heaps": [0.0] * 1000 + [10.0] * 1000,
        "mostly_equal": [1.0] * 900 + [rng.random() for _ in range(600)],
        "single": [4.0],
        None: [1.0, 2.0],
    }
    rows = [(name, v) for name, values in groups.items() for v in [*values, None]] + [
        ("none", None)
    ]
    df = materialize(make_df(spark, "g STRING, v DOUBLE", rows).repartition(7))
    result_df = aggregate_with_median(
        df, ["g"], "v", "m", F.max("v").alias("top"), accuracy=accuracy
    )
    expected = {
        name: (statistics.median(values), max(values))
        for name, values in groups.items()
    }
    assert collect_by_key(result_df, "g", "m", "top") == expected | {
        "none": (None, None)
    }


def test_with_rank_is_correct_across_range_partitions_with_skewed_groups_and_ties(
    spark,
):
    df = spark.range(120_000, numPartitions=6).selectExpr(
        "id",
        "nullif(least(id % 7, 2), 0) AS g",
        "IF(id % 3 = 0, 0, hash(id) % 5000) AS v",
    )
    ranked_df = ranking.with_rank(df, ["g"], "v", "id", "rank")
    comparison_df = ranked_df.selectExpr(
        "rank = rank() OVER (PARTITION BY g ORDER BY v DESC) AS is_right"
    )
    assert collect_sorted_rows(comparison_df.groupBy("is_right").count()) == [
        (True, 120_000)
    ]


def test_with_row_number_works_without_partition_keys(spark):
    numbered_df = ranking.with_row_number(
        spark.range(80_000, numPartitions=5), [], ["id DESC"], "place"
    )
    assert collect_sorted_rows(
        numbered_df.selectExpr("id + place AS total").groupBy("total").count()
    ) == [(80_000, 80_000)]


def test_top_n_and_select_median_row(spark):
    df = make_df(spark, "g INT, v INT", [(1, 4), (1, None), (1, 1), (1, 3), (2, 9)])
    assert collect_sorted_rows(ranking.top_n(df, 2, ["v DESC"])) == [
        (1, 2, 9),
        (2, 1, 4),
    ]
    assert collect_sorted_rows(ranking.select_median_row(df, ["g"], ["v"])) == [
        (1, 3),
        (2, 9),
    ]


def test_date_spine_flags_missing_days_and_stops_at_end_date(spark):
    df = make_df(
        spark, "k INT, d DATE, v INT", [(1, day(0), 5), (1, day(2), 6), (2, day(9), 7)]
    )
    filled_rows = [
        (1, day(0), 5, False),
        (1, day(1), None, True),
        (1, day(2), 6, False),
    ]
    assert collect_sorted_rows(timeseries.date_spine(df, ["k"], "d")) == [
        *filled_rows,
        (2, day(9), 7, False),
    ]
    bounded_spine_df = timeseries.date_spine(df, ["k"], "d", F.lit(day(3)))
    assert collect_sorted_rows(bounded_spine_df) == [
        *filled_rows,
        (1, day(3), None, True),
    ]


def test_forward_fill_handles_columns_independently(spark):
    df = make_df(
        spark,
        "k INT, t INT, a INT, b INT",
        [(1, 1, 1, None), (1, 2, None, 2), (2, 3, None, 3)],
    )
    filled_df = timeseries.forward_fill(df, ["k"], "t", ["a", "b"])
    assert collect_sorted_rows(filled_df) == [
        (1, 1, 1, None),
        (1, 2, 1, 2),
        (2, 3, None, 3),
    ]


@fast_settings
@given(
    st.sets(
        st.tuples(st.integers(1, 2), st.integers(-40, 110)), min_size=20, max_size=60
    ),
    st.sets(
        st.tuples(st.integers(1, 3), st.integers(-40, 70), st.integers(0, 70)),
        min_size=3,
    ),
)
def test_join_days_to_intervals_matches_brute_force_range_join(spark, points, spans):
    days = [(k, day(n)) for k, n in points]
    intervals = [(k, day(start), day(start + length)) for k, start, length in spans]
    joined_df = timeseries.join_days_to_intervals(
        make_df(spark, "k INT, d DATE", days),
        make_df(spark, "k INT, a DATE, b DATE", intervals),
        ["k"],
        "d",
        ("a", "b"),
    )
    expected = [
        (k, d, a, b)
        for k, d in days
        for interval_key, a, b in intervals
        if k == interval_key and a <= d <= b
    ]
    assert collect_sorted_rows(joined_df) == sorted(expected)


def test_find_long_gaps_returns_only_gaps_strictly_above_threshold(spark):
    times = ["00:10:00", "00:50:00", "03:50:00", "06:50:00.000001"]
    df = make_df(
        spark, "k INT, t TIMESTAMP", [(1, parse_utc(f"2026-01-01 {t}")) for t in times]
    )
    gaps_df = timeseries.find_long_gaps(df, ["k"], "t", hours=3)
    assert collect_sorted_rows(gaps_df, "gap_start") == [
        (parse_utc("2026-01-01 03:50"),)
    ]


def test_combine_single_rows_and_fill_missing_labels(spark):
    left_df = make_df(spark, "a INT", [(1,)])
    right_df = make_df(spark, "b STRING, c INT", [("x", None)])
    assert collect_sorted_rows(frames.combine_single_rows(left_df, right_df)) == [
        (1, "x", None)
    ]
    counts_df = make_df(spark, "label STRING, n BIGINT", [("y", 2), ("unlisted", 1)])
    filled_df = frames.fill_missing_labels(counts_df, "label", ["x", "y"], ["n"])
    assert collect_sorted_rows(filled_df) == [("x", 1, 0), ("y", 2, 2)]


@pytest.mark.parametrize("limit", ["-1", "10MB"])
def test_skew_safe_join_distributes_hot_key_with_or_without_broadcast(spark, limit):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS k"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS k", "-id AS v")
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: limit, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = skew_safe_join(skewed_df, lookup_df, "k", spread_by="id")
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 25_000
    assert max(partition_sizes) < 7_500
