"""Tests for parsers, surrogate keys and rounding. The malformed inputs are synthetic."""

import hashlib
from datetime import date

from pyspark.sql import functions as F

from playtide.functions import markup, parsing
from playtide.functions.clock import utc_day
from playtide.functions.keys import timestamp_key_sql, surrogate_key
from playtide.functions.numbers import rounded_ratio, sorted_median
from tests.rows import collect_by_key, make_df, parse_utc, collect_sorted_rows


def assert_maps_values(spark, transform, expected: dict, dtype: str = "STRING"):
    input_df = make_df(spark, "text STRING", [(text,) for text in expected])
    typed_df = input_df.withColumn("x", F.col("text").cast(dtype))
    assert (
        collect_by_key(typed_df.withColumn("y", transform("x")), "text", "y")
        == expected
    )


def test_finite_number_accepts_signs_and_padding_and_rejects_non_finite_values(spark):
    valid = {" 1.5 ": 1.5, "+3": 3.0, "-.5": -0.5, "2e3": 2000.0, "7.": 7.0}
    invalid = [
        "-",
        "n/a",
        "1,200.5",
        "",
        "NaN",
        "Infinity",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        None,
    ]
    assert_maps_values(spark, parsing.finite_number, valid | dict.fromkeys(invalid))


def test_long_month_requires_full_name_and_year(spark):
    valid = {"March 2020": date(2020, 3, 1), "dECEMBER 1999": date(1999, 12, 1)}
    invalid = [
        "Mar 2020",
        "March  2020",
        "March 20",
        " March 2020",
        "March 2020\n",
        "Brumal 2020",
    ]
    assert_maps_values(spark, parsing.long_month, valid | dict.fromkeys(invalid))


def test_two_digit_years_pivot_at_69(spark):
    valid = {
        "Sep-68": date(2068, 9, 1),
        "SEP-69": date(1969, 9, 1),
        "jan-00": date(2000, 1, 1),
    }
    assert_maps_values(
        spark, parsing.short_month, valid | dict.fromkeys(["Sept-25", "Sep-2025", None])
    )


def test_store_date_rejects_invalid_dates(spark):
    valid = {"5 Mar, 2020": date(2020, 3, 5), "29 FEB, 2020": date(2020, 2, 29)}
    invalid = ["31 Feb, 2021", "Mar 5, 2020", "Coming soon", "5 March, 2020", ""]
    assert_maps_values(spark, parsing.store_date, valid | dict.fromkeys(invalid))


def test_iso_instant_applies_offset_and_requires_full_date(spark):
    valid = {
        "2020-03-05T00:04:11+01:00": parse_utc("2020-03-04 23:04:11"),
        "2020-03-05T00:04:11.250Z": parse_utc("2020-03-05 00:04:11.25"),
    }
    invalid = ["2020", "18:04:11", "now", "2020-02-31T00:00:00Z"]
    assert_maps_values(spark, parsing.iso_instant, valid | dict.fromkeys(invalid))


def test_json_must_be_well_formed_and_match_top_level_type(spark):
    valid = {
        '{"a": 1, "b": "x"}': '{"a":1,"b":"x"}',
        ' {"a": [1], "b": "x", "c": 3}\n': '{"b":"x"}',
        '{"a": 1, "a": 2}': '{"a":2}',
    }
    invalid = [
        '{"a": 1, "b"',
        '{"a": 1} x',
        '{"a":1},{"a":2}',
        "{'a': 1}",
        "[]",
        "null",
        "",
        None,
    ]
    assert_maps_values(
        spark,
        lambda text: F.to_json(
            parsing.parse_complete_json(text, "STRUCT<a INT, b STRING>")
        ),
        valid | dict.fromkeys(invalid),
    )


def test_cell_extraction_strips_tags_and_padding_and_decodes_entities_once(spark):
    expected = {
        '<td title="a>b">\n <i>x</i> y </td><TD></TD>': ["x y", ""],
        "<td>&#43;1&#x25;&nbsp;<td>&amp;lt;&lt;b&gt;": ["+1%", "&lt;<b>"],
        "<td>&percnt;&#128512;&nothing;&#99999999; & 1 < 2</td>": [
            "%😀&nothing;&#99999999; & 1 < 2"
        ],
        "<!-- <td>a</td> --><script>'<td>'</script><tdx>b</tdx>": [],
        f"<td>{'<b>x</b> ' * 20_000}</td>": [" ".join("x" * 20_000)],
    }
    assert_maps_values(
        spark,
        lambda html: markup.extract_element_texts(
            markup.strip_hidden_content(html), "td"
        ),
        expected,
    )


def test_surrogate_keys_format_timestamps_without_trailing_zeros(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    expected = {
        "2026-09-24 16:05:07.120": md5("7|2026-09-24 16:05:07.12+00"),
        "2026-09-24 16:05:00": md5("7|2026-09-24 16:05:00+00"),
        None: None,
    }
    assert_maps_values(
        spark,
        lambda ts: surrogate_key("7", timestamp_key_sql(ts)),
        expected,
        "TIMESTAMP",
    )


def test_utc_day_rolls_over_at_midnight_including_before_epoch(spark):
    expected = {
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
        "2020-01-01 23:59:59.999999": date(2020, 1, 1),
        "2020-01-02 00:00:00": date(2020, 1, 2),
    }
    assert_maps_values(spark, utc_day, expected, "TIMESTAMP")


def test_ratios_round_half_up(spark):
    pairs_df = make_df(
        spark, "a BIGINT, b BIGINT", [(1005, 1000), (1, 8), (1, 3), (1, 0)]
    )
    assert collect_sorted_rows(pairs_df.select(rounded_ratio("a", "b", 2))) == [
        (0.13,),
        (0.33,),
        (1.01,),
        (None,),
    ]


def test_median_of_even_length_array_averages_middle_values(spark):
    arrays_df = make_df(
        spark, "a ARRAY<DOUBLE>", [([1.0],), ([1.0, 2.0, 4.0, 9.0],), ([],)]
    )
    assert collect_sorted_rows(arrays_df.select(sorted_median("a"))) == [
        (1.0,),
        (3.0,),
        (None,),
    ]
