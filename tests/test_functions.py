"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import json
from datetime import date, datetime, timedelta, timezone

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, parse_json

from shelfmark.functions import csv_values, json_values, times
from shelfmark.functions.text import fold, words
from shelfmark.functions.values import null_safe_isin, usable_price
from tests.support import create_df

# This local time falls in a daylight saving gap, so it doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def evaluate(spark, expression, values, data_type="STRING"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_maps(spark, expression, cases, data_type="STRING"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_iso_timestamps_parse_to_utc(spark):
    cases = {
        "2024-03-10": datetime(2024, 3, 10),
        "2024-03-10T02:30:00": DST_GAP_TIMESTAMP,
        "2024-03-10 02:30": DST_GAP_TIMESTAMP,
        "2024-03-10T02:30:00Z": DST_GAP_TIMESTAMP,
        "2024-03-10T08:00:00+05:30": DST_GAP_TIMESTAMP,
        "2024-03-10T08:00:00+0530": DST_GAP_TIMESTAMP,
        "2024-03-10T04:30+02": DST_GAP_TIMESTAMP,
        "2024-03-09T19:30:00.25-07:00": DST_GAP_TIMESTAMP.replace(microsecond=250_000),
        "2024-03-10T02:00:00.123456789-00:30": DST_GAP_TIMESTAMP.replace(
            microsecond=123_456
        ),
        "20240310T023000Z": DST_GAP_TIMESTAMP,
    }
    assert_maps(spark, times.parse_iso_timestamp, cases)


def test_invalid_timestamps_parse_to_null(spark):
    texts = [
        "2024",
        "2024-1-2",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01T24:00:00",
        "2024-01-01Z",
    ]
    texts += [
        "2024-01-01T00:00:00 UTC",
        "2024-01-01T00:00:00+25:00",
        " 2024-01-01",
        "2024-01-01\n",
    ]
    assert_maps(
        spark, times.parse_iso_timestamp, dict.fromkeys([*texts, "now", "", None])
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    later = DST_GAP_TIMESTAMP + timedelta(microseconds=120)
    cases = {
        DST_GAP_TIMESTAMP: "2024-03-10T02:30:00.000000Z",
        later: "2024-03-10T02:30:00.000120Z",
    }
    assert_maps(
        spark, times.format_iso_timestamp, {**cases, None: None}, "TIMESTAMP_NTZ"
    )
    assert_maps(
        spark, times.epoch_micros, {later: 1_710_037_800_000_120}, "TIMESTAMP_NTZ"
    )
    assert_maps(
        spark, times.week_start, {DST_GAP_TIMESTAMP: date(2024, 3, 4)}, "TIMESTAMP_NTZ"
    )


def test_instant_converts_aware_datetime_to_utc(spark):
    timestamp = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert (
        spark.range(1).select(times.instant(timestamp)).first()[0] == DST_GAP_TIMESTAMP
    )


def test_month_range_crosses_year_boundary():
    months = times.month_range(date(2023, 11, 30), date(2024, 1, 2))
    assert months == [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1)]


def test_parse_json_requires_single_well_formed_value(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{"a":2}',
        "1,2",
        "1]",
        "[1,]",
        "{'a':1}",
        "NaN",
        " ",
    ]
    cases = {
        ' {"b": 3.0, "a": "\\u00e9"} ': '{"a":"é","b":3}',
        "null": "null",
    } | dict.fromkeys(malformed)
    assert_maps(
        spark,
        lambda text: json_values.to_canonical_json(json_values.parse_json(text)),
        cases,
    )


def test_parse_json_array_requires_single_well_formed_array(spark):
    invalid = [
        "[1] x",
        "[1][2]",
        "[1",
        "[1,]",
        "['a']",
        "[NaN]",
        '{"a":1}',
        "null",
        "[1]}",
        "",
    ]
    cases = {" [] ": 0, '[null, {"a": []}, "x"]': 3} | dict.fromkeys(invalid)
    assert_maps(
        spark, lambda text: array_size(json_values.parse_json_array(text)), cases
    )


def test_extracts_json_text_and_type(spark):
    texts = ['"null"', "null", "1002", "1.50", "1e2", "true", '{"b": 1, "a": 2}', "[]"]
    text_values = evaluate(
        spark, lambda text: json_values.json_text(json_values.parse_json(text)), texts
    )
    assert text_values == [
        "null",
        None,
        "1002",
        "1.5",
        "100",
        "true",
        '{"a":2,"b":1}',
        "[]",
    ]
    json_types = evaluate(
        spark, lambda text: json_values.json_type(parse_json(text)), texts
    )
    assert json_types == [
        "string",
        "null",
        "number",
        "number",
        "number",
        "boolean",
        "object",
        "array",
    ]


def test_json_numbers_are_canonicalised(spark):
    big_int = "1234567890" * 5
    representations = {
        "3": ["3", "3.0", "3e0", "0.3E+1", "300e-002"],
        "-150": ["-1.5E2"],
        "0": ["-0", "0e9", "-0.0", "0." + "0" * 50],
        "0.0000001": ["1e-7", "0.0000001"],
        "12.5": ["1.25e1", "12.5" + "0" * 50],
        big_int: [big_int, f"{big_int}.0", f"0.{big_int}e50"],
        "1" + "0" * 999: ["1e999"],
        "12e4999": ["1.2e5000"],
        '["1e3",1000,true]': ['["1e3", 1e3 ,true]'],
        None: ["01e3", "1e", "{1e99:1}", "[1e3 1e3]", "+1e3", '["1e3 ]'],
    }
    cases = {
        text: canonical
        for canonical, texts in representations.items()
        for text in texts
    }
    assert_maps(
        spark, lambda text: json_values.json_text(json_values.parse_json(text)), cases
    )
    assert_maps(
        spark,
        lambda text: json_values.json_type(json_values.parse_json(text)),
        {big_int: "number"},
    )
    assert_maps(
        spark,
        lambda text: json_values.json_double(json_values.parse_json(text)),
        {big_int: float(big_int)},
    )


def test_keys_are_sorted_by_code_point(spark):
    value = {
        key: {"😀": 10**40, "Ａ": key}
        for key in ["😀", "Ａ", "\uffff", "\uffff!", "\uffff😀", "z"]
    }
    cases = {
        json.dumps(value): json.dumps(
            value, sort_keys=True, ensure_ascii=False, separators=",:"
        )
    }
    assert_maps(
        spark,
        lambda text: json_values.to_canonical_json(json_values.parse_json(text)),
        cases,
    )


JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**50), 10**50) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=6,
)


@given(st.lists(JSON_VALUES, min_size=40, max_size=60))
def test_canonical_json_round_trips(spark, values):
    texts = [json.dumps(value, indent=1) for value in values]
    canonical = evaluate(
        spark, lambda t: json_values.to_canonical_json(json_values.parse_json(t)), texts
    )
    assert [json.loads(text) for text in canonical] == values


FIELDS = st.lists(st.text('a ,"\r\n\\#é\0', max_size=4), min_size=2, max_size=4)


@given(
    st.lists(FIELDS, min_size=80, max_size=100),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    def to_csv_line(fields):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(fields) for fields in records]
    assert evaluate(spark, csv_values.field_count, lines) == [
        len(fields) for fields in records
    ]
    parsed_records = evaluate(
        spark, lambda line: csv_values.parse_csv_fields(line, 4), lines
    )
    for parsed_fields, fields in zip(parsed_records, records):
        assert list(parsed_fields)[: len(fields)] == [field or None for field in fields]


def test_field_count_is_null_for_malformed_quoting(spark):
    malformed = ['a,"b', 'a,b"', '"a"b,c', ' "a",b', '"a" ,b', 'a,"b""', "a\nb,c"]
    assert_maps(
        spark, csv_values.field_count, dict.fromkeys(malformed) | {",": 2, '""': 1}
    )


def test_parse_price_accepts_only_finite_decimal_numbers(spark):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "-3.": -3.0, "5.033e+01": 50.33, "007": 7.0}
    invalid = [
        "1d",
        "0x10",
        "Infinity",
        "NaN",
        "1e999",
        "1,5",
        "1 5",
        "\t1",
        ".",
        "٣",
        " ",
    ]
    assert_maps(spark, csv_values.parse_price, valid | dict.fromkeys(invalid))


def test_parse_quantity_rounds_half_away_from_zero_within_int64_range(spark):
    valid = {
        "2.5": 3,
        "-2.5": -3,
        "0.4999999999999999999999": 0,
        "1e2": 100,
        "1e-9999999": 0,
    }
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        f"-{2**63}.4": -(2**63),
        f"{2**63 - 1}.5": None,
    }
    assert_maps(
        spark,
        csv_values.parse_quantity,
        valid | boundary_cases | {"1e9999999": None, "x": None},
    )


def test_usable_prices_are_finite_and_positive(spark):
    prices = [0.01, 0.0, -1.0, float("inf"), float("nan"), None]
    assert evaluate(spark, usable_price, prices, "DOUBLE") == [
        True,
        False,
        False,
        False,
        False,
        None,
    ]


def test_null_safe_isin_never_returns_null(spark):
    assert_maps(
        spark,
        lambda _: null_safe_isin("value", ["a"]),
        {"a": True, "b": False, None: False},
    )
    assert_maps(
        spark, lambda _: null_safe_isin("value", [None]), {"a": False, None: True}
    )


def test_text_normalisation_and_tokenisation(spark):
    assert_maps(spark, fold, {" a-ß1 ı": "A1", "工房": ""})
    assert_maps(
        spark, words, {'The "Büro"\N{NO-BREAK SPACE}工房.': ["the", "büro", "工房"]}
    )
