"""Test column functions against synthetic edge-case strings."""

import csv
import math
from datetime import date, datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from mastwatch.functions import cells, times
from mastwatch.functions.csv_fields import split_fields
from mastwatch.functions.identifiers import node_id_of, site_id_of
from tests.builders import from_arrow

few_examples = settings(max_examples=12, deadline=None, database=None)


def apply(spark, function, values, dtype=pa.string()) -> list:
    df = from_arrow(spark, pa.table({"value": pa.array(list(values), dtype)}))
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, expected: dict, dtype=pa.string()) -> None:
    assert dict(zip(expected, apply(spark, function, expected, dtype))) == expected


def test_parses_numeric_strings(spark):
    numbers = {
        "1,234.5": 1234.5,
        " 57.5 ": 57.5,
        ".5": 0.5,
        "73.": 73,
        "+64": 64,
        "1.2E+02": 120,
    }
    numbers |= {
        "-3": -3,
        "007": 7,
        "inf": math.inf,
        "-INFINITY": -math.inf,
        "1e999": math.inf,
    }
    assert_function_outputs(spark, cells.to_number, numbers)


def test_malformed_values_are_neither_numeric_nor_missing(spark):
    malformed = [
        "1d",
        "7f",
        "0x1p3",
        "1_000",
        "1 234",
        "1.2.3",
        "NAN",
        " N/A",
        " ",
        "5\n",
        "\t5",
        "١٢٣",
    ]
    states = apply(
        spark, lambda cell: cells.classify_cell(cell, cells.to_number(cell)), malformed
    )
    assert set(states) == {"junk"}


def test_recognizes_missing_value_tokens(spark):
    missing = [None, *cells.MISSING_TOKENS]
    assert all(apply(spark, cells.is_missing, missing))
    assert all(apply(spark, cells.may_be_off, missing))
    assert set(apply(spark, cells.to_number, missing)) == {None}


def test_normalizes_negative_zero(spark):
    assert [
        repr(number) for number in apply(spark, cells.to_number, ["-0", "-0.0"])
    ] == ["0.0"] * 2


@few_examples
@given(st.lists(st.text("0019,.eE+- ", max_size=7), min_size=200, max_size=200))
def test_number_parsing_matches_python_and_prefilter_has_no_false_negatives(
    spark, texts
):
    def parse(text):
        try:
            return float(text.replace(",", ""))
        except ValueError:
            return None

    texts += ["1e-999", "9,9e-9,99"]
    numbers = apply(spark, cells.to_number, texts)
    assert numbers == [parse(text) for text in texts]
    for number, is_candidate in zip(numbers, apply(spark, cells.may_be_off, texts)):
        assert is_candidate or number is None or number > 0


def test_kbps_to_mbytes_is_positive_just_above_idle_threshold(spark):
    expected = {
        40.96: 0.0,
        math.nextafter(40.96, 41): 0.01,
        1024.0: 0.12,
        3072.0: 0.38,
        None: None,
    }
    assert_function_outputs(
        spark, cells.kbps_to_mbytes, expected | {math.inf: math.inf}, pa.float64()
    )


def test_exact_int_returns_null_for_lossy_casts(spark):
    expected = {1.0: 1, -(2.0**31): -(2**31), 2.0**31: None, 1.5: None, math.inf: None}
    assert_function_outputs(spark, cells.exact_int, expected, pa.float64())


def test_extracts_site_and_node_ids(spark):
    assert_function_outputs(
        spark,
        site_id_of,
        {"t1234": None, "AB12345": "B1234", "T0001_K0002": "T0001", "": None},
    )
    assert_function_outputs(
        spark,
        node_id_of,
        {"T0001": None, "T0001_K0002L": "K0002L", "É0001L": None, None: None},
    )


def test_parses_hour_labels(spark):
    expected = {
        "202101220530": datetime(2021, 1, 22, 5),
        "2024031002": datetime(2024, 3, 10, 2),
    }
    invalid = [
        "2021012224",
        "2021023000",
        "202101220",
        "total",
        "2021-01-22 05:00:00",
        "0000010100",
    ]
    assert_function_outputs(
        spark, times.hour_label_to_time, expected | dict.fromkeys(invalid)
    )


def test_datetime_parsing_requires_exact_format(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    invalid = [
        "2024-03-10",
        "2024-3-10 2:30:00",
        "2024-03-10 02:30:60",
        "2024-03-10 02:30:00\n",
    ]
    assert_function_outputs(
        spark,
        times.parse_time,
        {"2024-03-10 02:30:00": dst_gap_time} | dict.fromkeys(invalid),
    )
    custom_format_cases = {
        "10/03/2024 02:30": dst_gap_time,
        "30/02/2024 02:30": None,
        "2024-03-10 02:30:00": None,
    }
    assert_function_outputs(
        spark,
        lambda text: times.parse_time(text, "dd/MM/yyyy HH:mm"),
        custom_format_cases,
    )
    assert_function_outputs(
        spark,
        times.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
    )


def test_hour_truncation_handles_dst_and_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 59),
        datetime(1969, 12, 31, 23, 1),
    ]
    expected = {ts: ts.replace(minute=0) for ts in timestamps}
    assert_function_outputs(
        spark,
        lambda ts: times.hour_start(times.hour_number(ts)),
        expected,
        pa.timestamp("us"),
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert_function_outputs(
        spark, split_fields, dict.fromkeys(['"open', 'a,"b"c', '"a" ,b', 'a,"', '"a""'])
    )
    assert_function_outputs(
        spark,
        split_fields,
        {'in"side,a""b, "c"': ['in"side', 'a""b', ' "c"'], ",": ["", ""]},
    )


def test_split_fields_handles_long_fields_and_wide_rows(spark):
    long, wide = apply(
        spark, split_fields, ['"' + 'a"",' * 50_000 + '"', '"a",' * 20_000]
    )
    assert long == ['a",' * 50_000]
    assert wide == ["a"] * 20_000 + [""]


@few_examples
@given(
    st.lists(st.text('ab,"" é\\', min_size=1, max_size=10), min_size=100, max_size=100)
)
def test_split_fields_matches_strict_csv_reader(spark, lines):
    def parse_strict(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    assert apply(spark, split_fields, lines) == [parse_strict(line) for line in lines]
