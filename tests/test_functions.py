"""Tests for column expressions on hand-picked and generated inputs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegauge.functions import dates, names, values
from lakegauge.functions.numbers import stable_mean, decimal_text
from lakegauge.functions.traits import Trait, value_traits
from lakegauge.lake import with_column_names
from tests.awkward import VALUE_POOLS
from tests.brute_force import text
from tests.helpers import assert_same_rows


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = spark.createDataFrame([(item,) for item in inputs], f"item {data_type}")
    return [row[0] for row in df.select(function(F.col("item"))).collect()]


def normalized(spark, headers):
    files = spark.createDataFrame(
        [(header,) for header in headers], "header_names array<string>"
    )
    return [row.column_names for row in with_column_names(files).collect()]


def expected_traits(value):
    trait_flags = {
        "NUMBER": text.is_number(value),
        "INTEGER": text.integer(value) is not None,
        "INT32": text.is_int32(value),
        "INT64": text.is_int64(value),
        "UINT64": text.is_integer_in_range(value, 0, 2**64),
        "TRUTH": text.is_truth(value),
        "LETTERS": value.isalpha(),
        text.date_kind(value): True,
    }
    return sum(trait for trait in Trait if trait_flags.get(trait.name))


def test_duplicate_and_blank_headers_get_first_available_name(spark):
    headers = [
        ["a", "a", "", "A", "a.1"],
        ["a", "a", "a"],
        [None, "Unnamed: 0", "NA"],
        [],
    ]
    assert normalized(spark, headers) == [
        ["a", "a.2", "Unnamed: 2", "A", "a.1"],
        ["a", "a.1", "a.2"],
        ["Unnamed: 0", "Unnamed: 0.1", "NA"],
        [],
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "a.1", "a.2", "a.1.1", "", None, "Unnamed: 1"]),
            max_size=9,
        ),
        min_size=40,
    )
)
def test_header_normalization_matches_sequential_reference(spark, headers):
    assert normalized(spark, headers) == list(map(text.column_names, headers))


def test_traits_match_reference_for_boundary_and_mutated_values(spark):
    rng = random.Random(1)
    boundaries = [
        sign * 2**bits + offset
        for bits in (31, 63, 64)
        for sign in (1, -1)
        for offset in (-1, 0)
    ]
    samples = [value for pool in VALUE_POOLS for value in pool] + list(
        map(str, boundaries)
    )
    samples += [digit * length for digit in "129" for length in range(1, 41)]
    for value in samples * 10:
        i = rng.randint(0, len(value))
        samples.append(
            value[:i] + rng.choice("0159+-.: eE\ni") + value[i + rng.randint(0, 1) :]
        )
    actual = evaluate_column_function(spark, value_traits, samples)
    assert dict(zip(samples, actual, strict=True)) == {
        v: expected_traits(v) for v in samples
    }


def test_decimal_text_uses_shortest_representation(spark):
    rng = random.Random(2)
    numbers = [
        0.0,
        20.0,
        1 / 3 * 100,
        0.001,
        0.00025,
        0.0001,
        2.5e-05,
        1e-05,
        1e-10,
        1e7,
        1.25e14,
    ]
    for _ in range(3000):
        count, total = (round(10 ** rng.uniform(0, 11)) for _ in range(2))
        numbers.append(count / total * 100)
    assert evaluate_column_function(spark, decimal_text, numbers, "double") == list(
        map(repr, numbers)
    )


def test_stable_mean_handles_cancellation_overflow_and_tiny_values(spark):
    groups = [
        [2.0**63, 5.0, -(2.0**63), 0.5],
        [1.7e308, 1.6e308],
        [1e-300, 3e-300],
        [0.7, 0.6],
    ]
    numbers = spark.createDataFrame(
        enumerate(groups), "group int, numbers array<double>"
    )
    exploded = numbers.select("group", F.explode("numbers").alias("number"))
    assert_same_rows(
        exploded.groupBy("group").agg(stable_mean(F.col("number"))),
        enumerate([1.375, 1.65e308, 2e-300, 0.65]),
    )


def test_only_complete_date_formats_without_repeated_fields_are_usable(spark):
    usable = ["yyyyMMdd", "dd.MM.yyyy ss", "HH:mm MM/dd/yyyy"]
    unusable = [
        "yyyy-MM",
        "yy-MM-dd",
        "yyyy-MM-ddTHH",
        "yyyy-MM-dd dd",
        "yyyy-MMMM-dd",
        "yyyyMMdd\n",
    ]
    assert (
        evaluate_column_function(spark, dates.is_usable_format, usable + unusable)
        == [True] * 3 + [False] * 6
    )


def test_parse_with_format_requires_valid_timestamps_and_exact_widths(spark):
    fmt = "dd/MM/yyyy HH:ss"
    samples = [
        "09/03/2025 02:30",
        "29/02/2023 01:00",
        "01/01/2024 24:00",
        "01/01/2024 23:60",
    ]
    samples += [
        "1/01/2024 01:000",
        "01/01/0000 01:00",
        "+1/01/2024 01:00",
        "10/10/1582 00:00",
    ]
    actual = evaluate_column_function(
        spark, lambda value: dates.parse_with_format(value, F.lit(fmt)), samples
    )
    assert actual == [text.parse_datetime(sample, fmt) for sample in samples]
    assert len(text.present(actual)) == 2


def test_join_form_ignores_only_spaces_ascii_case_and_leading_zeros(spark):
    cases = {
        " 007 ": "7",
        "000": "0",
        "0A": "0a",
        "ÉB": "Éb",
        "\t1": "\t1",
        "  ": "",
        "-01": "-01",
    }
    assert evaluate_column_function(spark, values.join_form, cases) == list(
        cases.values()
    )


def test_parses_schema_and_table_from_path(spark):
    def parse_path(path):
        return F.array(*names.parse_table_path(path).values())

    assert evaluate_column_function(
        spark, parse_path, ["x/s/t/a.csv", "t/a.csv", "a.csv"]
    ) == [
        ["s", "t", "a.csv"],
        ["DEFAULT_SCHEMA", "t", "a.csv"],
        ["DEFAULT_SCHEMA", "DEFAULT_TABLE", "a.csv"],
    ]
