"""Tests for format inference and column rename detection against hand-computed results."""

from datetime import datetime

from lakegauge.operators import drift, formats
from tests.helpers import assert_same_rows, create_test_lake


def test_date_inference_accepts_sentinel_dates_and_rejects_ids(spark):
    columns = {
        "valid_to": ["2024-01-31", "2024-06-30", "0001-01-01", "9999-12-31"],
        "compact": ["20240131", "20240630", "20241231", "99991231"],
        "ids": ["10010101", "10010102", "10010103", "20010104"],
    }
    lake = create_test_lake(spark, {"s/t/f": [list(columns), *zip(*columns.values())]})
    max_date = datetime(9999, 12, 31)
    assert_same_rows(
        formats.infer_date_formats(lake).drop("schema_name", "table_name"),
        [
            ("valid_to", 4, 4, "yyyy-MM-dd", datetime(1, 1, 1), max_date, False),
            ("compact", 4, 4, "yyyyMMdd", datetime(2024, 1, 31), max_date, False),
        ],
    )


def test_detects_wrong_delimiters_in_malformed_files_and_outside_quotes(spark):
    files = {
        "decimal commas": b"id;price\n1;2,50\n",
        "quoted": b'"id";"price, net";"a;b"\n1;"2;50";x\n2;3\n',
        "tabs": b"\n \na\tb\n",
        "commas": b'a,"b;c;d"\n1,2\n',
        "one quoted field": b'"a;b"\n1\n',
        "undecodable": b"a;b\n\xff;1\n",
        "no bytes": None,
    }
    files_df = spark.createDataFrame(
        files.items(), "file_path string, file_bytes binary"
    )
    assert_same_rows(
        formats.detect_wrong_delimiters(files_df),
        [
            ("decimal commas", ";", 2, 1, 1.0),
            ("quoted", ";", 3, 2, 0.5),
            ("tabs", "\t", 2, 0, 0.0),
        ],
    )


def test_renamed_column_maps_to_at_most_one_new_name(spark):
    headers = {
        "s/inserted/1": ["id", "Name"],
        "s/inserted/2": ["id", "zip", "name"],
        "s/twins/1": ["A b", "town"],
        "s/twins/2": ["a_b", "ab"],
    }
    lake = create_test_lake(spark, {path: [header] for path, header in headers.items()})
    assert_same_rows(
        drift.detect_renamed_columns(lake).select(
            "table_name", "old_name", "new_name", "evidence"
        ),
        [
            ("inserted", "Name", "name", "spelling"),
            ("twins", "A b", "a_b", "spelling"),
            ("twins", "town", "ab", "position"),
        ],
    )
