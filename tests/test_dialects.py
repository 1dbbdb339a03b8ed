"""Round-trip tests for CSV dialect detection. All file contents are synthetic."""

import csv
import io
import random

from lakegauge.queries.registry import QUERIES
from lakegauge.sources.dialects import DELIMITERS, SniffedScan
from lakegauge.sources.tables import read_table
from tests.helpers import assert_same_rows, read_documents


def create_scan(spark, files):
    return SniffedScan(
        spark.createDataFrame(files.items(), "file_path string, file_bytes binary")
    )


def test_csv_writer_output_round_trips(spark):
    def generate_field():
        return "".join(rng.choices('aé1 ,;|\t"\n', [9, 9, 9, 2, 2, 2, 2, 2, 1, 1], k=4))

    rng, files, expected = random.Random(3), {}, []
    for file_index in range(120):
        delimiter = rng.choice(DELIMITERS)
        encoding = rng.choice(["UTF-8", "ISO-8859-1"])
        header = [
            f"é{column_index}{generate_field()}"
            for column_index in range(rng.randint(2, 5))
        ]
        records, buffer = [
            [generate_field() for _ in header] for _ in range(8)
        ], io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, delimiter=delimiter, quoting=quoting).writerows(
            [header, *records]
        )
        files[f"s/t/{file_index}.csv"] = buffer.getvalue().encode(encoding)
        file_metadata = (f"{file_index}.csv", delimiter, encoding, header)
        expected += [(*file_metadata, *record) for record in enumerate(records, 1)]
    lake = create_scan(spark, files).lake()
    detected_dialects = lake.files.select(
        "file_id", "file_name", "delimiter", "encoding", "column_names"
    )
    assert_same_rows(
        detected_dialects.join(lake.records, "file_id").drop("file_id"), expected
    )


def test_handles_ambiguous_and_invalid_files(spark):
    files = {
        "decimal commas": b"net, EUR;tax\n1,5;0,3\n2,0;0,4\n",
        "two that fit": b"a|b|c;d\n1|2|3;4\n",
        "one column": b"note\nx;y\n",
        "header only": b"\xef\xbb\xbfa\tb",
        "too wide": b"a;b\n1;2\n1;2;3\n",
        "nothing": None,
    }
    scan = create_scan(spark, files)
    assert_same_rows(
        scan.lake().files.select("file_path", "column_names"),
        [
            ("decimal commas", ["net, EUR", "tax"]),
            ("two that fit", ["a", "b", "c;d"]),
            ("one column", ["note"]),
            ("header only", ["a", "b"]),
        ],
    )
    assert_same_rows(scan.rejects(), [("too wide", "malformed"), ("nothing", "empty")])


def test_every_partner_file_is_profiled_or_rejected(spark, medium_tables, output):
    profiles = QUERIES["profile_partner_files"](spark, medium_tables, output).collect()
    profiled_paths = {row.file_path for row in profiles}
    rejected_paths = {row["file_path"] for row in read_documents(f"{output}/rejects")}
    input_paths = read_table(spark, medium_tables, "partner_files").select("file_path")
    assert_same_rows(input_paths, zip([*profiled_paths, *rejected_paths]))
    assert len(rejected_paths) < len(profiled_paths) / 4
    assert {row.delimiter for row in profiles} == set(DELIMITERS)
