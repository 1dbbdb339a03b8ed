"""End-to-end tests for crawl jobs and their output files, using real directory trees."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lakegauge import Connection
from lakegauge.operators.profile import STATISTICS, typed_cells
from lakegauge.plans.ingest import scan_folder
from lakegauge.plans.overlap_crawl import crawl_overlap
from lakegauge.plans.profile_crawl import crawl_profiles
from lakegauge.queries.registry import QUERIES
from lakegauge.sinks.reports import write_manifest
from lakegauge.sources.manifest import REQUIRED_FIELDS, read_manifest
from lakegauge.sources.tables import read_table
from tests.brute_force import landed, raw
from tests.brute_force.data import group_by, load
from tests.helpers import (
    NO_COALESCE_CONF,
    assert_same_documents,
    assert_same_rows,
    read_documents,
    read_text,
    settings,
    write_tree,
)

EDGE_CASES_CSV = """\
id,id_gap,padded,price,name,phrase,code,flag,flag_gap,hired,blank,token
1,1,1,1.5,Ann,a b,A1,True,True,2020-01-31,,NA
2,,01,2,José,cd,B2,false,,2021-02-28,,null
3,3,2,1e3,Bob,ef,,TRUE,False,2022-03-31,,x
"""
SHOP_FILES = {
    "shop/customers/a.csv": "id,name\n1,Ann\n2,Bob\n",
    "shop/customers/b.csv": "name,id,tier\nCy,3,gold\n",
    "shop/orders/a.csv": "cust,note\n1,\n1,\n1,\n1,\n03,\n,\n",
}
MANIFEST_HEADER = "NOTE,SCHEMA_NAME,TABLE_NAME,COLUMN_NAME,DATA_TYPE,TYPE_LENGTH\n"


def create_shop_with_manifest(tmp_path, entries, header=MANIFEST_HEADER):
    write_tree(
        tmp_path,
        {
            "manifest.csv": header
            + "".join(f",shop,{entry},INT,9\n" for entry in entries)
        },
    )
    connection = Connection.local(write_tree(tmp_path / "lake", SHOP_FILES))
    return replace(connection, manifest_path=str(tmp_path / "manifest.csv"))


def test_column_profiles_match_expected_statistics(spark, tmp_path, output):
    connection = Connection.local(
        write_tree(tmp_path / "lake", {"qa/edge/a.csv": EDGE_CASES_CSV})
    )
    yes, no = True, False
    assert_same_rows(
        crawl_profiles(spark, connection, output).select("column_name", *STATISTICS),
        [
            ("id", "int64", 3, 0, yes, no, yes, no, no, 1),
            ("id_gap", "float64", 3, 1, no, no, yes, no, no, 1),
            ("padded", "int64", 2, 0, yes, no, no, no, no, 2),
            ("price", "float64", 3, 0, yes, no, yes, no, no, 3),
            ("name", "VARCHAR", 3, 0, no, yes, yes, no, no, 4),
            ("phrase", "VARCHAR", 3, 0, no, no, yes, no, no, 3),
            ("code", "VARCHAR", 3, 1, no, no, yes, no, yes, 2),
            ("flag", "bool", 2, 0, yes, no, no, no, no, 5),
            ("flag_gap", "BOOLEAN", 3, 1, no, no, yes, no, no, 5),
            ("hired", "VARCHAR", 3, 0, no, no, yes, yes, yes, 10),
            ("blank", "float64", 1, 3, no, yes, no, no, no, 0),
            ("token", "VARCHAR", 2, 2, no, yes, no, no, yes, 1),
        ],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        crawl_profiles(spark, connection, output)


def test_crawl_publishes_profiles_documents_and_rejects(
    spark, awkward_tables, awkward_tree, output
):
    data = load(awkward_tables)
    profiles = crawl_profiles(spark, Connection.local(awkward_tree), output)
    assert_same_rows(profiles, raw.process_table(data))
    readable_files = raw.parse_readable_files(raw.filter_csv_files(raw.contents(data)))
    assert_same_documents(
        f"{output}/documents", map(landed.profile_document, readable_files)
    )
    rejects = [row for row in raw.catalog_files(data) if row[1] != "ok"]
    assert_same_documents(
        f"{output}/rejects", [{"file_path": r[0], "status": r[1]} for r in rejects]
    )


def test_remote_crawl_decodes_latin_1_and_does_not_leak_credentials(
    spark, awkward_tables, awkward_tree, output
):
    # The host and credentials are dummy values.
    credentials = {
        "host": "files.invalid",
        "port": 21,
        "username": "crawler",
        "password": "made-up-secret",
    }
    connection = Connection("FTP", "/", **credentials, mount_point=awkward_tree)
    profiles = crawl_profiles(spark, connection, output)
    assert_same_rows(profiles, raw.process_table_remote(load(awkward_tables)))
    assert "made-up-secret" not in read_text(f"{output}/documents") + read_text(
        f"{output}/rejects"
    )


def test_manifest_selects_columns_from_last_file_in_manifest_order(
    spark, tmp_path, output
):
    manifest_entries = [
        "orders,cust",
        "customers,name",
        "customers,ghost",
        "customers,id",
        "customers,name",
    ]
    profiles = crawl_profiles(
        spark, create_shop_with_manifest(tmp_path, manifest_entries), output
    )
    assert_same_rows(
        profiles.select(
            "file_path", "entry_no", "filtered", "column_name", "distinct_row_count"
        ),
        [
            ("shop/orders/a.csv", 0, True, "cust", 3),
            ("shop/customers/b.csv", 0, True, "name", 1),
            ("shop/customers/b.csv", 1, True, "id", 1),
            ("shop/customers/b.csv", 2, True, "name", 1),
        ],
    )
    documents = {
        doc["table_name"]: doc for doc in read_documents(f"{output}/documents")
    }
    assert list(documents["orders"]) == ["schema_name", "table_name", "columns"]
    assert list(documents["orders"]["columns"][0]) == ["column_name", *STATISTICS]
    assert [c["column_name"] for c in documents["customers"]["columns"]] == [
        "name",
        "id",
        "name",
    ]


def test_manifest_with_no_matches_falls_back_to_all_columns(spark, tmp_path, output):
    profiles = crawl_profiles(
        spark, create_shop_with_manifest(tmp_path, ["Orders,note", "missing,x"]), output
    )
    files = raw.parse_readable_files(
        {path: content.encode() for path, content in SHOP_FILES.items()}
    )
    assert_same_rows(
        profiles.select("file_path", "entry_no", "column_name", "filtered"),
        [
            (file.key, *entry, False)
            for file in files
            for entry in enumerate(file.names)
        ],
    )
    assert_same_documents(f"{output}/documents", map(landed.profile_document, files))


def test_invalid_or_missing_manifest_fails_before_writing_output(
    spark, tmp_path, output
):
    connection = create_shop_with_manifest(
        tmp_path, [], header="SCHEMA_NAME,TABLE_NAME,COLUMN_NAME\n"
    )
    with pytest.raises(ValueError, match="lacks DATA_TYPE, TYPE_LENGTH"):
        crawl_profiles(spark, connection, output)
    with pytest.raises(FileNotFoundError, match="No manifest"):
        crawl_profiles(
            spark, replace(connection, manifest_path=str(tmp_path / "none.csv")), output
        )
    assert not Path(output).exists()


def test_manifest_round_trips_across_part_files(spark, awkward_tables, output):
    with settings(spark, NO_COALESCE_CONF):
        write_manifest(
            read_table(spark, awkward_tables, "manifest_lines"), ["line_no"], output
        )
    assert len(list(Path(output).glob("part-*"))) > 1
    lines = read_manifest(spark, Connection.local(output).tree())
    assert_same_rows(
        lines.select("line_no", *REQUIRED_FIELDS),
        raw.scan_manifest(load(awkward_tables)),
    )


def test_cell_types_are_inferred_per_file(spark, awkward_tables, awkward_tree, output):
    lake = scan_folder(spark, Connection.local(awkward_tree), output).lake()
    assert_same_rows(
        typed_cells(lake, "file_path"), raw.scan_csv_typed(load(awkward_tables))
    )


def test_overlap_report_matches_expected_output(spark, tmp_path, output):
    comparisons = crawl_overlap(
        spark, write_tree(tmp_path / "lake", SHOP_FILES | {"shop/x": "a"}), output
    )
    assert comparisons.count() == 6
    assert read_text(f"{output}/report").startswith(
        "\ncomparison_count:1\nFirst Table :customers\nSecond Table:orders\n"
        "column 1:id\ncolumn 2:cust\nForward Matching percentage :33.33333333333333\n"
        "Reverse Matching percentage :20.0\n\ncomparison_count:2\n"
    )
    assert read_documents(f"{output}/rejects") == [
        {"file_path": "shop/x", "status": "stray"}
    ]


def test_overlap_report_is_ordered_across_part_files(
    spark, awkward_tables, awkward_tree, output
):
    expected = raw.crawl_overlap(load(awkward_tables))
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(crawl_overlap(spark, awkward_tree, output), expected)
    blocks = [landed.report_block(row) for row in expected]
    expected_report = "".join(f"\n{block}\n" for block in blocks)
    assert read_text(f"{output}/report").split("\n") == expected_report.split("\n")


def test_documents_are_written_per_request(spark, awkward_tables, output):
    summaries = QUERIES["process_requests"](spark, awkward_tables, output).collect()
    docs_by_request = group_by(
        read_documents(f"{output}/documents"), lambda row: row["request_id"]
    )
    for summary in summaries:
        request_docs = [row["document"] for row in docs_by_request[summary.request_id]]
        assert len(request_docs) == (summary.document_count or 0)
        assert sum(len(doc["columns"]) for doc in request_docs) == (
            summary.column_entries or 0
        )
        assert all(("record_count" in doc) != summary.filtered for doc in request_docs)
    assert "made-up-secret" not in read_text(f"{output}/documents")


def test_every_record_is_accepted_or_quarantined(spark, awkward_tables, output):
    quarantined = QUERIES["manifest_quarantine"](spark, awkward_tables, output)
    quarantined_keys = {(row.file_id, row.row_no) for row in quarantined.collect()}
    assert_same_rows(
        spark.read.parquet(f"{output}/records").select(
            "file_id", "row_no", "field_values", "outcome"
        ),
        [
            (
                file.key,
                row_no,
                fields,
                "quarantined" if (file.key, row_no) in quarantined_keys else "accepted",
            )
            for file in load(awkward_tables).files
            for row_no, fields in file.raw.items()
        ],
    )


def test_pii_labels_are_written_per_table_using_custom_rules(
    spark, awkward_tables, output
):
    rules = {
        "value_rules": {"TICKET": "^k0-"},
        "name_rules": {"MONEY": ["Amount"]},
        "min_share": 1,
    }
    QUERIES["pii_labels"](spark, awkward_tables, output, **rules)
    labels_csv = read_text(f"{output}/labels/schema_name=linked/table_name=events")
    assert list(csv.reader(labels_csv.splitlines())) == [
        ["Column Name", "PII Label"],
        ["key", "TICKET"],
        ["day", "None"],
        ["amount", "MONEY"],
    ]
