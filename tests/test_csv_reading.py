"""Tests for directory listing and for whole-file and block-based CSV reads."""

import random
import subprocess
import sys
from functools import partial

import pyarrow as pa
import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakegauge import Connection
from lakegauge.operators.profile import profile_files
from lakegauge.plans.ingest import scan_folder
from lakegauge.plans.profile_crawl import FILE_PROFILE_COLUMNS
from lakegauge.sources import tasks
from lakegauge.sources.blocks import compute_block_ranges
from lakegauge.sources.csv_files import StoredScan, TreeScan
from lakegauge.sources.listing import (
    filter_csv_files,
    find_inaccessible_folders,
    build_table_inventory,
)
from lakegauge.sources.transports import LocalTransport
from lakegauge.sources.tree import FileTree
from tests.brute_force import raw
from tests.brute_force.data import load
from tests.helpers import assert_same_rows, read_documents, write_tree

# Synthetic fragments for generating deliberately malformed CSV input.
CSV_FRAGMENTS = [
    b"a",
    b"1",
    b" ",
    b",",
    b'"',
    b'""',
    b',"',
    b'"\n',
    b"\n",
    b"\n",
    b"\r",
    b"\r\n",
    b"\xc3\xa9",
]


@pytest.fixture(scope="module")
def scrambled_files():
    rng = random.Random(3)
    prefixes = [
        b"",
        b"\xef\xbb\xbf",
        b"\n \n",
        *[b"a,b,c,d,e,f\n"] * 4,
        b'\xef\xbb\xbf"a\n",,,,\n',
    ]
    return {
        f"s/t/{i}.csv": rng.choice(prefixes)
        + b"".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(40)))
        + rng.choice([*[b""] * 9, b"\xff"])
        for i in range(400)
    }


def assert_scan_matches_brute_force(scan, files, encoding):
    expected = {
        path: raw.scan(path, content, encoding) for path, content in files.items()
    }
    assert_same_rows(
        scan.files.select("file_path", "status", "column_names", "record_count"),
        [
            (p, status, f and f.names, f and len(f.records))
            for p, (status, f) in expected.items()
        ],
    )
    assert_same_rows(
        scan.text_records(),
        [
            (f.key, *record)
            for _, f in expected.values()
            if f
            for record in f.records.items()
        ],
    )


@pytest.mark.parametrize(
    ("encoding", "block_bytes"),
    [("utf-8", 1), ("utf-8", 7), ("utf-8", 4096), ("latin-1", 16)],
)
def test_scan_results_are_independent_of_block_size(
    spark, tmp_path, scrambled_files, encoding, block_bytes
):
    tree = Connection.local(write_tree(tmp_path, scrambled_files)).tree()
    scan = TreeScan(tree, tree.list_files(spark), encoding, block_bytes)
    assert_scan_matches_brute_force(scan, scrambled_files, encoding)


@pytest.mark.parametrize(
    ("encoding", "block"), [("utf-8", 1000), ("utf-8", 2), ("latin-1", 1)]
)
def test_stored_scan_matches_brute_force(spark, scrambled_files, encoding, block):
    files_df = spark.createDataFrame(
        scrambled_files.items(), "file_path string, file_bytes binary"
    )
    assert_scan_matches_brute_force(
        StoredScan(files_df, encoding, block), scrambled_files, encoding
    )


def test_reads_fields_spanning_multiple_blocks(spark, tmp_path):
    files = {
        "s/t/a.csv": b'a,b\n"'
        + b'x""\n' * 100_000
        + b'",'
        + b"y" * 300_000
        + b"\n1,2\n"
    }
    tree = Connection.local(write_tree(tmp_path, files)).tree()
    scan = TreeScan(tree, tree.list_files(spark), block_bytes=20_000)
    assert_scan_matches_brute_force(scan, files, "utf-8")


def test_small_and_large_files_are_profiled_consistently(spark, tmp_path):
    large_csv = "a,b\n" + "".join(f'{n % 9000:05},"x\n{n}"\n' for n in range(30_000))
    files = {"s/t/long.csv": large_csv.encode(), "s/t/short.csv": b"a\n1\n01\n"}
    tree = Connection.local(write_tree(tmp_path, files)).tree()
    files_df = spark.createDataFrame(
        files.items(), "file_path string, file_bytes binary"
    )
    for scan in (
        TreeScan(tree, tree.list_files(spark), block_bytes=50_000),
        StoredScan(files_df),
    ):
        assert len(scan.lake().parts()) == 2
        assert_same_rows(
            profile_files(scan.lake()).select(FILE_PROFILE_COLUMNS),
            raw.profile_rows(files),
        )


def test_block_size_is_bounded_even_with_unclosed_quote(spark, tmp_path):
    files = {
        "closed.csv": "a,b\n" + '1,"x\ny\nz"\n' * 3000,
        "open.csv": 'a\n"' + "line\n" * 6000,
    }
    tree = Connection.local(write_tree(tmp_path, files)).tree()
    blocks = compute_block_ranges(
        tree, tree.list_files(spark), "UTF-8", 1000, tasks=3
    ).collect()
    assert sum(block.end - block.start for block in blocks) == sum(
        map(len, files.values())
    )
    assert max(block.end - block.start for block in blocks) < 1020


def test_multi_pass_listing_is_complete(spark, awkward_tables, awkward_tree):
    listing = Connection.local(awkward_tree).tree().list_files(spark, budget=1)
    assert_same_rows(
        filter_csv_files(listing), raw.list_csv_files(load(awkward_tables))
    )
    assert_same_rows(
        build_table_inventory(listing), raw.list_lake_tables(load(awkward_tables))
    )


def test_permission_denied_paths_are_reported_and_skipped(spark, tmp_path):
    class RestrictedTransport(LocalTransport):
        def entries(self, folder):
            if folder.endswith("locked"):
                raise PermissionError(folder)
            return super().entries(folder)

        def read(self, path, start, length):
            if path.endswith("locked.csv"):
                raise PermissionError(path)
            return super().read(path, start, length)

    files = dict.fromkeys(
        ["s/locked/a.csv", "s/t/locked.csv", "s/t/open.csv"], "a\n1\n"
    )
    tree = FileTree(RestrictedTransport, write_tree(tmp_path, files))
    listing = tree.list_files(spark)
    scan = TreeScan(tree, filter_csv_files(listing), block_bytes=2)
    assert_same_rows(find_inaccessible_folders(listing), [("s/locked", "denied")])
    assert_same_rows(scan.rejects(), [("s/t/locked.csv", "denied")])
    assert_same_rows(scan.text_records(), [("s/t/open.csv", 1, ["1"])])


def test_task_retries_do_not_drop_or_duplicate_records(
    spark, tmp_path, scrambled_files
):
    class FlakyTransport(LocalTransport):
        def __exit__(self, *exc_info):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("dropped")

    tree = FileTree(FlakyTransport, write_tree(tmp_path, scrambled_files))
    scan = TreeScan(tree, tree.list_files(spark), block_bytes=20)
    assert_scan_matches_brute_force(scan, scrambled_files, "utf-8")


def test_read_fails_if_file_is_deleted_between_passes(spark, tmp_path):
    tree = Connection.local(write_tree(tmp_path, {"a.csv": "a\n1\n"})).tree()
    scan = TreeScan(tree, tree.list_files(spark))
    (tmp_path / "a.csv").unlink()
    with pytest.raises(PySparkException, match="a.csv changed while it was being read"):
        scan.text_records().collect()


def test_missing_root_is_reported(spark, tmp_path, output):
    assert scan_folder(
        spark, Connection.local(tmp_path / "nowhere"), output
    ).files.isEmpty()
    assert read_documents(f"{output}/rejects") == [
        {"file_path": "", "status": "missing"}
    ]


def test_reads_257_mib_field_without_truncation(spark, tmp_path):
    size = 257 * 1024**2
    content = (
        b"id,body\n" + b"1,a\n" * 500 + b"2," + b"x" * size + b"\n" + b"3,b\n" * 501
    )
    tree = Connection.local(write_tree(tmp_path, {"a.csv": content})).tree()
    scan = TreeScan(tree, tree.list_files(spark))
    assert_same_rows(scan.files.select("status", "record_count"), [("ok", 1002)])
    by_length = scan.text_records().groupBy(F.octet_length(F.col("field_values")[1]))
    assert_same_rows(
        by_length.agg(F.count("*"), F.min("row_no")), [(1, 1001, 1), (size, 1, 501)]
    )


def test_oversized_record_error_includes_file_name(tmp_path):
    block = {"file_path": "a.csv", "start": 7, "end": 2**31 + 7}
    with pytest.raises(ValueError, match="a.csv has a record after byte 7"):
        list(
            tasks.fetch(LocalTransport(), write_tree(tmp_path, {"a.csv": "a"}), [block])
        )


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_slow_source_is_read_correctly_from_cached_copy(
    spark, tmp_path, scrambled_files, block_bytes
):
    tree = FileTree(LocalTransport, write_tree(tmp_path, scrambled_files), is_slow=True)
    scan = TreeScan(tree, tree.list_files(spark), block_bytes=block_bytes)
    assert_scan_matches_brute_force(scan, scrambled_files, "utf-8")


def test_rejects_unsupported_encoding(spark):
    with pytest.raises(ValueError, match="Unsupported encoding"):
        StoredScan(
            spark.createDataFrame([], "file_path string, file_bytes binary"), "utf-16"
        )


def test_tasks_run_without_package_installed(tmp_path):
    root = write_tree(tmp_path, {"s/a.csv": "a\n"})
    schema = pa.schema({"file_path": pa.string()})
    task = tasks.make_arrow_mapper(
        LocalTransport, root, partial(tasks.walk, budget=9), schema
    )
    payload = cloudpickle.dumps(
        (task, pa.record_batch([[""]], schema), tasks.fetch, tasks.probe_quotes)
    )
    script = (
        "import pickle, sys; sys.modules['lakegauge'] = None;"
        "task, batch, *_ = pickle.load(sys.stdin.buffer); print(next(task([batch])).to_pylist())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, timeout=60
    )
    assert stdout.decode().strip() == "[{'file_path': 's/a.csv'}]"
