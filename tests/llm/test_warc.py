"""WARC round-trip tests. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import itertools
import random
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakegauge.llm import queries, warc
from lakegauge.llm.page_archive import (
    archive_pages,
    summarize_archived_pages,
    extract_page_payloads,
)
from lakegauge.llm.sql import get_report_sql
from lakegauge.llm.warc_streams import (
    Chunk,
    find_member_runs,
    read_chunks,
    write_record,
)
from lakegauge.toolkit import joins
from tests.helpers import (
    NO_BROADCAST_CONF,
    assert_matches_duckdb,
    assert_same_rows,
    settings,
)
from tests.llm.helpers import HUGE_TEXT, EDGE_CASE_ROWS


def sha1(payload):
    return hashlib.sha1(payload).hexdigest()


def header(record_id, length, *fields):
    lines = [
        "WARC/1.0",
        f"warc-record-id: <{record_id}>",
        *fields,
        f"Content-Length: {length}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def record(record_id, block, *fields):
    return header(record_id, len(block), *fields) + block + b"\r\n\r\n"


def create_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns = [
        "payload",
        "content",
        "record_id",
        "original",
        "count",
        "header",
    ]
    return pages.withColumns(dict.fromkeys(conflicting_columns, F.lit("clash")))


def test_page_round_trip_preserves_bytes(spark, output):
    duplicate_html = "é" * 500
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in [*EDGE_CASE_ROWS, (1, HUGE_TEXT)]
    ]
    rows += [
        (page_id, None, duplicate_html)
        for page_id in (None, *range(2000, 3200), 3199, 2000)
    ]
    rows += [(2, "http://a b\r\nPage-ID: 7", warc_like_html), (3, "", warc_like_html)]
    rows += [(4, "http://example.com", "x" * 999), (5, "http://example.com", "x" * 999)]
    with settings(spark, NO_BROADCAST_CONF):
        index = archive_pages(create_pages(spark, rows), output, chunk_bytes=30_001)
        chunks = warc.read_archives(
            warc.splits_from_index(index, 50_000), output, chunk_bytes=65_536
        )
        report = summarize_archived_pages(chunks).drop("url", "record_id")
        expected, payloads = [], {}
        for page_id, _, html in rows:
            payload, original_id = (html or "").encode(), {
                duplicate_html: 3199,
                warc_like_html: 3,
            }.get(html, page_id)
            type_fields = (
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            )
            expected.append((page_id, len(payload), sha1(payload), *type_fields, None))
        assert_same_rows(report, expected)

    for chunk in chunks.collect():
        accumulated = payloads[chunk.record_id] if chunk.chunk_no else b""
        accumulated = payloads[chunk.record_id] = accumulated + chunk.data
        assert (chunk.payload_bytes, chunk.payload_sha1) == (
            len(accumulated),
            sha1(accumulated),
        )
        assert len(chunk.data) <= 65_536
    assert set(payloads.values()) == {(html or "").encode() for *_, html in rows}


def test_index_locates_record_as_gzip_member(spark, output):
    index = archive_pages(
        create_pages(spark, [(i, "http://a", f"p{i}") for i in range(6)]), output
    )
    entry = index.filter(F.col("payload_sha1") == sha1(b"p4"))
    archive, offset, length = entry.select("archive", "offset", "length").first()
    member = gzip.decompress(
        Path(output, archive).read_bytes()[offset : offset + length]
    )
    warc_header, http_header, payload, remainder = member.split(b"\r\n\r\n")
    fields = dict(line.split(b": ") for line in warc_header.split(b"\r\n")[1:])
    assert warc_header.startswith(b"WARC/1.1\r\n") and (payload, remainder) == (
        b"p4",
        b"",
    )
    assert int(fields[b"Content-Length"]) == len(http_header) + 4 + len(payload)
    assert fields[b"WARC-Payload-Digest"] == b"sha1:" + base64.b32encode(
        bytes.fromhex(sha1(b"p4"))
    )
    assert [chunk.data for chunk in warc.read_archives(entry, output).collect()] == [
        b"p4"
    ]


def test_external_and_corrupt_archives_can_be_filtered_and_rewritten(
    spark, tmp_path, output
):
    warcinfo = record("info", b"robots: obey\r\n\r\nmore", "WARC-Type: warcinfo")
    wrong_digest = f"WARC-Payload-Digest: sha1:{sha1(b'other')}"
    files = {
        "plain.warc": warcinfo
        + record("changed", b"text", "WARC-Type: resource", wrong_digest),
        "lone.warc.gz": gzip.compress(
            record("lone", b"", "WARC-Type: revisit", wrong_digest)
        ),
        "cut.warc": record("short", b"0123456789")[:-8],
        "noise.warc.gz": gzip.compress(record("sound", b"abc")) + b"not gzip",
        "empty.warc": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path), 4
    )
    problems = {"<changed>": "altered", "<lone>": "dangling", "<short>": "truncated"}
    problems |= {None: "malformed", "<info>": None, "<sound>": None}
    assert_same_rows(
        summarize_archived_pages(chunks).select("record_id", "problem"),
        problems.items(),
    )

    index = warc.write_archives(
        chunks.filter("record_id IN ('<info>', '<sound>')"), output, 1
    )
    copies = {
        gzip.decompress(Path(output, row.archive).read_bytes())
        for row in index.collect()
    }
    assert copies == {warcinfo, record("sound", b"abc")}


@pytest.mark.parametrize("split_bytes", [997, warc.SPLIT_BYTES])
def test_splits_unindexed_archives_and_isolates_corrupt_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(12)
    members = [
        gzip.compress(record(i, rng.randbytes(rng.randrange(900)))) for i in range(60)
    ]
    nested = gzip.compress(record("outer", b"".join(members)), compresslevel=0)
    corrupt_member = members[3][:12] + bytes(30) + members[3][42:]
    damaged_parts = [
        b"noise",
        *members[:3],
        corrupt_member,
        members[4],
        members[5][:40],
        *members[6:9],
    ]
    stream = b"".join(record(i, rng.randbytes(500)) for i in range(9))
    files = {
        "large.warc.gz": [*members[:30], nested, *members[30:]],
        "damaged.warc.gz": damaged_parts,
        "unaligned.warc.gz": [
            gzip.compress(stream[offset : offset + 70]) for offset in range(0, 6000, 70)
        ],
        "single.warc.gz": [gzip.compress(stream)],
        "plain.warc": [stream],
        "empty.warc.gz": [],
    }
    for name, parts in files.items():
        (tmp_path / name).write_bytes(b"".join(parts))
    folder = str(tmp_path)
    splits = warc.split_archives(warc.list_archives(spark, folder), folder, split_bytes)
    sizes = [(name, sum(map(len, parts))) for name, parts in files.items() if parts]
    assert_same_rows(splits.groupBy("archive").sum("length"), sizes)
    assert (splits.filter("archive = 'large.warc.gz'").count() > 20) == (
        split_bytes == 997
    )

    expected_ids = {
        name: range(9) for name in ("unaligned.warc.gz", "single.warc.gz", "plain.warc")
    }
    expected_ids |= {
        "large.warc.gz": [*range(60), "outer"],
        "damaged.warc.gz": [0, 1, 2, 4, 6, 7, 8],
    }
    summaries = warc.summarize_records(warc.read_archives(splits, folder)).collect()
    valid_records = sorted(
        (row.archive, row.record_id) for row in summaries if not row.problem
    )
    assert valid_records == sorted(
        (archive, f"<{record_id}>")
        for archive in expected_ids
        for record_id in expected_ids[archive]
    )
    assert [row.archive for row in summaries if row.problem] == ["damaged.warc.gz"] * 3


def test_finds_each_gzip_member_from_its_starting_block():
    members = [
        gzip.compress(record(i, bytes(size))) for i, size in enumerate([0, 10**6, 70])
    ]
    file = io.BytesIO(b"".join(members))
    end_offsets = list(itertools.accumulate(map(len, members)))
    runs = [
        run
        for offset in range(end_offsets[-1])
        for run in find_member_runs(file, offset, offset + 1)
    ]
    assert runs == [
        (*byte_range, True) for byte_range in itertools.pairwise([0, *end_offsets])
    ]
    assert find_member_runs(file, 0, end_offsets[-1]) == [(0, end_offsets[-1], True)]


def test_revisit_records_resolve_to_original_payloads(spark, output, monkeypatch):
    monkeypatch.setattr(joins, "UNTILED_PAIRS", 0)
    html_by_id = {page_id: "é" * 1200 for page_id in range(600)} | {
        600: None,
        601: "own",
        None: "x" * 2500,
    }
    rows = [
        (page_id, "http://example.com", html) for page_id, html in html_by_id.items()
    ]
    index = archive_pages(create_pages(spark, rows + rows[-5:]), output)
    chunks = extract_page_payloads(
        warc.read_archives(warc.splits_from_index(index), output, chunk_bytes=999)
    )
    restored = {}
    for chunk in sorted(chunks.collect(), key=lambda chunk: chunk.chunk_no):
        restored[chunk.page_id] = restored.get(chunk.page_id, b"") + chunk.data
    assert restored == {
        page_id: (html or "").encode() for page_id, html in html_by_id.items()
    }


def test_large_record_is_streamed_with_bounded_memory():
    chunk_data = bytes(2**20)
    num_chunks = 100
    sink = io.BytesIO()
    warc_header = header("big", num_chunks * len(chunk_data))
    chunks = (
        Chunk("<big>", i, i == num_chunks - 1, warc_header, b"", chunk_data)
        for i in range(num_chunks)
    )
    tracemalloc.start()
    write_result = write_record(sink, next(chunks), chunks, level=1)
    sink.seek(0)
    read_results = [row[-3:] for row in read_chunks(sink, len(chunk_data))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(read_results) == num_chunks
        and read_results[-1] == (*write_result, None)
        and peak_bytes < 8 * len(chunk_data)
    )


@pytest.mark.parametrize("numbers", [[0], [1], [0, 2], [1, 0]])
def test_rejects_missing_or_out_of_order_chunks(numbers):
    chunks = (
        Chunk("<a>", chunk_no, chunk_no > 0, header("a", 2), b"", b"x")
        for chunk_no in numbers
    )
    with pytest.raises(ValueError, match="incomplete or out of order"):
        write_record(io.BytesIO(), next(chunks), chunks, level=1)


def test_empty_input_produces_empty_report(spark, output):
    index = archive_pages(create_pages(spark, []), output)
    assert summarize_archived_pages(
        warc.read_archives(warc.splits_from_index(index), output)
    ).isEmpty()


def test_report_matches_duckdb(spark, medium_tables):
    report = queries.warc_round_trip(spark, medium_tables)
    assert_matches_duckdb(report, get_report_sql("warc_round_trip"), medium_tables)
